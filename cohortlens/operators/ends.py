"""Competing end dates of cohort episodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_end(cohort: DataFrame, ends: dict[str, DataFrame | Column]) -> DataFrame:
    """End each episode on the earliest candidate on or after its start, and say which it was.

    ``cohort`` has subject_id and cohort_start_date, one row per subject. Each of ``ends`` is
    named by its reason and is either a column over ``cohort`` (a fixed length, the end of
    observation) or a table of dates (subject_id, end_date) that may hold many per subject, such as
    censoring events or ends of treatment. On a tie the reason listed first wins. Missing
    dates never end an episode; a subject without any candidate keeps a missing end.
    Adds cohort_end_date and end_reason.
    """
    reasons = list(ends)
    dated = {r: e for r, e in ends.items() if isinstance(e, DataFrame)}

    def candidate(reason: str, date: Column) -> Column:
        return F.struct(date.alias("date"), F.lit(reasons.index(reason)).alias("order"))

    # one row per subject, reason and day, however often it is recorded
    timeline = [e.select("subject_id", "end_date", F.lit(reasons.index(r)).alias("order")).distinct() for r, e in dated.items()]
    found = cohort.withColumn("_end", F.lit(None).cast("struct<date:date,order:int>"))
    if timeline:
        later = cohort.select("subject_id", "cohort_start_date").join(reduce(DataFrame.unionByName, timeline), "subject_id")
        nearest = later.where(F.col("end_date") >= F.col("cohort_start_date")).groupBy("subject_id").agg(
            F.min(F.struct(F.col("end_date").alias("date"), "order")).alias("_end")
        )
        found = cohort.join(nearest, "subject_id", "left")
    fixed = [
        F.when(date >= F.col("cohort_start_date"), candidate(reason, date))
        for reason, date in ends.items() if reason not in dated
    ]
    first = F.array_min(F.array_compact(F.array("_end", *fixed)))
    return found.withColumn("_end", first).select(
        *cohort.columns, F.col("_end.date").alias("cohort_end_date"),
        F.get(F.array(*map(F.lit, reasons)), F.col("_end.order")).alias("end_reason"),
    )
