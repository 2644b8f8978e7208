"""Sets of medicines taken at the same time.

A set is an array of concept ids in ascending order, so it may hold any number of
different medicines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.eras import collapse_eras, split_by_year


def regimens(medicines: DataFrame, followed: DataFrame, min_subjects: int) -> DataFrame:
    """Exact sets of medicines on the followed days: subjects with the set, and their days with it.

    ``medicines`` are eras (person_id, concept_id, era_start_date, era_end_date), ``followed``
    episodes (person_id, cohort_start_date, cohort_end_date); both cover their last day. Days
    in overlapping episodes count once, episodes that end before they start cover none.
    """
    follow_up = collapse_eras(
        followed.where("cohort_end_date >= cohort_start_date"), ["person_id"], "cohort_start_date", "cohort_end_date", 1
    ).select("person_id", F.col("era_start_date").alias("opens"), F.col("era_end_date").alias("closes"))
    taken = medicines.join(follow_up, "person_id").where("era_start_date <= closes and era_end_date >= opens").select(
        "person_id", "concept_id", F.greatest("era_start_date", "opens").alias("start"),
        F.date_add(F.least("era_end_date", "closes"), 1).alias("stop"),
    )
    taken = split_by_year(taken, "start", "stop")
    timeline = ["person_id", "year"]
    days = taken.select(*timeline, F.explode(F.array("start", "stop")).alias("day")).distinct()
    segments = days.withColumn("until", F.lead("day").over(Window.partitionBy(*timeline).orderBy("day")))
    covered = taken.join(segments, timeline).where("start <= day and day < stop")
    sets = covered.groupBy(*timeline, "day", "until").agg(F.sort_array(F.collect_set("concept_id")).alias("regimen"))
    per_person = sets.groupBy("regimen", "person_id").agg(F.sum(F.datediff("until", "day")).alias("days"))
    counts = per_person.groupBy("regimen").agg(F.count("*").alias("subject_count"), F.sum("days").alias("day_count"))
    return counts.where(F.col("subject_count") >= min_subjects).select(
        "regimen", F.size("regimen").alias("medicine_count"), "subject_count", "day_count"
    )
