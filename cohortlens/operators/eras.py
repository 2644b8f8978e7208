"""Merging of day intervals into eras, per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_eras(df: DataFrame, keys: list[str], start_col: str, end_col: str, gap_days: int = 0) -> DataFrame:
    """Merge closed day intervals that overlap or lie at most ``gap_days`` apart, transitively.

    An interval joins the era before it unless it starts more than ``gap_days`` after
    that era ends, so at 0 an interval that starts on the day another ends still joins.
    Returns (*keys, era_start_date, era_end_date, interval_count, covered_days), the last
    being the days of the era inside at least one interval.

    Intervals are first reduced to one row per key and start day, map-side. A key then
    holds at most one row per calendar day, however long its history, which bounds the
    window that orders them. Eras are read off that order by running totals: most eras hold
    a single interval, so that grouping by era would keep nearly all rows in memory.
    """
    days = df.groupBy(*keys, F.col(start_col).alias("_start")).agg(
        F.max(end_col).alias("_end"), F.count("*").alias("_n")
    )
    timeline = Window.partitionBy(*keys).orderBy("_start")
    earlier = timeline.rowsBetween(Window.unboundedPreceding, -1)
    so_far = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max("_end").over(earlier)
    uncovered = F.when(reached >= F.col("_start"), F.date_add(reached, 1)).otherwise(F.col("_start"))
    marked = days.select(
        "*",
        (~F.coalesce(F.datediff("_start", reached) <= gap_days, F.lit(False))).alias("_opens"),
        F.greatest(F.datediff("_end", uncovered) + 1, F.lit(0)).alias("_covered"),
    )
    numbered = marked.select(
        "*",
        F.count_if("_opens").over(so_far).alias("_era"),
        F.sum("_n").over(so_far).alias("_all_n"),
        F.sum("_covered").over(so_far).alias("_all_covered"),
        F.coalesce(F.lead("_opens").over(timeline), F.lit(True)).alias("_closes"),
        F.lead("_start").over(timeline).alias("_next"),
    )

    def at_opening(value: Column) -> Column:
        """``value`` in the first row of the current era; it never falls from era to era."""
        return F.max(F.when(F.col("_opens"), value)).over(so_far)

    return (
        numbered.select(
            *keys,
            # a missing start comes first, and the next one counts if it joins
            at_opening(F.coalesce("_start", F.when(~F.col("_closes"), F.col("_next")))).alias("era_start_date"),
            F.max(F.struct("_era", "_end")).over(so_far)["_end"].alias("era_end_date"),
            (F.col("_all_n") - at_opening(F.col("_all_n") - F.col("_n"))).alias("interval_count"),
            (F.col("_all_covered") - at_opening(F.col("_all_covered") - F.col("_covered"))).alias("covered_days"),
            "_closes",
        )
        .where("_closes")
        .drop("_closes")
    )


def split_by_year(spans: DataFrame, start: str, stop: str) -> DataFrame:
    """Cut half-open day spans at each turn of the year; adds year.

    A person's timeline then falls into short ones, which bounds what is compared within it.
    """
    years = F.sequence(F.year(start), F.year(F.date_sub(stop, 1)))

    def new_year(year: Column) -> Column:
        return F.make_date(year, F.lit(1), F.lit(1))

    return spans.withColumn("year", F.explode(years)).withColumns({
        start: F.greatest(start, new_year(F.col("year"))), stop: F.least(stop, new_year(F.col("year") + 1)),
    })
