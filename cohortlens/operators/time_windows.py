"""What happens to persons in windows of days around their index date.

Windows are pairs of days from the index date, both included, in any number and
overlapping or not. One pass gives each record to all windows it falls in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.distributions import COVARIATE_PERCENTILES, sample_sd, weighted_summary

WINDOW = ["start_day", "end_day"]
MEASURES = ("visits", "diagnoses", "medicines")


def all_windows(windows: tuple[tuple[int, int], ...]) -> Column:
    return F.array(*(F.struct(F.lit(a).alias("start_day"), F.lit(b).alias("end_day")) for a, b in sorted(set(windows))))


def in_windows(rows: DataFrame, first: str, last: str, windows: tuple[tuple[int, int], ...]) -> DataFrame:
    """``rows`` (index_date and dates ``first`` and ``last``) once per window that they overlap; adds WINDOW."""
    begin, end = F.datediff(first, "index_date"), F.datediff(last, "index_date")
    met = F.filter(all_windows(windows), lambda w: (begin <= w["end_day"]) & (end >= w["start_day"]))
    return rows.select("*", F.inline(met))


def group_prevalence(
    eras: DataFrame, people: DataFrame, concept_ancestor: DataFrame, concept: DataFrame,
    windows: tuple[tuple[int, int], ...], min_subjects: int,
) -> DataFrame:
    """Distinct persons per group of concepts and window, and their share of ``people``.

    An era (domain_id, person_id, concept_id, era_start_date, era_end_date) belongs to its own
    concept and to each ancestor of it. ``people`` has person_id and index_date. After the join
    by person, a person's groups lie in one task, so that each is counted once without another
    shuffle, however broad the group.
    """
    ancestors = concept_ancestor.groupBy(F.col("descendant_concept_id").alias("concept_id")).agg(
        F.collect_set("ancestor_concept_id").alias("ancestors")
    )
    dated = in_windows(eras.join(people, "person_id"), "era_start_date", "era_end_date", windows)
    present = dated.select("person_id", "domain_id", "concept_id", *WINDOW).distinct()
    groups = F.array_union(F.array("concept_id"), F.coalesce("ancestors", F.array().cast("array<bigint>")))
    group = ["domain_id", "group_id", *WINDOW]
    counts = (
        present.join(ancestors, "concept_id", "left")
        .select("person_id", "domain_id", F.explode(groups).alias("group_id"), *WINDOW)
        .distinct()
        .groupBy(*group)
        .agg(F.count("*").alias("subject_count"))
        .where(F.col("subject_count") >= min_subjects)
    )
    population = people.agg(F.count("*").alias("population"))  # one row
    names = concept.select(F.col("concept_id").alias("group_id"), "concept_name")
    return counts.join(names, "group_id", "left").crossJoin(F.broadcast(population)).select(
        "domain_id", F.col("group_id").alias("concept_id"), *WINDOW, "concept_name", "subject_count",
        (F.col("subject_count") / F.col("population")).alias("proportion"),
    )


def use_per_window(
    events: DataFrame, people: DataFrame, periods: DataFrame, windows: tuple[tuple[int, int], ...], min_subjects: int
) -> DataFrame:
    """Distribution over persons of the number of different items per window and measure.

    ``events`` has person_id, start_date, measure and item; missing items are ignored. A person
    counts in a window, with 0 where nothing happened, if one observation period (person_id,
    op_start, op_end) contains all of it.
    """
    used = in_windows(events.where("item is not null").join(people, "person_id"), "start_date", "start_date", windows)
    counts = used.select("person_id", "measure", *WINDOW, "item").distinct().groupBy("person_id", "measure", *WINDOW).agg(
        F.count("*").alias("n")
    )
    inside = F.filter(all_windows(windows), lambda w: (
        (F.date_add("index_date", w["start_day"]) >= F.col("op_start")) & (F.date_add("index_date", w["end_day"]) <= F.col("op_end"))
    ))
    observed = people.join(periods, "person_id").select("person_id", F.inline(inside)).distinct()
    measured = observed.select("*", F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    keys = [*WINDOW, "measure"]
    values = measured.join(counts, ["person_id", *keys], "left").groupBy(*keys, F.coalesce("n", F.lit(0)).alias("value")).agg(
        F.count("*").alias("persons")
    )
    s = weighted_summary(values, keys, "value", "persons", COVARIATE_PERCENTILES).where(F.col("total") >= min_subjects)
    return s.select(
        *keys, F.col("total").alias("count_value"), (F.col("s1") / F.col("total")).alias("mean"),
        sample_sd(F.col("total"), F.col("s1"), F.col("s2")).alias("sd"), "min_value",
        *(name for name, _ in COVARIATE_PERCENTILES), "max_value",
    )
