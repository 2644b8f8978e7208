"""Observed time: how complete follow-up is, and incidence in the whole observed population."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import date_lit
from cohortlens.operators.eras import collapse_eras, split_by_year

START, END = "observation_period_start_date", "observation_period_end_date"


def observed_spans(observation_period: DataFrame) -> DataFrame:
    """Disjoint spans (person_id, opens, closes) of observed days, both ends included.

    Days in overlapping periods count once; periods that end before they start cover none.
    """
    periods = observation_period.where(F.col(END) >= F.col(START))
    return collapse_eras(periods, ["person_id"], START, END, gap_days=1).select(
        "person_id", F.col("era_start_date").alias("opens"), F.col("era_end_date").alias("closes")
    )


def follow_up_completeness(episodes: DataFrame, observation_period: DataFrame, study_end: dt.date) -> DataFrame:
    """Possible and observed days from index to ``study_end`` per target and index year.

    ``episodes`` has target_id, subject_id and start_date; a subject's earliest one is the index.
    """
    index = episodes.groupBy("target_id", F.col("subject_id").alias("person_id")).agg(F.min("start_date").alias("index_date"))
    index = index.where(F.col("index_date") <= date_lit(study_end))
    spans = observed_spans(observation_period)
    first, last = F.greatest("opens", "index_date"), F.least("closes", date_lit(study_end))
    # a subject without any period has no span, whose days the bounds alone would make up
    inside = F.when(F.col("opens").isNull(), 0).otherwise(F.greatest(F.datediff(last, first) + 1, F.lit(0)))
    subjects = index.join(spans, "person_id", "left").groupBy("target_id", "person_id", "index_date").agg(
        F.sum(inside).alias("observed")
    ).withColumn("possible", F.datediff(date_lit(study_end), "index_date") + 1)
    years = subjects.groupBy("target_id", F.year("index_date").alias("index_year")).agg(
        F.count("*").alias("subject_count"), F.sum("possible").alias("possible_days"), F.sum("observed").alias("observed_days"),
        F.count_if(F.col("observed") == F.col("possible")).alias("fully_observed"),
    )
    return years.select(
        "target_id", "index_year", "subject_count", "possible_days", "observed_days",
        (F.col("observed_days") / F.col("possible_days")).alias("completeness"), "fully_observed",
    )


def age_band(age: Column) -> Column:
    return F.when(age < 50, "Below 50").when(age <= 75, "50-75").otherwise("Above 75")


@dataclass(frozen=True)
class Outcomes:
    """First date per outcome and person (outcome_id, person_id, first_date), and all outcomes asked for."""

    first: DataFrame
    ids: tuple[int, ...]


def person_years(spans: DataFrame, person: DataFrame, study_start: dt.date, study_end: dt.date) -> DataFrame:
    """Observed ``spans`` in the study years, cut by calendar year, with birth year and gender.

    Returns person_id, start, stop (exclusive), calendar_year, year_of_birth and gender_concept_id.
    Persons without a birth year are left out.
    """
    inside = spans.select(
        "person_id", F.greatest("opens", date_lit(study_start)).alias("start"),
        F.date_add(F.least("closes", date_lit(study_end)), 1).alias("stop"),
    )
    born = person.where("year_of_birth is not null").select("person_id", "year_of_birth", "gender_concept_id")
    years = split_by_year(inside.where("start < stop"), "start", "stop")
    return years.withColumnRenamed("year", "calendar_year").join(born, "person_id")


def at_risk(years: DataFrame, outcomes: Outcomes, group: list[str]) -> DataFrame:
    """Persons, days at risk and cases per outcome and ``group`` of ``person_years``.

    A person is at risk up to and including the first date of the outcome. Nearly all
    person-years are free of every outcome, so days are counted once for all outcomes, and only
    those after an outcome are taken off again.
    """
    days = F.sum(F.datediff("stop", "start")).alias("days")
    everybody = years.groupBy(*group, "person_id").agg(days).groupBy(*group).agg(
        F.count("*").alias("persons"), F.sum("days").alias("days")
    )
    after = F.greatest(F.datediff("stop", F.greatest("start", F.date_add("first_date", 1))), F.lit(0))
    is_case = (F.col("first_date") >= F.col("start")) & (F.col("first_date") < F.col("stop"))
    touched = years.join(outcomes.first, "person_id").groupBy("outcome_id", *group, "person_id").agg(
        F.sum(after).alias("after"), days, F.count_if(is_case).alias("cases")
    )
    off = touched.groupBy("outcome_id", *group).agg(
        F.count_if(F.col("after") == F.col("days")).alias("persons"), F.sum("after").alias("days"), F.sum("cases").alias("cases")
    )
    # nothing to take off: one row per outcome and group
    whole = everybody.select(F.explode(F.array(*map(F.lit, outcomes.ids))).alias("outcome_id"), *group, "persons", "days", F.lit(0).alias("cases"))
    change = off.select("outcome_id", *group, (-F.col("persons")).alias("persons"), (-F.col("days")).alias("days"), "cases")
    return whole.unionByName(change).groupBy("outcome_id", *group).agg(
        F.sum("persons").alias("person_count"), F.sum("days").alias("at_risk_days"), F.sum("cases").alias("cases")
    ).where("at_risk_days > 0")


def population_incidence(years: DataFrame, outcomes: Outcomes) -> DataFrame:
    """Incidence per outcome, calendar year, age band and gender over ``person_years``."""
    banded = years.withColumn("age_band", age_band(F.col("calendar_year") - F.col("year_of_birth")))
    counts = at_risk(banded, outcomes, ["calendar_year", "age_band", "gender_concept_id"])
    return counts.withColumn("rate_per_1k", 1000 * F.col("cases") / (F.col("at_risk_days") / 365.25))


def expected_cases(target: DataFrame, comparison: DataFrame, outcomes: Outcomes) -> DataFrame:
    """Cases among ``target`` person-years against those expected at the rates of ``comparison``.

    Rates are taken per calendar year, five years of age and gender. Target days without a
    comparison only count in unmatched_days.
    """
    group = ["calendar_year", "age_group", "gender_concept_id"]
    age = F.call_function("div", F.col("calendar_year") - F.col("year_of_birth"), F.lit(5))
    t, c = (at_risk(years.withColumn("age_group", age), outcomes, group).alias(name) for years, name in ((target, "t"), (comparison, "c")))
    same = reduce(and_, (F.col(f"t.{k}").eqNullSafe(F.col(f"c.{k}")) for k in ["outcome_id", *group]))
    matched, zero = F.col("c.at_risk_days").isNotNull(), F.lit(0).cast("bigint")
    totals = t.join(c, same, "left").groupBy("t.outcome_id").agg(
        F.sum(F.when(matched, F.col("t.at_risk_days"))).alias("target_days"),
        F.sum(F.when(matched, F.col("t.cases"))).alias("observed_cases"),
        F.sum(F.col("t.at_risk_days") * F.col("c.cases") / F.col("c.at_risk_days")).alias("expected_cases"),
        F.sum(F.when(~matched, F.col("t.at_risk_days"))).alias("unmatched_days"),
    )
    every = target.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, outcomes.ids))).alias("outcome_id"))
    return every.join(totals, "outcome_id", "left").select(
        "outcome_id", *(F.coalesce(n, zero).alias(n) for n in ("target_days", "observed_cases")),
        F.coalesce("expected_cases", F.lit(0.0)).alias("expected_cases"),
        F.try_divide(F.coalesce("observed_cases", zero).cast("double"), F.col("expected_cases")).alias("ratio"),
        F.coalesce("unmatched_days", zero).alias("unmatched_days"),
    )
