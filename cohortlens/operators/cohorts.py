"""Cohort construction: index events, inclusion rules, first-event and confirmed outcomes.

Every "first event per person" is an aggregate over a struct of the sort keys
(``min(struct(date, id, ...))``) instead of a ranking window: Spark combines it
map-side, so a person with a very long history does not pin one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import bit_positions, clean_label, date_lit, day_number, from_day_number, has_bit
from cohortlens.operators.criteria import INDEX_COLUMNS, Criterion, Group, all_of, with_daily_events
from cohortlens.operators.eras import collapse_eras


def observation_periods(observation_period: DataFrame) -> DataFrame:
    """(person_id, op_start, op_end) of every observation period."""
    return observation_period.select(
        "person_id",
        F.col("observation_period_start_date").alias("op_start"),
        F.col("observation_period_end_date").alias("op_end"),
    )


# ------------------------------------------------------------------ index events


def target_primary_events(
    events: DataFrame,
    person: DataFrame,
    observation_period: DataFrame,
    study_start: dt.date,
    study_end: dt.date,
    min_age: int,
    prior_days: int,
) -> DataFrame:
    """Each adult person's earliest qualifying event in the study years with enough prior observation.

    ``events`` are the condition events of the index concept set. A candidate has
    its start in [study_start, study_end], ``year(start) - year_of_birth >= min_age``
    and an observation period with ``op_start + prior_days <= start <= op_end``.
    Per person the earliest candidate wins (ties: smaller occurrence id); of several
    qualifying periods the one with the earliest start (then latest end) is kept.
    Returns (person_id, event_id, index_date, op_start, op_end); event_id is the
    occurrence id of the index record.
    """
    cand = events.where(F.col("start_date").between(date_lit(study_start), date_lit(study_end)))
    people = person.where(F.col("year_of_birth").isNotNull()).select("person_id", "year_of_birth")
    cand = cand.join(people, "person_id").where(
        F.year("start_date") - F.col("year_of_birth") >= min_age
    )
    op = observation_periods(observation_period)
    joined = cand.join(op, "person_id").where(
        (F.date_add("op_start", prior_days) <= F.col("start_date"))
        & (F.col("start_date") >= F.col("op_start"))
        & (F.col("start_date") <= F.col("op_end"))
    )
    first = joined.groupBy("person_id").agg(
        F.min(
            F.struct(
                F.col("start_date"),
                F.col("occurrence_id"),
                F.col("op_start"),
                (-day_number("op_end")).alias("neg_end"),
            )
        ).alias("m")
    )
    return first.select(
        "person_id",
        F.col("m.occurrence_id").alias("event_id"),
        F.col("m.start_date").alias("index_date"),
        F.col("m.op_start").alias("op_start"),
        from_day_number(-F.col("m.neg_end")).alias("op_end"),
    )


# ------------------------------------------------------------------ inclusion rules


@dataclass(frozen=True)
class InclusionRule:
    """A criterion of the target cohort with its number and name in attrition reports."""

    sequence: int
    name: str
    criterion: Criterion

    @property
    def kind(self) -> str:
        """at_least, absent or at_most: which way the criterion limits the count."""
        if self.criterion.at_most is None:
            return "at_least"
        return "at_most" if self.criterion.at_most else "absent"


def diabetes_rules(study_start: dt.date) -> list[InclusionRule]:
    """The six inclusion rules of the type-2 diabetes target cohort.

    Windows are those the rules actually test (the titles of rules 0 and 4 speak
    of "after" and "before" index, but the windows are wider).
    """
    criteria = {
        "Antidiabetic medication in the observation period":
            Criterion("drug", 3, at_least=1, min_start=study_start),
        "No T2D diagnosis before index date": Criterion("condition", 4, None, -1, at_most=0),
        "No T1D diagnosis up to index date": Criterion("condition", 5, None, 0, at_most=0),
        "At most one T1D diagnosis from index date": Criterion("condition", 5, 0, None, at_most=1),
        "No insulin up to 30 days after index date": Criterion("drug", 2, None, 30, at_most=0),
        "No antidiabetic medication up to 30 days before index": Criterion("drug", 3, None, -30, at_most=0),
    }
    return [InclusionRule(n, name, criterion) for n, (name, criterion) in enumerate(criteria.items())]


def inclusion_mask(index: DataFrame, events: dict[str, DataFrame], rules: list[InclusionRule]) -> DataFrame:
    """Adds inclusion_rule_mask to ``index``: a bit per rule that the index event meets.

    All rules are counted in one join, see ``with_daily_events``.
    """
    mask = reduce(
        lambda bits, rule: bits.bitwiseOR(
            F.when(rule.criterion.is_met(), 1 << rule.sequence).otherwise(0).cast("bigint")
        ),
        rules, F.lit(0).cast("bigint"),
    )
    counted = with_daily_events(index, events, [rule.criterion for rule in rules])
    return counted.groupBy(*INDEX_COLUMNS).agg(mask.alias("inclusion_rule_mask"))


def inclusion_events(masked: DataFrame, rules: list[InclusionRule]) -> DataFrame:
    """(person_id, event_id, rule_sequence) of every one of ``rules`` that an index event meets."""
    met = F.filter(bit_positions("inclusion_rule_mask"), lambda r: r.isin([rule.sequence for rule in rules]))
    return masked.select("person_id", "event_id", F.explode(met).alias("rule_sequence"))


def full_mask(n_rules: int) -> int:
    return (1 << n_rules) - 1


def cohort_from_index(masked: DataFrame, n_rules: int, cohort_definition_id: int) -> DataFrame:
    """Persons whose index event meets every rule, followed to the end of observation."""
    return masked.where(F.col("inclusion_rule_mask") == full_mask(n_rules)).select(
        F.lit(cohort_definition_id).cast("int").alias("cohort_definition_id"),
        F.col("person_id").alias("subject_id"),
        F.col("index_date").alias("cohort_start_date"),
        F.col("op_end").alias("cohort_end_date"),
    )


# ------------------------------------------------------------------ attrition


def best_event(masked: DataFrame) -> DataFrame:
    """Per person, the index event meeting the most rules.

    Ties go to the smallest rule id met (none met counts as 0), then the earliest
    index date, then the smaller event id. Returns (person_id, event_id,
    inclusion_rule_mask).
    """
    mask = F.col("inclusion_rule_mask")
    lowest = F.when(mask == 0, F.lit(0)).otherwise(
        F.round(F.log2(mask.bitwiseAND(-mask))).cast("int")
    )
    best = masked.groupBy("person_id").agg(
        F.min(
            F.struct(
                (-F.bit_count(mask)).alias("neg_rules"),
                lowest.alias("lowest_rule"),
                F.col("index_date"),
                F.col("event_id"),
                mask.alias("mask"),
            )
        ).alias("b")
    )
    return best.select(
        "person_id",
        F.col("b.event_id").alias("event_id"),
        F.col("b.mask").alias("inclusion_rule_mask"),
    )


def inclusion_result(masked: DataFrame, mode_id: int, cohort_definition_id: int) -> DataFrame:
    """Number of events per exact combination of rules met."""
    return masked.groupBy("inclusion_rule_mask").agg(F.count(F.lit(1)).alias("person_count")).select(
        F.lit(cohort_definition_id).cast("int").alias("cohort_definition_id"),
        F.lit(mode_id).cast("int").alias("mode_id"),
        "inclusion_rule_mask",
        "person_count",
    )


def inclusion_stats(masked: DataFrame, mode_id: int, n_rules: int, cohort_definition_id: int) -> DataFrame:
    """Per rule: events meeting it, events gained if only it were dropped, and all events.

    One global aggregate computes every rule's counts in a single pass.
    """
    mask = F.col("inclusion_rule_mask")
    full = full_mask(n_rules)
    aggs = [F.count(F.lit(1)).alias("total")]
    for r in range(n_rules):
        aggs.append(F.sum(F.when(has_bit(mask, r), 1).otherwise(0)).alias(f"p{r}"))
        aggs.append(F.sum(F.when(mask == full - (1 << r), 1).otherwise(0)).alias(f"g{r}"))
    row = masked.agg(*aggs)
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule_sequence"),
                F.coalesce(F.col(f"p{r}"), F.lit(0)).cast("bigint").alias("person_count"),
                F.coalesce(F.col(f"g{r}"), F.lit(0)).cast("bigint").alias("gain_count"),
            )
            for r in range(n_rules)
        ]
    )
    return row.select(F.col("total").cast("bigint").alias("total"), F.explode(per_rule).alias("s")).select(
        F.lit(cohort_definition_id).cast("int").alias("cohort_definition_id"),
        F.lit(mode_id).cast("int").alias("mode_id"),
        F.col("s.rule_sequence").cast("int").alias("rule_sequence"),
        F.col("s.person_count").alias("person_count"),
        F.col("s.gain_count").alias("gain_count"),
        F.col("total").alias("person_total"),
    )


def inclusion_summary_with_rules(masked: DataFrame, mode_id: int, n_rules: int, cohort_definition_id: int) -> DataFrame:
    """Base = all events of the mode; final = events meeting every rule."""
    full = full_mask(n_rules)
    row = masked.agg(
        F.count(F.lit(1)).alias("base_count"),
        F.sum(F.when(F.col("inclusion_rule_mask") == full, 1).otherwise(0)).alias("final_count"),
    )
    return row.select(
        F.lit(cohort_definition_id).cast("int").alias("cohort_definition_id"),
        F.lit(mode_id).cast("int").alias("mode_id"),
        F.col("base_count").cast("bigint").alias("base_count"),
        F.coalesce(F.col("final_count"), F.lit(0)).cast("bigint").alias("final_count"),
    )


def inclusion_summary_without_rules(cohort: DataFrame, definitions: DataFrame) -> DataFrame:
    """For cohorts without inclusion rules base = final = number of cohort rows, both modes.

    ``definitions`` lists the cohort_definition_id values to report (zero rows give 0).
    """
    counts = cohort.groupBy("cohort_definition_id").agg(F.count(F.lit(1)).alias("n"))
    modes = definitions.select("cohort_definition_id").crossJoin(
        definitions.sparkSession.range(2).select(F.col("id").cast("int").alias("mode_id"))
    )
    return modes.join(counts, "cohort_definition_id", "left").select(
        F.col("cohort_definition_id").cast("int"),
        "mode_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("base_count"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("final_count"),
    )


# ------------------------------------------------------------------ outcomes


def observed_events(
    events: DataFrame,
    observation_period: DataFrame,
    outcome_ids: list[int],
    study_start: dt.date,
    study_end: dt.date,
    codeset_id: int = 0,
) -> DataFrame:
    """Events of the outcomes' concept sets that start in the study years and inside an observation period."""
    ev = events.where(
        F.col("cohort_definition_id").isin(outcome_ids)
        & (F.col("codeset_id") == codeset_id)
        & F.col("start_date").between(date_lit(study_start), date_lit(study_end))
    ).alias("e")
    op = observation_periods(observation_period).alias("o")
    inside = F.col("e.start_date").between(F.col("o.op_start"), F.col("o.op_end"))
    return ev.join(op, (F.col("e.person_id") == F.col("o.person_id")) & inside, "left_semi")


def first_event_outcomes(
    events: DataFrame,
    observation_period: DataFrame,
    outcome_ids: list[int],
    study_start: dt.date,
    study_end: dt.date,
    codeset_id: int = 0,
) -> DataFrame:
    """Per outcome definition and person, the earliest qualifying event (start = end).

    Candidates are events of the definition's concept set with start in the study
    years and inside an observation period of the person.
    """
    inside = observed_events(events, observation_period, outcome_ids, study_start, study_end, codeset_id)
    first = inside.groupBy("cohort_definition_id", "person_id").agg(F.min("start_date").alias("d"))
    return first.select(
        F.col("cohort_definition_id").cast("int").alias("cohort_definition_id"),
        F.col("person_id").alias("subject_id"),
        F.col("d").alias("cohort_start_date"),
        F.col("d").alias("cohort_end_date"),
    )


def first_ever_event(events: DataFrame) -> DataFrame:
    """Per person the earliest event over the whole history (ties: smaller occurrence id)."""
    first = events.groupBy("person_id").agg(
        F.min(F.struct(F.col("start_date"), F.col("occurrence_id"))).alias("m")
    )
    return first.select(
        "person_id",
        F.col("m.occurrence_id").alias("event_id"),
        F.col("m.start_date").alias("start_date"),
    )


def observed_index_events(
    events: DataFrame, observation_period: DataFrame, study_start: dt.date, study_end: dt.date
) -> DataFrame:
    """Events (person_id, event_id, start_date) in the study years as index events, one per period around them."""
    in_years = events.where(F.col("start_date").between(date_lit(study_start), date_lit(study_end)))
    return in_years.join(observation_periods(observation_period), "person_id").where(
        F.col("start_date").between(F.col("op_start"), F.col("op_end"))
    ).select("person_id", "event_id", F.col("start_date").alias("index_date"), "op_start", "op_end")


def confirmed_later(codeset_id: int, early_days: int = 90) -> Group:
    """Another diagnosis within ``early_days`` after the first one, and another one after that."""
    return all_of(
        Criterion("condition", codeset_id, 1, early_days, at_least=1),
        Criterion("condition", codeset_id, early_days + 1, None, at_least=1),
    )


def event_cohort(index: DataFrame, cohort_definition_id: int) -> DataFrame:
    """One row per person and index date, which is start and end of the cohort."""
    day = F.col("index_date")
    return index.select("person_id", "index_date").distinct().select(
        F.lit(cohort_definition_id).cast("int").alias("cohort_definition_id"), F.col("person_id").alias("subject_id"),
        day.alias("cohort_start_date"), day.alias("cohort_end_date"),
    )


def cohort_counts(cohort: DataFrame, cohort_definition: DataFrame, label_prefix: str) -> DataFrame:
    """Rows per cohort with its readable name; cohorts without rows do not appear."""
    counts = cohort.groupBy("cohort_definition_id").agg(F.count(F.lit(1)).alias("cohort_count"))
    names = cohort_definition.select(
        "cohort_definition_id", clean_label("cohort_name", label_prefix).alias("cohort_name")
    )
    return counts.join(names, "cohort_definition_id").select(
        F.col("cohort_definition_id").cast("int"), "cohort_name", F.col("cohort_count").cast("bigint")
    )


def recurrent_episodes(events: DataFrame, length_days: int, gap_days: int) -> DataFrame:
    """Every episode per (definition, person): a fixed length after each event, close ones merged."""
    spans = events.select(
        F.col("cohort_definition_id").cast("int"), F.col("person_id").alias("subject_id"), "start_date",
        F.date_add("start_date", length_days).alias("end_date"),
    )
    keys = ["cohort_definition_id", "subject_id"]
    episodes = collapse_eras(spans, keys, "start_date", "end_date", gap_days)
    return episodes.select(
        *keys,
        F.row_number().over(Window.partitionBy(*keys).orderBy("era_start_date")).alias("episode_number"),
        F.col("era_start_date").alias("cohort_start_date"),
        F.col("era_end_date").alias("cohort_end_date"),
        F.col("interval_count").alias("diagnosis_count"),
    )


def cohort_overlap(cohort: DataFrame, definitions: DataFrame) -> DataFrame:
    """Subjects shared by each pair of ``definitions``, and which cohort they enter first.

    ``cohort`` has one row per (definition, subject). A subject is in few cohorts, so its
    pairs are formed from one short list.
    """
    entries = cohort.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.struct("cohort_definition_id", "cohort_start_date"))).alias("entries")
    )
    one = entries.select("entries", F.explode("entries").alias("a"))
    shared = one.select("a", F.explode("entries").alias("b")).where(
        F.col("a.cohort_definition_id") < F.col("b.cohort_definition_id")
    )
    a_date, b_date = F.col("a.cohort_start_date"), F.col("b.cohort_start_date")
    counts = shared.groupBy(
        F.col("a.cohort_definition_id").alias("cohort_a"), F.col("b.cohort_definition_id").alias("cohort_b")
    ).agg(
        F.count("*").alias("both_subjects"), F.count_if(a_date < b_date).alias("a_first"),
        F.count_if(a_date > b_date).alias("b_first"), F.count_if(a_date == b_date).alias("same_day"),
    )
    sizes = definitions.select("cohort_definition_id").join(
        cohort.groupBy("cohort_definition_id").agg(F.count("*").alias("n")), "cohort_definition_id", "left"
    ).select(F.col("cohort_definition_id").cast("int").alias("id"), F.coalesce("n", F.lit(0)).alias("n"))
    # a settings table with one row per definition
    pairs = sizes.select(F.col("id").alias("cohort_a"), F.col("n").alias("subjects_a")).join(
        sizes.select(F.col("id").alias("cohort_b"), F.col("n").alias("subjects_b")), F.col("cohort_a") < F.col("cohort_b")
    )
    filled = pairs.join(counts, ["cohort_a", "cohort_b"], "left").na.fill(0)
    either = F.col("subjects_a") + F.col("subjects_b") - F.col("both_subjects")
    return filled.select(
        "cohort_a", "cohort_b", "subjects_a", "subjects_b", "both_subjects", either.alias("either_subjects"),
        "a_first", "b_first", "same_day",
    )


def cohort_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(definition, subject) rows that only one of two builds has, or that have other dates."""
    keys = ["cohort_definition_id", "subject_id"]

    def dates(cohort: DataFrame, build: str) -> DataFrame:
        return cohort.select(
            *keys, F.col("cohort_start_date").alias(f"{build}_start_date"), F.col("cohort_end_date").alias(f"{build}_end_date")
        )

    both = dates(old, "old").join(dates(new, "new"), keys, "full")
    moved = (F.col("old_start_date") != F.col("new_start_date")) | (F.col("old_end_date") != F.col("new_end_date"))
    change = (
        F.when(F.col("old_start_date").isNull(), "added")
        .when(F.col("new_start_date").isNull(), "removed")
        .when(moved, "moved")
    )
    return both.select(
        *keys, change.alias("change"), "old_start_date", "old_end_date", "new_start_date", "new_end_date"
    ).where("change is not null")
