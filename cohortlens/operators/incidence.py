"""Incidence analysis: population at risk, follow-up, strata, rates and their intervals.

Time at risk is kept as an exact integer day count until the very end: whole
person-years are ``days * 4 div 1461`` (days / 365.25 truncated) and rounded
years are ``(8 * days + 1461) div 2922`` (half-up), so sums never pick up
floating point error before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import bit_value, clean_label, text_or_na
from cohortlens.operators.cohorts import observation_periods
from cohortlens.settings import RiskWindow

ALL_STRATUM = 24
AGE_STRATA = [(1, "Below 50"), (2, "50-75"), (3, "Above 75")]
FIRST_YEAR_STRATUM = 4


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def whole_years(days: Column) -> Column:
    """days / 365.25 truncated to a whole number (exact)."""
    return _int_div(days.cast("bigint") * 4, F.lit(1461)).cast("bigint")


def rounded_years(days: Column) -> Column:
    """days / 365.25 rounded half-up to a whole number (exact)."""
    return _int_div(days.cast("bigint") * 8 + 1461, F.lit(2922)).cast("bigint")


# ------------------------------------------------------------------ population


def target_outcome_pairs(cohort_definition: DataFrame, source: str) -> DataFrame:
    """Every target (type 0) with every outcome (type 1) of one source."""
    defs = cohort_definition.where(F.col("source") == source)
    targets = defs.where(F.col("cohort_type") == 0).select(F.col("cohort_definition_id").cast("int").alias("target_id"))
    outcomes = defs.where(F.col("cohort_type") == 1).select(F.col("cohort_definition_id").cast("int").alias("outcome_id"))
    return targets.crossJoin(outcomes)


def at_risk_population(
    cohort: DataFrame, observation_period: DataFrame, pairs: DataFrame, window: RiskWindow = RiskWindow()
) -> DataFrame:
    """Target episodes observed at follow-up start and free of the outcome before it.

    Follow-up starts on adjusted_start, by default the day before the cohort start, so that
    an outcome on the index day counts. The observation period must contain both
    adjusted_start and the cohort start, and the risk window must close after
    adjusted_start. One row per distinct (pair, episode, period), see ``free_of_outcome``.
    """
    target_ids = pairs.select(F.col("target_id").alias("cohort_definition_id")).distinct()

    targets = cohort.join(target_ids, "cohort_definition_id").select(
        F.col("cohort_definition_id").alias("target_id"),
        "subject_id",
        "cohort_start_date",
        "cohort_end_date",
        F.date_add("cohort_start_date", window.open_offset).alias("adjusted_start"),
    )
    op = observation_periods(observation_period).withColumnRenamed("person_id", "subject_id")
    observed = (
        targets.join(op, "subject_id")
        .where(
            (F.col("op_start") <= F.least("adjusted_start", "cohort_start_date"))
            & (F.greatest("adjusted_start", "cohort_start_date") <= F.col("op_end"))
            & (F.date_add("cohort_end_date", window.close_offset) > F.col("adjusted_start"))
        )
        .distinct()
    )
    return free_of_outcome(observed, cohort, pairs).select(
        F.col("target_id").cast("int"), F.col("outcome_id").cast("int"), "subject_id",
        "cohort_start_date", "cohort_end_date", "adjusted_start", "op_start", "op_end", "first_outcome",
    )


def free_of_outcome(episodes: DataFrame, cohort: DataFrame, pairs: DataFrame) -> DataFrame:
    """Episodes (target_id, subject_id, adjusted_start, ...) per outcome that has not come by adjusted_start.

    Adds outcome_id and first_outcome, the subject's first one in ``cohort`` (null when none),
    which the follow-up step needs.
    """
    outcome_ids = pairs.select(F.col("outcome_id").alias("cohort_definition_id")).distinct()
    first_outcome = (
        cohort.join(outcome_ids, "cohort_definition_id")
        .groupBy(F.col("cohort_definition_id").alias("outcome_id"), "subject_id")
        .agg(F.min("cohort_start_date").alias("first_outcome"))
    )
    pop = episodes.join(pairs, "target_id").join(first_outcome, ["outcome_id", "subject_id"], "left")
    return pop.where(F.col("first_outcome").isNull() | (F.col("first_outcome") > F.col("adjusted_start")))


def time_at_risk(population: DataFrame, window: RiskWindow = RiskWindow()) -> DataFrame:
    """Follow each at-risk episode to the outcome, the end of its risk window or the observation end.

    Per (pair, subject, cohort_start_date): e = earliest of op_end and window end
    over its rows; the first outcome ends follow-up as a case when it is on or
    before e. time_at_risk = days from the opening of the window to the end.
    """
    g = population.groupBy("target_id", "outcome_id", "subject_id", "cohort_start_date").agg(
        F.min(F.least("op_end", F.date_add("cohort_end_date", window.close_offset))).alias("_e"),
        F.min("first_outcome").alias("_f"),
    )
    is_case = F.col("_f").isNotNull() & (F.col("_f") <= F.col("_e"))
    end = F.when(is_case, F.col("_f")).otherwise(F.col("_e"))
    return g.select(
        "target_id", "outcome_id", "subject_id", "cohort_start_date",
        end.alias("follow_up_end"),
        F.datediff(end, F.date_add("cohort_start_date", window.open_offset)).cast("int").alias("time_at_risk"),
        F.when(is_case, 1).otherwise(0).cast("int").alias("is_case"),
    )


def time_in_window(cohort: DataFrame, observation_period: DataFrame, pairs: DataFrame, start: int, end: int) -> DataFrame:
    """Follow-up between two days relative to the index date, whatever the length of the target episode.

    An index date counts once if one observation period holds both it and the window's
    start and the subject's first outcome lies after that start. Follow-up ends with the
    outcome, the window or the observation period, the earliest of several.
    """
    opens, closes = F.date_add("cohort_start_date", start), F.date_add("cohort_start_date", end)
    indexed = cohort.join(pairs.select(F.col("target_id").alias("cohort_definition_id")).distinct(), "cohort_definition_id")
    observed = (
        indexed.select(F.col("cohort_definition_id").alias("target_id"), "subject_id", "cohort_start_date")
        .distinct()
        .join(observation_periods(observation_period).withColumnRenamed("person_id", "subject_id"), "subject_id")
        .where(
            (F.col("op_start") <= F.least("cohort_start_date", opens))
            & (F.col("op_end") >= F.greatest("cohort_start_date", opens))
        )
        .groupBy("target_id", "subject_id", "cohort_start_date")
        .agg(F.min("op_end").alias("op_end"))
    )
    outcomes = cohort.join(pairs.select(F.col("outcome_id").alias("cohort_definition_id")).distinct(), "cohort_definition_id")
    first_outcome = outcomes.groupBy(F.col("cohort_definition_id").alias("outcome_id"), "subject_id").agg(
        F.min("cohort_start_date").alias("first_outcome")
    )
    followed = observed.join(pairs, "target_id").join(first_outcome, ["outcome_id", "subject_id"], "left").where(
        F.col("first_outcome").isNull() | (F.col("first_outcome") > opens)
    )
    ends = F.least("first_outcome", closes, "op_end")
    return followed.select(
        "target_id", "outcome_id", "subject_id", "cohort_start_date", F.datediff(ends, opens).alias("time_at_risk"),
        F.coalesce(F.col("first_outcome") == ends, F.lit(False)).cast("int").alias("is_case"),
    )


def incidence_by_history(tar: DataFrame, pairs: DataFrame, sets: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """Incidence with and without an event of each concept set in the ``days`` before the index date.

    ``events`` has (set_definition_id, codeset_id, person_id, start_date).
    """
    group = ["target_id", "outcome_id", "set_definition_id", "codeset_id"]
    before = F.datediff("cohort_start_date", "start_date").between(1, days)
    history = (
        tar.select("subject_id", "cohort_start_date").distinct()
        .join(events.withColumnRenamed("person_id", "subject_id").distinct(), "subject_id")
        .where(before)
        .select("subject_id", "cohort_start_date", "set_definition_id", "codeset_id")
        .distinct()
    )
    sums = [F.count("*").alias("n"), F.sum("time_at_risk").alias("days"), F.sum("is_case").alias("cases")]
    exposed = tar.join(history, ["subject_id", "cohort_start_date"]).groupBy(*group).agg(*sums)
    everyone = tar.groupBy("target_id", "outcome_id").agg(*(s for s in sums)).select(
        "target_id", "outcome_id", F.struct("n", "days", "cases").alias("everyone")
    )
    # settings-sized: pairs x concept sets
    grid = pairs.crossJoin(sets).join(everyone, ["target_id", "outcome_id"], "left").join(exposed, group, "left")
    with_history = {c: F.coalesce(c, F.lit(0)) for c in ("n", "days", "cases")}
    without = {c: F.coalesce(F.col(f"everyone.{c}"), F.lit(0)) - with_history[c] for c in with_history}
    both = F.array(*(
        F.struct(F.lit(has).alias("has_history"), *(v.alias(f"of_{c}") for c, v in part.items()))
        for has, part in ((1, with_history), (0, without))
    ))
    rows = grid.select(*group, F.inline(both)).select(
        *group, "has_history", F.col("of_n").alias("person_count"), whole_years(F.col("of_days")).alias("time_at_risk"),
        F.col("of_cases").alias("cases"),
    )
    return rows.withColumn("rate_per_1k", rate_per_1k())


def outcome_free_survival(strata: DataFrame) -> DataFrame:
    """Share still free of the outcome after each day with a case, per pair and stratum (Kaplan-Meier).

    Units are first counted per day, so a curve has at most one row per day of follow-up.
    """
    curve = ["target_id", "outcome_id", "strata_sequence", "strata_name"]
    days = strata.groupBy(*curve, F.col("time_at_risk").alias("day")).agg(
        F.count("*").alias("leaving"), F.sum("is_case").alias("cases")
    )
    by_day = Window.partitionBy(*curve).orderBy("day")
    remaining = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    events = days.withColumn("at_risk", F.sum("leaving").over(remaining)).where("cases > 0")
    n, c = F.col("at_risk"), F.col("cases")
    survival = F.product(1 - c / n).over(by_day)
    spread = F.sqrt(F.sum(F.try_divide(c, n * (n - c))).over(by_day))
    return events.select(*curve, "day", "at_risk", "cases", survival.alias("survival"), spread.alias("_spread")).select(
        *curve, "day", "at_risk", "cases", "survival",
        F.when(F.col("survival") > 0, F.col("survival") * F.col("_spread")).alias("std_err"),
    )


# ------------------------------------------------------------------ strata


def year_stratum(year: Column, first_year: int) -> Column:
    """Stratum number of an index year; the years count past the number of 'All'."""
    number = year - first_year + FIRST_YEAR_STRATUM
    return F.when(number < ALL_STRATUM, number).otherwise(number + 1)


def strata_dictionary(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """(strata_sequence, strata_name): 1-3 age bands, 24 = All, the others from 4 on index years."""
    years = spark.range(first_year, last_year + 1).select(
        year_stratum(F.col("id"), first_year).cast("int").alias("strata_sequence"),
        F.col("id").cast("string").alias("strata_name"),
    )
    fixed = spark.createDataFrame(
        [(seq, name) for seq, name in AGE_STRATA] + [(ALL_STRATUM, "All")],
        "strata_sequence INT, strata_name STRING",
    )
    return fixed.unionByName(years)


def with_strata(tar: DataFrame, person: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Add ``strata``: array of (strata_sequence, strata_name) of each time-at-risk row.

    All rows get 'All'; an age band from index year minus birth year when known;
    an index-year stratum when the index year is in [first_year, last_year].
    """
    people = person.select(F.col("person_id").alias("subject_id"), "year_of_birth")
    df = tar.join(people, "subject_id", "left")
    y = F.year("cohort_start_date")
    age = y - F.col("year_of_birth")

    def st(seq: Column, name: Column) -> Column:
        return F.struct(seq.cast("int").alias("strata_sequence"), name.alias("strata_name"))

    age_st = (
        F.when(age < 50, st(F.lit(1), F.lit("Below 50")))
        .when(age <= 75, st(F.lit(2), F.lit("50-75")))
        .when(age > 75, st(F.lit(3), F.lit("Above 75")))
    )
    year_st = F.when(
        y.between(first_year, last_year), st(year_stratum(y, first_year), y.cast("string"))
    )
    strata = F.filter(F.array(st(F.lit(ALL_STRATUM), F.lit("All")), age_st, year_st), lambda x: x.isNotNull())
    return df.withColumn("strata", strata).drop("year_of_birth")


def assign_strata(strat: DataFrame) -> DataFrame:
    """One row per (time-at-risk row, stratum) of ``with_strata`` output."""
    return strat.select(
        "target_id", "outcome_id", "subject_id", "cohort_start_date", "time_at_risk", "is_case",
        F.explode("strata").alias("s"),
    ).select(
        "target_id", "outcome_id", "subject_id", "cohort_start_date",
        F.col("s.strata_sequence").alias("strata_sequence"), F.col("s.strata_name").alias("strata_name"),
        "time_at_risk", "is_case",
    )


def strata_mask_totals(strat: DataFrame) -> DataFrame:
    """Counts per (pair, exact set of strata, is_case) with the exact day total, for rollups."""
    return strat.groupBy("target_id", "outcome_id", F.col("strata.strata_sequence").alias("strata"), "is_case").agg(
        F.count(F.lit(1)).alias("person_count"),
        F.sum("time_at_risk").alias("tar_days"),
        F.sum("is_case").alias("cases"),
    )


def incidence_by_mask(mask_totals: DataFrame) -> DataFrame:
    """Rows, rounded person-years and cases per exact set of strata, as a bit mask, and case flag."""
    mask = F.aggregate("strata", F.lit(0).cast("bigint"), lambda bits, s: bits.bitwiseOR(bit_value(s)))
    return mask_totals.select(
        "target_id", "outcome_id", mask.alias("strata_mask"), F.col("is_case").cast("int"),
        F.col("person_count").cast("bigint"),
        rounded_years(F.col("tar_days")).alias("time_at_risk"),
        F.col("cases").cast("bigint"),
        F.lit("TAR").alias("dist_type"),
    )


def incidence_by_stratum(mask_totals: DataFrame, pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Persons, whole person-years and cases for every pair and stratum, empty cells as 0."""
    per_stratum = (
        mask_totals.select(
            "target_id", "outcome_id", F.explode("strata").alias("strata_sequence"),
            "person_count", "tar_days", "cases",
        )
        .groupBy("target_id", "outcome_id", "strata_sequence")
        .agg(F.sum("person_count").alias("n"), F.sum("tar_days").alias("days"), F.sum("cases").alias("c"))
    )
    grid = pairs.crossJoin(dictionary)  # settings-sized: pairs x strata
    res = grid.join(per_stratum, ["target_id", "outcome_id", "strata_sequence"], "left")
    return res.select(
        F.col("target_id").cast("int"), F.col("outcome_id").cast("int"), F.col("strata_sequence").cast("int"),
        "strata_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("person_count"),
        whole_years(F.coalesce("days", F.lit(0))).alias("time_at_risk"),
        F.coalesce("c", F.lit(0)).cast("bigint").alias("cases"),
    )


# ------------------------------------------------------------------ rates and report


def rate_per_1k() -> Column:
    """Cases per thousand person-years from the columns cases and time_at_risk, null without time."""
    return F.round(F.try_divide(F.col("cases").cast("double"), F.col("time_at_risk").cast("double")), 5) * 1000


def incidence_rates(by_stratum: DataFrame) -> DataFrame:
    """Rates per person-year and proportions with 95% intervals, per pair and stratum.

    rate = round(c/t, 5); its interval round(r -/+ 1.96 r / sqrt(c), 5) * 1000.
    proportion = round(c/n, 3); lower bound from the unrounded p, upper bound from
    the rounded q, both with divisor c: round(p -/+ 1.96 sqrt(p(1-p)/c), 3) * 1000.
    Zero denominators give nulls.
    """
    c = F.col("cases").cast("double")
    t = F.col("time_at_risk").cast("double")
    n = F.col("person_count").cast("double")
    r = F.when(F.col("time_at_risk") != 0, c / t)
    p = F.when(F.col("person_count") != 0, c / n)
    ok_rate = (F.col("cases") != 0) & (F.col("time_at_risk") != 0)
    ok_prop = (F.col("cases") != 0) & (F.col("person_count") != 0)
    df = by_stratum.select("*", r.alias("_r"), p.alias("_p"))
    half = F.lit(1.96) * F.col("_r") / F.sqrt(c)
    q = F.round(F.col("_p"), 3)
    return df.select(
        "target_id", "outcome_id", "strata_sequence", "strata_name", "person_count", "time_at_risk", "cases",
        F.round("_r", 5).alias("rate"),
        (F.round("_r", 5) * 1000).alias("rate_per_1k"),
        F.when(ok_rate, F.round(F.col("_r") - half, 5) * 1000).alias("ir_interval_left"),
        F.when(ok_rate, F.round(F.col("_r") + half, 5) * 1000).alias("ir_interval_right"),
        q.alias("proportion"),
        (q * 1000).alias("proportion_per_1k"),
        F.when(
            ok_prop, F.round(F.col("_p") - 1.96 * F.sqrt(F.col("_p") * (1 - F.col("_p")) / c), 3) * 1000
        ).alias("prop_interval_left"),
        F.when(ok_prop, F.round(q + 1.96 * F.sqrt(q * (1 - q) / c), 3) * 1000).alias("prop_interval_right"),
    )


def _floor_zero(x: Column) -> Column:
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def incidence_report(rates: DataFrame, cohort_definition: DataFrame, label_prefix: str) -> DataFrame:
    """Readable outcome names and 'value (low , high)' texts; lower bounds floored at 0."""
    names = cohort_definition.select(
        F.col("cohort_definition_id").cast("int").alias("outcome_id"),
        clean_label("cohort_name", label_prefix).alias("outcome_name"),
    )
    df = rates.join(names, "outcome_id", "left")

    def text(v: str, lo: str, hi: str) -> Column:
        return F.concat(
            text_or_na(F.col(v)), F.lit(" ("), text_or_na(_floor_zero(F.col(lo))), F.lit(" , "),
            text_or_na(F.col(hi)), F.lit(")"),
        )

    return df.select(
        "target_id", "outcome_id", "outcome_name", "strata_sequence", "strata_name", "person_count", "cases",
        text("proportion_per_1k", "prop_interval_left", "prop_interval_right").alias("proportion_text"),
        "time_at_risk",
        text("rate_per_1k", "ir_interval_left", "ir_interval_right").alias("rate_text"),
    )


def stratum_kind(name: Column) -> Column:
    return (
        F.when(name == "All", F.lit("all"))
        .when(name.isin("Below 50", "50-75", "Above 75"), F.lit("age"))
        .otherwise(F.lit("year"))
    )


def incidence_split(report: DataFrame) -> DataFrame:
    """The report with a stratum_kind column: 'all', 'age' or 'year'."""
    return report.select(
        stratum_kind(F.col("strata_name")).alias("stratum_kind"),
        "outcome_name", "strata_name", "person_count", "cases", "proportion_text", "time_at_risk", "rate_text",
        "target_id", "outcome_id", "strata_sequence",
    )


def strata_rollup(stored: DataFrame) -> DataFrame:
    """Stored strata statistics summed per (pair, stratum).

    ``stored`` may hold several runs of an analysis (analysis_id, run_id); only the latest
    run of each counts.
    """
    latest = stored.groupBy("analysis_id").agg(F.max("run_id").alias("run_id"))
    return (
        stored.join(latest, ["analysis_id", "run_id"], "left_semi")
        .groupBy("target_id", "outcome_id", "strata_sequence", "strata_name")
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("person_count", "time_at_risk", "cases")))
    )


# ------------------------------------------------------------------ analysis events


def analysis_events(cohort: DataFrame, observation_period: DataFrame, target_id: int) -> DataFrame:
    """Distinct observed target episodes per person, numbered by start, end, period start, period end."""
    op = observation_periods(observation_period)
    rows = (
        cohort.where(F.col("cohort_definition_id") == target_id)
        .select(F.col("subject_id").alias("person_id"), F.col("cohort_start_date").alias("start_date"),
                F.col("cohort_end_date").alias("end_date"))
        .join(op, "person_id")
        .where(F.col("start_date").between(F.col("op_start"), F.col("op_end")))
        .distinct()
    )
    # distinct episodes of one person: few, however long the history
    episodes = Window.partitionBy("person_id").orderBy("start_date", "end_date", "op_start", "op_end")
    return rows.select(
        "person_id", F.row_number().over(episodes).cast("bigint").alias("event_id"),
        "start_date", "end_date", "op_start", "op_end",
    )


def assign_stratum(events: DataFrame, criteria: Column | DataFrame, strata_sequence: int) -> DataFrame:
    """Tag the analysis events that meet ``criteria`` with one stratum id.

    Criteria are a condition on the event's own columns, or a query that returns the
    (person_id, event_id) of the events that qualify.
    """
    if isinstance(criteria, DataFrame):
        chosen = events.join(criteria, ["person_id", "event_id"], "left_semi")
    else:
        chosen = events.where(criteria)
    return chosen.select(F.lit(strata_sequence).cast("int").alias("strata_sequence"), "person_id", "event_id")
