"""Incidence jobs: time at risk, strata, rates, distributions and reports.

``IncidenceAnalysis`` holds the chain; the single-result functions pick from it.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import distributions as di
from cohortlens.operators import incidence as ir
from cohortlens.operators import observation as ob
from cohortlens.plans import cohorts as cohort_jobs
from cohortlens.settings import RiskWindow, StudySettings
from cohortlens.sources import Cdm
from cohortlens.sources.sinks import ResultTable, materialize, results_dir, schema_of, write_report

DEFAULT = StudySettings()
# the parts of the split incidence report
STRATUM_KINDS = ("all", "age", "year")


class IncidenceAnalysis:
    """Incidence of every target x outcome pair of ``source`` in one cohort table.

    Results are derived when first asked for. Time at risk is written once, as the
    strata, mask and distribution steps all read it.
    """

    def __init__(self, cohort: DataFrame, cdm: Cdm, source: str, settings: StudySettings):
        self.cohort, self.cdm, self.source, self.settings = cohort, cdm, source, settings

    @cached_property
    def pairs(self) -> DataFrame:
        return ir.target_outcome_pairs(self.cdm.table("cohort_definition"), self.source)

    @cached_property
    def population(self) -> DataFrame:
        return ir.at_risk_population(
            self.cohort, self.cdm.table("observation_period"), self.pairs, self.settings.risk_window
        )

    @cached_property
    def time_at_risk(self) -> DataFrame:
        return materialize(ir.time_at_risk(self.population, self.settings.risk_window))

    @cached_property
    def with_strata(self) -> DataFrame:
        s = self.settings
        return ir.with_strata(self.time_at_risk, self.cdm.table("person"), s.first_year, s.last_year)

    @cached_property
    def strata(self) -> DataFrame:
        return ir.assign_strata(self.with_strata)

    @cached_property
    def mask_totals(self) -> DataFrame:
        return ir.strata_mask_totals(self.with_strata)

    @cached_property
    def by_stratum(self) -> DataFrame:
        s = self.settings
        dictionary = ir.strata_dictionary(self.cohort.sparkSession, s.first_year, s.last_year)
        return ir.incidence_by_stratum(self.mask_totals, self.pairs, dictionary)

    @cached_property
    def rates(self) -> DataFrame:
        return ir.incidence_rates(self.by_stratum)

    @cached_property
    def report(self) -> DataFrame:
        return materialize(
            ir.incidence_report(self.rates, self.cdm.table("cohort_definition"), self.settings.label_prefix)
        )

    @cached_property
    def days_at_risk(self) -> DataFrame:
        return di.time_distribution(self.strata, "TAR")

    @cached_property
    def days_to_outcome(self) -> DataFrame:
        return di.time_distribution(self.strata, "TTO", cases_only=True)


def _given(spark: SparkSession, data_dir: str, s: StudySettings = DEFAULT) -> IncidenceAnalysis:
    cdm = Cdm(spark, data_dir)
    return IncidenceAnalysis(cdm.table("cohort"), cdm, "given", s)


def target_outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every given target with every given outcome."""
    return _given(spark, data_dir).pairs


def at_risk_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed, outcome-free target episodes per pair at follow-up start."""
    return _given(spark, data_dir).population.drop("first_outcome")


def time_at_risk(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Follow-up end, days at risk and case flag per pair and target episode, stored per analysis."""
    population = _given(spark, data_dir, settings).population
    return _store(ir.time_at_risk(population, settings.risk_window), "ir_time_at_risk", results_dir(spark, "incidence"), settings)


def _store(rows: DataFrame, name: str, out_dir: str, settings: StudySettings) -> DataFrame:
    """Store one table of an analysis in place of that analysis's earlier rows; returns these rows."""
    own = rows.select(F.lit(settings.analysis_id).alias("analysis_id"), "*")
    table = ResultTable(rows.sparkSession, f"{out_dir}/{name}", schema_of(own), ["analysis_id"])
    stored = table.replace(own, [(settings.analysis_id,)])
    return stored.where(F.col("analysis_id") == settings.analysis_id).drop("analysis_id")


def analysis_events(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Observed target episodes numbered per person."""
    cdm = Cdm(spark, data_dir)
    return ir.analysis_events(cdm.table("cohort"), cdm.table("observation_period"), settings.given_target_id)


def assign_stratum(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT,
                   criteria=None, strata_sequence: int = 25) -> DataFrame:
    """Tag analysis events that meet a condition or a query with a stratum id.

    The default condition keeps episodes with at least a year of observation
    before their start.
    """
    events = analysis_events(spark, data_dir, settings)
    if criteria is None:
        criteria = F.datediff("start_date", "op_start") >= 365
    return ir.assign_stratum(events, criteria, strata_sequence)


def assign_strata(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Age-band, index-year and overall strata of every followed target episode."""
    return _given(spark, data_dir, settings).strata.drop("time_at_risk", "is_case")


def incidence_by_mask(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Counts per exact set of strata and case flag."""
    return ir.incidence_by_mask(_given(spark, data_dir, settings).mask_totals)


def incidence_by_stratum(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Persons, whole person-years and cases for every pair and stratum."""
    return _given(spark, data_dir, settings).by_stratum


def strata_rollup(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Strata statistics rolled up per pair and stratum."""
    run = [F.lit(settings.analysis_id).alias("analysis_id"), F.lit(1).alias("run_id")]
    return ir.strata_rollup(_given(spark, data_dir, settings).by_stratum.select(*run, "*"))


def time_at_risk_distribution(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Distribution of days at risk per pair and stratum ('All' counted twice)."""
    return _given(spark, data_dir, settings).days_at_risk


def time_to_outcome_distribution(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Distribution of days to the outcome among cases per pair and stratum."""
    return _given(spark, data_dir, settings).days_to_outcome


def time_at_risk_distribution_approx(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Days-at-risk distribution with sketch-based percentiles."""
    return di.time_distribution_approx(_given(spark, data_dir, settings).strata)


def incidence_rates(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Rates and proportions with 95% intervals per pair and stratum."""
    return _given(spark, data_dir, settings).rates


def incidence_report(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Readable incidence report of the given cohorts."""
    return _given(spark, data_dir, settings).report


def incidence_analysis(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Incidence report of every target-outcome pair, with its stored tables and CSV reports."""
    return run_incidence_analysis(_given(spark, data_dir, settings), results_dir(spark, "incidence"))


def incidence_by_calendar_window(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT,
    windows: tuple[tuple[int, int], ...] = ((-1, 365), (365, 1095), (1095, 1825)),
) -> DataFrame:
    """Incidence within windows of days after the index date, by stratum."""
    r = _given(spark, data_dir, settings)
    periods, person = r.cdm.table("observation_period"), r.cdm.table("person")
    dictionary = ir.strata_dictionary(spark, settings.first_year, settings.last_year)
    parts = []
    for start, end in windows:
        followed = ir.time_in_window(r.cohort, periods, r.pairs, start, end)
        totals = ir.strata_mask_totals(ir.with_strata(followed, person, settings.first_year, settings.last_year))
        counts = ir.incidence_by_stratum(totals, r.pairs, dictionary).withColumn("rate_per_1k", ir.rate_per_1k())
        parts.append(counts.select(F.lit(start).alias("window_start"), F.lit(end).alias("window_end"), "*"))
    return reduce(DataFrame.unionByName, parts)


def incidence_by_history(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Incidence with and without a record of each concept set in the year before the index date."""
    r = _given(spark, data_dir, settings)
    clinical = cohort_jobs.inputs(spark, data_dir)
    chosen = [F.col("cohort_definition_id").alias("set_definition_id"), "codeset_id"]
    events = clinical.conditions.unionByName(clinical.drugs).select(*chosen, "person_id", "start_date")
    sets = r.cdm.table("concept_set_item").select(*chosen).distinct()
    return ir.incidence_by_history(r.time_at_risk, r.pairs, sets, events)


def outcome_free_survival(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Day by day, the share of target subjects still free of each outcome, per stratum."""
    return ir.outcome_free_survival(_given(spark, data_dir, settings).strata)


def time_to_outcome_trend(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT, span_years: int = 5
) -> DataFrame:
    """Distribution of days to the outcome over moving spans of index years.

    A run stores one summary per pair and index year in place of the earlier ones, and
    combines the stored summaries to spans.
    """
    return run_time_to_outcome_trend(_given(spark, data_dir, settings), results_dir(spark, "incidence"), span_years)


def run_time_to_outcome_trend(r: IncidenceAnalysis, out_dir: str, span_years: int) -> DataFrame:
    first, last = r.settings.first_year, r.settings.last_year
    year = F.year("cohort_start_date").alias("index_year")
    cases = r.time_at_risk.where("is_case = 1").select("target_id", "outcome_id", year, "time_at_risk")
    yearly = di.mergeable_summary(
        cases.where(F.col("index_year").between(first, last)), ["target_id", "outcome_id", "index_year"], "time_at_risk"
    )
    table = ResultTable(r.cohort.sparkSession, f"{out_dir}/ir_time_to_outcome_by_year", schema_of(yearly), ["index_year"])
    stored = table.replace(yearly, [(y,) for y in range(first, last + 1)])
    # every span that a year belongs to
    begins = F.sequence(
        F.greatest(F.col("index_year") - (span_years - 1), F.lit(first)), F.least("index_year", F.lit(last - span_years + 1))
    )
    in_span = stored.where(F.col("index_year").between(first, last)).withColumn("first_year", F.explode(begins))
    spans = di.combined_summary(in_span, ["target_id", "outcome_id", "first_year"])
    last_year = (F.col("first_year") + span_years - 1).alias("last_year")
    return spans.select("target_id", "outcome_id", "first_year", last_year, *spans.columns[3:])


def incidence_split(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Incidence report split into overall, age-band and year parts, one CSV report per part."""
    return _write_split(_given(spark, data_dir, settings).report, results_dir(spark, "incidence"))


def _write_split(report: DataFrame, out_dir: str) -> DataFrame:
    split = ir.incidence_split(report)
    for kind in STRATUM_KINDS:
        write_report(split.where(F.col("stratum_kind") == kind).drop("stratum_kind"), f"{out_dir}/ir_report_{kind}")
    return split


def incidence_on_built_cohorts(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Incidence report of the built target against the built outcomes."""
    built = materialize(cohort_jobs.built_cohort_table(spark, data_dir, settings))
    return IncidenceAnalysis(built, Cdm(spark, data_dir), "built", settings).report


def on_treatment_incidence(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT, window: RiskWindow = RiskWindow(0, 30)
) -> DataFrame:
    """Incidence of each built outcome while the built target is on antidiabetic treatment, by stratum."""
    inp = cohort_jobs.inputs(spark, data_dir)
    built = materialize(cohort_jobs.built_cohorts(inp, settings))
    target = built.where(F.col("cohort_definition_id") == settings.built_target_id)
    observed = target.select("subject_id", F.col("cohort_end_date").alias("op_end"))
    closes = F.least(F.date_add("cohort_end_date", window.close_offset), "op_end")
    episodes = (
        cohort_jobs.treated(inp, target, settings)
        .join(observed, "subject_id")
        .withColumn("target_id", F.lit(settings.built_target_id))
        .withColumn("adjusted_start", F.date_add("cohort_start_date", window.open_offset))
        .where(closes > F.col("adjusted_start"))
    )
    pairs = ir.target_outcome_pairs(inp.cdm.table("cohort_definition"), "built")
    followed = ir.time_at_risk(ir.free_of_outcome(episodes, built, pairs), window)
    first, last = settings.first_year, settings.last_year
    totals = ir.strata_mask_totals(ir.with_strata(followed, inp.cdm.table("person"), first, last))
    rates = ir.incidence_rates(ir.incidence_by_stratum(totals, pairs, ir.strata_dictionary(spark, first, last)))
    return rates.select(
        "outcome_id", "strata_sequence", "strata_name", "person_count", "time_at_risk", "cases", "rate_per_1k",
        "ir_interval_left", "ir_interval_right",
    )


def follow_up_completeness(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Which share of the possible follow-up of each target population was observed, by index year."""
    cdm = Cdm(spark, data_dir)
    given = cdm.table("cohort_definition").where("source = 'given' and cohort_type = 0")
    cohort = cdm.table("cohort").join(given, "cohort_definition_id", "left_semi")
    episodes = cdm.table("target_episode").select("target_id", "subject_id", F.col("episode_start_date").alias("start_date"))
    episodes = episodes.unionByName(cohort.select(
        F.col("cohort_definition_id").cast("bigint").alias("target_id"), "subject_id", F.col("cohort_start_date").alias("start_date")
    ))
    return ob.follow_up_completeness(episodes, cdm.table("observation_period"), settings.study_end)


def population_incidence(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Yearly incidence of each built outcome in the whole observed population, by age band and gender."""
    inp = cohort_jobs.inputs(spark, data_dir)
    spans = ob.observed_spans(inp.cdm.table("observation_period"))
    years = ob.person_years(spans, inp.cdm.table("person"), settings.study_start, settings.study_end)
    return ob.population_incidence(years, _built_outcomes(inp, settings))


def _built_outcomes(inp: cohort_jobs.CohortInputs, s: StudySettings) -> ob.Outcomes:
    first = materialize(cohort_jobs.built_outcomes(inp, s)).select(
        F.col("cohort_definition_id").alias("outcome_id"), F.col("subject_id").alias("person_id"),
        F.col("cohort_start_date").alias("first_date"),
    )
    return ob.Outcomes(first, tuple(sorted((s.confirmed_outcome_id, *s.first_event_outcome_ids))))


def expected_complications(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Complications of the built target against those expected from people without diabetes.

    People without any diabetes diagnosis of the same age, gender and calendar year set the
    expected rates.
    """
    inp = cohort_jobs.inputs(spark, data_dir)
    spans = materialize(ob.observed_spans(inp.cdm.table("observation_period")))
    target = cohort_jobs.target_cohort_of(inp, settings).select(
        F.col("subject_id").alias("person_id"), "cohort_start_date", "cohort_end_date"
    )
    followed = spans.join(target, "person_id").select(
        "person_id", F.greatest("opens", "cohort_start_date").alias("opens"), F.least("closes", "cohort_end_date").alias("closes")
    )
    diabetes = inp.conditions.where(
        (F.col("cohort_definition_id") == settings.built_target_id) & F.col("codeset_id").isin(*cohort_jobs.DIABETES_CODESETS)
    )
    others = spans.join(diabetes.select("person_id").distinct(), "person_id", "left_anti")
    person, years = inp.cdm.table("person"), (settings.study_start, settings.study_end)
    return ob.expected_cases(
        ob.person_years(followed, person, *years), ob.person_years(others, person, *years), _built_outcomes(inp, settings)
    )


def run_incidence_analysis(r: IncidenceAnalysis, out_dir: str) -> DataFrame:
    """Store the tables of an incidence analysis, write its reports and return the overall one."""
    tables = {
        "ir_time_at_risk": r.time_at_risk,
        "ir_analysis_dist": r.days_at_risk,
        "ir_analysis_dist_tto": r.days_to_outcome,
        "ir_analysis_result": ir.incidence_by_mask(r.mask_totals),
        "ir_analysis_strata_stats": r.by_stratum,
    }
    for name, rows in tables.items():
        _store(rows, name, out_dir, r.settings)
    _write_split(r.report, out_dir)
    return r.report
