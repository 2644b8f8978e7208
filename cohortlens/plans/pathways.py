"""Pathway jobs: from a cohort table to pruned, named and stratified pathway reports.

``PathwayAnalysis`` holds the chain; the single-result functions below pick from it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import pathway_reports as pr
from cohortlens.operators import pathways as pw
from cohortlens.plans import cohorts as cohort_jobs
from cohortlens.settings import StudySettings
from cohortlens.sources import Cdm
from cohortlens.sources.sinks import ResultTable, materialize, results_dir, schema_of, write_report

DEFAULT = StudySettings()


class PathwayAnalysis:
    """The event-sequence chain of one target cohort against the event cohorts of ``source``.

    Every result is derived when first asked for, so a caller runs only the steps that
    lead to it. The numbered steps are written once, as all counts and reports read them.
    """

    def __init__(self, cohort: DataFrame, cdm: Cdm, target_id: int, source: str, settings: StudySettings):
        self.cohort, self.cdm, self.target_id, self.source = cohort, cdm, target_id, source
        self.settings, self.params = settings, settings.pathways

    @cached_property
    def index_map(self) -> DataFrame:
        return pw.event_cohort_index(self.cdm.table("cohort_definition"), self.source, self.settings.label_prefix)

    @cached_property
    def members(self) -> DataFrame:
        return pw.index_members(self.index_map)

    @cached_property
    def period_events(self) -> DataFrame:
        return pw.target_period_events(pw.target_episodes(self.cohort, self.target_id), self.cohort, self.index_map)

    @cached_property
    def collapsed(self) -> DataFrame:
        return pw.collapse_close_dates(self.period_events, self.params.combination_window)

    @cached_property
    def eras(self) -> DataFrame:
        return pw.pathway_eras(self.collapsed)

    @cached_property
    def segments(self) -> DataFrame:
        return pw.timeline_segments(self.eras)

    @cached_property
    def numbered(self) -> DataFrame:
        return pw.drop_repeats(self.segments, self.params.allow_repeats)

    @cached_property
    def events(self) -> DataFrame:
        return materialize(pw.pathway_events(self.numbered, self.target_id, self.params.max_depth))

    @cached_property
    def stats(self) -> DataFrame:
        return pw.pathway_stats(self.cohort, self.events, self.target_id)

    @cached_property
    def paths(self) -> DataFrame:
        return pw.pathway_paths(self.events, self.target_id)

    @cached_property
    def paths_stratified(self) -> DataFrame:
        return pw.pathway_paths_stratified(self.events, self.cdm.table("person"), self.target_id)

    @cached_property
    def tree(self) -> DataFrame:
        """Written once, as the reports and the chart data read it."""
        return materialize(pr.prefix_tree(self.paths, self.params.min_cell_count))

    @cached_property
    def tree_by_strata(self) -> DataFrame:
        return materialize(pr.prefix_tree(self.paths_stratified, self.params.min_cell_count, ("year", "age_group")))

    @cached_property
    def pruned(self) -> DataFrame:
        return pr.prefix_prune(self.tree, self.target_id)

    def pruned_by(self, *strata: str) -> DataFrame:
        return pr.prefix_prune_stratified(self.tree_by_strata, list(strata))

    @cached_property
    def report(self) -> DataFrame:
        return materialize(pr.pathway_report(self.pruned, self.members, self.stats))


def _given(spark: SparkSession, data_dir: str, s: StudySettings) -> PathwayAnalysis:
    cdm = Cdm(spark, data_dir)
    return PathwayAnalysis(cdm.table("cohort"), cdm, s.given_target_id, "given", s)


def _built(spark: SparkSession, data_dir: str, s: StudySettings) -> PathwayAnalysis:
    built = materialize(cohort_jobs.built_cohort_table(spark, data_dir, s))
    return PathwayAnalysis(built, Cdm(spark, data_dir), s.built_target_id, "built", s)


# ------------------------------------------------------------------ single results


def cohort_index_map(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Bit position and bit value of each given event cohort."""
    return pw.event_cohort_index(Cdm(spark, data_dir).table("cohort_definition"), "given", settings.label_prefix)


def combo_names(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Names of every combination of the given event cohorts."""
    return pw.combo_names(cohort_index_map(spark, data_dir, settings))


def target_period_events(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Event episodes starting during a target episode of the same subject."""
    return _given(spark, data_dir, settings).period_events


def collapse_close_dates(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Target-period events with close dates snapped together."""
    return _given(spark, data_dir, settings).collapsed


def pathway_eras(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Eras per subject and event cohort (touching episodes keep only the first)."""
    return _given(spark, data_dir, settings).eras


def split_periods(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Timeline segments with each active event cohort."""
    return pw.split_periods(_given(spark, data_dir, settings).segments)


def combo_events(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Timeline segments with the combination id of their active cohorts."""
    return _given(spark, data_dir, settings).segments


def drop_repeats(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Numbered combination sequence without repeats."""
    return _given(spark, data_dir, settings).numbered


def pathway_events(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Pathway steps of the given target cohort, stored in place of its earlier ones and read back."""
    r = _given(spark, data_dir, settings)
    return store_events(r.events, results_dir(spark, "pathways"), settings, [r.target_id])


PATHWAY_EVENTS_SCHEMA = (
    "pathway_analysis_generation_id int, target_cohort_id bigint, subject_id bigint, ordinal int, combo_id bigint, "
    "cohort_start_date date, cohort_end_date date"
)
PATHWAY_KEYS = ["pathway_analysis_generation_id", "target_cohort_id"]


def store_events(events: DataFrame, out_dir: str, settings: StudySettings, target_ids: list[int]) -> DataFrame:
    """Store pathway steps, replacing those of the same generation and targets; returns these targets' steps."""
    generation = settings.pathways.generation_id
    types = dict(events.dtypes)
    table = ResultTable(events.sparkSession, f"{out_dir}/pathway_analysis_events", PATHWAY_EVENTS_SCHEMA, PATHWAY_KEYS)
    rows = events.select(F.lit(generation).alias(PATHWAY_KEYS[0]), "*").withColumn(
        "target_cohort_id", F.col("target_cohort_id").cast("bigint")
    )
    stored = table.replace(rows, [(generation, t) for t in target_ids])
    own = (F.col(PATHWAY_KEYS[0]) == generation) & F.col("target_cohort_id").isin(target_ids)
    return stored.where(own).select(*(F.col(c).cast(types[c]) for c in events.columns))


def pathway_events_by_target(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Pathway steps of several target populations in one run, stored in place of their earlier ones."""
    cdm, params = Cdm(spark, data_dir), settings.pathways
    targets = cdm.table("target_episode").select(
        F.col("target_id").alias("target_cohort_id"), "subject_id", F.col("episode_start_date").alias("target_start"),
        F.col("episode_end_date").alias("target_end"),
    )
    keys = ["target_cohort_id", "subject_id"]
    events = pw.target_period_events(targets, cdm.table("cohort"), cohort_index_map(spark, data_dir, settings))
    eras = pw.pathway_eras(pw.collapse_close_dates(events, params.combination_window, keys), keys)
    numbered = pw.drop_repeats(pw.timeline_segments(eras, keys), params.allow_repeats, keys)
    # the target populations of a run are few
    target_ids = [row[0] for row in targets.select("target_cohort_id").distinct().collect()]
    steps = pw.pathway_events(numbered, None, params.max_depth)
    return store_events(steps, results_dir(spark, "pathways"), settings, target_ids)


def complication_transitions(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """How subjects move from one combination of complications to the next."""
    return pw.transitions(_given(spark, data_dir, settings).numbered)


def pathway_stats(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Target rows and subjects with a pathway."""
    return _given(spark, data_dir, settings).stats


def pathway_stats_approx(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Approximate distinct subjects overall and per first-step combination (HyperLogLog++)."""
    events = _given(spark, data_dir, settings).events
    first = events.where(F.col("ordinal") == 1).groupBy("combo_id").agg(
        F.approx_count_distinct("subject_id", 0.01).alias("approx_subjects")
    )
    overall = events.agg(F.approx_count_distinct("subject_id", 0.01).alias("approx_subjects")).select(
        F.lit(None).cast("bigint").alias("combo_id"), "approx_subjects"
    )
    return first.unionByName(overall).select("combo_id", F.col("approx_subjects").cast("bigint"))


def pathway_paths(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Subjects per distinct path of up to ten steps."""
    return _given(spark, data_dir, settings).paths


def pathway_paths_stratified(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Subjects per path within year and age group of the last step."""
    return _given(spark, data_dir, settings).paths_stratified


def prefix_prune(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Overall paths cut back to prefixes shared by enough subjects."""
    return _given(spark, data_dir, settings).pruned


def prefix_prune_year_age(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Pruned paths by year and age group, small cells hidden."""
    return _given(spark, data_dir, settings).pruned_by("year", "age_group")


def prefix_prune_year(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Pruned paths by year, small cells hidden."""
    return _given(spark, data_dir, settings).pruned_by("year")


def prefix_prune_age(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Pruned paths by age group, small cells hidden."""
    return _given(spark, data_dir, settings).pruned_by("age_group")


def pathway_tree(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """All pathways of the given target as a tree of shared beginnings, stored in place of its earlier one."""
    r = _given(spark, data_dir, settings)
    return _store_tree(r, results_dir(spark, "pathways"))


def _store_tree(r: PathwayAnalysis, out_dir: str) -> DataFrame:
    return _store_own(r, pr.tree_with_shares(r.tree, r.stats), f"{out_dir}/pathway_tree")


def _store_own(r: PathwayAnalysis, rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` in place of earlier ones of the same generation and target; returns these rows."""
    key = (r.params.generation_id, r.target_id)
    columns = [F.lit(value).alias(name) for value, name in zip(key, PATHWAY_KEYS)]
    own = rows.select(*columns, *(c for c in rows.columns if c not in PATHWAY_KEYS))
    stored = ResultTable(rows.sparkSession, path, schema_of(own), PATHWAY_KEYS).replace(own, [key])
    return stored.where((F.col(PATHWAY_KEYS[0]) == key[0]) & (F.col(PATHWAY_KEYS[1]) == key[1])).select(*rows.columns)


def pathway_report(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Readable pruned pathways of the given target cohort with their share of the cohort."""
    return _given(spark, data_dir, settings).report


def generate_pathways(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Pathway report of the given target against the given event cohorts, with its tables and CSV reports."""
    return run_generate_pathways(_given(spark, data_dir, settings), results_dir(spark, "pathways"))


def pathways_on_built_cohorts(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """The pathway report of the built target cohort against the built outcome cohorts."""
    return _built(spark, data_dir, settings).report


def top_pathways(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT, n: int = 20) -> DataFrame:
    """The most frequent pruned pathways, ties kept; also written as a CSV file."""
    top = materialize(pr.top_pathways(pathway_report(spark, data_dir, settings), n))
    write_report(top, f"{results_dir(spark, 'pathways')}/pathways_top{n}")
    return top


def decompose_combo(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Bit positions of every combination id in the pathway steps."""
    return pr.decompose_combo(_given(spark, data_dir, settings).events)


def combo_parts(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Member cohorts of each combination used in the pruned paths."""
    r = _given(spark, data_dir, settings)
    return pr.combo_parts(r.pruned, r.members)


# ------------------------------------------------------------------ job with outputs


def given_pathways(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> PathwayAnalysis:
    """The pathway chain of the given target cohort, for jobs that read several of its results."""
    return _given(spark, data_dir, settings)


def run_generate_pathways(r: PathwayAnalysis, out_dir: str) -> DataFrame:
    """Store the steps and counts of a pathway analysis, write its reports and return the overall one.

    Reports go to CSV: overall, by year, by age, by both, and the top 20.
    """
    store_events(r.events, out_dir, r.settings, [r.target_id])
    _store_own(r, r.stats, f"{out_dir}/pathway_analysis_stats")
    _store_tree(r, out_dir)
    _store_own(r, r.tree_by_strata, f"{out_dir}/pathway_tree_by_strata")
    write_report(r.report, f"{out_dir}/pathways_overall")
    write_report(r.pruned_by("year"), f"{out_dir}/pathways_by_year")
    write_report(r.pruned_by("age_group"), f"{out_dir}/pathways_by_age")
    write_report(r.pruned_by("year", "age_group"), f"{out_dir}/pathways_by_year_age")
    write_report(pr.top_pathways(r.report), f"{out_dir}/pathways_top20")
    return r.report
