"""Cohort jobs: current records, concept sets, the eight study cohorts and their attrition.

Every public function takes ``(spark, data_dir)`` (plus optional settings) and
returns a DataFrame; the ``run_`` functions also take the folder of their results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import codesets as cs
from cohortlens.operators import cohorts as co
from cohortlens.operators import criteria as cr
from cohortlens.operators import validation as va
from cohortlens.operators.ends import first_end
from cohortlens.operators.eras import collapse_eras
from cohortlens.settings import StudySettings
from cohortlens.sources import Cdm
from cohortlens.sources.sinks import ResultTable, job_scratch, materialize, results_dir, schema_of, write_report
from cohortlens.sources.tables import EVENT_COLUMNS, SCHEMAS, column_names

DEFAULT = StudySettings()
# loads from then on are the new ones in comparisons of two states of the records
LAST_REFRESH = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
# concept sets of the target cohort definition used by its index event and rules
INDEX_CODESET = 4
DIABETES_CODESETS = (4, 5)
OUTCOME_CODESET = 0
INSULIN_CODESET = 2
ANTIDIABETIC_CODESET = 3


class CohortInputs:
    """Concept sets and concept-set events of one data folder.

    Each is selected on first use and then written once, because it is a small slice of
    the clinical tables that every cohort of the study reads. ``loaded_before`` builds
    them as they stood when only earlier loads had arrived.
    """

    def __init__(self, spark: SparkSession, data_dir: str, loaded_before: dt.datetime | None = None):
        self.cdm = Cdm(spark, data_dir, loaded_before)

    @cached_property
    def codesets(self) -> DataFrame:
        cdm = self.cdm
        return materialize(
            cs.expand_codesets(cdm.table("concept_set_item"), cdm.table("concept"), cdm.table("concept_ancestor"))
        )

    @cached_property
    def conditions(self) -> DataFrame:
        return self._events(cs.condition_events, "condition_occurrence")

    @cached_property
    def drugs(self) -> DataFrame:
        return self._events(cs.drug_events, "drug_exposure")

    def _events(self, events_in, table: str) -> DataFrame:
        columns = EVENT_COLUMNS[table]
        records = self.cdm.current_among(table, columns, lambda rows: cs.in_codesets(rows, self.codesets, columns[1]))
        events = events_in(records, self.codesets)
        # tables laid out by person serve joins by person better than an unordered copy
        return events if self.cdm.laid_out else materialize(events)


def inputs(spark: SparkSession, data_dir: str) -> CohortInputs:
    return CohortInputs(spark, data_dir)


# ------------------------------------------------------------------ current records


def condition_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every diagnosis record, stored in place of the previous snapshot."""
    return _snapshot(spark, data_dir, "condition_occurrence")


def drug_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every drug exposure record, stored in place of the previous snapshot."""
    return _snapshot(spark, data_dir, "drug_exposure")


def _snapshot(spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    current = Cdm(spark, data_dir).current(table).select(*column_names(SCHEMAS[table]))
    path = f"{out_dir or results_dir(spark, 'snapshots')}/{table}"
    return ResultTable(spark, path, SCHEMAS[table], keys=[]).replace(current, [()])


def cdm_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and failing per (table, rule) over current records.

    The failing rows are stored with their rule, in place of those of the previous run.
    """
    return run_cdm_validation(spark, data_dir, results_dir(spark, "validation"))


def run_cdm_validation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the failing rows as a quarantine table, write the counts as CSV and return them."""
    cdm = Cdm(spark, data_dir)
    person, concept, periods = cdm.table("person"), cdm.table("concept"), cdm.table("observation_period")
    failing, checked = [], []
    for table, *columns in va.CHECKED_TABLES:
        failing.append(va.failing_rows(table, cdm.current(table, ["person_id", *columns[1:]]), person, concept, periods))
        # one current row per record id, so counting ids needs no second selection
        count = F.count_distinct(columns[0]).alias("checked")
        checked.append(cdm.table(table).agg(count).select(F.lit(table).alias("table_name"), "checked"))
    stored = ResultTable(spark, f"{out_dir}/quarantine", va.QUARANTINE_SCHEMA, keys=[]).replace(
        reduce(DataFrame.unionByName, failing).select(*column_names(va.QUARANTINE_SCHEMA)), [()]
    )
    counts = materialize(va.validation_counts(spark, stored, reduce(DataFrame.unionByName, checked)))
    write_report(counts, f"{out_dir}/validation_counts")
    return counts


# ------------------------------------------------------------------ concept sets and events


def codeset_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every concept of every concept set, following the ancestor closure."""
    cdm = Cdm(spark, data_dir)
    return cs.expand_codesets(cdm.table("concept_set_item"), cdm.table("concept"), cdm.table("concept_ancestor"))


def condition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current diagnosis records per concept set with a usable end date."""
    return inputs(spark, data_dir).conditions


def drug_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current drug exposure records per concept set with a usable end date."""
    return inputs(spark, data_dir).drugs


# ------------------------------------------------------------------ target cohort


def _index(inp: CohortInputs, s: StudySettings) -> DataFrame:
    return co.target_primary_events(
        cs.events_of(inp.conditions, s.built_target_id, INDEX_CODESET),
        inp.cdm.table("person"), inp.cdm.table("observation_period"),
        s.study_start, s.study_end, s.min_age, s.target_prior_days,
    )


def _masked(inp: CohortInputs, s: StudySettings, kinds: set[str] | None = None) -> DataFrame:
    """Index events with the mask of the inclusion rules they meet, of some kinds or all."""
    rules = _rules(s, kinds)
    return co.inclusion_mask(_index(inp, s), _events(inp, s.built_target_id, [r.criterion for r in rules]), rules)


def _events(inp: CohortInputs, definition_id: int, criteria: Iterable[cr.Criterion]) -> dict[str, DataFrame]:
    """The events of a definition's concept sets, for the domains that ``criteria`` count."""
    tables = {"condition": lambda: inp.conditions, "drug": lambda: inp.drugs}
    own = F.col("cohort_definition_id") == definition_id
    return {domain: tables[domain]().where(own) for domain in sorted({c.domain for c in criteria})}


def _rules(s: StudySettings, kinds: set[str] | None = None) -> list[co.InclusionRule]:
    return [r for r in co.diabetes_rules(s.study_start) if kinds is None or r.kind in kinds]


def _inclusion(inp: CohortInputs, s: StudySettings, kinds: set[str] | None = None) -> DataFrame:
    return co.inclusion_events(_masked(inp, s, kinds), _rules(s, kinds))


def target_primary_events(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Index event of the target cohort per adult person."""
    return _index(inputs(spark, data_dir), settings)


def criteria_at_least(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Index events with an antidiabetic drug exposure during their observation period (rule 0)."""
    return _inclusion(inputs(spark, data_dir), settings, {"at_least"})


def criteria_absent(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Index events without a disqualifying record in each rule's window (rules 1, 2, 4, 5)."""
    return _inclusion(inputs(spark, data_dir), settings, {"absent"})


def criteria_at_most(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Index events with at most one type-1 diabetes diagnosis from index to end of observation (rule 3)."""
    return _inclusion(inputs(spark, data_dir), settings, {"at_most"})


def inclusion_events(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Every (index event, inclusion rule met)."""
    return _inclusion(inputs(spark, data_dir), settings)


def inclusion_mask(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Bit mask of the inclusion rules met by each index event."""
    return _masked(inputs(spark, data_dir), settings).select("person_id", "event_id", "index_date", "inclusion_rule_mask")


def _target(masked: DataFrame, s: StudySettings) -> DataFrame:
    return co.cohort_from_index(masked, len(_rules(s)), s.built_target_id)


def target_cohort(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Type-2 diabetes target cohort: index events meeting all six rules, to end of observation."""
    return target_cohort_of(inputs(spark, data_dir), settings)


# diabetes that is treated or diagnosed again, with two signs of type 2
TREATED_DIABETES = cr.all_of(
    cr.any_of(
        cr.Criterion("condition", 4, 1, 365, at_least=1),
        cr.all_of(cr.Criterion("drug", 3, 0, 365, at_least=1), cr.Criterion("condition", 5, at_most=0)),
    ),
    cr.at_least(
        2,
        cr.Criterion("condition", 5, at_most=0),
        cr.Criterion("drug", 2, at_most=0),
        cr.Criterion("condition", 4, 1, None, at_least=2),
    ),
)


def criteria_tree_cohort(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT, tree: cr.Group = TREATED_DIABETES
) -> DataFrame:
    """Target index events that satisfy a tree of criteria, followed to the end of observation.

    The criteria count events of the target definition's concept sets.
    """
    inp = inputs(spark, data_dir)
    events = _events(inp, settings.built_target_id, cr.criteria_in(tree))
    return cr.satisfying(_index(inp, settings), events, tree).select(
        F.col("person_id").alias("subject_id"), F.col("index_date").alias("cohort_start_date"),
        F.col("op_end").alias("cohort_end_date"),
    )


# ------------------------------------------------------------------ outcomes


def _outcomes(inp: CohortInputs, s: StudySettings) -> DataFrame:
    return co.first_event_outcomes(
        inp.conditions, inp.cdm.table("observation_period"), list(s.first_event_outcome_ids),
        s.study_start, s.study_end, OUTCOME_CODESET,
    )


def _first_ever(inp: CohortInputs, s: StudySettings) -> DataFrame:
    return co.first_ever_event(cs.events_of(inp.conditions, s.confirmed_outcome_id, OUTCOME_CODESET))


def _confirmed(inp: CohortInputs, s: StudySettings) -> DataFrame:
    definition, confirmed = s.confirmed_outcome_id, co.confirmed_later(OUTCOME_CODESET)
    periods = inp.cdm.table("observation_period")
    index = co.observed_index_events(_first_ever(inp, s), periods, s.study_start, s.study_end)
    events = _events(inp, definition, cr.criteria_in(confirmed))
    return co.event_cohort(cr.satisfying(index, events, confirmed), definition)


def outcome_cohort(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """The six first-event outcome cohorts."""
    return _outcomes(inputs(spark, data_dir), settings)


def first_ever_event(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Each person's first-ever heart failure diagnosis over the whole history."""
    return _first_ever(inputs(spark, data_dir), settings)


def confirmed_outcome_cohort(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Heart failure outcome: first-ever diagnosis in the study years, confirmed early and late."""
    return _confirmed(inputs(spark, data_dir), settings)


def built_cohorts(inp: CohortInputs, s: StudySettings, masked: DataFrame | None = None) -> DataFrame:
    """All eight built cohorts as one cohort table."""
    masked = _masked(inp, s) if masked is None else masked
    return _target(masked, s).unionByName(built_outcomes(inp, s))


def built_outcomes(inp: CohortInputs, s: StudySettings) -> DataFrame:
    """The seven outcome cohorts, one row per definition and person."""
    return _outcomes(inp, s).unionByName(_confirmed(inp, s))


def built_cohort_table(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    return built_cohorts(inputs(spark, data_dir), settings)


def create_cohorts(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Build the eight cohorts and store them with attrition tables and counts; returns the stored table."""
    return run_create_cohorts(spark, data_dir, results_dir(spark, "cohorts"), settings)


# ------------------------------------------------------------------ attrition


def best_event(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Per person the index event meeting the most inclusion rules."""
    return co.best_event(_masked(inputs(spark, data_dir), settings))


def _both_modes(masked: DataFrame, count, *args) -> DataFrame:
    """``count`` over all index events (mode 0) and over the best event per person (mode 1)."""
    return count(masked, 0, *args).unionByName(count(co.best_event(masked), 1, *args))


def _result(masked: DataFrame, s: StudySettings) -> DataFrame:
    return _both_modes(masked, co.inclusion_result, s.built_target_id)


def _stats(masked: DataFrame, s: StudySettings) -> DataFrame:
    return _both_modes(masked, co.inclusion_stats, len(_rules(s)), s.built_target_id)


def _summary(masked: DataFrame, s: StudySettings, cdm: Cdm, built: DataFrame) -> DataFrame:
    of_target = _both_modes(masked, co.inclusion_summary_with_rules, len(_rules(s)), s.built_target_id)
    outcomes = cdm.table("cohort_definition").where("source = 'built' and cohort_type = 1")
    return of_target.unionByName(co.inclusion_summary_without_rules(built, outcomes))


def inclusion_result(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Index events per exact combination of rules met, per event (mode 0) and per person (mode 1)."""
    return _result(materialize(_masked(inputs(spark, data_dir), settings)), settings)


def inclusion_stats(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Per rule: events meeting it and events gained if only it were dropped, both modes."""
    return _stats(materialize(_masked(inputs(spark, data_dir), settings)), settings)


def inclusion_summary(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Base and final counts of every built cohort, per event and per person."""
    inp = inputs(spark, data_dir)
    masked = materialize(_masked(inp, settings))
    return _summary(masked, settings, inp.cdm, built_cohorts(inp, settings, masked))


def cohort_counts(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Rows per built cohort with its readable name, also written as CSV."""
    inp = inputs(spark, data_dir)
    built = built_cohorts(inp, settings)
    counts = materialize(co.cohort_counts(built, inp.cdm.table("cohort_definition"), settings.label_prefix))
    write_report(counts, f"{results_dir(spark, 'cohorts')}/cohort_counts")
    return counts


def run_create_cohorts(spark: SparkSession, data_dir: str, out_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Build the cohorts and store the cohort table, attrition tables and counts.

    A rebuilt definition replaces exactly its own rows, also when it has none now.
    """
    keys = ["cohort_definition_id"]
    definitions = [(settings.built_target_id,), (settings.confirmed_outcome_id,)]
    definitions += [(i,) for i in settings.first_event_outcome_ids]
    with job_scratch(spark):
        inp = inputs(spark, data_dir)
        masked = materialize(_masked(inp, settings))
        built = ResultTable(spark, f"{out_dir}/cohort", SCHEMAS["cohort"], keys).replace(
            built_cohorts(inp, settings, masked), definitions
        )
        attrition = {
            "cohort_inclusion_result": (_result(masked, settings), definitions[:1]),
            "cohort_inclusion_stats": (_stats(masked, settings), definitions[:1]),
            "cohort_summary_stats": (_summary(masked, settings, inp.cdm, built), definitions),
        }
        for name, (rows, rebuilt) in attrition.items():
            ResultTable(spark, f"{out_dir}/{name}", schema_of(rows), keys).replace(rows, rebuilt)
        counts = co.cohort_counts(built, inp.cdm.table("cohort_definition"), settings.label_prefix)
        write_report(counts, f"{out_dir}/cohort_counts")
    return built


# ------------------------------------------------------------------ eras


def cohort_era_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eras of overlapping or touching episodes per (cohort, subject) of the given cohort table."""
    cohort = Cdm(spark, data_dir).table("cohort")
    eras = collapse_eras(cohort, ["cohort_definition_id", "subject_id"], "cohort_start_date", "cohort_end_date")
    return eras.select("cohort_definition_id", "subject_id", "era_start_date", "era_end_date")


def drug_era(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT,
             codeset_ids: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Continuous treatment eras per person and drug concept set (insulin, antidiabetics)."""
    drugs = inputs(spark, data_dir).drugs.where(
        (F.col("cohort_definition_id") == settings.built_target_id)
        & F.col("codeset_id").isin(list(codeset_ids))
        & (F.col("end_date") >= F.col("start_date"))
    ).select("codeset_id", "person_id", "start_date", "end_date")
    eras = collapse_eras(drugs, ["codeset_id", "person_id"], "start_date", "end_date")
    return eras.select(
        "codeset_id", "person_id", "era_start_date", "era_end_date",
        F.col("interval_count").cast("bigint").alias("exposure_count"),
    )


def clinical_eras(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """Continuous condition and drug eras of all persons, stored in place of the previous ones."""
    cdm = Cdm(spark, data_dir)
    eras = condition_eras(cdm, gap_days).unionByName(medicine_eras(cdm, gap_days))
    table = ResultTable(spark, f"{results_dir(spark, 'clinical-eras')}/eras", schema_of(eras), ["domain_id"])
    return table.replace(eras, [("Condition",), ("Drug",)])


def condition_eras(cdm: Cdm, gap_days: int = 30, people: DataFrame | None = None) -> DataFrame:
    """Condition eras of all persons, or of ``people`` (person_id), see ``_eras``."""
    records = cdm.current("condition_occurrence", EVENT_COLUMNS["condition_occurrence"]).select(
        F.lit("Condition").alias("domain_id"), "person_id", F.col("condition_concept_id").alias("concept_id"),
        F.col("condition_start_date").alias("start_date"), F.col("condition_end_date").alias("end_date"),
    )
    return _eras(records, gap_days, people)


def medicine_eras(cdm: Cdm, gap_days: int = 30, people: DataFrame | None = None) -> DataFrame:
    """Drug eras of all persons, or of ``people`` (person_id), see ``_eras``.

    Exposures count under their ingredients, where the vocabulary names any.
    """
    ingredients = (
        cdm.table("concept_ancestor")
        .join(cdm.table("concept").where("concept_class_id = 'Ingredient'"), F.col("ancestor_concept_id") == F.col("concept_id"))
        .select(F.col("descendant_concept_id").alias("drug_concept_id"), "ancestor_concept_id")
    )
    records = cdm.current("drug_exposure", EVENT_COLUMNS["drug_exposure"]).join(ingredients, "drug_concept_id", "left").select(
        F.lit("Drug").alias("domain_id"), "person_id", F.coalesce("ancestor_concept_id", "drug_concept_id").alias("concept_id"),
        F.col("drug_exposure_start_date").alias("start_date"), F.col("drug_exposure_end_date").alias("end_date"),
    )
    return _eras(records, gap_days, people)


def _eras(records: DataFrame, gap_days: int, people: DataFrame | None) -> DataFrame:
    """Eras per person and concept that bridge gaps of up to ``gap_days``.

    gap_days in the result are the days of an era without a record.
    """
    if people is not None:
        records = records.join(people, "person_id", "left_semi")
    records = records.withColumn("end_date", F.coalesce("end_date", F.date_add("start_date", 1)))
    keys = ["domain_id", "person_id", "concept_id"]
    return collapse_eras(records.where("end_date >= start_date"), keys, "start_date", "end_date", gap_days).select(
        *keys, "era_start_date", "era_end_date", F.col("interval_count").alias("record_count"),
        (F.datediff("era_end_date", "era_start_date") + 1 - F.col("covered_days")).cast("int").alias("gap_days"),
    )


def recurrent_outcome_episodes(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT,
                               length_days: int = 30, gap_days: int = 30) -> DataFrame:
    """Every episode of each complication, not only the first."""
    inp = inputs(spark, data_dir)
    outcomes = [settings.confirmed_outcome_id, *settings.first_event_outcome_ids]
    observed = co.observed_events(
        inp.conditions, inp.cdm.table("observation_period"), outcomes, settings.study_start, settings.study_end,
        OUTCOME_CODESET,
    )
    return co.recurrent_episodes(observed, length_days, gap_days)


# ------------------------------------------------------------------ treatment


def on_treatment_cohort(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT, gap_days: int = 180, limit_days: int = 730
) -> DataFrame:
    """The built target from its first antidiabetic medicine until treatment ends, and what ended it."""
    inp = inputs(spark, data_dir)
    return treated(inp, target_cohort_of(inp, settings), settings, gap_days, limit_days)


def target_cohort_of(inp: CohortInputs, s: StudySettings) -> DataFrame:
    return _target(_masked(inp, s), s)


def treated(inp: CohortInputs, target: DataFrame, s: StudySettings, gap_days: int = 180, limit_days: int = 730) -> DataFrame:
    """Follow ``target`` subjects through continuous antidiabetic treatment.

    Treatment begins with the first medicine other than insulin inside the target episode. It
    ends when insulin begins, when no record continues it for ``gap_days``, after
    ``limit_days`` or with the episode, whichever comes first. Subjects without such a
    medicine have no row.
    """
    insulins = cs.events_of(inp.codesets, s.built_target_id, INSULIN_CODESET).select("concept_id")
    records = cs.events_of(inp.drugs, s.built_target_id, ANTIDIABETIC_CODESET).join(insulins, "concept_id", "left_anti")
    records = records.where("end_date >= start_date").select(F.col("person_id").alias("subject_id"), "start_date", "end_date")
    episodes = target.select("subject_id", F.col("cohort_start_date").alias("t"), F.col("cohort_end_date").alias("o"))
    begun = (
        records.select("subject_id", "start_date").distinct()
        .join(episodes, "subject_id").where("start_date between t and o")
        .groupBy("subject_id", "o").agg(F.min("start_date").alias("cohort_start_date"))
    )
    insulin = cs.events_of(inp.drugs, s.built_target_id, INSULIN_CODESET)
    # the first era to end on or after a record's start is the one that holds it
    eras = collapse_eras(records, ["subject_id"], "start_date", "end_date", gap_days)
    ended = first_end(begun, {
        "insulin": insulin.select(F.col("person_id").alias("subject_id"), F.col("start_date").alias("end_date")),
        "stopped": eras.select("subject_id", F.col("era_end_date").alias("end_date")),
        "limit": F.date_add("cohort_start_date", limit_days),
        "observation": F.col("o"),
    })
    return ended.drop("o")


# ------------------------------------------------------------------ comparing cohorts


def cohort_overlap(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Subjects shared by each pair of built cohorts, to check the definitions against each other."""
    built = materialize(built_cohort_table(spark, data_dir, settings))
    definitions = Cdm(spark, data_dir).table("cohort_definition").where("source = 'built'")
    return co.cohort_overlap(built, definitions)


def cohort_refresh_changes(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT,
    loaded_before: dt.datetime = LAST_REFRESH,
) -> DataFrame:
    """Who enters, leaves or moves within the built cohorts through records loaded since a point in time."""
    old = built_cohorts(CohortInputs(spark, data_dir, loaded_before), settings)
    return co.cohort_changes(old, built_cohorts(CohortInputs(spark, data_dir), settings))
