"""Characterisation jobs: baseline covariates of a target cohort and their reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import covariates as cv
from cohortlens.operators import regimens as rg
from cohortlens.operators import time_windows as tw
from cohortlens.operators.cohorts import observation_periods
from cohortlens.operators.trajectories import trajectories
from cohortlens.plans import cohorts as cohort_jobs
from cohortlens.settings import StudySettings
from cohortlens.sources import Cdm
from cohortlens.sources.sinks import materialize, results_dir, write_report

DEFAULT = StudySettings()


@dataclass
class Characterization:
    covariates: DataFrame
    binary: DataFrame
    continuous: DataFrame
    binary_report: DataFrame
    continuous_report: DataFrame
    table_one: DataFrame
    temporal: DataFrame


def characterize(cdm: Cdm, cohort: DataFrame, cohort_definition_id: int) -> Characterization:
    """Covariates of one cohort and every summary and report built on them."""
    covariates = materialize(
        cv.build_covariates(
            cohort, cohort_definition_id, cdm.table("person"), cdm.table("observation_period"), cdm.current_among,
        )
    )
    binary = cv.binary_summary(covariates)
    continuous = cv.continuous_summary(covariates)
    b_rep = cv.binary_report(binary, cdm.table("concept"))
    c_rep = cv.continuous_report(continuous)
    return Characterization(
        covariates, binary, continuous, b_rep, c_rep, cv.table_one(b_rep, c_rep), cv.temporal_summary(covariates)
    )


def _given(spark: SparkSession, data_dir: str, s: StudySettings) -> Characterization:
    cdm = Cdm(spark, data_dir)
    return characterize(cdm, cdm.table("cohort"), s.given_target_id)


def build_covariates(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Baseline covariates of each subject of the given target cohort."""
    cdm = Cdm(spark, data_dir)
    return cv.build_covariates(
        cdm.table("cohort"), settings.given_target_id, cdm.table("person"), cdm.table("observation_period"), cdm.current_among,
    )


def binary_summary(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Prevalence of each binary covariate."""
    return _given(spark, data_dir, settings).binary


def continuous_summary(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Distribution of each continuous covariate."""
    return _given(spark, data_dir, settings).continuous


def binary_report(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Named binary covariates as percentages, rare ones hidden."""
    return _given(spark, data_dir, settings).binary_report


def continuous_report(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Named continuous covariates with rounded statistics."""
    return _given(spark, data_dir, settings).continuous_report


def temporal_summary(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Concept covariates per time window before index."""
    return _given(spark, data_dir, settings).temporal


def table_one(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Baseline table of the given target cohort."""
    return _given(spark, data_dir, settings).table_one


def cohort_characterization(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Baseline table of the given target cohort, with its reports written as CSV."""
    return run_cohort_characterization(_given(spark, data_dir, settings), results_dir(spark, "characterization"))


def characterize_built_target(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Binary covariate report of the built diabetes target cohort."""
    target = materialize(cohort_jobs.target_cohort(spark, data_dir, settings))
    return characterize(Cdm(spark, data_dir), target, settings.built_target_id).binary_report


# ------------------------------------------------------------------ around the index date


def _people(cdm: Cdm, s: StudySettings) -> DataFrame:
    """person_id and index_date, their first cohort start, of the given target's subjects."""
    target = cdm.table("cohort").where(F.col("cohort_definition_id") == s.given_target_id)
    return target.groupBy(F.col("subject_id").alias("person_id")).agg(F.min("cohort_start_date").alias("index_date"))


def medication_regimens(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT, min_subjects: int = 5
) -> DataFrame:
    """Which medicines the given target's subjects take at the same time, in how many subjects and on how many days."""
    cdm = Cdm(spark, data_dir)
    target = cdm.table("cohort").where(F.col("cohort_definition_id") == settings.given_target_id)
    followed = target.select(F.col("subject_id").alias("person_id"), "cohort_start_date", "cohort_end_date")
    medicines = cohort_jobs.medicine_eras(cdm, people=followed.select("person_id"))
    return rg.regimens(medicines, followed, min_subjects)


def concept_group_prevalence(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT,
    windows: tuple[tuple[int, int], ...] = ((-365, -1), (-30, -1)), min_subjects: int = 5,
) -> DataFrame:
    """Share of the given target's subjects with each group of conditions or medicines before index."""
    cdm = Cdm(spark, data_dir)
    people = materialize(_people(cdm, settings))
    eras = cohort_jobs.condition_eras(cdm, people=people).unionByName(cohort_jobs.medicine_eras(cdm, people=people))
    return tw.group_prevalence(eras, people, cdm.table("concept_ancestor"), cdm.table("concept"), windows, min_subjects)


CARE_WINDOWS = ((-730, -366), (-365, -1), (-30, -1), (0, 30), (0, 365), (366, 730))


def care_use_over_time(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT,
    windows: tuple[tuple[int, int], ...] = CARE_WINDOWS, min_subjects: int = 100,
) -> DataFrame:
    """Visits, diagnoses and medicines of the given target's subjects per time window around index."""
    cdm = Cdm(spark, data_dir)

    def items(records: DataFrame, day: str, measure: str, concept: str) -> DataFrame:
        used = [("visits", "visit_occurrence_id"), (measure, concept)]
        entries = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(column).alias("item")) for name, column in used))
        return records.select("person_id", F.col(day).alias("start_date"), F.inline(entries))

    events = items(cdm.current_conditions(), "condition_start_date", "diagnoses", "condition_concept_id").unionByName(
        items(cdm.current_drugs(), "drug_exposure_start_date", "medicines", "drug_concept_id")
    )
    people = _people(cdm, settings)
    return tw.use_per_window(events, people, observation_periods(cdm.table("observation_period")), windows, min_subjects)


def condition_trajectories(
    spark: SparkSession, data_dir: str, horizon_days: int = 1825, min_persons: int = 5
) -> DataFrame:
    """Which diagnoses tend to follow which, over all persons, and how much more often they meet than by chance."""
    cdm = Cdm(spark, data_dir)
    first = cdm.current("condition_occurrence", ["person_id", "condition_concept_id", "condition_start_date"]).groupBy(
        "person_id", F.col("condition_concept_id").alias("concept_id")
    ).agg(F.min("condition_start_date").alias("first_date"))
    return trajectories(materialize(first), cdm.table("concept"), horizon_days, min_persons)


def covariates_on_refresh(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT,
    loaded_before: dt.datetime = cohort_jobs.LAST_REFRESH,
) -> DataFrame:
    """How the baseline table of the built target changes through records loaded since a point in time."""

    def baseline(before: dt.datetime | None) -> DataFrame:
        inp = cohort_jobs.CohortInputs(spark, data_dir, before)
        target = materialize(cohort_jobs.target_cohort_of(inp, settings))
        return characterize(inp.cdm, target, settings.built_target_id).table_one

    return cv.table_changes(baseline(loaded_before), baseline(None))


def run_cohort_characterization(c: Characterization, out_dir: str) -> DataFrame:
    """Write the binary and continuous reports and the baseline table as CSV; returns the table."""
    table = materialize(c.table_one)
    write_report(c.binary_report, f"{out_dir}/covariates_binary")
    write_report(c.continuous_report, f"{out_dir}/covariates_continuous")
    write_report(table, f"{out_dir}/table_one")
    return table
