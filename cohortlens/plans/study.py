"""Single entry point that runs the enabled study stages in order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import bit_positions
from cohortlens.plans import characterization, charts, cohorts, incidence, pathways
from cohortlens.settings import StudySettings
from cohortlens.sources import Cdm
from cohortlens.sources.sinks import ResultTable, job_scratch, results_dir, schema_of


@dataclass(frozen=True)
class Stages:
    """Which stages to run (all by default)."""

    create_cohorts: bool = True
    generate_pathways: bool = True
    incidence_rates: bool = True
    characterization: bool = True
    chart_data: bool = True


@dataclass
class Study:
    """The cohort table of a run, its analyses, and per stage the number of rows of its main result."""

    cohort: DataFrame
    pathways: pathways.PathwayAnalysis
    incidence: incidence.IncidenceAnalysis
    done: list[tuple[str, int]]


def execute(spark: SparkSession, data_dir: str, out_dir: str, settings: StudySettings = StudySettings(),
            stages: Stages = Stages(), on_built_cohorts: bool = False) -> DataFrame:
    """Run the enabled stages with explicit settings, storing everything under ``out_dir``.

    Returns one row per stage with its name and the number of rows of its main
    result. The analyses read the given cohort table or, ``on_built_cohorts``, the one
    that this run builds. A later run replaces the stored results of an earlier one.
    """
    with job_scratch(spark):
        done = _run_stages(spark, data_dir, out_dir, settings, stages, on_built_cohorts).done
    return spark.createDataFrame(done, "stage STRING, result_rows BIGINT")


def _run_stages(spark: SparkSession, data_dir: str, out_dir: str, settings: StudySettings, stages: Stages,
                on_built_cohorts: bool) -> Study:
    """``execute`` inside the caller's scratch, which holds what the returned analyses have computed."""
    done = []
    cdm = Cdm(spark, data_dir)
    cohort, source, target_id = cdm.table("cohort"), "given", settings.given_target_id
    if stages.create_cohorts or on_built_cohorts:
        built = cohorts.run_create_cohorts(spark, data_dir, f"{out_dir}/cohorts", settings)
        done.append(("create_cohorts", built.count()))
        if on_built_cohorts:
            cohort, source, target_id = built, "built", settings.built_target_id
    # one chain feeds the pathway reports and the chart data
    chain = pathways.PathwayAnalysis(cohort, cdm, target_id, source, settings)
    rates = incidence.IncidenceAnalysis(cohort, cdm, source, settings)
    if stages.generate_pathways:
        report = pathways.run_generate_pathways(chain, f"{out_dir}/pathways")
        done.append(("generate_pathways", report.count()))
    if stages.incidence_rates:
        report = incidence.run_incidence_analysis(rates, f"{out_dir}/incidence")
        done.append(("incidence_analysis", report.count()))
    if stages.characterization:
        baseline = characterization.characterize(cdm, cohort, target_id)
        table = characterization.run_cohort_characterization(baseline, f"{out_dir}/characterization")
        done.append(("cohort_characterization", table.count()))
    if stages.chart_data:
        done.append(("sunburst_data", charts.run_sunburst_data(chain, f"{out_dir}/charts").count()))
    return Study(cohort, chain, rates, done)


def study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the given cohorts; one row per stage."""
    return execute(spark, data_dir, results_dir(spark, "study"))


def study_on_built_cohorts(spark: SparkSession, data_dir: str, settings: StudySettings = StudySettings()) -> DataFrame:
    """Build the cohorts, run every stage on them and summarise each complication.

    One row per built outcome: how many have it, at what rate and how soon it comes, and
    for how many it is part of the first step of their pathway.
    """
    out_dir = results_dir(spark, "study-on-built-cohorts")
    with job_scratch(spark):
        study = _run_stages(spark, data_dir, out_dir, settings, Stages(), on_built_cohorts=True)
        built, rates, chain = study.cohort, study.incidence, study.pathways
        of_all = F.col("strata_name") == "All"
        first_steps = (
            chain.events.where("ordinal = 1")
            .select(F.explode(bit_positions("combo_id")).alias("cohort_index"))
            .groupBy("cohort_index")
            .agg(F.count("*").alias("first_step_subjects"))
            .join(chain.index_map, "cohort_index")
            .select(F.col("cohort_definition_id").alias("outcome_id"), "first_step_subjects")
        )
        counts = built.groupBy(F.col("cohort_definition_id").alias("outcome_id")).agg(F.count("*").alias("cohort_count"))
        summary = (
            chain.index_map.select(F.col("cohort_definition_id").alias("outcome_id"), F.col("label").alias("outcome_name"))
            .join(counts, "outcome_id", "left")
            .join(rates.rates.where(of_all), "outcome_id", "left")
            .join(rates.days_to_outcome.where(of_all).select("outcome_id", "avg_value", "median_value"), "outcome_id", "left")
            .join(first_steps, "outcome_id", "left")
            .select(
                "outcome_id", "outcome_name", F.coalesce("cohort_count", F.lit(0)).alias("cohort_count"), "person_count",
                "time_at_risk", "cases", "rate_per_1k", F.col("avg_value").cast("double").alias("mean_days"),
                F.col("median_value").cast("int").alias("median_days"),
                F.coalesce("first_step_subjects", F.lit(0)).alias("first_step_subjects"),
            )
        )
        table = ResultTable(spark, f"{out_dir}/summary", schema_of(summary), keys=[])
        return table.replace(summary, [()])
