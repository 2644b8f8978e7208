"""Chart layout jobs: sunburst rings of the pruned pathways, overall, by year and by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import clean_label as clean_label_expr
from cohortlens.operators import pathway_reports as pr
from cohortlens.operators.pathways import STEP_COLS
from cohortlens.operators.sunburst import sunburst_layout as layout
from cohortlens.plans import pathways as pathway_jobs
from cohortlens.settings import StudySettings
from cohortlens.sources import Cdm
from cohortlens.sources.sinks import materialize, results_dir, write_report

DEFAULT = StudySettings()


def clean_label(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Readable label of every cohort definition."""
    defs = Cdm(spark, data_dir).table("cohort_definition")
    return defs.select(
        F.col("cohort_definition_id").cast("int"), clean_label_expr("cohort_name", settings.label_prefix).alias("label")
    )


def _layout(r: pathway_jobs.PathwayAnalysis, by: str | None = None) -> DataFrame:
    """Slices of the pruned paths, overall or within each value of ``by``."""
    if by is None:
        paths = materialize(pr.pathway_report(r.pruned, r.members, r.stats, keep_ids=True))
        return layout(paths, pr.combo_parts(r.pruned, r.members), [], [F.col("final_combo").asc()], step_prefix="id_")
    paths = materialize(r.pruned_by(by))
    steps_order = [F.col(c).asc_nulls_last() for c in STEP_COLS]
    return layout(paths, pr.combo_parts(paths, r.members), [by], steps_order)


def sunburst_layout(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Ring-chart slices of the pruned overall pathways of the given target cohort."""
    return _layout(pathway_jobs.given_pathways(spark, data_dir, settings))


def sunburst_layout_year(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Ring-chart slices of the pruned pathways within each calendar year."""
    return _layout(pathway_jobs.given_pathways(spark, data_dir, settings), "year")


def sunburst_layout_age(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Ring-chart slices of the pruned pathways within each age group."""
    return _layout(pathway_jobs.given_pathways(spark, data_dir, settings), "age_group")


def sunburst_data(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT) -> DataFrame:
    """Overall ring-chart layout of the given target's pruned pathways; all three layouts are written."""
    return run_sunburst_data(pathway_jobs.given_pathways(spark, data_dir, settings), results_dir(spark, "charts"))


def run_sunburst_data(r: pathway_jobs.PathwayAnalysis, out_dir: str) -> DataFrame:
    """Write the layouts overall, by year and by age group; returns the overall one."""
    overall = materialize(_layout(r))
    write_report(overall, f"{out_dir}/sunburst_overall")
    write_report(_layout(r, "year"), f"{out_dir}/sunburst_year")
    write_report(_layout(r, "age_group"), f"{out_dir}/sunburst_age")
    return overall
