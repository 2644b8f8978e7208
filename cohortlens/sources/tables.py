"""Readers for the clinical tables, each with a declared schema.

Tables are parquet folders or files named after the table inside one data folder.
Reading with a declared schema avoids schema inference and fails fast when a
source drifts. Column selection happens before any shuffle so that parquet only
decodes what a job uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "person": (
        "person_id BIGINT, year_of_birth INT, month_of_birth INT, "
        "gender_concept_id BIGINT, person_source_value STRING"
    ),
    "observation_period": (
        "observation_period_id BIGINT, person_id BIGINT, "
        "observation_period_start_date DATE, observation_period_end_date DATE, "
        "period_type_concept_id BIGINT"
    ),
    "condition_occurrence": (
        "condition_occurrence_id BIGINT, person_id BIGINT, condition_concept_id BIGINT, "
        "condition_start_date DATE, condition_end_date DATE, visit_occurrence_id BIGINT, "
        "condition_status STRING, condition_source_value STRING, etl_loaded_at TIMESTAMP"
    ),
    "drug_exposure": (
        "drug_exposure_id BIGINT, person_id BIGINT, drug_concept_id BIGINT, "
        "drug_exposure_start_date DATE, drug_exposure_end_date DATE, days_supply INT, "
        "quantity DOUBLE, visit_occurrence_id BIGINT, drug_source_value STRING, "
        "etl_loaded_at TIMESTAMP"
    ),
    "concept": (
        "concept_id BIGINT, concept_name STRING, domain_id STRING, vocabulary_id STRING, "
        "concept_class_id STRING, standard_concept STRING, concept_code STRING, "
        "valid_start_date DATE, valid_end_date DATE, invalid_reason STRING"
    ),
    "concept_ancestor": (
        "ancestor_concept_id BIGINT, descendant_concept_id BIGINT, "
        "min_levels_of_separation INT, max_levels_of_separation INT"
    ),
    "concept_set_item": (
        "cohort_definition_id INT, codeset_id INT, concept_id BIGINT, include_descendants BOOLEAN"
    ),
    "cohort_definition": (
        "cohort_definition_id INT, cohort_name STRING, cohort_type INT, list_order INT, source STRING"
    ),
    "cohort": (
        "cohort_definition_id INT, subject_id BIGINT, cohort_start_date DATE, cohort_end_date DATE"
    ),
    "target_episode": (
        "target_id BIGINT, subject_id BIGINT, episode_start_date DATE, episode_end_date DATE"
    ),
}

# record id and load time of the tables that receive corrected versions of a record
VERSIONED = {
    "condition_occurrence": ("condition_occurrence_id", "etl_loaded_at"),
    "drug_exposure": ("drug_exposure_id", "etl_loaded_at"),
}


# columns of the clinical tables that cohort and covariate jobs read
EVENT_COLUMNS = {
    "condition_occurrence": ["person_id", "condition_concept_id", "condition_start_date",
                             "condition_end_date", "visit_occurrence_id"],
    "drug_exposure": ["person_id", "drug_concept_id", "drug_exposure_start_date",
                      "drug_exposure_end_date", "visit_occurrence_id"],
}


def column_names(schema: str) -> list[str]:
    """Column names of a schema text, in order."""
    return [field.split()[0] for field in schema.split(",")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def latest_version(df: DataFrame, id_col: str, loaded_col: str = "etl_loaded_at") -> DataFrame:
    """Keep, per record id, the row with the latest load time.

    Rows equal in (id, load time) are copies, so any of them may be kept. Nearly all ids
    occur once, so rows go straight to the shuffle by id and are sorted once, behind it. The
    window keeps only the first row of an id, however many copies it has.
    """
    versions = Window.partitionBy(id_col).orderBy(F.col(loaded_col).desc())
    return df.repartition(id_col).withColumn("_version", F.row_number().over(versions)).where("_version = 1").drop("_version")


def current_of(subset: DataFrame, versions: DataFrame, id_col: str, loaded_col: str = "etl_loaded_at") -> DataFrame:
    """Rows of ``subset`` that are the current version of their record.

    ``subset`` is a row-wise filter of ``versions`` (all loaded rows of a table).
    The result equals ``latest_version(versions)`` with the same filter applied, but
    only the narrow (id, load time) pairs of all rows cross the shuffle; the wide
    rows that travel are those of the subset. The join is on the id alone, so its
    output stays partitioned by id and dropping copies needs no further exchange.
    """
    latest = versions.groupBy(id_col).agg(F.max(loaded_col).alias("_latest"))
    kept = subset.join(latest, id_col).where(F.col(loaded_col) == F.col("_latest")).drop("_latest")
    return kept.dropDuplicates([id_col])


# prefix of a data folder's name that stands for the tables of a catalog database
CATALOG = "catalog:"


class Cdm:
    """Lazy access to the tables of one data folder.

    ``current(name, columns)`` gives the current version of each record of a
    versioned table, reading only the listed columns. ``loaded_before`` shows versioned tables
    as they stood when only earlier loads had arrived.

    Instead of a folder, ``data_dir`` may be ``catalog:`` and the name of a database that
    ``lay_out_by_person`` has filled. Its tables hold current records only.
    """

    def __init__(self, spark: SparkSession, data_dir: str, loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_before = loaded_before
        self.laid_out = data_dir.startswith(CATALOG)
        if self.laid_out and loaded_before is not None:
            raise ValueError("tables laid out by person do not keep earlier versions of a record")

    def table(self, name: str) -> DataFrame:
        if self.laid_out:
            return self.spark.table(f"{self.data_dir.removeprefix(CATALOG)}.{name}")
        rows = read_table(self.spark, self.data_dir, name)
        if name in VERSIONED and self.loaded_before is not None:
            rows = rows.where(F.col(VERSIONED[name][1]) < F.lit(self.loaded_before))
        return rows

    def _columns(self, name: str, columns: list[str] | None) -> DataFrame:
        """Every row of a versioned table with the id, ``columns`` (None for all) and load time."""
        id_col, loaded_col = VERSIONED[name]
        if columns is None:
            return self.table(name)
        return self.table(name).select(id_col, *(c for c in columns if c not in (id_col, loaded_col)), loaded_col)

    def current(self, name: str, columns: list[str] | None = None) -> DataFrame:
        rows = self._columns(name, columns)
        return rows if self.laid_out else latest_version(rows, *VERSIONED[name])

    def current_among(self, name: str, columns: list[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The current records among those that ``keep`` selects.

        ``keep`` filters rows, and may add columns by a join. What it drops does not travel to
        the selection of current versions, of which only ids and load times are read.
        """
        rows = self._columns(name, columns)
        return keep(rows) if self.laid_out else current_of(keep(rows), rows.select(*VERSIONED[name]), *VERSIONED[name])

    # convenience accessors -------------------------------------------------
    def current_conditions(self) -> DataFrame:
        return self.current("condition_occurrence", EVENT_COLUMNS["condition_occurrence"])

    def current_drugs(self) -> DataFrame:
        return self.current("drug_exposure", EVENT_COLUMNS["drug_exposure"])
