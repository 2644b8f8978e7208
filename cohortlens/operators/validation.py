"""Checks of current clinical records against the vocabulary, persons and date rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import observation_periods

RULES = ["end_before_start", "unknown_person", "unknown_concept", "invalid_concept", "outside_observation"]
# (table, record id, concept column, start column, end column) of the checked tables
CHECKED_TABLES = [
    ("condition_occurrence", "condition_occurrence_id", "condition_concept_id",
     "condition_start_date", "condition_end_date"),
    ("drug_exposure", "drug_exposure_id", "drug_concept_id",
     "drug_exposure_start_date", "drug_exposure_end_date"),
]


# layout of the quarantine table
QUARANTINE_SCHEMA = "record_id BIGINT, person_id BIGINT, table_name STRING, rule STRING"


def failing_rows(
    table: str,
    current: DataFrame,
    person: DataFrame,
    concept: DataFrame,
    observation_period: DataFrame,
) -> DataFrame:
    """(table_name, rule, record_id, person_id) for every current row breaking a rule.

    All rules are decided in one pass over the rows; a row breaking several rules
    appears once per rule.
    """
    _, id_col, concept_col, start_col, end_col = next(t for t in CHECKED_TABLES if t[0] == table)
    concepts = concept.select(
        F.col("concept_id").alias(concept_col), F.lit(True).alias("_listed"), F.col("invalid_reason").alias("_invalid")
    )
    # a person has a handful of observation periods
    periods = observation_periods(observation_period).groupBy("person_id").agg(
        F.collect_list(F.struct("op_start", "op_end")).alias("_periods")
    )
    rows = (
        current.join(concepts, concept_col, "left")
        .join(person.select("person_id", F.lit(True).alias("_known")), "person_id", "left")
        .join(periods, "person_id", "left")
    )
    observed = F.exists("_periods", lambda p: F.col(start_col).between(p["op_start"], p["op_end"]))
    breaks = {
        "end_before_start": F.col(end_col) < F.col(start_col),
        "unknown_person": F.col("_known").isNull(),
        "unknown_concept": F.col("_listed").isNull(),
        "invalid_concept": F.col("_invalid").isNotNull(),
        "outside_observation": ~F.coalesce(observed, F.lit(False)),
    }
    broken = F.array_compact(F.array(*(F.when(breaks[rule], rule) for rule in RULES)))
    return rows.select(
        F.lit(table).alias("table_name"), F.explode(broken).alias("rule"), F.col(id_col).alias("record_id"), "person_id"
    )


def validation_counts(spark: SparkSession, failing: DataFrame, checked: DataFrame) -> DataFrame:
    """Every (table, rule) with the number of current rows checked and failing (0 if none).

    ``checked`` is (table_name, checked).
    """
    grid = spark.createDataFrame(
        [(t[0], rule) for t in CHECKED_TABLES for rule in RULES], "table_name STRING, rule STRING"
    )
    failed = failing.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failed"))
    return grid.join(checked, "table_name", "left").join(failed, ["table_name", "rule"], "left").select(
        "table_name", "rule",
        F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
    )
