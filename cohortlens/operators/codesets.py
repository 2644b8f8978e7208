"""Concept sets and the clinical events that fall in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_codesets(concept_set_item: DataFrame, concept: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """(cohort_definition_id, codeset_id, concept_id) for every concept of every concept set.

    A listed concept belongs to its set if it exists in the vocabulary, valid or
    not. With ``include_descendants`` its descendants in the ancestor closure
    belong too, but only valid ones (``invalid_reason`` null). A listed id absent
    from the vocabulary adds nothing.
    """
    items = concept_set_item.select(
        "cohort_definition_id", "codeset_id", "concept_id", "include_descendants"
    ).join(concept.select("concept_id"), "concept_id", "left_semi")
    listed = items.select("cohort_definition_id", "codeset_id", "concept_id")

    valid = concept.where(F.col("invalid_reason").isNull()).select(
        F.col("concept_id").alias("descendant_concept_id")
    )
    ancestors = concept_ancestor.select("ancestor_concept_id", "descendant_concept_id")
    descendants = (
        items.where(F.col("include_descendants"))
        .join(ancestors, F.col("concept_id") == F.col("ancestor_concept_id"))
        .join(valid, "descendant_concept_id", "left_semi")
        .select(
            "cohort_definition_id",
            "codeset_id",
            F.col("descendant_concept_id").alias("concept_id"),
        )
    )
    return listed.unionByName(descendants).distinct()


def _domain_events(records: DataFrame, codesets: DataFrame, id_col: str, concept_col: str,
                   start_col: str, end_col: str) -> DataFrame:
    joined = records.join(codesets, records[concept_col] == codesets["concept_id"])
    return joined.select(
        "cohort_definition_id",
        "codeset_id",
        records[id_col].alias("occurrence_id"),
        records["person_id"],
        records[concept_col].alias("concept_id"),
        records[start_col].alias("start_date"),
        F.coalesce(records[end_col], F.date_add(records[start_col], 1)).alias("end_date"),
        records["visit_occurrence_id"],
    )


def condition_events(current_conditions: DataFrame, codesets: DataFrame) -> DataFrame:
    """Current diagnosis records in each concept set; a missing end date becomes start + 1 day."""
    return _domain_events(
        current_conditions, codesets, "condition_occurrence_id", "condition_concept_id",
        "condition_start_date", "condition_end_date",
    )


def drug_events(current_drugs: DataFrame, codesets: DataFrame) -> DataFrame:
    """Current drug exposure records in each concept set; a missing end date becomes start + 1 day."""
    return _domain_events(
        current_drugs, codesets, "drug_exposure_id", "drug_concept_id",
        "drug_exposure_start_date", "drug_exposure_end_date",
    )


def events_of(events: DataFrame, cohort_definition_id: int, codeset_id: int) -> DataFrame:
    return events.where(
        (F.col("cohort_definition_id") == cohort_definition_id) & (F.col("codeset_id") == codeset_id)
    )


def in_codesets(records: DataFrame, codesets: DataFrame, concept_col: str) -> DataFrame:
    """The records whose concept is in any concept set."""
    return records.join(codesets.select(F.col("concept_id").alias(concept_col)).distinct(), concept_col, "left_semi")
