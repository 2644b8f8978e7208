"""Current tables and first-event outcome cohorts kept up to date from streams of records.

Records arrive in any order, late and corrected ones included. Each micro-batch is reduced
to the latest version per record and appended to a Parquet folder; the current table is the
latest version over all of it. Nothing stored is ever changed or merged by the stream. A
batch that runs again after a stop, wherever it stopped, appends what it may have appended
before. Equal versions of a record count as one, so nothing is lost or doubled.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import codesets as cs
from cohortlens.operators import cohorts as co
from cohortlens.settings import StudySettings
from cohortlens.sources.sinks import exists, file_system, job_scratch, materialize, results_dir
from cohortlens.sources.tables import EVENT_COLUMNS, SCHEMAS, VERSIONED, Cdm, column_names, latest_version, table_path


def _append(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of a micro-batch to a plain Parquet folder; a batch that runs again adds them twice."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    """File stream of a table: its folder, or the data folder filtered to its single file."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    system, where = file_system(spark, path)
    if system.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)


def _run(stream: DataFrame, update, out_dir: str) -> None:
    """Process what has arrived since the last finished batch."""
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def maintain_current(
    spark: SparkSession, data_dir: str, table: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply all newly arrived records of ``table`` and return its current version."""
    id_col, loaded_col = VERSIONED[table]
    records, columns = f"{out_dir}/records", column_names(SCHEMAS[table])

    def update(batch: DataFrame, batch_id: int) -> None:
        _append(latest_version(batch, id_col, loaded_col), records, batch_id)

    _run(_stream(spark, data_dir, table, files_per_batch), update, out_dir)
    return latest_version(_stored(spark, records, SCHEMAS[table]), id_col, loaded_col).select(*columns)


PERSON_OUTCOMES = (
    "batch_id bigint, person_id bigint, outcomes array<struct<cohort_definition_id:int,cohort_start_date:date>>"
)


def maintain_outcome_cohorts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    outcome_ids: list[int],
    study_start: dt.date,
    study_end: dt.date,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep first-event outcome cohorts up to date from a stream of diagnosis records.

    A batch touches the persons of its records and of all earlier versions of these
    records. Their outcomes are derived anew and stored under the batch id, also where
    none is left; the last batch that touched a person tells their outcomes.
    """
    cdm = Cdm(spark, data_dir)
    codesets = materialize(
        cs.expand_codesets(cdm.table("concept_set_item"), cdm.table("concept"), cdm.table("concept_ancestor"))
    )
    id_col, loaded_col = VERSIONED["condition_occurrence"]
    columns = [id_col, *EVENT_COLUMNS["condition_occurrence"], loaded_col]
    records, by_person = f"{out_dir}/records", f"{out_dir}/outcomes"

    def update(batch: DataFrame, batch_id: int) -> None:
        with job_scratch(spark):
            _append(latest_version(batch.select(*columns), id_col, loaded_col), records, batch_id)
            versions = _stored(spark, records, SCHEMAS["condition_occurrence"]).select(*columns)
            touched = materialize(
                versions.join(batch.select(id_col).distinct(), id_col, "left_semi").select("person_id").distinct()
            )
            # a record of a touched person may belong to somebody else by now, so its latest version
            # is chosen from all of them, but only for such records
            ids = versions.join(touched, "person_id", "left_semi").select(id_col).distinct()
            current = latest_version(versions.join(ids, id_col, "left_semi"), id_col, loaded_col)
            outcomes = co.first_event_outcomes(
                cs.condition_events(current.join(touched, "person_id", "left_semi"), codesets),
                cdm.table("observation_period"), outcome_ids, study_start, study_end,
            )
            listed = outcomes.groupBy(F.col("subject_id").alias("person_id")).agg(
                F.collect_list(F.struct("cohort_definition_id", "cohort_start_date")).alias("outcomes")
            )
            _append(touched.join(listed, "person_id", "left"), by_person, batch_id)

    _run(_stream(spark, data_dir, "condition_occurrence", files_per_batch), update, out_dir)
    latest = _stored(spark, by_person, PERSON_OUTCOMES).groupBy("person_id").agg(
        F.max_by("outcomes", "batch_id").alias("outcomes")
    )
    return latest.select(F.col("person_id").alias("subject_id"), F.inline("outcomes")).select(
        "cohort_definition_id", "subject_id", "cohort_start_date", F.col("cohort_start_date").alias("cohort_end_date")
    )


def _lasting_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The same folder for the same source, so that a stopped stream finds its checkpoint."""
    return results_dir(spark, f"{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def drug_current_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current drug exposure table maintained from the stream of loaded records."""
    return maintain_current(spark, data_dir, "drug_exposure", _lasting_dir(spark, "drug-current-stream", data_dir))


def outcome_cohort_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-event outcome cohorts maintained from the stream of diagnosis records."""
    s = StudySettings()
    return maintain_outcome_cohorts(
        spark, data_dir, _lasting_dir(spark, "outcome-cohort-stream", data_dir), list(s.first_event_outcome_ids),
        s.study_start, s.study_end,
    )
