"""Clinical tables laid out by person, for many analyses of the same records.

Joins and windows by person then read each person's rows where they lie, without a shuffle.
Only counts that are put together from several tables still cross one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortlens.sources.tables import SCHEMAS, VERSIONED, Cdm

PERSON_COLUMN = {
    "person": "person_id", "observation_period": "person_id", "condition_occurrence": "person_id",
    "drug_exposure": "person_id", "cohort": "subject_id", "target_episode": "subject_id",
}


def lay_out_by_person(spark: SparkSession, data_dir: str, database: str, buckets: int) -> str:
    """Store the tables of a data folder in a catalog database, those with persons bucketed by them.

    Versioned tables are reduced to current records. Returns the name under which the jobs
    read the tables instead of ``data_dir``. Spark keeps the layout in joins if ``buckets`` is at
    least spark.sql.shuffle.partitions. Existing tables are not replaced: use a new database.
    """
    cdm = Cdm(spark, data_dir)
    for name in SCHEMAS:
        rows, person = cdm.current(name) if name in VERSIONED else cdm.table(name), PERSON_COLUMN.get(name)
        if person is None:
            rows.write.format("parquet").saveAsTable(f"{database}.{name}")
        else:
            # one file per bucket
            laid = rows.repartition(buckets, person).write.format("parquet").bucketBy(buckets, person).sortBy(person)
            laid.saveAsTable(f"{database}.{name}")
    return f"catalog:{database}"
