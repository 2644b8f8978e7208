"""Where jobs keep their tables: replaceable results, scratch tables and reports.

Nothing here overwrites or deletes what an earlier run wrote. A result table keeps every
run as a version of its own, and a small log names the version that holds each key. A
job that stops half-way leaves the log, and with it the table, as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def work_dir(spark: SparkSession) -> str:
    """Folder shared by the driver and all executors: spark.checkpoint.dir, else the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def results_dir(spark: SparkSession, job: str) -> str:
    """The lasting place of a job's results when the caller names none."""
    return f"{work_dir(spark)}/cohortlens-results/{job}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object of ``path``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    system, where = file_system(spark, path)
    return system.exists(where)


# ------------------------------------------------------------------ scratch


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the tables that ``materialize`` wrote inside it.

    For jobs that store what they return. Scratch of other jobs is left alone.
    """
    paths: list[str] = []
    token = _scratch.set(paths)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in paths:
            system, where = file_system(spark, path)
            system.delete(where, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    For results that several later steps read: they are computed once, a lost executor
    does not repeat them, and the optimizer sees their real size.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/cohortlens-scratch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (paths := _scratch.get()) is not None:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ results


class ResultTable:
    """A stored table whose rows are replaced by key.

    ``replace`` writes the new rows as one version and then logs, in a single file, the
    keys that the version now holds. A rebuilt key without rows is logged too, so its
    earlier rows are gone. Readers take from each version the keys it still holds.
    Superseded versions stay on disk until the owner of the folder removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, keys

    def _log(self) -> DataFrame:
        """version and keys of every replacement so far."""
        types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)}
        columns = ", ".join(["version bigint", "folder string", *(f"{k} {types[k]}" for k in self.keys)])
        if not exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(f"{self.path}/log")

    def replace(self, rows: DataFrame, rebuilt: list[tuple]) -> DataFrame:
        """Store ``rows`` in place of all earlier rows of the ``rebuilt`` keys; returns the table."""
        log = self._log()
        version = (log.agg(F.max("version")).first()[0] or 0) + 1
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/rows/folder={folder}")
        # plain literals, which need no Python worker
        entries = F.array(*(
            F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(log.schema, (version, folder, *key))))
            for key in rebuilt
        ))
        self.spark.range(1, numPartitions=1).select(F.inline(entries)).write.mode("append").parquet(f"{self.path}/log")
        return self.read()

    def read(self) -> DataFrame:
        """The current rows of every key."""
        held = (
            self._log()
            .groupBy(*self.keys)
            .agg(F.max_by("folder", F.struct("version", "folder")).alias("folder"))
            .collect()
        )
        if not held:
            return self.spark.createDataFrame([], self.schema)
        # one entry per key: the keys of a table are definitions, targets or analyses
        current = reduce(or_, (
            reduce(and_, (F.col(k) == row[k] for k in self.keys), F.col("folder") == row.folder) for row in held
        ))
        stored = self.spark.read.schema(f"{self.schema}, folder string").parquet(f"{self.path}/rows")
        return stored.where(current).drop("folder")


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def write_report(df: DataFrame, path: str) -> None:
    """Write a report as CSV files under a new folder of ``path``."""
    df.write.option("header", True).csv(f"{path}/{uuid.uuid4().hex}")
