"""Reading the corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space; also what bytes.split() splits on
WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable split of documents."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes, missing ones as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and all executors reach: spark.checkpoint.dir, else the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used before."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows then reads files that outlive any executor instead of repeating
    the work, and the optimizer sees real sizes.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def most_frequent(counts: DataFrame, at_most: int) -> DataFrame:
    """The rows with the highest counts ``n``, ``at_most`` of them.

    Rows are taken by whole classes of similar counts, whose sizes are all that the driver
    sees to choose where to cut. ``counts`` is read twice.
    """
    level = F.floor(F.log2("n") * 8)
    sizes = counts.where("n > 0").groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect()
    lowest, taken = None, 0
    for row in sorted(sizes, key=lambda r: -r.level):
        taken += row.rows
        if taken > at_most:
            break
        lowest = row.level
    return counts.where((F.col("n") > 0) & (level >= lowest) if lowest is not None else F.lit(False))
