"""Token totals by source, language and tokenizer version, kept by signed changes.

A change is a document that came (+1) or went (-1); a revised document is both, once
with its old text and once with its new one. A batch of changes is reduced to one
signed count per group and appended, so totals are sums and never need a recount.

The ledger is a folder with two tables. ``deltas`` holds the counts of each attempt to
store a batch, ``commits`` one numbered row per attempt that was written in full. Only the
first complete attempt of a batch counts: a batch that stopped half-way and ran again counts
once, and one that is sent again changes nothing, whatever it holds then.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import texts_of
from cohortlens.llm.token_ids import broadcast_definition, fast_encoder, slices

GROUP = ["source", "lang", "tokenizer_version"]
DELTA_SCHEMA = "batch_id string, attempt string, source string, lang string, tokenizer_version string, documents bigint, tokens bigint"
COMMIT_SCHEMA = "batch_id string, attempt string, number bigint"


def count_tokens(changes: DataFrame, tokenizer_path: str) -> DataFrame:
    """sign, source, lang and n_tokens of each whole text; a missing text has none."""
    definition = broadcast_definition(changes.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fast_encoder(definition.value)
        for batch in batches:
            sizes = [len(ids) // 4 for _, texts in slices(texts_of(batch)) for ids in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("sign", "source", "lang")), pa.array(sizes, pa.int64())],
                ["sign", "source", "lang", "n_tokens"],
            )

    return changes.select(
        F.col("sign").cast("int"), F.col("source").cast("string"), F.col("lang").cast("string"), "text"
    ).mapInArrow(count, "sign int, source string, lang string, n_tokens bigint")


def commits(spark: SparkSession, ledger: str) -> DataFrame:
    """batch_id, attempt and number of every complete attempt, later ones with higher numbers."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{ledger}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def commit_batch(changes: DataFrame, ledger: str, batch_id: str, tokenizer_path: str, tokenizer_version: str) -> None:
    """Add the changes (sign, source, lang, text) of one batch to the ledger, once whatever happens.

    Other columns are ignored. Missing sources and languages form groups of their own.
    Repeated rows are separate documents. An empty batch is committed and adds nothing.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    if not commits(spark, ledger).where(F.col("batch_id") == batch_id).isEmpty():
        return
    identity = [F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt")]
    counted = count_tokens(changes, tokenizer_path).withColumn("tokenizer_version", F.lit(tokenizer_version))
    deltas = counted.groupBy(*GROUP).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
    )
    deltas.select(*identity, *GROUP, "documents", "tokens").write.mode("append").parquet(f"{ledger}/deltas")
    # read again: other batches, or another attempt at this one, may have been committed meanwhile
    number = commits(spark, ledger).agg(F.coalesce(F.max("number") + 1, F.lit(0)).alias("number")).first().number
    commit = spark.createDataFrame([(batch_id, attempt, number)], COMMIT_SCHEMA).coalesce(1)
    commit.write.mode("append").parquet(f"{ledger}/commits")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """source, lang, tokenizer_version, documents, tokens over all committed batches.

    Groups whose documents have all gone are left out.
    """
    first = commits(spark, ledger).groupBy("batch_id").agg(F.min_by("attempt", F.struct("number", "attempt")).alias("attempt"))
    return (
        spark.read.schema(DELTA_SCHEMA)
        .parquet(f"{ledger}/deltas")
        .join(first, ["batch_id", "attempt"], "left_semi")
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where((F.col("documents") != 0) | (F.col("tokens") != 0))
    )
