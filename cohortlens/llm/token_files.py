"""Token ids as Parquet files that serve both whole and selective reads.

Documents lie in ascending doc_id order over files and rows. Each row holds the ids
as a list column, dictionary-encoded and delta-packed where the dictionary gives up,
beside small columns that say where the document starts. Row groups and pages are
kept small, and Parquet's page index lets a reader fetch a range of documents, or the
positions alone, without touching the other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import texts_of
from cohortlens.llm.token_ids import broadcast_definition, fast_encoder, slices

FILE_LAYOUT = {
    "parquet.writer.version": "v2",  # delta encoding of integers
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}
FILE_SCHEMA = "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order to ``path``.

    Missing and empty texts hold just ``end_id``, which closes every document. Rows
    without an id come first; rows that repeat an id stay side by side in any order.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in slices(texts_of(batch)):
                encoded = [ids + end for ids in fast_encoder(definition.value).encode(texts)]
                counts = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
                ends = np.cumsum(counts)
                values = np.frombuffer(b"".join(encoded), dtype="<i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(texts), part, dtype=np.int32)),
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array(start + ends - counts),
                        pa.array(counts),
                        pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), values),
                    ],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.options(**FILE_LAYOUT)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids.

    Starts are counted within each file; the sizes of the files before it, one row
    per file read from the small columns alone, shift them. That table is broadcast: it
    is as long as the folder's list of files.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return files.join(F.broadcast(sizes.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums, type=pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "ids").mapInArrow(
        check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
