"""Exact duplicates: documents whose texts are equal up to runs of white space.

Documents meet by the 128-bit hash of their normalised text. Grouping by the hash
*and* the text compares bytes inside each hash group, so two texts that collide
stay apart. Each task reduces its copies to one row before the shuffle, which keeps
a group that holds a third of the corpus as cheap as any other. Only digests travel
when the decision is brought back to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import WHITE_SPACE, whole_text


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs doc_id and text; other columns are ignored whatever their names.
    The smallest doc_id of equal texts is kept. A missing text counts as empty, so
    empty and missing texts are copies of each other. A row without an id is never
    the one that stays unless no copy has an id. Rows that repeat an id with the same
    text share the decision and each count in group_size. An empty table gives an
    empty result.
    """
    contents = docs.select(
        "doc_id", F.regexp_replace(whole_text(), WHITE_SPACE, " ").alias("content")
    )
    content_hash = F.unhex(F.md5("content")).alias("content_hash")
    digest = F.sha2("content", 256).alias("text_sha256")
    groups = (
        contents.groupBy(content_hash, "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", digest, "keep_id", "group_size")
    )
    return (
        contents.select("doc_id", content_hash, digest)
        .join(groups, ["content_hash", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
