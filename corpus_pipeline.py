"""Prepare a document corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept and decides on all of them.
Missing texts count as empty. Rows that share an id are kept or rejected together, and rows
without an id stay to the end; an empty table passes through.
``run`` writes every stage's result to the shared folder and reads it back, so a lost
executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, decontamination, exact_dedup, quality, similarity_join
from cohortlens.llm.corpus import id_remainder, read_corpus, stored, tokenizer_file

TOKENIZER = "word_bpe_49k.json"


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose doc_id is among ``rejected``; rows without an id stay."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_corpus(spark, data_dir, "labels")
    scores = quality.classify(docs, labels, id_remainder("doc_id", 4) == 2, stored)
    return without(docs, scores.where("predicted = 0"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return without(docs, exact_dedup.mark_copies(docs).where("not kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = similarity_join.similar_groups(docs, stored)
    return without(docs, groups.where("doc_id != component_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, decontamination.find_leaks(docs, read_corpus(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids (little-endian unsigned 32-bit integers) of each document."""
    return bpe.encode_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the encoded documents."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
