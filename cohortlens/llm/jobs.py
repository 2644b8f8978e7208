"""The corpus operators applied to the tables of a data folder, one job per function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    bpe,
    decontamination,
    exact_dedup,
    fill_in_middle,
    language_model,
    line_templates,
    packing,
    quality,
    similarity_join,
    token_files,
    url_filter,
)
from cohortlens.llm.corpus import id_remainder, new_folder, read_corpus, stored, tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of another one, and which copy stays."""
    return exact_dedup.mark_copies(read_corpus(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out quarter."""
    return quality.classify(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
        id_remainder("doc_id", 4) == 2,
        stored,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_corpus(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document's place and checksum from them."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(
        read_corpus(spark, data_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER), end_id=1
    )
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of the corpus."""
    return language_model.score_documents(
        read_corpus(spark, data_dir, "documents"),
        id_remainder("doc_id", 7) == 2,
        tokenizer_file(PIECE_VOCABULARY),
        stored,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return url_filter.judge_urls(read_corpus(spark, data_dir, "pages"), URL_RULES, stored)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_leaks(
        read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similarity_join.similar_groups(read_corpus(spark, data_dir, "documents"), stored)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_corpus(spark, data_dir, "documents"), stored)


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text and of the text restored from it."""
    frames = stored(fill_in_middle.compress_documents(read_corpus(spark, data_dir, "documents")), "text-frames")
    cut = fill_in_middle.plan_cuts(frames, seed=7)
    return fill_in_middle.fill_in_middle(cut, with_output=False).withColumnRenamed("n_lines", "n")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    capacity = 2048
    pieces = packing.cut_documents(
        read_corpus(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=0, capacity=capacity
    )
    pieces = stored(pieces, "token-pieces").withColumn("ids_crc32", F.crc32("ids"))
    # the ids themselves stay in the stored pieces
    packed = packing.pack_pieces(pieces.drop("ids"), capacity, stored)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
