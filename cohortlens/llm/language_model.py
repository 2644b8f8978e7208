"""Likelihood of documents under a subword lattice learned from the corpus.

A word's probability sums over all its segmentations into the pieces of an existing
vocabulary, by a forward recursion in log space. The vocabulary's scores start the
piece weights; a few rounds of expectation-maximisation over the corpus's words fit
them. Words and whole lines met in the training documents are further arcs of the
lattice: their discounted frequency adds to the probability of spelling them out.

Distinct words are scored once, in a table that grows with the corpus. Documents meet
it in a join, except for the most frequent words, which every task holds.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import most_frequent, texts_of
from cohortlens.llm.lattice import Lattice, vocabulary_pieces

FREQUENT_WORDS = 100_000
HELD_KEYS = 300_000


def words_by_line(text: bytes) -> list[list[bytes]]:
    """Lower-cased words (A-Z only) of each line that has any."""
    return [words for line in text.lower().split(b"\n") if (words := line.split())]


def line_key(words: list[bytes]) -> bytes:
    """Stands for a whole line among the words; no word holds white space."""
    return b" " + hashlib.blake2b(b" ".join(words), digest_size=12).digest()


def count_keys(docs: DataFrame) -> DataFrame:
    """key, n: how often each word and line occurs in training; 0 for words met elsewhere only.

    ``docs`` has text and trained. Tasks add up their own keys before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table():
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["key", "n"]
            )

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, trained in zip(texts_of(batch), batch.column("trained").to_pylist()):
                lines = words_by_line(text)
                for words in lines:
                    if trained:
                        counts.update(words)
                    else:
                        for word in words:
                            counts.setdefault(word, 0)
                if trained:
                    counts.update(map(line_key, lines))
                if len(counts) > HELD_KEYS:
                    yield table()
                    counts.clear()
        yield table()

    partial = docs.select("text", "trained").mapInArrow(count, "key binary, n bigint")
    return partial.groupBy("key").agg(F.sum("n").alias("n"))


def is_line() -> Column:
    return F.substring("key", 1, 1) == F.lit(bytearray(b" "))


def fit_pieces(counts: DataFrame, weights: dict[bytes, float], rounds: int) -> Lattice:
    """Re-estimate piece weights from how often trained words use them.

    Each round sends one number per piece to the driver, which the vocabulary bounds.
    """
    trained = counts.where(~is_line() & (F.col("n") > 0))
    for _ in range(rounds):
        lattice = Lattice.of(weights)

        def uses(batches: Iterator[pa.RecordBatch], lattice=lattice) -> Iterator[pa.RecordBatch]:
            total = [np.zeros(len(table)) for table in lattice.codes]
            for batch in batches:
                found = lattice.expected_uses(batch.column("key").to_pylist(), batch.column("n").to_numpy())
                total = [a + b for a, b in zip(total, found)]
            for pieces, used in zip(lattice.pieces, total):
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), pa.array(used)], ["piece", "uses"])

        found = trained.mapInArrow(uses, "piece binary, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        # bytes keep a little weight, so that every word stays possible
        weights = {bytes([b]): 0.1 for b in range(256)}
        for row in found.where("uses > 0.001").collect():
            weights[bytes(row.piece)] = weights.get(bytes(row.piece), 0.0) + row.uses
    return Lattice.of(weights)


def spell_words(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """``counts`` with the log10 probability of spelling each word; lines have none."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            words = [i for i, key in enumerate(keys) if key[:1] != b" "]
            spelled = np.full(len(keys), np.nan)
            spelled[words] = lattice.log_probability([keys[i] for i in words]) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelled)], ["key", "n", "spelled"])

    return counts.mapInArrow(spell, "key binary, n bigint, spelled double")


def add_logs(a: Column, b: Column) -> Column:
    """log10(10^a + 10^b); null counts as log10(0)."""
    high = F.greatest(a, b)
    return F.coalesce(high + F.log10(F.pow(F.lit(10.0), a - high) + F.pow(F.lit(10.0), b - high)), high)


def recalled(n: Column, discount: float, total: int) -> Column:
    """log10 of the discounted relative frequency of something met n times in training."""
    return F.when(n > 0, F.log10((n - F.lit(discount)) / F.lit(float(total))))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary_path: str,
    store: Callable[[DataFrame, str], DataFrame],
    rounds: int = 3,
) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` needs doc_id and text; other columns are ignored. ``held_out`` is a
    condition on doc_id: nothing is learned from those rows. A missing text counts as
    empty and scores as a document that ends at once. Rows that repeat an id, or have
    none, are added up under that id. With no training documents every word is spelled
    from the vocabulary's own weights.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("trained"))
    counts = store(count_keys(docs), "word-counts")
    sizes = {
        row.line: row
        for row in counts.groupBy(is_line().alias("line"))
        .agg(
            F.sum("n").alias("total"),
            F.count_if(F.col("n") > 0).alias("distinct"),
            F.count_if(F.col("n") == 1).alias("once"),
            F.count_if(F.col("n") == 2).alias("twice"),
        )
        .collect()
    }
    trained_docs = docs.where("trained").count()

    def shares(line: bool) -> tuple[int, int, float, float]:
        """Total, distinct, discount and log10 of what discounting leaves for the unseen."""
        if line not in sizes or not sizes[line].total:
            return 0, 0, 0.0, 0.0
        total, distinct = sizes[line].total, sizes[line].distinct
        discount = min(0.95, (sizes[line].once + 0.5) / (sizes[line].once + 2 * sizes[line].twice + 1))
        return total, distinct, discount, math.log10(discount * distinct / total)

    n_words, v_words, word_discount, word_rest = shares(False)
    n_lines, _, line_discount, line_rest = shares(True)
    train_tokens = n_words + trained_docs
    base_total = math.log10(train_tokens + v_words + (trained_docs > 0) + 1)
    # chances that a spelled line ends after a word, and a document after a line
    line_end = (n_lines + 1) / (n_words + n_lines + 2)
    text_end = (trained_docs + 1) / (n_lines + trained_docs + 2)

    lattice = fit_pieces(counts, vocabulary_pieces(Path(vocabulary_path).read_bytes()), rounds)
    table = store(
        spell_words(counts, lattice).select(
            "key",
            "n",
            (
                add_logs(recalled(F.col("n"), word_discount, max(n_words, 1)), F.col("spelled") + word_rest)
                + math.log10(1 - line_end)
            ).alias("word_score"),
        ),
        "word-scores",
    )
    frequent = spark.sparkContext.broadcast({
        bytes(row.key): (row.n, row.word_score)
        for row in most_frequent(table.where(~is_line()), FREQUENT_WORDS).collect()
    })

    fields = {
        "doc_id": pa.int64(), "line": pa.int32(), "key": pa.binary(), "times": pa.int32(),
        "known": pa.int32(), "base": pa.float64(), "spelled": pa.float64(),
    }

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each line with the sums of its frequent words, and for each other word of the line."""
        held = {w: (math.log10(n + 1) - base_total, score) for w, (n, score) in frequent.value.items()}
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                lines = words_by_line(text)
                for line, words in enumerate(lines):
                    met = [held[w] for w in words if w in held]
                    rows.append((doc_id, line, line_key(words), 0, len(met),
                                 sum(m[0] for m in met), sum(m[1] for m in met)))
                    if len(met) < len(words):
                        rare = Counter(w for w in words if w not in held)
                        rows += [(doc_id, line, w, n, 0, 0.0, 0.0) for w, n in rare.items()]
                if not lines:  # a key of its own, which matches nothing
                    rows.append((doc_id, -1, b"  %d" % (doc_id or 0), 0, 0, 0.0, 0.0))
                if len(rows) > 100_000:
                    yield as_batch(rows)
                    rows = []
            if rows:
                yield as_batch(rows)

    n = F.coalesce("n", F.lit(0))
    is_word = F.col("times") > 0
    by_line = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(look_up, "doc_id bigint, line int, key binary, times int, known int, base double, spelled double")
        .join(table, "key", "left")
        .select(
            "doc_id",
            "line",
            (F.col("times") + F.col("known")).alias("tokens"),
            F.when(is_word, F.when(n > 0, F.col("times")).otherwise(0)).otherwise(F.col("known")).alias("known"),
            F.when(is_word, F.col("times") * (F.log10(n + 1) - base_total)).otherwise(F.col("base")).alias("base"),
            F.when(is_word, F.col("times") * F.col("word_score")).otherwise(F.col("spelled")).alias("spelled"),
            F.when(~is_word, recalled(n, line_discount, max(n_lines, 1))).alias("recalled"),
        )
        .repartition("doc_id")  # serves both groupings
        .groupBy("doc_id", "line")
        .agg(*[F.sum(c).alias(c) for c in ("tokens", "known", "base", "spelled", "recalled")])
    )
    line_score = add_logs(F.col("recalled"), F.col("spelled") + math.log10(line_end) + line_rest)
    has_words = F.col("line") >= 0
    end_known = int(trained_docs > 0)
    return by_line.groupBy("doc_id").agg(
        F.sum("tokens").alias("tokens"),
        F.sum("known").alias("known"),
        F.sum("base").alias("base"),
        (F.sum(F.when(has_words, line_score + math.log10(1 - text_end)).otherwise(0.0)) + math.log10(text_end)).alias("score"),
    ).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("known") + end_known).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + (math.log10(trained_docs + 1) - base_total)).alias("base_score"),
        "score",
    )
