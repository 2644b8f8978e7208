"""Documents that contain benchmark items, by BM25 search and overlap.

The test items form an inverted index that keeps, for each term, the highest weight in
every block of items. Every passage of every document is a query: the block maxima of
its terms bound what any item of a block can score, and as in block-max WAND only
blocks whose bound reaches the threshold are scored. What is found must then share its
word sequences with the item, question and answer both.

The index is broadcast in shards of a fixed number of items, each searched by all
passages, so a larger benchmark takes more passes and no more memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import UPPER, WHITE_SPACE, texts_of, whole_text

SHARD_ITEMS = 1_000
BLOCK_ITEMS = 4
SHINGLE_WORDS = 5

# letters A-Z in lower case; printable ASCII marks separate words
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PLAIN = bytes(32 if b in MARKS else b for b in bytes(range(256)).lower())


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of five words; fewer words form one run."""
    if not words:
        return set()
    return set(zip(*(words[i:] for i in range(min(SHINGLE_WORDS, len(words))))))


def answer_words(text: bytes) -> list[bytes]:
    """The last sentence of an item, which holds its answer."""
    sentences = [words for s in text.replace(b"\n", b".").split(b".") if (words := plain_words(s))]
    return sentences[-1] if sentences else []


class ItemIndex:
    """Test items by term, with the highest weight per term and block of items.

    A weight is the term's BM25 contribution as a share of what the item scores against
    itself, so one threshold suits short and long items.
    """

    def __init__(self, items: list[tuple[int, bytes]], idf: dict[bytes, float], mean_length: float):
        self.items = [(item_id, plain_words(text), answer_words(text)) for item_id, text in items]
        self.longest = max((len(words) for _, words, _ in self.items), default=0)
        self.rows = {word: row for row, word in enumerate(idf)}
        self.weights: list[dict[int, float]] = []
        self.block_best = np.zeros((len(idf), -(-len(items) // BLOCK_ITEMS)), dtype=np.float32)
        for at, (_, words, _) in enumerate(self.items):
            length = 1.2 * (0.25 + 0.75 * len(words) / mean_length)
            scores = {self.rows[w]: idf[w] * 2.2 * n / (n + length) for w, n in Counter(words).items()}
            own = sum(scores.values())
            self.weights.append({row: score / own for row, score in scores.items()})
            for row, weight in self.weights[-1].items():
                block = at // BLOCK_ITEMS
                self.block_best[row, block] = max(self.block_best[row, block], weight)

    def search(self, terms: set[int], threshold: float) -> Iterator[int]:
        """Positions of all items that score ``threshold`` or more against the terms."""
        bounds = self.block_best.take(list(terms), axis=0).sum(axis=0)
        # the margin covers the rounding of the bounds
        for block in np.flatnonzero(bounds >= threshold - 1e-4).tolist():
            for at in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                if sum(weight for term, weight in self.weights[at].items() if term in terms) >= threshold:
                    yield at

    def leaks(self, text: bytes, threshold: float, overlap: float) -> dict[int, float]:
        """Items that the text contains, with the share of their shingles found in one passage."""
        words, found = plain_words(text), {}
        terms = list(map(self.rows.get, words))
        # passages overlap by half and are twice as long as any item, so one holds it whole
        step = max(self.longest, 1)
        for start in range(0, max(len(words) - step, 1), step):
            known = set(terms[start : start + 2 * step])
            known.discard(None)
            if not known:
                continue
            for at in self.search(known, threshold):
                item_id, item, answer = self.items[at]
                passage = words[start : start + 2 * step]
                asked = shingles(item)
                there = set(zip(*(passage[i:] for i in range(min(SHINGLE_WORDS, len(item))))))
                share = len(asked & there) / len(asked)
                answered = sum(word in passage for word in answer) >= len(answer) / 2
                if share >= overlap and answered:
                    found[item_id] = max(share, found.get(item_id, 0.0))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.75) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, overlap.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. ``threshold`` is the share of an item's BM25 score against itself that a
    passage must reach, ``overlap`` the share of its five-word shingles; half of the
    words of its last sentence, the answer, must be there too. Case and punctuation do
    not count. Missing and empty texts contain nothing and are contained nowhere.
    Repeated rows of ``docs`` give repeated results, those of ``benchmark`` do not.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint"), whole_text().alias("text")).where("text != ''").distinct()
    plain = F.translate("text", UPPER + MARKS.decode(), UPPER.lower() + " " * len(MARKS))
    split = F.filter(F.split(plain, WHITE_SPACE), lambda word: word != "")
    terms = items.select("item_id", "text", split.alias("words"))
    n_items, mean_length = terms.agg(F.count("*"), F.avg(F.size("words"))).first()
    result_schema = "doc_id bigint, item_id bigint, overlap double"
    if not mean_length:
        return spark.createDataFrame([], result_schema)
    frequency = (
        terms.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("items"))
    )
    shards = -(-n_items // SHARD_ITEMS)
    shard_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(shards))
    found = []
    for shard in range(shards):
        own = terms.where(shard_of == shard)
        used = own.select(F.explode("words").alias("word")).distinct().join(frequency, "word")
        idf = used.select("word", F.log1p((n_items - F.col("items") + 0.5) / (F.col("items") + 0.5)).alias("idf"))
        content = (
            [(r.item_id, r.text.encode()) for r in own.orderBy("item_id", "text").collect()],
            {r.word.encode(): r.idf for r in idf.collect()},
            mean_length,
        )
        shared = spark.sparkContext.broadcast(content)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in batches:
                rows = [
                    (doc_id, item_id, share)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch))
                    for item_id, share in index.leaks(text, threshold, overlap).items()
                ]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "overlap"],
                )

        found.append(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, result_schema))
    return reduce(DataFrame.unionAll, found)
