"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each text is reduced once to a few transformed statistics. The labelled rows give a
mean and a covariance per class, gathered as sums in one aggregation. Covariances are
shrunk towards the pooled diagonal, their Cholesky factors are inverted once, and a
document's score is the posterior of the good class from the two Gaussian densities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import texts_of

FEATURES = (
    "log_words", "log_distinct", "word_length", "short_words", "repeats", "symbols", "capitals", "digits",
)
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
# printable ASCII marks other than those of ordinary sentences
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: bytes) -> tuple[float, ...]:
    """The FEATURES of one text. Shares enter as square roots, which evens out their spread.

    Ten ordinary words (62 bytes, three of them short, one capital) are added to the counts
    behind averages and shares, so that these say little about texts of a few words.
    """
    words = text.split()
    n, size = len(words) + 10, len(text) + 62
    short = sum(map((4).__gt__, map(len, words))) + 3

    def share(marks: bytes, ordinary: int = 0) -> float:
        return math.sqrt((len(text) - len(text.translate(None, marks)) + ordinary) / size)

    return (
        math.log1p(len(words)),
        math.log1p(len(set(words))),
        math.log(size / n),
        short / n,
        math.sqrt(sum(map(eq, words, words[1:])) / n),
        share(SYMBOLS),
        share(UPPER, 1),
        share(DIGITS),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and FEATURES of each whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t) for t in texts_of(batch)], dtype=float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *FEATURES]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{f} double" for f in FEATURES)
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian by its mean and the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    def log_density(self) -> Column:
        """Log of prior times density, as a column over FEATURES."""
        centred = [F.col(f) - float(m) for f, m in zip(FEATURES, self.mean)]
        squares = [
            F.pow(reduce(add, [c * float(w) for c, w in zip(centred[: i + 1], row)]), 2.0)
            for i, row in enumerate(self.inverse_factor)
        ]
        return F.lit(self.log_weight) - reduce(add, squares) / 2


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> tuple[ClassDensity, ClassDensity]:
    """Densities of the classes 0 and 1 from rows of ``quality`` and FEATURES.

    Two rows of sums reach the driver. ``shrinkage`` is the weight of the pooled
    diagonal. A class without rows gets the pooled mean and spread, so that only the
    prior speaks; no rows at all give every document 0.5.
    """
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    sums = labelled.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(f) for f in FEATURES]).alias("total"),
        F.array(*[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]).alias("products"),
    )
    d = len(FEATURES)
    moments = {k: (0, np.zeros(d), np.zeros((d, d))) for k in (0, 1)}
    for row in sums.collect():
        products = np.zeros((d, d))
        for (i, j), value in zip(pairs, row.products):
            products[i, j] = products[j, i] = value
        moments[row.quality] = (row.n, np.array(row.total), products)
    n_all, total_all, products_all = (moments[0][i] + moments[1][i] for i in range(3))

    def spread(n, total, products):
        mean = total / max(n, 1)
        return mean, products / max(n, 1) - np.outer(mean, mean)

    mean_all, cov_all = spread(n_all, total_all, products_all)
    pooled = np.diag(np.diag(cov_all)) + 1e-4 * np.eye(d)
    densities = []
    for n, total, products in (moments[0], moments[1]):
        mean, cov = spread(n, total, products) if n else (mean_all, pooled)
        factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * pooled)
        weight = math.log((n + 1) / (n_all + 2)) - float(np.log(np.diag(factor)).sum())
        densities.append(ClassDensity(mean, np.linalg.inv(factor), weight))
    return densities[0], densities[1]


def score(features: DataFrame, densities: tuple[ClassDensity, ClassDensity], threshold: float = 0.7) -> DataFrame:
    """``features`` with score (0 to 1) and predicted (1 from ``threshold`` on)."""
    bad, good = densities
    margin = good.log_density() - bad.log_density()
    # beyond +-500 the posterior is 0 or 1 in a double
    bounded = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), margin))
    return features.withColumn("score", 1 / (1 + F.exp(-bounded))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def classify(docs: DataFrame, labels: DataFrame, held_out: Column, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other columns are
    ignored. ``held_out`` is a condition on doc_id; labels of those rows are never
    learned from. ``store`` keeps the statistics, which are read for fitting and for
    scoring. Missing and empty texts count as texts without words and are scored like any
    other. Labels other than 0 and 1 are ignored, as are those without a document;
    contradicting labels of one id count as bad. Documents without an id are scored
    and not learned from.
    """
    features = store(document_statistics(docs), "document-statistics")
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    densities = fit(features.where(~held_out).join(known, "doc_id"))
    return score(features, densities).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"
    )
