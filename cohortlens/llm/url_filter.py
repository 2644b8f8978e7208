"""URL rules by host and path, looked up in a cascade of Bloom filters.

The first filter holds the listed keys. Of all other keys that the corpus can ask for,
some pass it by accident; the second filter holds those. Listed keys that pass the
second by accident go into a third, and so on until none is left. For every key of the
corpus the level at which it first fails then tells exactly whether it is listed, from
a few bits per listed key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import UPPER


@dataclass(frozen=True)
class Rule:
    """Applies to a host with its subdomains and to paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first :// up to the path, query or fragment, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Every host and path prefix of the url that has the shape of a rule, as an array of keys."""
    labels = F.split(host, r"\.")
    keys = []
    for n_labels, n_letters in sorted({(r.host.count(".") + 1, len(r.path)) for r in rules}):
        domain = F.array_join(F.slice(labels, -n_labels, n_labels), ".")
        fits = (F.size(labels) >= n_labels) & (F.length(path) >= n_letters)
        keys.append(F.when(fits, F.concat(domain, F.substring(path, 1, n_letters))))
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


@dataclass(frozen=True)
class BloomLevel:
    """One filter: 64-bit words of a bit array and how keys are hashed into it."""

    level: int
    bits: int
    hashes: int
    words: tuple[int, ...] = ()

    def positions(self, key: Column) -> list[Column]:
        # the level comes first, so that keys which meet in one level part in the next
        start = F.pmod(F.xxhash64(F.lit(2 * self.level), key), F.lit(self.bits))
        step = F.pmod(F.xxhash64(F.lit(2 * self.level + 1), key), F.lit(self.bits))
        return [(start + step * i) % self.bits for i in range(self.hashes)]

    def filled(self, keys: DataFrame) -> BloomLevel:
        """The filter that holds ``keys``. Its words reach the driver: some bits per key it holds."""
        bit = keys.select(F.explode(F.array(*self.positions(F.col("key")))).alias("bit"))
        rows = (
            bit.groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
            .collect()
        )
        words = [0] * (self.bits // 64 + 1)
        for row in rows:
            words[row.word] = row.value
        return BloomLevel(self.level, self.bits, self.hashes, tuple(words))

    def may_hold(self, key: Column) -> Column:
        # a constant, folded once when the query is planned
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [
            F.getbit(F.element_at(words, (F.shiftright(p, 6) + 1).cast("int")), (p % 64).cast("int")) == 1
            for p in self.positions(key)
        ]
        return reduce(and_, tests)


def sized_level(level: int, n_keys: int, false_positives: float) -> BloomLevel:
    hashes = max(1, round(-math.log2(false_positives)))
    return BloomLevel(level, max(64, math.ceil(n_keys * hashes / math.log(2))), hashes)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for the keys that the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            # failing an odd level means not listed, failing an even one means listed
            answer = F.when(level.may_hold(key), answer).otherwise(F.lit(level.level % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> BloomCascade:
    """A cascade that tells the keys of ``listed`` from all others of ``universe`` (column key each).

    The first filter is sized so that about as many other keys pass it as there are
    listed keys; the later ones halve what is left. Neither table needs distinct keys.
    """
    inside = listed.select("key").distinct()
    outside = store(universe.select("key").distinct().join(inside, "key", "left_anti"), "url-keys")
    n_inside, n_outside = inside.count(), outside.count()
    false_positives = min(0.5, max(n_inside, 1) / max(n_outside, 1))
    levels: list[BloomLevel] = []
    held, others, n_held = inside, outside, n_inside
    while n_held:
        level = sized_level(len(levels), n_held, false_positives).filled(held)
        levels.append(level)
        held, others = store(others.where(level.may_hold(F.col("key"))), "url-keys"), held
        n_held, false_positives = held.count(), 0.5
    return BloomCascade(tuple(levels))


def judge_urls(
    pages: DataFrame, rules: list[Rule], store: Callable[[DataFrame, str], DataFrame], otherwise: str = "allow"
) -> DataFrame:
    """One row per page: page_id, host, path, rule (host and path, or null), verdict.

    ``pages`` needs page_id and url; other columns are ignored. The longest rule that
    fits decides; ``otherwise`` is the verdict where none does, as for missing urls and
    those without ``://``, whose host and path are empty. Repeated rows are judged alike.
    Of two rules for the same host and path, a block counts.
    """
    spark: SparkSession = pages.sparkSession
    url = F.col("url").cast("string")
    places = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "keys", rule_keys(F.col("host"), F.col("path"), rules)
    )

    def key_table(keys: list[str]) -> DataFrame:
        return spark.createDataFrame([(k,) for k in keys], "key string")

    listed = key_table([r.key for r in rules])
    universe = places.select(F.explode("keys").alias("key"))
    any_rule = build_cascade(listed, universe, store)
    blocking = build_cascade(key_table([r.key for r in rules if r.verdict == "block"]), listed, store)
    longest = F.array_max(
        F.transform(
            F.filter("keys", any_rule.holds),
            lambda key: F.struct(F.length(key).alias("length"), key.alias("key")),
        )
    )["key"]
    return places.withColumn("rule", longest).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNull(), otherwise)
        .when(blocking.holds(F.col("rule")), "block")
        .otherwise("allow")
        .alias("verdict"),
    )
