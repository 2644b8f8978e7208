"""Skew-safe ordered scans: running aggregates and row numbers per key.

A plain ``Window.partitionBy(person).orderBy(date)`` sends every row of a person to
one task. In clinical data a few persons hold very long histories, so a person's
timeline can be a large share of a table. These helpers split each key into blocks
of consecutive positions (``block = floor(pos / block_size)``):

1. the running aggregate is computed inside each (key, block) partition;
2. a summary row per (key, block) is aggregated map-side (``groupBy``), and the
   running aggregate over *earlier* (or later) blocks of the key is carried over
   the small summary table (one row per block, bounded by the span of positions
   divided by the block size, not by the number of rows);
3. the carry is joined back on (key, block) and combined with the in-block value.

Frames use range semantics on the integer position: ``before`` (pos' < pos),
``through`` (pos' <= pos), ``after`` (pos' > pos) and ``from`` (pos' >= pos), so
rows sharing a position always get the same value whatever their physical order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.sinks import materialize

# positions per block for day-number positions
DATE_BLOCK_DAYS = 16

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}
_IN_BLOCK = {
    "before": (Window.unboundedPreceding, -1),
    "through": (Window.unboundedPreceding, 0),
    "after": (1, Window.unboundedFollowing),
    "from": (0, Window.unboundedFollowing),
}
_CARRY = {
    "before": (Window.unboundedPreceding, -1),
    "through": (Window.unboundedPreceding, -1),
    "after": (1, Window.unboundedFollowing),
    "from": (1, Window.unboundedFollowing),
}


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``out = how(value)`` over the rows of the key in ``frame``."""

    out: str
    how: str
    value: Column
    frame: str


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "max":
        return F.greatest(a, b)
    if how == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def blocked_scan(
    df: DataFrame,
    keys: list[str],
    pos: Column,
    scans: list[Scan],
    block_size: int = DATE_BLOCK_DAYS,
) -> DataFrame:
    """Add one column per ``Scan``: a running aggregate along integer ``pos`` per ``keys``.

    Key columns must not be null (they are join keys of the carry).
    """
    d = df.withColumn("_pos", pos.cast("bigint"))
    d = d.withColumn("_blk", F.floor(F.col("_pos") / F.lit(block_size)))
    for i, s in enumerate(scans):
        d = d.withColumn(f"_v{i}", s.value)
    part = [*keys, "_blk"]

    w = Window.partitionBy(*part).orderBy("_pos")
    within = [
        _AGG[s.how](f"_v{i}").over(w.rangeBetween(*_IN_BLOCK[s.frame])).alias(f"_in{i}")
        for i, s in enumerate(scans)
    ]

    summary = d.groupBy(*part).agg(*[_AGG[s.how](f"_v{i}").alias(f"_s{i}") for i, s in enumerate(scans)])
    ws = Window.partitionBy(*keys).orderBy("_blk") if keys else Window.orderBy("_blk")
    carry = [
        _AGG[s.how](f"_s{i}").over(ws.rowsBetween(*_CARRY[s.frame])).alias(f"_c{i}")
        for i, s in enumerate(scans)
    ]
    summary = summary.select(*part, *carry)

    out = d.select("*", *within).join(summary, part, "left")
    out = out.select(
        *[F.col(c) for c in df.columns],
        *[_combine(s.how, F.col(f"_in{i}"), F.col(f"_c{i}")).alias(s.out) for i, s in enumerate(scans)],
    )
    return out


def ordered_row_number(df: DataFrame, keys: list[str], order: list[Column], out: str) -> DataFrame:
    """Row number 1..n per ``keys`` in ``order``, over rows of any number per key.

    Rows are sorted into ranges of the whole order. Within a range a row's number is its
    position, and the sizes of the ranges before it, one row each, shift it. The sorted
    rows are written once, so that positions cannot change between the two readings.
    """
    sorted_keys = [F.col(k) for k in keys]
    placed = materialize(
        df.repartitionByRange(*sorted_keys, *order)
        .sortWithinPartitions(*sorted_keys, *order)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    # the upper bits of the id hold the range, the lower ones the position in it
    ranges = placed.groupBy(*keys, F.shiftright("_at", 33).alias("_range")).agg(
        F.count("*").alias("_n"), F.min("_at").alias("_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_range").alias("_part"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.shiftright("_at", 33) == F.col("_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    number = F.col("_at") - F.col("_first") + F.col("_before") + 1
    return placed.join(before, same).select(*df.columns, number.cast("int").alias(out))
