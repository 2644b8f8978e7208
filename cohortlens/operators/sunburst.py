"""Ring-chart (sunburst) geometry for pruned pathways.

Each path gets a row number by descending count; each of its first steps (at
most three) becomes a ring; a combination step is split into one slice per
member cohort. Cumulative shares along the ring are skew-safe blocked scans over
the row number, so no ring is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.pathways import N_STEPS
from cohortlens.operators.scans import Scan, blocked_scan, ordered_row_number

MAX_RINGS = 3
MIN_SHARE = 0.005
PATHS_PER_BLOCK = 1024


def sunburst_layout(
    paths: DataFrame,
    parts: DataFrame,
    group_keys: list[str],
    tie_order: list[Column],
    step_prefix: str = "step_",
) -> DataFrame:
    """Slices (rn, step, part) with share and ring coordinates, per group.

    ``paths`` holds ``group_keys``, combination ids ``{step_prefix}1..10`` and
    count_value; ``parts`` is ``combo_parts`` (combo_id, label, part, size).
    rn orders paths by count descending, then ``tie_order``. Rings go to the
    deepest non-null step of any path of the group, at most three. Slices with
    share <= 0.005 are dropped except on the first ring. Per ring, ymax is the
    running sum of first-part shares up to the path and ymin the same sum over
    earlier paths; xmin/xmax place the part inside its ring.
    """
    steps = [F.col(f"{step_prefix}{i}") for i in range(1, N_STEPS + 1)]
    numbered = ordered_row_number(paths, group_keys, [F.col("count_value").desc(), *tie_order], "rn")
    deepest = F.size(F.filter(F.array(*steps), lambda x: x.isNotNull()))
    per_group = paths.groupBy(*group_keys).agg(
        F.least(F.max(deepest), F.lit(MAX_RINGS)).alias("_rings"),
        F.sum("count_value").alias("_total"),
    )
    joined = numbered.join(per_group, group_keys) if group_keys else numbered.crossJoin(per_group)
    long = joined.select(
        *group_keys, "rn", "count_value", "_rings", "_total",
        F.posexplode(F.slice(F.array(*steps), 1, MAX_RINGS)).alias("_k", "combo_id"),
    ).withColumn("step", (F.col("_k") + 1).cast("int")).where(F.col("step") <= F.col("_rings"))

    slices = parts.select("combo_id", "label", "part", "size")
    sliced = long.join(slices, "combo_id", "left").select(
        *group_keys, "rn", "step", "combo_id", "count_value", "_total",
        F.coalesce("part", F.lit(1)).cast("int").alias("part"),
        F.coalesce("size", F.lit(1)).cast("int").alias("size"),
        F.coalesce("label", F.lit("")).alias("name"),
    )
    share = F.col("count_value") / F.col("_total")
    kept = sliced.withColumn("share", share).where((F.col("share") > MIN_SHARE) | (F.col("step") == 1))
    first_part = F.when(F.col("part") == 1, F.col("share")).otherwise(F.lit(0.0))
    scanned = blocked_scan(
        kept, [*group_keys, "step"], F.col("rn"),
        [Scan("ymax", "sum", first_part, "through"), Scan("ymin", "sum", first_part, "before")],
        block_size=PATHS_PER_BLOCK,
    )
    size = F.col("size").cast("double")
    return scanned.select(
        *group_keys,
        F.col("rn").cast("int"), "step", "part", "combo_id", "name", "share",
        F.col("ymin").cast("double"), F.col("ymax").cast("double"),
        (F.col("step") + F.col("part") / size - 1 / size).alias("xmin"),
        (F.col("step") + F.col("part") / size).alias("xmax"),
    )
