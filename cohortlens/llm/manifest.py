"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are the leaves of one tree per group, in the order of their ids; the roots of the
groups, in the order of the groups, are the leaves of a last tree. A row's place in its
tree is the number of smaller ids of its group. It is read from a compressed bitmap of the
group's ids whose running counts (popcounts) tell how many ids lie before each word of 64,
so rows are never sorted. Each level then puts the digests of a run side by side by slot.

Digests are lowercase hexadecimal SHA-256, of the joined text of what goes into them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 8
RUN_BITS = 3
# bits of an id below its word of 64 ids, and below the two coarser parts of the directory: no
# part has more than 2^20 entries, however ids are spread
WORD, BLOCK, REGION = 6, 25, 44
PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def field(column: Column) -> Column:
    """A value as ``byte count:value``, a missing one as ``-``."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def group_key(column: str) -> Column:
    """The group as text that is never missing and sorts a missing group first, others bytewise."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def leaves(docs: DataFrame, id_column: str, group: str, columns: list[str]) -> DataFrame:
    """id, tree (its group) and leaf, the digest of ``columns`` in this order, of every row."""
    return docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        group_key(group).alias("tree"),
        digest(F.concat(*(field(F.col(c)) for c in columns))).alias("leaf"),
    )


# ------------------------------------------------------------------ bitmap index


def bitmap_index(rows: DataFrame) -> DataFrame:
    """tree, word, bits, before and size: the ids of each tree as words of a bitmap.

    Only words with an id are kept. ``before`` counts the tree's ids in earlier words, ``size``
    all of them.
    Repeated ids count once; rows without an id are left out.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("id").bitwiseAND(63).cast("int"))
    words = rows.where("id is not null").groupBy("tree", F.shiftright("id", WORD).alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    words = words.select(
        "*", F.bit_count("bits").cast("bigint").alias("n"),
        F.shiftright("word", BLOCK - WORD).alias("block"), F.shiftright("word", REGION - WORD).alias("region"),
    )

    def running(counts: DataFrame, within: list[str], position: str, name: str) -> DataFrame:
        earlier = Window.partitionBy("tree", *within).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn(name, F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    blocks = words.groupBy("tree", "region", "block").agg(F.sum("n").alias("n"))
    regions = running(blocks.groupBy("tree", "region").agg(F.sum("n").alias("n")), [], "region", "in_regions")
    regions = regions.withColumn("size", F.sum("n").over(Window.partitionBy("tree"))).drop("n")
    directory = running(blocks, ["region"], "block", "in_blocks").drop("n").join(regions, ["tree", "region"])
    return running(words, ["block"], "word", "in_words").join(directory.drop("region"), ["tree", "block"]).select(
        "tree", "word", "bits", (F.col("in_regions") + F.col("in_blocks") + F.col("in_words")).alias("before"), "size"
    )


def with_position(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Adds position, the number of smaller ids in the row's tree, and the tree's size; none for ids the index lacks."""
    bit = F.col("id").bitwiseAND(63).cast("int")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))
    known = F.call_function("getbit", F.col("bits"), bit) == 1
    position = F.when(known, F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower)))
    return rows.withColumn("word", F.shiftright("id", WORD)).join(index, ["tree", "word"], "left").select(
        *rows.columns, position.alias("position"), "size"
    )


# ------------------------------------------------------------------ trees


def runs_of(nodes: DataFrame) -> DataFrame:
    """tree, size (nodes of the level in the tree), run and slots: the digests of up to eight consecutive nodes, each in its slot.

    Where several rows share a place, the smallest digest takes the slot.
    """
    slot = F.col("position").bitwiseAND(RUN - 1)
    slots = [F.min(F.when(slot == s, F.col("digest"))).alias(f"slot{s}") for s in range(RUN)]
    runs = nodes.groupBy("tree", "size", F.shiftright("position", RUN_BITS).alias("run")).agg(*slots)
    return runs.select("tree", "size", "run", F.array_compact(F.array(*(f"slot{s}" for s in range(RUN)))).alias("slots"))


def path_upward(slots: Column, position: Column, rest: Column) -> Column:
    """The siblings of the node at ``position`` in its run, then those further up; none above a root."""
    slot = position.bitwiseAND(RUN - 1).cast("int")
    own = F.struct(
        F.array_join(F.slice(slots, F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice(slots, slot + 2, F.lit(RUN)), "").alias("after"),
    )
    return F.when(slots.isNull(), F.array().cast(PATH)).otherwise(F.concat(F.array(own), rest))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda below, run: digest(F.concat(run["before"], below, run["after"])))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""))


def grow(nodes: DataFrame, stored) -> tuple[DataFrame, DataFrame]:
    """Trees of digests over the stored ``nodes`` (tree, size, position from 0, digest), eight to a run.

    Returns the lowest runs (tree, run, slots and path, the siblings from the run to the root)
    and the roots (tree, root). A lone node is its own root and has no run. Each level holds
    an eighth of the one below it; paths are handed down from the roots level by level.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    level, levels, roots = nodes, [], [nodes.where("size = 1")]
    while largest > 1 or not levels:
        runs = stored(runs_of(level.where("size > 1")), "tree-runs")
        level = runs.select(
            "tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("position"),
            digest(F.array_join("slots", "")).alias("digest"),
        )
        levels.append(runs)
        roots.append(level.where("size = 1"))
        largest = -(-largest // RUN)
    paths = levels.pop().withColumn("path", F.array().cast(PATH))
    for runs in reversed(levels):
        above = paths.select("tree", F.col("run").alias("above"), F.col("slots").alias("upper"), F.col("path").alias("rest"))
        paths = runs.withColumn("above", F.shiftright("run", RUN_BITS)).join(above, ["tree", "above"], "left").select(
            "tree", "run", "slots", path_upward(F.col("upper"), F.col("run"), F.col("rest")).alias("path")
        )
    tops = reduce(DataFrame.unionByName, (r.select("tree", "digest") for r in roots))
    # repeated rows may share the only place of a tree
    return paths.select("tree", "run", "slots", "path"), tops.groupBy("tree").agg(F.min("digest").alias("root"))


# ------------------------------------------------------------------ manifest


@dataclass(frozen=True)
class Manifest:
    """What it takes to verify a row.

    index: the bitmaps of ids. runs: the digests of the leaves in runs, with the path from
    each run to the root of its tree. groups: per tree its subroot, the root of all and the
    path between them.
    """

    index: DataFrame
    runs: DataFrame
    groups: DataFrame


def build_manifest(rows: DataFrame, stored) -> Manifest:
    """The manifest of ``leaves``.

    Rows without an id can't be addressed and are left out. Of rows that share group and id,
    the one with the smallest digest is the leaf. ``stored(df, name)`` writes a table to the
    shared folder and reads it back.
    """
    rows = stored(rows, "leaves")
    index = stored(bitmap_index(rows), "id-bitmaps")
    placed = with_position(rows, index).where("position is not null")
    nodes = stored(placed.select("tree", "size", "position", F.col("leaf").alias("digest")), "leaf-nodes")
    runs, subroots = grow(nodes, stored)
    # one row per group
    in_order = Window.orderBy("tree")
    groups = stored(subroots.select(
        "tree", F.col("root").alias("subroot"), (F.row_number().over(in_order) - 1).cast("bigint").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("size"),
    ), "groups")
    tops, root = grow(groups.select(
        F.lit("").alias("tree"), "size", F.col("place").alias("position"), F.col("subroot").alias("digest")
    ), stored)
    path = path_upward(F.col("slots"), F.col("place"), F.col("path"))
    to_root = (
        groups.join(tops, F.shiftright("place", RUN_BITS) == tops["run"], "left")
        .select(groups["tree"], "subroot", path.alias("group_path"))
        .crossJoin(root.select("root"))  # a single row
    )
    return Manifest(index, stored(runs, "leaf-runs"), stored(to_root, "group-paths"))


def verify(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Check ``leaves`` as presented now against a manifest made before; one result per row.

    Returns id, leaf (the one in the manifest), subroot, root, proof_sha256 (digest of the
    siblings from the leaf to the root), folded_root (the root that the presented row leads
    to) and verified. A row whose group or id the manifest lacks has no leaf and is not verified.
    """
    placed = with_position(rows, manifest.index).withColumn("run", F.shiftright("position", RUN_BITS))
    found = placed.join(manifest.runs, ["tree", "run"], "left").join(manifest.groups, "tree", "left")
    in_run = F.get("slots", F.col("position").bitwiseAND(RUN - 1).cast("int"))
    path = F.concat(path_upward(F.col("slots"), F.col("position"), F.col("path")), "group_path")
    known = F.col("position").isNotNull()
    proven = found.select(
        "id", F.col("leaf").alias("presented"), F.when(known, F.coalesce(in_run, "subroot")).alias("leaf"),
        "subroot", "root", F.when(known, path).alias("path"),
    )
    return proven.select(
        "id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("presented"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
