"""Small-cell protection and readable reports of pathways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import bit_positions, plain_decimal
from cohortlens.operators.pathways import N_STEPS, STEP_COLS, combo_label, combo_members
from cohortlens.operators.scans import Scan, blocked_scan

# minimum count of a stratified report row, fixed by the study's reporting rules
STRATIFIED_MIN_COUNT = 5


def prefix_tree(paths: DataFrame, min_cell_count: int, strata: tuple[str, ...] = ()) -> DataFrame:
    """All paths as one tree of shared beginnings, without those that too few subjects share.

    A node is a beginning (``path``, an array of steps) of the paths of at least
    ``min_cell_count`` subjects, counted over all ``strata``. Returns, per node and stratum,
    subject_count and end_count: the subjects whose path ends in the node, because it stops
    there or goes on in a way too rare for a node. end_count thus gives each path cut back
    to its longest supported beginning.
    """
    steps = F.array_compact(F.array(*STEP_COLS))
    begins = F.transform(F.sequence(F.lit(1), F.size("steps")), lambda n: F.slice("steps", 1, n))
    nodes = (
        paths.select(*strata, "count_value", steps.alias("steps"))
        .where(F.size("steps") > 0)
        .select(*strata, "count_value", F.explode(begins).alias("path"))
        .groupBy(*strata, "path")
        .agg(F.sum("count_value").alias("n"))
    )
    if strata:
        total = nodes.groupBy("path").agg(F.sum("n").alias("total")).where(F.col("total") >= min_cell_count)
        nodes = nodes.join(total, "path", "left_semi")
    else:
        nodes = nodes.where(F.col("n") >= min_cell_count)
    # each node also tells its parent how many subjects go on to it
    none, parent = F.lit(0).cast("bigint"), F.slice("path", 1, F.size("path") - 1)
    told = F.array(
        F.struct(F.col("path"), F.col("n"), none.alias("onward")), F.struct(parent.alias("path"), none.alias("n"), F.col("n").alias("onward"))
    )
    return (
        nodes.select(*strata, F.inline(told))
        .where(F.size("path") > 0)
        .groupBy(*strata, "path")
        .agg(F.sum("n").alias("subject_count"), (F.sum("n") - F.sum("onward")).alias("end_count"))
    )


def _steps(path: str) -> list[Column]:
    return [F.get(path, F.lit(i)).alias(step) for i, step in enumerate(STEP_COLS)]


def prefix_prune(tree: DataFrame, target_id: int) -> DataFrame:
    """Paths cut back to beginnings that enough subjects share, from the tree of all paths."""
    return tree.where(F.col("end_count") > 0).select(
        F.lit(target_id).cast("int").alias("target_cohort_id"), *_steps("path"), F.col("end_count").alias("count_value")
    )


def prefix_prune_stratified(tree: DataFrame, by: list[str]) -> DataFrame:
    """Cut back paths by ``by`` (year and/or age_group), from the tree with both; rows >= 5 kept."""
    merged = tree.groupBy(*by, "path").agg(F.sum("end_count").alias("count_value"))
    return merged.where(F.col("count_value") >= STRATIFIED_MIN_COUNT).select(*by, *_steps("path"), "count_value")


def tree_with_shares(tree: DataFrame, stats: DataFrame) -> DataFrame:
    """Nodes with their depth and their share of the node above, or of all subjects with a path."""
    above = tree.select(F.col("path").alias("parent"), F.col("subject_count").alias("of"))
    parent = F.slice("path", 1, F.size("path") - 1)
    nodes = tree.withColumn("parent", parent).join(above, "parent", "left").crossJoin(
        F.broadcast(stats.select("pathways_count"))  # one row
    )
    share = F.col("subject_count") / F.coalesce("of", "pathways_count")
    return nodes.select("path", F.size("path").alias("depth"), "subject_count", "end_count", share.alias("parent_share"))


def _with_members(df: DataFrame, members: DataFrame) -> DataFrame:
    # members is one row built from the settings-sized index map
    return df.crossJoin(F.broadcast(members))


def pathway_report(pruned: DataFrame, members: DataFrame, stats: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Step names, joined path text and share of the target cohort per pruned path.

    ``members`` is ``index_members`` of the event cohort index; ``stats`` the one
    row of ``pathway_stats``. cohort_rate = 100 * count / target rows rounded
    half-up to 3 decimals, in plain decimal text followed by ' %'.
    """
    df = _with_members(pruned, members).crossJoin(
        F.broadcast(stats.select("target_cohort_count"))
    )
    names = [
        F.coalesce(combo_label(F.col(f"step_{i}"), F.col("members")), F.lit("")).alias(f"name_{i}")
        for i in range(1, N_STEPS + 1)
    ]
    df = df.select("*", *names)
    final = F.array_join(
        F.filter(F.array(*[F.col(f"name_{i}") for i in range(1, N_STEPS + 1)]), lambda x: x != ""), " -> "
    )
    share = F.try_divide(
        F.col("count_value").cast("decimal(20,0)") * F.lit(100), F.col("target_cohort_count").cast("decimal(20,0)")
    )
    rate = F.concat(plain_decimal(F.round(share, 3)), F.lit(" %"))
    cols = [
        "target_cohort_id",
        *[F.col(f"name_{i}").alias(f"step_{i}") for i in range(1, N_STEPS + 1)],
        final.alias("final_combo"),
        "count_value",
        rate.alias("cohort_rate"),
    ]
    if keep_ids:
        cols += [F.col(f"step_{i}").alias(f"id_{i}") for i in range(1, N_STEPS + 1)]
    return df.select(*cols)


def top_pathways(report: DataFrame, n: int = 20) -> DataFrame:
    """Report rows whose rank by count (1 + rows with a larger count) is at most ``n``; ties kept.

    Ranks come from the table of distinct counts (a running sum over it), not
    from a global sort of the report.
    """
    freq = report.groupBy("count_value").agg(F.count(F.lit(1)).alias("_k"))
    ranked = blocked_scan(
        freq, [], -F.col("count_value"), [Scan("_larger", "sum", F.col("_k"), "before")], block_size=1024
    ).select("count_value", (F.col("_larger") + 1).cast("int").alias("rank_value"))
    return report.join(ranked.where(F.col("rank_value") <= n), "count_value").select(
        "final_combo", "count_value", "cohort_rate", "rank_value"
    )


def decompose_combo(events: DataFrame) -> DataFrame:
    """One row per set bit of each distinct combination id (bit positions from 0)."""
    combos = events.select("combo_id").where(F.col("combo_id").isNotNull()).distinct()
    return combos.select("combo_id", F.explode(bit_positions("combo_id")).alias("bit_position"))


def combo_parts(pruned: DataFrame, members: DataFrame) -> DataFrame:
    """Member cohorts of every combination used in the pruned paths.

    part = rank of the member's cohort id within the combination (from 1),
    size = number of members, min_cohort_id = smallest member id.
    """
    combos = (
        pruned.select(F.explode(F.array(*STEP_COLS)).alias("combo_id"))
        .where(F.col("combo_id").isNotNull())
        .distinct()
    )
    df = _with_members(combos, members)
    chosen = F.array_sort(
        F.transform(
            combo_members(F.col("combo_id"), F.col("members")),
            lambda m: F.struct(m["cohort_definition_id"].alias("id"), m["label"].alias("label")),
        )
    )
    df = df.select("combo_id", chosen.alias("_m"))
    return df.select(
        "combo_id",
        F.posexplode("_m").alias("_pos", "_member"),
        F.size("_m").alias("size"),
        F.col("_m")[0]["id"].alias("min_cohort_id"),
    ).select(
        "combo_id",
        F.col("_member.id").cast("int").alias("cohort_definition_id"),
        F.col("_member.label").alias("label"),
        (F.col("_pos") + 1).cast("int").alias("part"),
        F.col("size").cast("int"),
        F.col("min_cohort_id").cast("int"),
    )
