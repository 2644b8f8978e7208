"""Hand-made cases for the operators whose semantics are easy to get wrong.

Each case builds a few rows (including odd ones: touching, nested, identical and
zero-length intervals, repeated keys, nulls) and compares with the answer worked
out by hand or by a brute-force Python version of the rule.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.functions import bit_positions, clean_label, day_number
from cohortlens.operators import pathways as pw
from cohortlens.operators.distributions import TAR_PERCENTILES, time_distribution
from cohortlens.operators.eras import collapse_eras
from cohortlens.operators.incidence import time_at_risk
from cohortlens.operators.pathway_reports import prefix_prune, prefix_prune_stratified, prefix_tree, tree_with_shares
from cohortlens.operators.scans import Scan, blocked_scan, ordered_row_number
from cohortlens.sources import latest_version

D0 = dt.date(2010, 1, 1)


def d(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


# ------------------------------------------------------------------ scans


def test_blocked_scan_matches_plain_window(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 4), rng.randint(0, 200), rng.randint(-5, 9)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k INT, pos INT, v INT")
    scans = [
        Scan("max_before", "max", F.col("v"), "before"),
        Scan("sum_through", "sum", F.col("v"), "through"),
        Scan("min_after", "min", F.col("v"), "after"),
        Scan("max_from", "max", F.col("v"), "from"),
    ]
    got = blocked_scan(df, ["k"], F.col("pos"), scans, block_size=16)
    w = Window.partitionBy("k").orderBy("pos")
    want = df.select(
        "*",
        F.max("v").over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("max_before"),
        F.sum("v").over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("sum_through"),
        F.min("v").over(w.rangeBetween(1, Window.unboundedFollowing)).alias("min_after"),
        F.max("v").over(w.rangeBetween(0, Window.unboundedFollowing)).alias("max_from"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ordered_row_number_is_contiguous(spark):
    # most rows are equally frequent, as pruned paths are
    rows = [(k, 7 if i % 5 else i, f"path {i:03}") for k in (1, 2, None) for i in range(150)]
    df = spark.createDataFrame(rows, "k INT, n INT, tie STRING").repartition(7)
    order = [F.col("n").desc(), F.col("tie").asc()]
    for keys in (["k"], []):
        got = ordered_row_number(df.where("k is null or k > 0"), keys, order, "rn").collect()
        groups = defaultdict(list)
        for r in got:
            groups[r.k if keys else 0].append((-r.n, r.tie, r.rn))
        for numbered in groups.values():
            ordered = sorted(numbered)
            if not keys:  # equal rows of the three groups share their places
                assert sorted(rn for *_, rn in numbered) == list(range(1, len(rows) + 1))
            else:
                assert [rn for *_, rn in ordered] == list(range(1, 151))


# ------------------------------------------------------------------ versions


def test_latest_version_keeps_last_load_and_drops_copies(spark):
    rows = [
        (1, "a", dt.datetime(2020, 1, 1)),
        (1, "a", dt.datetime(2020, 1, 1)),   # exact copy
        (1, "b", dt.datetime(2021, 1, 1)),   # corrected later
        (2, None, dt.datetime(2020, 5, 1)),  # null payload kept
    ]
    df = spark.createDataFrame(rows, "id BIGINT, v STRING, etl_loaded_at TIMESTAMP")
    got = sorted((r.id, r.v) for r in latest_version(df, "id").collect())
    assert got == [(1, "b"), (2, None)]


# ------------------------------------------------------------------ eras


def brute_eras(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Closed intervals merged when they overlap or touch (start on another's end day)."""
    out: list[list[int]] = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [tuple(x) for x in out]


def test_collapse_eras_touching_nested_identical_zero_length(spark):
    iv = [(0, 5), (5, 9), (2, 3), (2, 3), (11, 11), (12, 20), (30, 30), (30, 30)]
    df = spark.createDataFrame([(1, d(s), d(e)) for s, e in iv], "pid INT, s DATE, e DATE")
    got = sorted(
        ((r.era_start_date - D0).days, (r.era_end_date - D0).days)
        for r in collapse_eras(df, ["pid"], "s", "e").collect()
    )
    assert got == brute_eras(iv) == [(0, 9), (11, 11), (12, 20), (30, 30)]


def test_collapse_eras_random_against_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for pid in range(5):
        for _ in range(30):
            s = rng.randint(0, 300)
            rows.append((pid, s, s + rng.choice([0, 0, 1, 3, 10, 40])))
    df = spark.createDataFrame([(p, d(s), d(e)) for p, s, e in rows], "pid INT, s DATE, e DATE")
    got = sorted(
        (r.pid, (r.era_start_date - D0).days, (r.era_end_date - D0).days)
        for r in collapse_eras(df, ["pid"], "s", "e").collect()
    )
    want = sorted((p, s, e) for p in range(5) for s, e in brute_eras([(s, e) for q, s, e in rows if q == p]))
    assert got == want


def _period_events(spark, rows):
    return spark.createDataFrame(
        [(sid, d(0), d(500), idx, d(s), d(e)) for sid, idx, s, e in rows],
        "subject_id BIGINT, target_start DATE, target_end DATE, cohort_index INT, event_start DATE, event_end DATE",
    )


def test_pathway_eras_lose_the_touching_follower(spark):
    # half-open [1,5) and [5,9): the second interval is not merged and not kept
    ev = _period_events(spark, [(1, 0, 1, 5), (1, 0, 5, 9), (2, 0, 1, 6), (2, 0, 3, 8), (2, 0, 3, 8)])
    got = sorted(
        (r.subject_id, (r.era_start - D0).days, (r.era_end - D0).days) for r in pw.pathway_eras(ev).collect()
    )
    assert got == [(1, 1, 5), (2, 1, 8)]


def test_collapse_close_dates_chains_transitively(spark):
    # dates 10, 12, 14 chain with window 3 (gap 2 < 3); 17 is 3 after 14, a new group
    ev = _period_events(spark, [(1, 0, 10, 12), (1, 1, 14, 17)])
    got = sorted(
        (r.cohort_index, (r.event_start - D0).days, (r.event_end - D0).days)
        for r in pw.collapse_close_dates(ev, 3).collect()
    )
    # first event collapses to one day and is widened to [10, 11)
    assert got == [(0, 10, 11), (1, 10, 17)]


def test_collapse_close_dates_window_zero_is_identity(spark):
    ev = _period_events(spark, [(1, 0, 10, 11), (1, 1, 11, 12)])
    assert pw.collapse_close_dates(ev, 0).collect() == ev.collect()


# ------------------------------------------------------------------ segments and repeats


def test_timeline_segments_are_disjoint_with_combined_masks(spark):
    eras = spark.createDataFrame(
        [(1, 0, d(0), d(10)), (1, 1, d(5), d(15)), (1, 2, d(20), d(25))],
        "subject_id BIGINT, cohort_index INT, era_start DATE, era_end DATE",
    )
    got = sorted(
        ((r.segment_start - D0).days, (r.segment_end - D0).days, r.combo_id)
        for r in pw.timeline_segments(eras).collect()
    )
    assert got == [(0, 5, 1), (5, 10, 3), (10, 15, 2), (20, 25, 4)]


def _combos(spark, seq):
    return spark.createDataFrame(
        [(1, c, d(10 * i), d(10 * i + 5)) for i, c in enumerate(seq)],
        "subject_id BIGINT, combo_id BIGINT, segment_start DATE, segment_end DATE",
    )


def test_drop_repeats_with_and_without_repeats(spark):
    seq = [1, 1, 2, 1, 4, 2]
    kept = pw.drop_repeats(_combos(spark, seq), allow_repeats=True).orderBy("ordinal").collect()
    assert [(r.ordinal, r.combo_id) for r in kept] == [(1, 1), (2, 2), (3, 1), (4, 4), (5, 2)]
    once = pw.drop_repeats(_combos(spark, seq), allow_repeats=False).orderBy("ordinal").collect()
    assert [(r.ordinal, r.combo_id) for r in once] == [(1, 1), (2, 2), (3, 4)]


# ------------------------------------------------------------------ combinations and labels


def test_combo_names_cover_every_subset_in_bit_order(spark):
    idx = spark.createDataFrame(
        [(10 + i, i, 1 << i, name) for i, name in enumerate(["A", "B", "C"])],
        "cohort_definition_id INT, cohort_index INT, powered_index BIGINT, label STRING",
    )
    got = {r.combo_id: (r.id_combos, r.combo_name) for r in pw.combo_names(idx).collect()}
    assert len(got) == 7
    assert got[5] == ("1+4", "A+C")
    assert got[7] == ("1+2+4", "A+B+C")


def test_bit_positions(spark):
    df = spark.createDataFrame([(0,), (1,), (6,), (1 << 40 | 3,)], "m BIGINT")
    got = [r.p for r in df.select(bit_positions("m").alias("p")).collect()]
    assert got == [[], [0], [1, 2], [0, 1, 40]]


def test_clean_label_first_prefix_and_first_closing_bracket(spark):
    df = spark.createDataFrame([("XS_CHD_&Excluding_HF%",), ("XS_A_&x%_&y%_XS_",), (None,)], "n STRING")
    got = [r.c for r in df.select(clean_label("n", "XS_").alias("c")).collect()]
    assert got == ["CHD (Excluding HF)", "A (x) (y% XS ", None]


# ------------------------------------------------------------------ pruning


def test_prefix_prune_cuts_to_supported_prefix_and_merges(spark):
    steps = ["step_%d" % i for i in range(1, 11)]
    schema = "target_cohort_id INT, " + ", ".join(f"{s} BIGINT" for s in steps) + ", count_value BIGINT"

    def path(count, *combo):
        return (1, *combo, *([None] * (10 - len(combo))), count)

    paths = spark.createDataFrame(
        [path(4, 1, 2), path(3, 1, 4), path(2, 2), path(6, 2, 1, 1)], schema
    )
    got = sorted(
        (tuple(v for v in (r[s] for s in steps) if v is not None), r.count_value)
        for r in prefix_prune(prefix_tree(paths, 5), 1).collect()
    )
    # prefix (1) has 7, (1,2) 4 and (1,4) 3 are cut: both become (1) with 7;
    # (2) has 8, (2,1) and (2,1,1) have 6; the bare (2) path keeps its 2
    assert got == [((1,), 7), ((2,), 2), ((2, 1, 1), 6)]


def test_trees_of_paths_match_plain_python(spark):
    rng = random.Random(18)
    steps = ["step_%d" % i for i in range(1, 11)]
    rows = [(rng.choice([2001, 2002]), rng.choice("ab"), tuple(rng.choices([1, 2, 4], [5, 2, 1], k=rng.randrange(1, 11))), rng.randrange(1, 4))
            for _ in range(300)]
    schema = "year INT, age_group STRING, " + ", ".join(f"{s} BIGINT" for s in steps) + ", count_value BIGINT"
    paths = spark.createDataFrame([(y, a, *p, *([None] * (10 - len(p))), n) for y, a, p, n in rows], schema)
    support = defaultdict(int)
    for _, _, path, n in rows:
        for k in range(1, len(path) + 1):
            support[path[:k]] += n
    nodes = {path: n for path, n in support.items() if n >= 9}
    ends, by_year = defaultdict(int), defaultdict(int)
    for year, _, path, n in rows:
        kept = max((path[:k] for k in range(1, len(path) + 1) if path[:k] in nodes), key=len, default=None)
        if kept:
            ends[kept] += n
            by_year[year, kept] += n
    stats = spark.createDataFrame([(1000,)], "pathways_count BIGINT")
    got = {tuple(r.path): r for r in tree_with_shares(prefix_tree(paths, 9), stats).collect()}
    assert {path: (r.depth, r.subject_count, r.end_count) for path, r in got.items()} == {p: (len(p), n, ends[p]) for p, n in nodes.items()}
    assert all(r.parent_share == r.subject_count / nodes.get(path[:-1], 1000) for path, r in got.items())
    pruned = prefix_prune_stratified(prefix_tree(paths, 9, ("year", "age_group")), ["year"]).collect()
    assert {(r.year, tuple(r[s] for s in steps if r[s])): r.count_value for r in pruned} == {k: n for k, n in by_year.items() if n >= 5}


# ------------------------------------------------------------------ follow-up and distributions


def test_time_at_risk_case_on_index_day_and_tie_with_end(spark):
    rows = [
        # outcome on the index day: a case with 1 day at risk
        (1, 2, 1, d(10), d(30), d(9), d(0), d(100), d(10)),
        # outcome on the cohort end day: the case wins the tie
        (1, 2, 2, d(10), d(30), d(9), d(0), d(100), d(30)),
        # no outcome: follow-up ends at the earlier of op end and cohort end
        (1, 2, 3, d(10), d(30), d(9), d(0), d(20), None),
        # outcome after the end: not a case
        (1, 2, 4, d(10), d(30), d(9), d(0), d(100), d(31)),
    ]
    pop = spark.createDataFrame(
        rows,
        "target_id INT, outcome_id INT, subject_id BIGINT, cohort_start_date DATE, cohort_end_date DATE, "
        "adjusted_start DATE, op_start DATE, op_end DATE, first_outcome DATE",
    )
    got = sorted((r.subject_id, r.time_at_risk, r.is_case) for r in time_at_risk(pop).collect())
    assert got == [(1, 1, 1), (2, 21, 1), (3, 11, 0), (4, 21, 0)]


def _disc(values, q):
    """Smallest value whose cumulative count reaches q percent of the total."""
    values = sorted(values)
    for i, v in enumerate(values, start=1):
        if i * 100 >= q * len(values):
            return v


def test_time_distribution_percentiles_against_brute_force(spark):
    rng = random.Random(11)
    vals = [rng.randint(1, 60) for _ in range(37)] + [5]
    rows = [(1, 2, 1, "Age", v, int(v % 3 == 0)) for v in vals]
    df = spark.createDataFrame(
        rows, "target_id INT, outcome_id INT, strata_sequence INT, strata_name STRING, time_at_risk INT, is_case INT"
    )
    r = time_distribution(df, "TAR", double_all=False).collect()[0]
    assert r.total == len(vals)
    assert r.min_value == min(vals) and r.max_value == max(vals)
    for name, q in TAR_PERCENTILES:
        assert r[name] == _disc(vals, q), name
    mean = sum(vals) / len(vals)
    assert r.avg_value == float(int(mean + 0.5))
    sd = (sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) ** 0.5
    assert abs(r.std_dev - round(sd)) <= 1e-9


def test_time_distribution_single_value_has_zero_spread(spark):
    df = spark.createDataFrame(
        [(1, 2, 1, "Age", 7, 1)],
        "target_id INT, outcome_id INT, strata_sequence INT, strata_name STRING, time_at_risk INT, is_case INT",
    )
    r = time_distribution(df, "TTO", cases_only=True, double_all=False).collect()[0]
    assert (r.total, r.std_dev, r.median_value) == (1, 0.0, 7)


def test_day_number_round_trip(spark):
    df = spark.createDataFrame([(d(0),), (dt.date(1996, 2, 29),)], "x DATE")
    got = [r.n for r in df.select(day_number("x").alias("n")).collect()]
    assert got == [(d(0) - dt.date(1970, 1, 1)).days, (dt.date(1996, 2, 29) - dt.date(1970, 1, 1)).days]
