"""Checks of the results that have no SQL statement: chart layout, approximate
summaries and the whole study run.

The layout is compared with a brute-force Python version of its rules; the
approximate queries with their exact counterparts within the stated tolerances;
the study run with the single-stage jobs.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from cohortlens.operators.sunburst import MIN_SHARE, sunburst_layout
from cohortlens.plans import incidence, pathways, study

STEPS = [f"step_{i}" for i in range(1, 11)]


def brute_layout(paths, parts):
    """paths: list of (tie, [combo ids], count); parts: combo -> [(label, part, size)]."""
    ordered = sorted(paths, key=lambda p: (-p[2], p[0]))
    rings = min(3, max(len([c for c in p[1] if c is not None]) for p in paths))
    total = sum(p[2] for p in paths)
    rows = []
    for rn, (_, combos, count) in enumerate(ordered, start=1):
        for k in range(1, rings + 1):
            combo = combos[k - 1] if k - 1 < len(combos) else None
            members = parts.get(combo, [("", 1, 1)]) if combo is not None else [("", 1, 1)]
            for label, part, size in members:
                share = count / total
                if share <= MIN_SHARE and k != 1:
                    continue
                rows.append([rn, k, part, combo, label, share, size])
    out = []
    cum_by_step = defaultdict(list)  # step -> [(rn, cum)]
    for k in range(1, rings + 1):
        cum = 0.0
        for r in sorted((r for r in rows if r[1] == k), key=lambda r: (r[0], r[2])):
            if r[2] == 1:
                cum += r[5]
            cum_by_step[k].append((r[0], cum))
            ymin = max([c for rn, c in cum_by_step[k] if rn < r[0]], default=0.0)
            size = r[6]
            out.append((r[0], k, r[2], r[3], r[4], round(r[5], 9), round(ymin, 9), round(cum, 9),
                        round(k + r[2] / size - 1 / size, 9), round(k + r[2] / size, 9)))
    return sorted(out)


def test_sunburst_layout_against_brute_force(spark):
    raw = [("a", [1, 3, None], 50), ("b", [2], 30), ("c", [3, 1, 2, 1], 15), ("d", [1, 3], 1), ("e", [2, 2], 30),
           ("ab", [1], 30), ("eb", [3], 15), ("ba", [2, 1], 30)]
    schema = "tie STRING, " + ", ".join(f"{s} BIGINT" for s in STEPS) + ", count_value BIGINT"
    paths = spark.createDataFrame([(t, *(c + [None] * (10 - len(c))), n) for t, c, n in raw], schema)
    part_rows = [(1, "A", 1, 1), (2, "B", 1, 1), (3, "A", 1, 2), (3, "B", 2, 2)]
    parts = spark.createDataFrame(part_rows, "combo_id BIGINT, label STRING, part INT, size INT")
    got = sunburst_layout(paths, parts, [], [F.col("tie").asc()])
    got_rows = sorted(
        (r.rn, r.step, r.part, r.combo_id, r.name, round(r.share, 9), round(r.ymin, 9), round(r.ymax, 9),
         round(r.xmin, 9), round(r.xmax, 9))
        for r in got.collect()
    )
    part_map = defaultdict(list)
    for combo, label, part, size in part_rows:
        part_map[combo].append((label, part, size))
    assert got_rows == brute_layout(raw, part_map)


def test_pathway_stats_approx_within_tolerance(spark, odd_dir):
    exact_events = pathways.pathway_events(spark, odd_dir)
    exact = {
        r.combo_id: r.n
        for r in exact_events.where(F.col("ordinal") == 1).groupBy("combo_id")
        .agg(F.count_distinct("subject_id").alias("n")).collect()
    }
    exact[None] = exact_events.select("subject_id").distinct().count()
    approx = {r.combo_id: r.approx_subjects for r in pathways.pathway_stats_approx(spark, odd_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        tol = 0.05 * n if n >= 1000 else 50
        assert abs(approx[k] - n) <= tol, (k, n, approx[k])


def test_time_at_risk_distribution_approx_within_tolerance(spark, odd_dir):
    keys = ["target_id", "outcome_id", "strata_sequence"]
    exact = {tuple(r[k] for k in keys): r for r in incidence.time_at_risk_distribution(spark, odd_dir).collect()}
    approx = {tuple(r[k] for k in keys): r for r in incidence.time_at_risk_distribution_approx(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    values = defaultdict(list)
    strata_rows = incidence._given(spark, odd_dir, incidence.DEFAULT).strata
    for r in strata_rows.collect():
        values[(r.target_id, r.outcome_id, r.strata_sequence)].append(r.time_at_risk)
    for key, e in exact.items():
        a = approx[key]
        for col in ["total", "avg_value", "std_dev", "min_value", "max_value"]:
            assert a[col] == e[col], (key, col)
        vals = sorted(values[key])
        weight = e.total / len(vals)  # the 'All' stratum counts every value twice
        for q in (5, 10, 25, 50, 75, 90, 95):
            col = "median_value" if q == 50 else f"p{q}_value"
            v = a[col]
            assert v in vals, (key, col)
            # tied values share the ranks from (count below + 1) to (count at or below)
            low = weight * (sum(1 for x in vals if x < v) + 1)
            high = weight * sum(1 for x in vals if x <= v)
            target, tol = q / 100 * e.total, 0.01 * e.total + weight
            assert low - tol <= target <= high + tol, (key, col)


def test_study_run_writes_every_stage(spark, smallest_dir, tmp_path):
    out = str(tmp_path / "study")
    stages = {r.stage: r.result_rows for r in study.execute(spark, smallest_dir, out).collect()}
    assert set(stages) == {"create_cohorts", "generate_pathways", "incidence_analysis",
                           "cohort_characterization", "sunburst_data"}
    assert stages["incidence_analysis"] == incidence.incidence_analysis(spark, smallest_dir).count()
    assert stages["generate_pathways"] == pathways.generate_pathways(spark, smallest_dir).count()
    for folder in ["cohorts", "pathways", "incidence", "characterization", "charts"]:
        assert os.listdir(os.path.join(out, folder))
