"""Laws and hand-made cases of the cohort comparison, incidence and pathway queries."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohorts as co
from cohortlens.operators.criteria import Criterion
from cohortlens.operators import incidence as ir
from cohortlens.operators.eras import collapse_eras
from cohortlens.plans import cohorts, incidence, pathways

D0 = dt.date(2010, 1, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def test_eras_bridge_gaps_and_count_uncovered_days(spark):
    # 0-5 and 35-40 are 30 days apart, 71 is one day too far
    rows = [(1, d(0), d(5)), (1, d(35), d(40)), (1, d(36), d(38)), (1, d(71), d(71)), (2, d(3), d(3)), (2, d(3), d(4))]
    df = spark.createDataFrame(rows, "k INT, s DATE, e DATE")
    got = sorted(
        (r.k, (r.era_start_date - D0).days, (r.era_end_date - D0).days, r.interval_count, r.covered_days)
        for r in collapse_eras(df, ["k"], "s", "e", gap_days=30).collect()
    )
    assert got == [(1, 0, 40, 3, 12), (1, 71, 71, 1, 1), (2, 3, 4, 2, 2)]


def test_eras_are_not_grouped_in_memory(spark, capsys):
    rows = [(1, None, d(5)), (1, d(3), d(9)), (1, d(12), None), (1, d(14), d(13)), (2, None, None), (2, d(1), d(2))]
    eras = collapse_eras(spark.createDataFrame(rows, "k INT, s DATE, e DATE"), ["k"], "s", "e")
    # the two halves of the reduction to days are the only hash tables
    eras.explain()
    assert capsys.readouterr().out.count("HashAggregate(") == 2
    assert {(r.k, r.era_start_date, r.era_end_date, r.interval_count, r.covered_days) for r in eras.collect()} == {
        (1, d(3), d(9), 2, 4), (1, d(12), None, 1, 0), (1, d(14), d(13), 1, 0), (2, None, None, 1, 0), (2, d(1), d(2), 1, 2),
    }


RULES = [
    co.InclusionRule(0, "one in the period", Criterion("drug", 3, at_least=1, min_start=d(-100))),
    co.InclusionRule(1, "none before", Criterion("condition", 4, None, -1, at_most=0)),
    co.InclusionRule(2, "at most one from index", Criterion("condition", 5, 0, None, at_most=1)),
    co.InclusionRule(3, "none until day 30", Criterion("drug", 2, None, 30, at_most=0)),
]


@pytest.mark.parametrize(
    "domain, codeset, days, mask",
    [
        ("drug", 3, [], 0b1110),
        ("drug", 3, [-200], 0b1111), ("drug", 3, [-201], 0b1110), ("drug", 3, [300], 0b1111), ("drug", 3, [301], 0b1110),
        ("condition", 4, [-1], 0b1100), ("condition", 4, [0], 0b1110), ("condition", 4, [-200], 0b1100),
        ("condition", 5, [0, -1], 0b1110), ("condition", 5, [0, 300], 0b1010), ("condition", 5, [0, 0], 0b1010),
        ("drug", 2, [30], 0b0110), ("drug", 2, [31], 0b1110), ("drug", 2, [-201], 0b1110),
    ],
)
def test_rules_at_the_edges_of_their_windows(spark, domain, codeset, days, mask):
    index = spark.createDataFrame(
        [(1, 10, d(0), d(-200), d(300))],
        "person_id BIGINT, event_id BIGINT, index_date DATE, op_start DATE, op_end DATE",
    )
    rules = [co.InclusionRule(0, "one in the period", Criterion("drug", 3, at_least=1)), *RULES[1:]]
    schema = "person_id BIGINT, codeset_id INT, start_date DATE"
    events = {k: spark.createDataFrame([(1, codeset, d(n)) for n in days] if k == domain else [], schema)
              for k in ("condition", "drug")}
    masked = co.inclusion_mask(index, events, rules)
    assert masked.first().inclusion_rule_mask == mask
    met = {r.rule_sequence for r in co.inclusion_events(masked, rules).collect()}
    assert met == {i for i in range(4) if mask >> i & 1}


def test_cohort_changes(spark):
    schema = "cohort_definition_id INT, subject_id BIGINT, cohort_start_date DATE, cohort_end_date DATE"
    old = spark.createDataFrame([(1, 1, d(0), d(9)), (1, 2, d(0), d(9)), (1, 3, d(0), d(9))], schema)
    new = spark.createDataFrame([(1, 1, d(0), d(9)), (1, 2, d(0), d(8)), (1, 4, d(1), d(9)), (2, 3, d(0), d(9))], schema)
    got = {(r.cohort_definition_id, r.subject_id): r.change for r in co.cohort_changes(old, new).collect()}
    assert got == {(1, 2): "moved", (1, 3): "removed", (1, 4): "added", (2, 3): "added"}


def test_follow_up_in_a_window(spark):
    cohort = spark.createDataFrame(
        # the outcome on the window's first day excludes, on its last day it is a case
        [(1, s, d(0), d(1)) for s in range(1, 6)] + [(2, 1, d(10), d(10)), (2, 2, d(11), d(11)), (2, 3, d(20), d(20)), (2, 4, d(21), d(21))],
        "cohort_definition_id INT, subject_id BIGINT, cohort_start_date DATE, cohort_end_date DATE",
    )
    periods = spark.createDataFrame(
        [(s, d(0), d(15 if s == 5 else 99)) for s in range(1, 6)],
        "person_id BIGINT, observation_period_start_date DATE, observation_period_end_date DATE",
    )
    pairs = spark.createDataFrame([(1, 2)], "target_id INT, outcome_id INT")
    got = {r.subject_id: (r.time_at_risk, r.is_case) for r in ir.time_in_window(cohort, periods, pairs, 10, 20).collect()}
    assert got == {2: (1, 1), 3: (10, 1), 4: (10, 0), 5: (5, 0)}


def test_survival_of_five_subjects(spark):
    rows = [(1, 2, 24, "All", day, case) for day, case in [(3, 1), (3, 0), (5, 0), (7, 1), (9, 1)]]
    strata = spark.createDataFrame(
        rows, "target_id INT, outcome_id INT, strata_sequence INT, strata_name STRING, time_at_risk INT, is_case INT"
    )
    got = [(r.day, r.at_risk, r.cases, r.survival, r.std_err) for r in ir.outcome_free_survival(strata).orderBy("day").collect()]
    assert [g[:3] for g in got] == [(3, 5, 1), (7, 2, 1), (9, 1, 1)]
    assert [g[3] for g in got] == pytest.approx([0.8, 0.4, 0.0])
    assert got[0][4] == pytest.approx(0.8 * (1 / 20) ** 0.5) and got[1][4] == pytest.approx(0.4 * (1 / 20 + 1 / 2) ** 0.5)
    assert got[2][4] is None


def test_years_beyond_the_number_of_all_strata(spark):
    names = {r.strata_sequence: r.strata_name for r in ir.strata_dictionary(spark, 2001, 2025).collect()}
    assert len(names) == 3 + 25 + 1 and names[24] == "All"
    assert names[4] == "2001" and names[23] == "2020" and names[25] == "2021"


def test_repeated_runs_of_an_analysis_do_not_add_up(spark):
    rows = [(1, run, 101, 102, 24, "All", 10, 5, 1) for run in (1, 2)] + [(2, 1, 101, 102, 24, "All", 3, 1, 0)]
    stored = spark.createDataFrame(
        rows, "analysis_id INT, run_id INT, target_id INT, outcome_id INT, strata_sequence INT, strata_name STRING, "
        "person_count BIGINT, time_at_risk BIGINT, cases BIGINT",
    )
    assert tuple(ir.strata_rollup(stored).first())[4:] == (13, 6, 1)


def test_stratum_by_query_equals_stratum_by_condition(spark, odd_dir):
    events = incidence.analysis_events(spark, odd_dir)
    first = F.col("event_id") == 1
    by_query = ir.assign_stratum(events, events.where(first).select("person_id", "event_id"), 25)
    assert sorted(by_query.collect()) == sorted(ir.assign_stratum(events, first, 25).collect())


def test_transitions_keep_every_subject(spark, odd_dir):
    moves = pathways.complication_transitions(spark, odd_dir).collect()
    into, out = Counter(), Counter()
    for r in moves:
        out[r.from_combo_id] += r.subject_count
        into[r.to_combo_id] += r.subject_count
        assert (r.median_days is None) == (0 in (r.from_combo_id, r.to_combo_id))
    assert into == out and out[0] == pathways.pathway_stats(spark, odd_dir).first().pathways_count


def test_history_splits_the_overall_stratum(spark, odd_dir):
    overall = {(r.target_id, r.outcome_id): (r.person_count, r.cases)
               for r in incidence.incidence_by_stratum(spark, odd_dir).where("strata_name = 'All'").collect()}
    sums = defaultdict(lambda: [0, 0])
    for r in incidence.incidence_by_history(spark, odd_dir).collect():
        key = r.target_id, r.outcome_id, r.set_definition_id, r.codeset_id
        sums[key][0] += r.person_count
        sums[key][1] += r.cases
    assert sums and all(tuple(v) == overall[k[:2]] for k, v in sums.items())


def test_episodes_start_with_the_first_outcome(spark, odd_dir):
    first = {(r.cohort_definition_id, r.subject_id): r.cohort_start_date for r in cohorts.outcome_cohort(spark, odd_dir).collect()}
    episodes = cohorts.recurrent_outcome_episodes(spark, odd_dir).where("episode_number = 1 and cohort_definition_id != 3")
    assert {(r.cohort_definition_id, r.subject_id): r.cohort_start_date for r in episodes.collect()} == first


def test_overlap_and_refresh_counts(spark, odd_dir):
    built = cohorts.built_cohort_table(spark, odd_dir).collect()
    members = defaultdict(set)
    for r in built:
        members[r.cohort_definition_id].add(r.subject_id)
    pairs = cohorts.cohort_overlap(spark, odd_dir).collect()
    assert len(pairs) == 28
    for r in pairs:
        a, b = members[r.cohort_a], members[r.cohort_b]
        assert (r.subjects_a, r.subjects_b, r.both_subjects, r.either_subjects) == (len(a), len(b), len(a & b), len(a | b))
        assert r.a_first + r.b_first + r.same_day == r.both_subjects
    changes = Counter(r.change for r in cohorts.cohort_refresh_changes(spark, odd_dir).collect())
    before = cohorts.built_cohorts(cohorts.CohortInputs(spark, odd_dir, dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)), cohorts.DEFAULT)
    assert before.count() + changes["added"] - changes["removed"] == len(built)


def test_targets_do_not_affect_each_other(spark, odd_dir, tmp_path):
    steps = pathways.pathway_events_by_target(spark, odd_dir)
    per_target = Counter(r.target_cohort_id for r in steps.collect())
    assert len(per_target) > 1
    for name in ("cohort", "cohort_definition"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    one = min(per_target)
    spark.read.parquet(f"{odd_dir}/target_episode.parquet").where(F.col("target_id") == one).write.parquet(
        str(tmp_path / "target_episode.parquet")
    )
    alone = pathways.pathway_events_by_target(spark, str(tmp_path))
    assert sorted(alone.collect()) == sorted(steps.where(F.col("target_cohort_id") == one).collect())
