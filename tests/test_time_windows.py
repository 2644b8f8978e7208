"""Regimens, concept groups and care use against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest

from cohortlens.operators import regimens as rg
from cohortlens.operators import time_windows as tw
from cohortlens.plans import characterization

D0 = dt.date(2010, 12, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def test_regimens_count_each_day_once(spark):
    rng = random.Random(15)
    followed = [(p, *sorted((rng.randrange(90), rng.randrange(90)))) for p in range(30) for _ in range(2)] + [(1, 80, 2)]
    taken = [(p, rng.randrange(100, 104), s, s + rng.randrange(40)) for p in range(30) for s in rng.sample(range(-20, 100), 5)]
    taken += [(0, 1000 + i, 0, 90) for i in range(100)]  # far more medicines than a bit mask holds
    days = defaultdict(set)
    for p, concept, s, e in taken:
        for day in range(s, e + 1):
            if any(q == p and a <= day <= b for q, a, b in followed):
                days[p, day].add(concept)
    want = defaultdict(Counter)
    for (p, _), concepts in days.items():
        want[tuple(sorted(concepts))][p] += 1
    medicines = spark.createDataFrame([(p, c, d(s), d(e)) for p, c, s, e in taken], "person_id bigint, concept_id bigint, era_start_date date, era_end_date date")
    episodes = spark.createDataFrame([(p, d(a), d(b)) for p, a, b in followed], "person_id bigint, cohort_start_date date, cohort_end_date date")
    for least in (1, 3):
        got = {tuple(r.regimen): (r.medicine_count, r.subject_count, r.day_count) for r in rg.regimens(medicines, episodes, least).collect()}
        assert got == {k: (len(k), len(v), sum(v.values())) for k, v in want.items() if len(v) >= least}
    assert max(map(len, want)) >= 100


WINDOWS = ((-30, -1), (-10, 10), (0, 0), (5, 40))


def test_groups_count_each_person_once(spark):
    rng = random.Random(16)
    people = {p: rng.randrange(20) for p in range(40)}
    eras = [(rng.choice("CD"), p, rng.randrange(1, 7), s, s + rng.randrange(20)) for p in people for s in rng.sample(range(-40, 60), 4)]
    above = {1: {1, 10, 20}, 2: {2, 10}, 3: {3, 20}, 4: {4, 10, 20}}  # 5 and 6 are not in the vocabulary
    want = defaultdict(set)
    for domain, p, concept, s, e in eras:
        for a, b in WINDOWS:
            if s <= people[p] + b and e >= people[p] + a:
                for group in above.get(concept, {concept}):
                    want[domain, group, a, b].add(p)
    got = tw.group_prevalence(
        spark.createDataFrame([(dom, p, c, d(s), d(e)) for dom, p, c, s, e in eras],
                              "domain_id string, person_id bigint, concept_id bigint, era_start_date date, era_end_date date"),
        spark.createDataFrame([(p, d(i)) for p, i in people.items()], "person_id bigint, index_date date"),
        spark.createDataFrame([(a, c) for c, groups in above.items() for a in groups], "ancestor_concept_id bigint, descendant_concept_id bigint"),
        spark.createDataFrame([(10, "ten")], "concept_id bigint, concept_name string"), WINDOWS, 5,
    ).collect()
    assert {(r.domain_id, r.concept_id, r.start_day, r.end_day): r.subject_count for r in got} == {k: len(v) for k, v in want.items() if len(v) >= 5}
    assert all(r.proportion == r.subject_count / 40 and r.concept_name == ("ten" if r.concept_id == 10 else None) for r in got)


def test_care_use_counts_different_items_and_zeros(spark):
    rng = random.Random(17)
    people = {p: rng.randrange(20) for p in range(50)}
    periods = [(p, rng.randrange(-60, 0), rng.randrange(20, 90)) for p in people] + [(0, -99, 99), (0, -99, 99)]
    events = [(p, s, rng.choice(tw.MEASURES), rng.choice([None, 1, 2, 3])) for p in people for s in rng.choices(range(-40, 60), k=9)]
    want = {}
    for a, b in WINDOWS:
        inside = {p for p, s, e in periods if s <= people[p] + a and people[p] + b <= e}
        for measure in tw.MEASURES:
            want[a, b, measure] = sorted(
                len({item for q, s, m, item in events if q == p and m == measure and item and a <= s - people[p] <= b}) for p in inside
            )
    got = tw.use_per_window(
        spark.createDataFrame([(p, d(s), m, i) for p, s, m, i in events], "person_id bigint, start_date date, measure string, item bigint"),
        spark.createDataFrame([(p, d(i)) for p, i in people.items()], "person_id bigint, index_date date"),
        spark.createDataFrame([(p, d(s), d(e)) for p, s, e in periods], "person_id bigint, op_start date, op_end date"), WINDOWS, 20,
    ).collect()
    assert {(r.start_day, r.end_day, r.measure) for r in got} == {k for k, v in want.items() if len(v) >= 20}
    for r in got:
        values = want[r.start_day, r.end_day, r.measure]
        assert (r.count_value, r.min_value, r.max_value) == (len(values), values[0], values[-1])
        assert (r.mean, r.sd) == pytest.approx((statistics.mean(values), statistics.stdev(values)))
        assert r.median_value == values[-(-len(values) // 2) - 1]


def test_jobs_run_on_odd_tables(spark, odd_dir):
    found = characterization.medication_regimens(spark, odd_dir, min_subjects=1).collect()
    assert found and all(r.regimen == sorted(set(r.regimen)) and r.medicine_count == len(r.regimen) for r in found)
    groups = {(r.domain_id, r.concept_id, r.start_day): r.subject_count for r in characterization.concept_group_prevalence(spark, odd_dir).collect()}
    assert {domain for domain, *_ in groups} == {"Condition", "Drug"}
    assert all(n <= groups[domain, concept, -365] for (domain, concept, start), n in groups.items() if start == -30)
    use = characterization.care_use_over_time(spark, odd_dir, min_subjects=1).collect()
    assert {r.measure for r in use} == set(tw.MEASURES)
