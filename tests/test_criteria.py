"""Nested criteria and competing ends against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cohortlens.operators import criteria as cr
from cohortlens.operators.ends import first_end
from cohortlens.plans import cohorts
from cohortlens.settings import StudySettings

D0 = dt.date(2010, 1, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def holds(node, events):
    """Whether one person's events (domain, codeset, day from index) satisfy a node; observed from -200 to 200."""
    if isinstance(node, cr.Group):
        return sum(holds(m, events) for m in node.members) >= node.needed
    low = max(-200, -200 if node.start_offset is None else node.start_offset)
    high = min(200, 200 if node.end_offset is None else node.end_offset)
    n = sum(dom == node.domain and cs == node.codeset_id and low <= day <= high for dom, cs, day in events)
    return n >= node.at_least and (node.at_most is None or n <= node.at_most)


def random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.2:
        start = rng.choice([None, rng.randrange(-250, 100)])
        end = rng.choice([None, rng.randrange(0, 250)])
        limits = rng.choice([{"at_least": 1}, {"at_least": 2}, {"at_most": 0}, {"at_most": 1}, {"at_least": 1, "at_most": 2}])
        return cr.Criterion(rng.choice(["condition", "drug"]), rng.randrange(2), start, end, **limits)
    members = [random_tree(rng, depth - 1) for _ in range(rng.randrange(1, 4))]
    return cr.at_least(rng.randrange(1, len(members) + 1), *members)


def test_nested_groups_match_plain_python(spark):
    rng = random.Random(11)
    people = {p: [(rng.choice(["condition", "drug"]), rng.randrange(2), rng.choice([0, -200, 200, rng.randrange(-220, 220)]))
                  for _ in range(rng.randrange(8))] for p in range(60)}
    index = spark.createDataFrame([(p, p, d(0), d(-200), d(200)) for p in people],
                                  "person_id bigint, event_id bigint, index_date date, op_start date, op_end date")
    events = {
        domain: spark.createDataFrame([(p, cs, d(day)) for p, rows in people.items() for dom, cs, day in rows if dom == domain],
                                      "person_id bigint, codeset_id int, start_date date")
        for domain in ("condition", "drug")
    }
    met = 0
    for _ in range(8):
        tree = random_tree(rng, 3)
        got = {r.person_id for r in cr.satisfying(index, events, tree).collect()}
        assert got == {p for p, rows in people.items() if holds(tree, rows)}, tree
        met += 0 < len(got) < len(people)
    assert met > 2


def test_target_and_order_of_members(spark, odd_dir):
    rules = [r.criterion for r in cohorts._rules(StudySettings())]

    def rows(df):
        return sorted((r.subject_id, r.cohort_start_date, r.cohort_end_date) for r in df.collect())

    target = rows(cohorts.target_cohort(spark, odd_dir))
    assert target and rows(cohorts.criteria_tree_cohort(spark, odd_dir, tree=cr.all_of(*reversed(rules)))) == target
    a, b = cohorts.TREATED_DIABETES.members
    turned = cr.all_of(cr.at_least(2, *reversed(b.members)), cr.any_of(*reversed(a.members)))
    default = rows(cohorts.criteria_tree_cohort(spark, odd_dir))
    assert default and default == rows(cohorts.criteria_tree_cohort(spark, odd_dir, tree=turned))


def test_the_first_end_wins_and_ties_go_to_the_first_reason(spark):
    rng = random.Random(12)
    starts = {s: rng.randrange(20) for s in range(80)}
    dates = {reason: [(s, rng.randrange(40)) for s in starts for _ in range(rng.randrange(4))] for reason in ("event", "stop")}
    cohort = spark.createDataFrame([(s, d(day), d(30) if s % 3 else None) for s, day in starts.items()],
                                   "subject_id bigint, cohort_start_date date, o date")
    tables = {r: spark.createDataFrame([(s, d(day)) for s, day in rows], "subject_id bigint, end_date date") for r, rows in dates.items()}
    ends = {"event": tables["event"], "limit": F.date_add("cohort_start_date", 9), "stop": tables["stop"], "observation": F.col("o")}
    got = {r.subject_id: (r.cohort_end_date, r.end_reason) for r in first_end(cohort, ends).collect()}
    for s, start in starts.items():
        candidates = [(day, 0, "event") for p, day in dates["event"] if p == s] + [(start + 9, 1, "limit")]
        candidates += [(day, 2, "stop") for p, day in dates["stop"] if p == s] + [(30, 3, "observation")] * (s % 3 > 0)
        day, _, reason = min(c for c in candidates if c[0] >= start)
        assert got[s] == (d(day), reason)
    assert len(set(r for _, r in got.values())) >= 3
    nothing = first_end(cohort, {"observation": F.lit(None).cast("date")}).first()
    assert nothing.cohort_end_date is None and nothing.end_reason is None


def test_treatment_follows_plain_python(spark, odd_dir):
    inp, s = cohorts.inputs(spark, odd_dir), StudySettings()
    drugs = inp.drugs.where("cohort_definition_id = 1").collect()
    insulin_concepts = {r.concept_id for r in inp.codesets.where("cohort_definition_id = 1 and codeset_id = 2").collect()}
    records, insulin = defaultdict(list), defaultdict(list)
    for r in drugs:
        if r.codeset_id == 3 and r.concept_id not in insulin_concepts and r.end_date >= r.start_date:
            records[r.person_id].append((r.start_date, r.end_date))
        elif r.codeset_id == 2:
            insulin[r.person_id].append(r.start_date)
    want = {}
    for t in cohorts.target_cohort(spark, odd_dir).collect():
        own = sorted(records[t.subject_id])
        starts = [a for a, _ in own if t.cohort_start_date <= a <= t.cohort_end_date]
        if not starts:
            continue
        start, reached = starts[0], None
        for a, b in own:
            if reached and (a - reached).days > 180:
                if reached >= start:
                    break
                reached = None
            reached = max(b, reached or b)
        ends = [(i, 0, "insulin") for i in insulin[t.subject_id] if i >= start]
        ends += [(reached, 1, "stopped"), (start + dt.timedelta(730), 2, "limit"), (t.cohort_end_date, 3, "observation")]
        end, _, reason = min(ends)
        want[t.subject_id] = (start, end, reason)
    got = {r.subject_id: (r.cohort_start_date, r.cohort_end_date, r.end_reason) for r in cohorts.on_treatment_cohort(spark, odd_dir).collect()}
    assert got == want and len(want) > 3
    assert all(start <= end for start, end, _ in got.values())
