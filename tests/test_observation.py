"""Observed time, population incidence and refreshed baselines against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from cohortlens.operators import observation as ob
from cohortlens.operators.trajectories import trajectories
from cohortlens.plans import characterization, cohorts, incidence
from cohortlens.settings import StudySettings

D0 = dt.date(2009, 11, 1)
PERIODS = "person_id bigint, observation_period_start_date date, observation_period_end_date date"


def d(n):
    return D0 + dt.timedelta(days=n)


def made_up_periods(rng, people):
    """Overlapping, touching, repeated and reversed periods, and the observed days they cover."""
    periods = [(p, s, s + rng.randrange(-20, 300)) for p in people for s in rng.choices(range(700), k=rng.randrange(4))]
    periods += periods[:20]
    days = defaultdict(set)
    for p, s, e in periods:
        days[p].update(range(s, e + 1))
    return periods, days


def test_completeness_counts_observed_days_once(spark):
    rng = random.Random(19)
    periods, days = made_up_periods(rng, range(60))
    episodes = [(rng.randrange(2), p, rng.randrange(800)) for p in range(60) for _ in range(2)]
    first = {}
    for t, p, s in episodes:
        first[t, p] = min(s, first.get((t, p), s))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (t, p), s in first.items():
        if s <= 600:
            cell = want[t, d(s).year]
            possible, observed = 601 - s, sum(s <= day <= 600 for day in days[p])
            for i, n in enumerate((1, possible, observed, possible == observed)):
                cell[i] += n
    got = ob.follow_up_completeness(
        spark.createDataFrame([(t, p, d(s)) for t, p, s in episodes], "target_id bigint, subject_id bigint, start_date date"),
        spark.createDataFrame([(p, d(s), d(e)) for p, s, e in periods], PERIODS), d(600),
    ).collect()
    assert {(r.target_id, r.index_year): [r.subject_count, r.possible_days, r.observed_days, r.fully_observed] for r in got} == want
    assert all(r.completeness == r.observed_days / r.possible_days for r in got)


def test_population_incidence_counts_days_up_to_the_outcome(spark):
    rng = random.Random(20)
    periods, days = made_up_periods(rng, range(80))
    people = {p: (rng.choice([None, 1934, 1935, 1959, 1960, 1961, 1980]), rng.choice([None, 1, 2])) for p in range(80)}
    outcomes = [(o, p, rng.choice(sorted(days[p]))) for p in people for o in (2, 3) if days[p] and rng.random() < 0.6]
    outcomes = [(o, p, f) for o, p, f in outcomes if 61 <= f <= 700]
    first, want = {(o, p): f for o, p, f in outcomes}, defaultdict(lambda: [set(), 0, 0])
    for o in (2, 3):
        for p, (born, gender) in people.items():
            for day in days[p] if born else ():
                f = first.get((o, p), 10**6)
                if 61 <= day <= min(700, f):
                    age = d(day).year - born
                    cell = want[o, d(day).year, "Below 50" if age < 50 else "50-75" if age <= 75 else "Above 75", gender]
                    cell[0].add(p)
                    cell[1] += 1
                    cell[2] += day == f
    spans = ob.observed_spans(spark.createDataFrame([(p, d(s), d(e)) for p, s, e in periods], PERIODS))
    person = spark.createDataFrame([(p, *v) for p, v in people.items()], "person_id bigint, year_of_birth int, gender_concept_id bigint")
    dated = spark.createDataFrame([(o, p, d(f)) for o, p, f in outcomes], "outcome_id int, person_id bigint, first_date date")
    years = ob.person_years(spans, person, d(61), d(700))
    got = ob.population_incidence(years, ob.Outcomes(dated, (2, 3))).collect()
    assert {(r.outcome_id, r.calendar_year, r.age_band, r.gender_concept_id): (r.person_count, r.at_risk_days, r.cases) for r in got} == {
        k: (len(p), n, c) for k, (p, n, c) in want.items()
    }
    assert all(r.rate_per_1k == pytest.approx(1000 * r.cases / (r.at_risk_days / 365.25)) for r in got)

    # the first 30 persons against the others, in groups of five years of age; outcome 4 has no case
    groups = defaultdict(lambda: [0, 0])
    for o in (2, 3, 4):
        for p, (born, gender) in people.items():
            for day in days[p] if born else ():
                f = first.get((o, p), 10**6)
                if 61 <= day <= min(700, f):
                    cell = groups[p < 30, o, d(day).year, (d(day).year - born) // 5, gender]
                    cell[0] += 1
                    cell[1] += day == f
    compared = ob.expected_cases(years.where("person_id < 30"), years.where("person_id >= 30"), ob.Outcomes(dated, (2, 3, 4))).collect()
    assert [r.outcome_id for r in sorted(compared)] == [2, 3, 4]
    for r in compared:
        total = [0, 0, 0.0, 0]
        for (target, o, *group), (n, cases) in list(groups.items()):
            if target and o == r.outcome_id:
                others = groups.get((False, o, *group))
                total = [total[0] + n, total[1] + cases, total[2] + n * others[1] / others[0], total[3]] if others else [*total[:3], total[3] + n]
        assert [r.target_days, r.observed_cases, r.expected_cases, r.unmatched_days] == pytest.approx(total)
        assert r.ratio == (pytest.approx(total[1] / total[2]) if total[2] else None)


def test_every_outcome_is_a_case_of_the_population(spark, odd_dir):
    built = cohorts.built_cohort_table(spark, odd_dir, StudySettings()).where("cohort_definition_id > 1")
    born = cohorts.inputs(spark, odd_dir).cdm.table("person").where("year_of_birth is not null")
    known = built.join(born, built.subject_id == born.person_id, "left_semi").count()
    assert sum(r.cases for r in incidence.population_incidence(spark, odd_dir).collect()) == known > 0


def test_refreshed_baselines(spark, odd_dir):
    changed = characterization.covariates_on_refresh(spark, odd_dir).collect()
    assert changed and len({r.covariate_id for r in changed}) == len(changed)
    assert any(r.change for r in changed)
    after_all = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    unchanged = characterization.covariates_on_refresh(spark, odd_dir, loaded_before=after_all).collect()
    assert unchanged and all(r.change == 0 and r.old_count == r.new_count for r in unchanged)


def test_trajectories_match_plain_python(spark):
    rng = random.Random(21)
    first = {(p, c): rng.randrange(60) for p in range(90) for c in rng.sample(range(9), rng.randrange(6))}
    has = defaultdict(set)
    for p, c in first:
        has[c].add(p)
    n = len({p for p, _ in first})
    want = {}
    for a in has:
        for b in has:
            lags = sorted(first[p, b] - first[p, a] for p in has[a] & has[b] if 1 <= first[p, b] - first[p, a] <= 40)
            if a != b and len(lags) >= 5:
                both = len(has[a] & has[b])
                want[a, b] = (len(lags), lags[-(-len(lags) // 2) - 1], both, len(lags) / both, both * n / (len(has[a]) * len(has[b])))
    got = trajectories(
        spark.createDataFrame([(p, c, d(day)) for (p, c), day in first.items()], "person_id bigint, concept_id bigint, first_date date"),
        spark.createDataFrame([(1, "one")], "concept_id bigint, concept_name string"), 40, 5,
    ).collect()
    assert {(r.first_concept_id, r.second_concept_id): (r.person_count, r.median_days, r.both_count, r.order_share, r.lift) for r in got} == want
    assert len(want) > 10 and all((r.first_name == "one") == (r.first_concept_id == 1) for r in got)


def test_complications_are_expected_on_odd_tables(spark, odd_dir):
    rows = incidence.expected_complications(spark, odd_dir).collect()
    assert [r.outcome_id for r in sorted(rows)] == list(range(2, 9)) and sum(r.target_days for r in rows) > 0
