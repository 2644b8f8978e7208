"""Risk windows, many strata and combined distributions against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import bit_value
from cohortlens.operators import distributions as di
from cohortlens.operators import incidence as ir
from cohortlens.plans import cohorts, incidence
from cohortlens.settings import RiskWindow, StudySettings
from cohortlens.sources import Cdm

D0 = dt.date(2010, 1, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


@pytest.mark.parametrize("window", [RiskWindow(), RiskWindow(0, 30), RiskWindow(10, -5), RiskWindow(-1, 400)])
def test_follow_up_opens_and_closes_by_the_window(spark, window):
    rng = random.Random(13)
    people = {s: (rng.randrange(0, 40), rng.randrange(0, 90), rng.choice([None, rng.randrange(0, 160)])) for s in range(150)}
    rows = [(1, s, d(start), d(start + length)) for s, (start, length, _) in people.items()]
    rows += [(2, s, d(f), d(f)) for s, (*_, f) in people.items() if f is not None]
    cohort = spark.createDataFrame(rows, "cohort_definition_id int, subject_id bigint, cohort_start_date date, cohort_end_date date")
    periods = spark.createDataFrame([(s, d(0), d(110)) for s in people],
                                    "person_id bigint, observation_period_start_date date, observation_period_end_date date")
    pairs = spark.createDataFrame([(1, 2)], "target_id int, outcome_id int")
    got = ir.time_at_risk(ir.at_risk_population(cohort, periods, pairs, window), window).collect()
    want = {}
    for s, (start, length, f) in people.items():
        opens, closes = start + window.open_offset, start + length + window.close_offset
        if not (0 <= min(opens, start) and max(opens, start) <= 110 and closes > opens) or (f is not None and f <= opens):
            continue
        end = min(closes, 110)
        case = f is not None and f <= end
        want[s] = ((f if case else end) - opens, int(case))
    assert {r.subject_id: (r.time_at_risk, r.is_case) for r in got} == want
    assert len({case for _, case in want.values()}) == 2


def test_66_index_years_are_counted_apart(spark):
    rows = [(1, 2, y, dt.date(y, 5, 1), 365, y % 2) for y in range(1950, 2016)]
    tar = spark.createDataFrame(rows, "target_id int, outcome_id int, subject_id bigint, cohort_start_date date, time_at_risk int, is_case int")
    person = spark.createDataFrame([(y, 1940) for y in range(1950, 2016)], "person_id bigint, year_of_birth int")
    totals = ir.strata_mask_totals(ir.with_strata(tar, person, 1950, 2015))
    pairs = spark.createDataFrame([(1, 2)], "target_id int, outcome_id int")
    counts = ir.incidence_by_stratum(totals, pairs, ir.strata_dictionary(spark, 1950, 2015)).collect()
    years = {r.strata_name: (r.person_count, r.cases) for r in counts if r.strata_name.isdigit()}
    assert years == {str(y): (1, y % 2) for y in range(1950, 2016)}
    with pytest.raises(Exception, match="a bit mask holds positions"):
        ir.incidence_by_mask(totals).collect()


def test_bits_past_the_mask_are_refused(spark):
    df = spark.createDataFrame([(0,), (62,)], "i int")
    assert [r[0] for r in df.select(bit_value("i")).collect()] == [1, 1 << 62]
    with pytest.raises(Exception, match="a bit mask holds positions 0 to 62, not 63"):
        df.select(bit_value(F.col("i") + 1)).collect()


def test_on_treatment_counts_match_plain_python(spark, odd_dir):
    settings = StudySettings()
    treated = {r.subject_id: r for r in cohorts.on_treatment_cohort(spark, odd_dir).collect()}
    observed = {r.subject_id: r.cohort_end_date for r in cohorts.target_cohort(spark, odd_dir).collect()}
    first = {(r.cohort_definition_id, r.subject_id): r.cohort_start_date for r in cohorts.built_cohort_table(spark, odd_dir, settings).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for outcome in range(2, 9):
        for s, t in treated.items():
            closes, f = min(t.cohort_end_date + dt.timedelta(30), observed[s]), first.get((outcome, s))
            if closes <= t.cohort_start_date or (f and f <= t.cohort_start_date):
                continue
            case = bool(f and f <= closes)
            for stratum in ("All", str(t.cohort_start_date.year)):
                cell = want[outcome, stratum]
                cell[0] += 1
                cell[1] += ((f if case else closes) - t.cohort_start_date).days
                cell[2] += case
    rows = [r for r in incidence.on_treatment_incidence(spark, odd_dir).collect()]
    assert len(rows) == 7 * 23
    for r in rows:
        if r.strata_sequence > 3:
            n, days, cases = want[r.outcome_id, r.strata_name]
            assert (r.person_count, r.time_at_risk, r.cases) == (n, days * 4 // 1461, cases)


def test_spans_combine_from_yearly_summaries(spark):
    rng = random.Random(14)
    values = [(rng.randrange(6), rng.choice([3, int(rng.expovariate(0.002))])) for _ in range(30_000)]
    yearly = di.mergeable_summary(spark.createDataFrame(values, "year int, v int"), ["year"], "v")
    halves = yearly.withColumn("half", F.floor(F.col("year") / 3))
    for r in di.combined_summary(halves, ["half"]).collect():
        own = sorted(v for year, v in values if year // 3 == r.half)
        assert (r.total, r.min_value, r.max_value) == (len(own), own[0], own[-1])
        assert r.avg_value == pytest.approx(sum(own) / len(own))
        for name, n in di.COVARIATE_PERCENTILES:
            below, through = sum(v < r[name] for v in own), sum(v <= r[name] for v in own)
            assert r[name] in own and below < (n / 100 + 0.01) * len(own) and through >= (n / 100 - 0.01) * len(own)


def test_trend_of_days_to_the_outcome(spark, odd_dir, tmp_path):
    r = incidence.IncidenceAnalysis(Cdm(spark, odd_dir).table("cohort"), Cdm(spark, odd_dir), "given", StudySettings())
    for _ in range(2):  # a second run replaces the summaries of the first
        rows = incidence.run_time_to_outcome_trend(r, str(tmp_path), 5).collect()
    cases = [(c.target_id, c.outcome_id, c.cohort_start_date.year, c.time_at_risk) for c in r.time_at_risk.where("is_case = 1").collect()]
    want = defaultdict(list)
    for target, outcome, year, days in cases:
        for first in range(2001, 2016):
            if first <= year <= first + 4:
                want[target, outcome, first].append(days)
    assert {(x.target_id, x.outcome_id, x.first_year): (x.total, x.min_value, x.max_value) for x in rows} == {
        k: (len(v), min(v), max(v)) for k, v in want.items()
    }
    assert all(x.last_year == x.first_year + 4 and x.p10_value <= x.median_value <= x.p90_value for x in rows)
