"""Tables laid out by person give the same results without shuffling records."""

from __future__ import annotations

import re
import uuid

import pytest

from cohortlens.plans import characterization, cohorts
from cohortlens.sources.layout import lay_out_by_person


@pytest.fixture(scope="module")
def laid_out(spark, odd_dir):
    database = f"by_person_{uuid.uuid4().hex}"
    spark.sql(f"create database {database}")
    yield lay_out_by_person(spark, odd_dir, database, buckets=8)
    spark.sql(f"drop database {database} cascade")


def test_jobs_read_either_layout(spark, odd_dir, laid_out):
    for job in (cohorts.inclusion_mask, cohorts.target_cohort, characterization.build_covariates, cohorts.confirmed_outcome_cohort):
        want = sorted(map(tuple, job(spark, odd_dir).collect()), key=str)
        assert sorted(map(tuple, job(spark, laid_out).collect()), key=str) == want and want


@pytest.mark.parametrize("job", [cohorts.inclusion_mask, characterization.build_covariates])
def test_records_are_not_shuffled(spark, laid_out, job):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # the tables of the test are small: only the vocabulary may be broadcast, as at scale
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        plan = job(spark, laid_out)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert not re.search(r"Exchange hashpartitioning\((condition_occurrence_id|drug_exposure_id)", plan)
    # a union forgets its order: the counts of both tables, not their records, are shuffled behind it
    lines = plan.splitlines()
    shuffles = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\((person_id|subject_id)", line)]
    assert len(shuffles) == 1 and any("Union" in line for line in lines[shuffles[0] + 1 : shuffles[0] + 3])
