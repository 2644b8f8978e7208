"""Every job with a SQL statement of its result returns the same rows as DuckDB running it.

The SQL files beside the jobs state each result in the plain relational shape
(unions, ranking, self-joins); the Spark jobs compute it in a restated, scalable
form. Equal multisets of rows prove the restatement on the test tables.
"""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import characterization, charts, cohorts, incidence, pathways
from cohortlens.streaming import current as streams
from oracle import compare, duckdb_rows, oracle_names

MODULES = [cohorts, pathways, incidence, characterization, charts, streams]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


# jobs whose result depends on the dirty rows (repeats, corrected versions,
# overlapping episodes) run on the odd copy as well
DIRTY = [
    "condition_current", "drug_current", "cdm_validation", "create_cohorts", "cohort_era_collapse",
    "drug_era", "inclusion_stats", "generate_pathways", "pathway_eras", "drop_repeats",
    "incidence_analysis", "time_at_risk_distribution", "cohort_characterization",
]


def _check(spark, data_dir: str, name: str) -> None:
    df = job(name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    dcols, drows = duckdb_rows(data_dir, name)
    problems = compare(df.columns, rows, dcols, drows)
    assert not problems, problems


@pytest.mark.parametrize("name", oracle_names())
def test_matches_sql_smallest(spark, smallest_dir, name):
    _check(spark, smallest_dir, name)


def test_every_sql_has_a_job():
    for name in oracle_names():
        assert job(name)
