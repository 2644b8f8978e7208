"""Stored results that are replaced, scratch that goes, and streams that stop and go on."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import cohorts, pathways
from cohortlens.sources import latest_version
from cohortlens.sources.sinks import ResultTable, job_scratch, materialize, work_dir
from cohortlens.sources.tables import SCHEMAS
from cohortlens.streaming import current
from cohortlens.streaming.current import maintain_current, maintain_outcome_cohorts


def test_replacing_by_key(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), "k int, v string", ["k"])

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k int, v string")

    first = table.replace(rows((1, "a"), (1, "b"), (2, "c")), [(1,), (2,)])
    assert sorted(map(tuple, table.replace(rows((1, "d")), [(1,)]).collect())) == [(1, "d"), (2, "c")]
    # a rebuilt key without rows is empty, and a result fetched earlier stays readable
    assert table.replace(rows(), [(2,)]).collect() == [(1, "d")]
    assert first.count() == 3


def test_rows_of_a_stopped_write_do_not_count(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), "k int", ["k"])
    table.replace(spark.range(1).select(F.lit(1).alias("k")), [(1,)])
    spark.range(5).select(F.lit(1).alias("k")).write.parquet(str(tmp_path / "t/rows/folder=stopped"))
    assert table.read().count() == 1


def test_scratch_of_a_job_ends_with_it(spark):
    kept = materialize(spark.range(3))
    before = set(os.listdir(work_dir(spark).removeprefix("file:")))
    with job_scratch(spark):
        assert materialize(spark.range(4)).count() == 4
    assert set(os.listdir(work_dir(spark).removeprefix("file:"))) == before and kept.count() == 3


def test_second_run_replaces_the_first(spark, odd_dir, smallest_dir, tmp_path):
    out = str(tmp_path / "cohorts")
    cohorts.run_create_cohorts(spark, odd_dir, out)
    again = cohorts.run_create_cohorts(spark, smallest_dir, out)
    assert sorted(again.collect()) == sorted(cohorts.built_cohort_table(spark, smallest_dir).collect())
    pathways.pathway_events(spark, odd_dir)
    steps = pathways.pathway_events(spark, smallest_dir)
    assert steps.groupBy("subject_id", "ordinal").count().where("count > 1").count() == 0


def test_conditions_need_no_drug_table(spark, odd_dir, tmp_path):
    for name in ("condition_occurrence", "concept", "concept_ancestor", "concept_set_item"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    assert cohorts.condition_events(spark, str(tmp_path)).count() > 0


@pytest.fixture
def arriving(spark, odd_dir, tmp_path):
    """A data folder whose diagnosis records arrive in several files, corrections before originals too."""
    for name in ("observation_period", "concept", "concept_ancestor", "concept_set_item"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    records = spark.read.schema(SCHEMAS["condition_occurrence"]).parquet(f"{odd_dir}/condition_occurrence.parquet")
    # made up: later versions that move some records to another person
    moved = records.where("condition_occurrence_id % 50 = 0").withColumn("person_id", F.col("person_id") + 1).withColumn(
        "etl_loaded_at", F.lit(dt.datetime(2030, 1, 1))
    )
    everything = records.unionByName(moved).repartition(6, "etl_loaded_at")
    folder = tmp_path / "condition_occurrence.parquet"
    staged = tmp_path / "staged"
    everything.write.parquet(str(staged))
    folder.mkdir()
    files = sorted(staged.glob("part-*.parquet"))

    def arrive(n):
        for file in files[:n]:
            file.rename(folder / file.name)
        del files[:n]

    return str(tmp_path), arrive, everything


def test_stream_equals_batch_over_restarts(spark, arriving, tmp_path):
    data_dir, arrive, _ = arriving
    out = str(tmp_path / "stream")
    arrive(3)
    maintain_current(spark, data_dir, "condition_occurrence", out, files_per_batch=1)
    arrive(9)
    got = maintain_current(spark, data_dir, "condition_occurrence", out, files_per_batch=1)
    source = spark.read.schema(SCHEMAS["condition_occurrence"]).parquet(f"{data_dir}/condition_occurrence.parquet")
    want = latest_version(source, "condition_occurrence_id").select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


OUTCOMES = ([2, 4, 5, 6, 7, 8], dt.date(2001, 1, 1), dt.date(2019, 12, 31))


def forget_last_batch(out):
    """As after a stop: the last batch was stored, but the stream had not noted it."""
    commits = sorted((p for p in (out / "checkpoint/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for file in (commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")):
        file.unlink(missing_ok=True)


def test_a_batch_that_stopped_before_its_commit_runs_again(spark, arriving, tmp_path):
    data_dir, arrive, _ = arriving
    out = tmp_path / "stream"
    arrive(9)
    maintain_outcome_cohorts(spark, data_dir, str(out), *OUTCOMES, files_per_batch=2)
    forget_last_batch(out)
    got = maintain_outcome_cohorts(spark, data_dir, str(out), *OUTCOMES, files_per_batch=2)
    want = cohorts.outcome_cohort(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_a_batch_that_stopped_between_its_two_writes_runs_again(spark, arriving, tmp_path, monkeypatch):
    data_dir, arrive, _ = arriving
    out = str(tmp_path / "stream")
    arrive(9)
    append, stops = current._append, {1, 2, 4}

    def stopping(rows, path, batch_id):
        if path.endswith("outcomes") and batch_id in stops:
            stops.remove(batch_id)
            raise RuntimeError("made-up stop after the records of the batch were stored")
        append(rows, path, batch_id)

    monkeypatch.setattr(current, "_append", stopping)
    for _ in range(3):
        with pytest.raises(Exception, match="made-up stop"):
            maintain_outcome_cohorts(spark, data_dir, out, *OUTCOMES, files_per_batch=1)
    got = maintain_outcome_cohorts(spark, data_dir, out, *OUTCOMES, files_per_batch=1)
    want = cohorts.outcome_cohort(spark, data_dir)
    assert not stops and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
