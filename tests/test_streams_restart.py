"""Streams give the batch result whatever the batch split, order and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compsight.operators import feedback as FB
from compsight.plans import ingest
from compsight.streaming import current
from compsight.streaming import jobs as S
from compsight.streaming.current import CurrentTable

from .conftest import assert_same, spark_rows


def _land(spark, table_df, landing: str, prefix: str, n_files: int, seed: int) -> list[str]:
    """Split a table into ``n_files`` files in a seeded random order; return their folders."""
    parts = []
    shuffled = table_df.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), *table_df.columns), F.lit(n_files)))
    for i in range(n_files):
        out = os.path.join(landing, f"{prefix}_{i:02d}")
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        parts.append(out)
    return parts


def _move_in(src: str, dest_folder: str, name: str) -> None:
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(dest_folder, name))


def test_appraisal_stream_survives_restart(spark, small_folder):
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    staging, source, out = (os.path.join(work, d) for d in ("staging", "source", "out"))
    os.makedirs(f"{source}/appraisals.parquet")
    raw = spark.read.parquet(f"{small_folder}/appraisals.parquet")
    parts = _land(spark, raw, staging, "appraisals", 5, seed=7)
    for i, p in enumerate(parts[:2]):
        _move_in(p, f"{source}/appraisals.parquet", f"appraisals-{i:02d}.parquet")
    S.run_appraisal_ingest(spark, source, out, files_per_batch=1)            # first run sees two files, then stops
    for i, p in enumerate(parts[2:], start=2):
        _move_in(p, f"{source}/appraisals.parquet", f"appraisals-{i:02d}.parquet")
    result = S.run_appraisal_ingest(spark, source, out, files_per_batch=1)   # restart from the checkpoint
    assert_same(result, small_folder, ingest.INGEST_APPRAISALS_SQL)
    again = S.run_appraisal_ingest(spark, source, out, files_per_batch=1)    # nothing new: result unchanged
    assert spark_rows(again) == spark_rows(result)


def test_feedback_stream_in_any_order(spark, small_folder):
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    staging, source, out = (os.path.join(work, d) for d in ("staging", "source", "out"))
    os.makedirs(f"{source}/feedback_log.parquet")
    log = spark.read.parquet(f"{small_folder}/feedback_log.parquet")
    for i, p in enumerate(_land(spark, log, staging, "feedback_log", 4, seed=3)):
        _move_in(p, f"{source}/feedback_log.parquet", f"feedback_log-{3 - i:02d}.parquet")
    result = S.run_feedback_merge(spark, source, out, files_per_batch=1)
    assert spark_rows(result) == spark_rows(FB.feedback_upsert(log))


@pytest.mark.parametrize("table,method", [("orders", "_publish"), ("daily", "_publish"), ("daily", "_write")])
def test_daily_intake_survives_a_crash_within_a_batch(spark, small_folder, monkeypatch, table, method):
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    staging, source, out = (os.path.join(work, d) for d in ("staging", "source", "out"))
    os.makedirs(f"{source}/appraisals.parquet")
    raw = spark.read.parquet(f"{small_folder}/appraisals.parquet")
    for i, p in enumerate(_land(spark, raw, staging, "appraisals", 4, seed=9)):
        _move_in(p, f"{source}/appraisals.parquet", f"appraisals-{3 - i:02d}.parquet")
    whole, calls = getattr(CurrentTable, method), []

    def failing(self, *args):
        if self.folder.endswith(table):
            calls.append(args)
            if len(calls) == 2:
                raise OSError("made up for the test")
        return whole(self, *args)

    monkeypatch.setattr(CurrentTable, method, failing)
    with pytest.raises(Exception, match="made up for the test"):
        S.run_daily_intake(spark, source, out, files_per_batch=1)
    assert_same(S.run_daily_intake(spark, source, out, files_per_batch=1), small_folder, ingest.DAILY_INTAKE_SQL)
    assert_same(S.run_daily_intake(spark, source, out, files_per_batch=1), small_folder, ingest.DAILY_INTAKE_SQL)


def test_current_tables_fold_parts_and_take_a_batch_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "FOLDED", 3)
    table = CurrentTable(spark, str(tmp_path / "t"), "k int, n bigint",
                         lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read().collect() == []
    for batch in range(10):
        new = spark.createDataFrame([(0, 1), (batch, 1)], "k int, n bigint")
        table.add(batch, table.merge(new))
        table.add(batch, table.merge(new))
    assert [size for size, _ in table.version()["parts"]] == [2, 0]
    assert {tuple(r) for r in table.read().collect()} == {(0, 11), *((k, 1) for k in range(1, 10))}
    assert [tuple(r) for r in table.read("k = 0").collect()] == [(0, 11)]
