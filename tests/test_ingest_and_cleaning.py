"""Ingest and cleaning jobs agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from compsight.operators.cleaning import with_clean_values


def test_baths_are_read_once_per_record(spark):
    raw = spark.createDataFrame([(None, None, None), ("2F 1H", None, None), ("x", "1", "1"), (None, "3.0", "1")],
                                "baths_raw string, full_raw string, half_raw string")
    rows = with_clean_values(raw)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"(\d+)\s*F") <= 6
    assert {tuple(r) for r in rows.select("bath_score", "full_baths", "half_baths").collect()} == {
        (0.0, 0, 0), (2.5, 2, 1), (None, 0, 0), (3.5, 3, 1)}
