"""Shared fixtures: a local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pytest

from compsight.session import build_session

TABLES = ["appraisals", "gazetteer", "geocode_cache", "address_worklist", "feedback_log",
          "review_votes", "explanation_responses", "provinces", "model_weights"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("compsight-tests", master="local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request) -> str:
    """The small table folder and the folder of odd rows (nulls, repeats)."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return round(float(v), digits)
    return v


def normalise_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return normalise_rows([tuple(r) for r in df.collect()], digits)


def sql_rows(folder: str, sql: str, digits: int = 6) -> list[tuple]:
    return normalise_rows(duck(folder).execute(sql).fetchall(), digits)


def assert_same(df, folder: str, sql: str, digits: int = 6) -> None:
    """The DataFrame and the reference SQL give the same multiset of rows."""
    got = spark_rows(df, digits)
    want = sql_rows(folder, sql, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    if diffs:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:5]
        only_w = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(diffs)} rows differ\nonly spark: {only_g}\nonly sql: {only_w}")
