"""Shared fixtures: one local Spark session, the test tables, and a DuckDB runner for SQL."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from reelwise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "reelwise-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def normalise(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = []
    for rec in df[cols].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def to_pandas(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)


def assert_same_rows(sdf, expected: pd.DataFrame):
    got = to_pandas(sdf)
    cols = list(sdf.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = normalise(got, cols), normalise(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    assert a == b
