"""Shared fixtures: one local Spark session, the test tables, DuckDB views
over the same Parquet files, and a result comparison helper."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["flight_legs", "leg_revisions", "planned_flights", "carriers", "aerodromes"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="legstats-tests-")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("legstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
        elif str(s.dtype).startswith("datetime64"):
            df[c] = s.astype("datetime64[us]").astype("int64")
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(v) if v is not None and not isinstance(v, str) and hasattr(v, "__len__") else v)
        if str(df[c].dtype) in ("Int64", "Int32", "boolean"):
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df


def _row_key(value) -> str:
    if isinstance(value, float):
        return "nan" if value != value else f"{value:.6g}"
    return repr(value)


def _row_order(df: pd.DataFrame) -> list[int]:
    keys = [tuple(_row_key(v) for v in row) for row in df.itertuples(index=False)]
    return sorted(range(len(keys)), key=keys.__getitem__)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Equal as multisets of rows (or as sequences when ``ordered``); doubles
    compared to a relative 1e-9, which covers summation order."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, e = _normalise(actual), _normalise(expected)
    if not ordered:
        a = a.iloc[_row_order(a)].reset_index(drop=True)
        e = e.iloc[_row_order(e)].reset_index(drop=True)
    pd.testing.assert_frame_equal(
        a.reset_index(drop=True), e.reset_index(drop=True), check_dtype=False, rtol=1e-9, check_exact=False
    )
