"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = [
    "cart_events",
    "catalog_views",
    "player_events",
    "threshold_rules",
    "rank_messages",
    "person_writes",
    "text_lines",
    "number_feed",
    "embeddings",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rivulet-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rivulet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="rivulet-run-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("int64")
        elif series.dtype == object:
            out[col] = series.map(_freeze)
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if type(v) is datetime.date:
        return (v - datetime.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, pd.Timestamp):
        return int(v.tz_convert("UTC").value // 1000) if v.tzinfo else int(v.value // 1000)
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, float_cols=()) -> None:
    """Multiset equality of a Spark result and a pandas frame (column order
    and names must match)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    g, e = _normalise(got), _normalise(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for col in float_cols:
        g[col] = g[col].map(lambda v: None if v is None else round(float(v), 6))
        e[col] = e[col].map(lambda v: None if v is None else round(float(v), 6))
    if float_cols:
        g, e = _normalise(g), _normalise(e)
    pd.testing.assert_frame_equal(g, e, check_dtype=False)


def check_against_sql(spark_df, data_dir: str, sql: str, float_cols=()) -> None:
    expected = duck(data_dir).sql(sql).df()
    assert len(expected) > 0, "expected-results query returned no rows"
    assert_same_rows(spark_df, expected, float_cols)
