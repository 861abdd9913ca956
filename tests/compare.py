"""Comparison of Spark results with equivalent SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    return sorted((tuple(_norm(v) for v in row) for row in frame.itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows (order ignored)."""
    expected = duckdb_frame(tables_dir, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns)
    got, want = rows_of(actual), rows_of(expected)
    assert len(got) == len(want)
    assert got == want
