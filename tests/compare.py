"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "interactions", "readers", "books", "genres", "book_genres", "book_descriptions",
    "book_vectors", "test_pairs", "solution", "submissions",
]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.sql(sql).df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) + 0.0
    if hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0:
        return _normal(value.tolist())
    if hasattr(value, "item"):
        return _normal(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _normal(v)) for k, v in value.items()))
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=lambda r: tuple(_sort_key(v) for v in r))


def _sort_key(value):
    if value is None:
        return (2, 0.0, "")
    if isinstance(value, (int, float)):
        return (0, float(value), "")
    return (1, 0.0, str(value))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
