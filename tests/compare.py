"""Compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["user_records", "landed_files", "stored_users", "column_rules"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return _norm(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None) if v.tzinfo else v
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
