"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "patients", "admissions", "icustays", "chartevents", "inputevents", "d_items",
    "diagnoses_icd", "microbiologyevents", "sepsis3", "sofa", "station_weather", "paper_texts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, digits: int = 6, min_rows: int = 0):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    cols = df.columns
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    assert sum(want.values()) >= min_rows, f"reference returned {sum(want.values())} rows"
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"results differ: {sum(missing.values())} rows missing, {sum(extra.values())} extra;"
            f" missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
