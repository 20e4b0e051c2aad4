"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
              "raw_customers", "raw_sellers", "raw_products", "raw_geolocation",
              "raw_category_translation")

UNCHECKED = ("ingestion_timestamp", "cdc_merge_timestamp")


def duckdb_frame(raw_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, type(v).__name__ if not isinstance(v, (int, float)) else "n",
                  v if v is not None else 0) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns, rel: float = 1e-9) -> None:
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)


def assert_matches_sql(spark_df, raw_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols = [c for c in spark_df.columns if c not in UNCHECKED]
    expected = duckdb_frame(raw_dir, sql)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, missing
    assert_same_rows(spark_df.select(*cols).toPandas(), expected, cols, rel)
