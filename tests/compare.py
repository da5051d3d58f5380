"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["marketplaces", "pool_routes", "order_pages", "item_pages", "stock_pages", "agg_history",
          "item_history", "asin_history", "processed_orders"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _as_date(v):
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, cols: list[str], date_cols: set[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        vals = [_norm(x) for x in rec]
        out.append(tuple(_as_date(v) if c in date_cols else v for c, v in zip(cols, vals)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, ref: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref.columns), (cols, list(ref.columns))
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    a, b = rows_of(got, cols, dates), rows_of(ref, cols, dates)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    mism = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mism, mism[:5]
