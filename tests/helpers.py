"""Shared test helpers: DuckDB views over a data folder and frame comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["leads", "outreach_attempts", "crm_status_updates", "lead_deliveries",
          "delivery_manifests", "lead_events", "policy_scenarios"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_pdf: pd.DataFrame, ordered: bool = False):
    sp = spark_df.toPandas()
    assert list(sp.columns) == list(duck_pdf.columns), (list(sp.columns), list(duck_pdf.columns))
    a = [tuple(_norm(v) for v in r) for r in sp.astype(object).itertuples(index=False)]
    b = [tuple(_norm(v) for v in r) for r in duck_pdf.astype(object).itertuples(index=False)]
    if not ordered:
        a, b = rows(sp), rows(duck_pdf)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:3]
