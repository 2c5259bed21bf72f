"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

RAW = ("store_txn", "online_lines", "consumer_feed", "merchant", "profile_docs", "feed_manifest")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, columns=None, limit_report: int = 5):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"extra {sorted(gs - ws, key=repr)[:limit_report]}; missing {sorted(ws - gs, key=repr)[:limit_report]}"
        )
