"""Helpers that compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__"):
        return round(float(v), 6) + 0.0
    return v


def bag(rows, columns=None) -> Counter:
    out = Counter()
    for r in rows:
        vals = [r[c] for c in columns] if columns is not None else list(r)
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark rows and the SQL rows (empty when equal)."""
    cols = spark_df.columns
    duck = con.execute(sql)
    names = [d[0] for d in duck.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"columns missing from SQL: {missing}"]
    drows = [dict(zip(names, r)) for r in duck.fetchall()]
    a = bag([r.asDict() for r in spark_df.collect()], cols)
    b = bag(drows, cols)
    if a == b:
        return []
    only_spark = list((a - b).items())[:limit]
    only_sql = list((b - a).items())[:limit]
    return [f"rows: spark={sum(a.values())} sql={sum(b.values())}",
            f"only in spark: {only_spark}", f"only in sql: {only_sql}"]
