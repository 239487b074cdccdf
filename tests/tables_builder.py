"""Writes small replicated tables, made up for the tests, in the change-row layout."""

from __future__ import annotations

import os
import tempfile

from fleetpulse.sources.schemas import CHANGE_TABLES, LOOKUP_DDL, change_schema, columns_of, lookup_schema


def write_tables(spark, tables: dict[str, list[dict]], stamp: int = 1_700_000_000_000) -> str:
    """Write each table's rows (missing columns NULL, every row stamped) and return the folder."""
    root = tempfile.mkdtemp(prefix="fleetpulse-cases-")
    for name in CHANGE_TABLES:
        cols = columns_of(name)
        rows = [tuple(r.get(c) for c in cols) + ((r.get("_stamp", stamp),),) for r in tables.get(name, [])]
        spark.createDataFrame(rows, change_schema(name)).write.parquet(os.path.join(root, f"{name}.parquet"))
    for name in LOOKUP_DDL:
        rows = [tuple(r.get(f.name) for f in lookup_schema(name).fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, lookup_schema(name)).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
