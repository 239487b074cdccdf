"""Reading replicated change rows: current rows, snapshots and changes since a cut-off.

Every replicated table arrives as change rows: each row is one captured version of a source
row, stamped in epoch milliseconds.  Versions arrive out of order and whole rows are
replayed.  The current row of an id is its version with the greatest stamp.

Deduplication is an aggregate (`max` of a struct led by the stamp), not a window: Spark
combines versions map-side before the shuffle, so an id replayed millions of times still
reduces to one row per map task, and ties on the stamp resolve deterministically by content.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.schemas import FLAGS, STAMP, change_schema, columns_of, lookup_schema


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_changes(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Change rows of a replicated table, read with its declared schema."""
    return spark.read.schema(change_schema(table)).parquet(table_path(tables_dir, table))


def read_lookup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(lookup_schema(name)).parquet(table_path(tables_dir, name))


def _q(name: str) -> str:
    return f"`{name}`"


def with_flat_stamp(changes: DataFrame) -> DataFrame:
    """Flatten the replication stamp into a `source_timestamp` column."""
    cols = [_q(c) for c in changes.columns if c != "datastream_metadata"]
    return changes.selectExpr(*cols, f"{STAMP} AS source_timestamp")


def latest_per_key(df: DataFrame, key: str | Sequence[str], stamp: str = "source_timestamp",
                   columns: Iterable[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest `stamp` (ties: the greatest row content).

    Runs as a two-phase aggregate so that repeated versions collapse before the shuffle.  The
    expressions are passed as SQL text so the plan is built in a few calls.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys and c != stamp]
    fields = ", ".join([f"{_q(stamp)} AS __stamp"] + [f"{_q(c)} AS {_q(c)}" for c in cols])
    out = df.groupBy(*keys).agg(F.expr(f"max(struct({fields})) AS __v"))
    return out.selectExpr(*[_q(k) for k in keys], *[f"__v.{_q(c)} AS {_q(c)}" for c in cols],
                          f"__v.__stamp AS {_q(stamp)}")


def snapshot_as_of(changes: DataFrame, key: str | Sequence[str] = "id", as_of_ms: int | None = None,
                   columns: Iterable[str] | None = None) -> DataFrame:
    """The table as it stood at `as_of_ms`: per key, the latest version stamped at or before it.

    With `as_of_ms=None` this is the current table.  Output keeps `source_timestamp`.
    """
    flat = with_flat_stamp(changes)
    if as_of_ms is not None:
        flat = flat.filter(F.col("source_timestamp") <= F.lit(as_of_ms))
    return latest_per_key(flat, key, "source_timestamp", columns)


def changed_since(changes: DataFrame, since_ms: int) -> DataFrame:
    """Change rows stamped strictly after `since_ms`, as a bag (every version kept)."""
    return with_flat_stamp(changes).filter(F.col("source_timestamp") > F.lit(since_ms))


def flag(col: str | Column) -> Column:
    """A 0/1 source flag as a boolean: true only when the value is 1 (NULL and 2 are false)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)) == F.lit(1)


def flags_to_boolean(df: DataFrame, table: str) -> DataFrame:
    """Cast the table's 0/1 flag columns to booleans, keeping column order."""
    flags = set(FLAGS[table])
    if not flags & set(df.columns):
        return df
    return df.selectExpr(*[f"coalesce({_q(c)}, 0) = 1 AS {_q(c)}" if c in flags else _q(c) for c in df.columns])


def current_table(spark: SparkSession, tables_dir: str, table: str,
                  columns: Iterable[str] | None = None, as_of_ms: int | None = None,
                  boolean_flags: bool = True) -> DataFrame:
    """Current (or as-of) rows of a replicated table, one per id, without the stamp.

    `columns` limits the columns carried through the deduplication; the scan reads only those.
    """
    wanted = list(columns) if columns is not None else columns_of(table)
    if "id" not in wanted:
        wanted = ["id", *wanted]
    snap = snapshot_as_of(read_changes(spark, tables_dir, table), "id", as_of_ms,
                          [c for c in wanted if c != "id"])
    flags = set(FLAGS[table]) if boolean_flags else set()
    return snap.selectExpr(*[f"coalesce({_q(c)}, 0) = 1 AS {_q(c)}" if c in flags else _q(c) for c in wanted])
