"""Incremental warehouse loads: replicated change rows merged into typed tables on `id`.

A load run takes the change rows stamped after a cut-off (and at or before the run's snapshot
instant), keeps the latest version of each id, applies the table's transform, and merges the
result into the target: matched ids are overwritten in every column, new ids are inserted,
nothing is deleted.  Each run makes a new version of the target and writes only the buckets of changed ids.

Running the load once up to a cut-off and again after it gives the same table as one full
load, because the latest version per id is associative over the two ranges of stamps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import new_run_dir
from fleetpulse.sources.change_log import (flags_to_boolean, latest_per_key, read_changes, with_flat_stamp)
from fleetpulse.sources.schemas import columns_of
from fleetpulse.sources.versions import next_number, read_table, upsert_table

# Order in which the whole load merges the tables (dimensions before facts).
LOAD_ORDER = ("countries", "sites", "routes", "route_stops", "track_stops", "services", "service_assignation",
              "traffic_control_incidents", "ontime", "bookings", "ticket_consumptions")


@dataclass
class LoadRun:
    """One run of a table load: changes in (since_ms, as_of_ms], merged into `target`."""
    table: str
    since_ms: int | None
    as_of_ms: int
    side_outputs: dict[str, DataFrame] = field(default_factory=dict)


def changes_in_window(changes: DataFrame, since_ms: int | None, as_of_ms: int) -> DataFrame:
    """Change rows stamped after `since_ms` (all if None) and at or before `as_of_ms`, stamp flattened."""
    flat = with_flat_stamp(changes)
    cond = F.col("source_timestamp") <= F.lit(as_of_ms)
    if since_ms is not None:
        cond = cond & (F.col("source_timestamp") > F.lit(since_ms))
    return flat.filter(cond)


def accepted_assignations(spark: SparkSession, tables_dir: str, as_of_ms: int) -> DataFrame:
    """Per service, the accepted assignation current at `as_of_ms` (greatest id when several), and how many."""
    sa = latest_per_key(changes_in_window(read_changes(spark, tables_dir, "service_assignation"), None, as_of_ms),
                        "id", "source_timestamp", ["service_id", "status", "vehicle", "provider"])
    acc = sa.filter((F.col("status") == 1) & F.col("service_id").isNotNull())
    return acc.groupBy("service_id").agg(
        F.max_by(F.struct("vehicle", "provider"), F.col("id")).alias("a"), F.count(F.lit(1)).alias("accepted"))


def _services_transform(spark: SparkSession, tables_dir: str, run: LoadRun, rows: DataFrame) -> DataFrame:
    acc = accepted_assignations(spark, tables_dir, run.as_of_ms)
    j = rows.join(acc.withColumnRenamed("service_id", "id"), "id", "left")
    run.side_outputs["services_with_several_accepted_assignations"] = j.filter(F.col("accepted") > 1).select(
        "id", "accepted")
    return j.withColumn("vehicle", F.col("a.vehicle")).withColumn("provider", F.col("a.provider")).drop(
        "a", "accepted")


TRANSFORMS: dict[str, Callable[[SparkSession, str, LoadRun, DataFrame], DataFrame]] = {
    "services": _services_transform,
}


def load_run_rows(spark: SparkSession, tables_dir: str, run: LoadRun) -> DataFrame:
    """The rows one run merges: latest version per id in the window, transformed, flags as booleans."""
    changes = changes_in_window(read_changes(spark, tables_dir, run.table), run.since_ms, run.as_of_ms)
    rows = latest_per_key(changes, "id", "source_timestamp", columns_of(run.table)).select(*columns_of(run.table))
    transform = TRANSFORMS.get(run.table)
    if transform is not None:
        rows = transform(spark, tables_dir, run, rows).select(*columns_of(run.table))
    return flags_to_boolean(rows, run.table)


def load_table(spark: SparkSession, tables_dir: str, table: str, runs: list[tuple[int | None, int]],
               target_dir: str | None = None) -> tuple[str, list[LoadRun]]:
    """Apply the runs in order, each merging into the target as it stands; return the target's folder."""
    target = target_dir or new_run_dir(spark, f"warehouse-{table}")
    done = [LoadRun(table, since_ms, as_of_ms) for since_ms, as_of_ms in runs]
    for run in done:
        number = next_number(spark, target)
        upsert_table(spark, target, number, load_run_rows(spark, tables_dir, run))
        for name, side in run.side_outputs.items():
            side.write.mode("errorifexists").parquet(f"{target}/{name}-{number}")
    return target, done


def two_run_load(spark: SparkSession, tables_dir: str, table: str, since_ms: int, as_of_ms: int,
                 target_dir: str | None = None) -> DataFrame:
    """Run 1 loads everything stamped up to `since_ms`; run 2 merges changes after it up to `as_of_ms`."""
    path, _ = load_table(spark, tables_dir, table, [(None, since_ms), (since_ms, as_of_ms)], target_dir)
    return read_table(spark, path)


def warehouse_load(spark: SparkSession, tables_dir: str, since_ms: int, as_of_ms: int,
                   tables: tuple[str, ...] = LOAD_ORDER, target_dir: str | None = None) -> DataFrame:
    """Load every table, one after another, with one shared snapshot instant; return rows per table."""
    base = target_dir or new_run_dir(spark, "warehouse")
    counts = []
    for table in tables:
        path, _ = load_table(spark, tables_dir, table, [(None, since_ms), (since_ms, as_of_ms)], f"{base}/{table}")
        counts.append((table, read_table(spark, path).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")
