"""Access to one folder of replicated tables as current (or as-of) rows.

`Tables` hands out lazily built DataFrames and reuses the same plan for repeated requests, so
Spark can share the scan and shuffle of a table used twice in one job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.change_log import current_table, read_changes, read_lookup


class Tables:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of_ms: int | None = None,
                 holidays: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of_ms = as_of_ms
        self._holidays = holidays
        self._cache: dict[tuple, DataFrame] = {}

    def current(self, table: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Current rows of `table` (latest stamp per id), flags as booleans."""
        key = (table, tuple(columns) if columns is not None else None)
        if key not in self._cache:
            self._cache[key] = current_table(self.spark, self.tables_dir, table, columns, self.as_of_ms)
        return self._cache[key]

    def changes(self, table: str) -> DataFrame:
        return read_changes(self.spark, self.tables_dir, table)

    @property
    def holidays(self) -> DataFrame:
        """Public holidays per city: those given, else the lookup file of the folder."""
        return self._holidays if self._holidays is not None else self.lookup("holiday")

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.tables_dir, name)
