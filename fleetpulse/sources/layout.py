"""Physical layouts of written tables: partitioned by service day, clustered by service.

Date partitions let a date filter read only the matching folders; clustering a table by
service keeps one service's rows in few files with tight min/max statistics, so a lookup of
one service skips most row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned_by_day(df: DataFrame, ts_col: str, path: str, part_col: str = "service_date",
                             key: str = "id", partitions: int | None = None) -> None:
    """Write with one folder per calendar day of `ts_col` (NULL days in their own folder).

    Rows are range-partitioned on (day, key): each task writes a few consecutive days, and a day
    with far more rows than the others is split across several tasks and files instead of
    landing whole in one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.withColumn(part_col, F.to_date(ts_col)).repartitionByRange(n, part_col, key)
     .write.mode("errorifexists").partitionBy(part_col).parquet(path))


def write_clustered(df: DataFrame, cols: list[str], path: str, partitions: int | None = None) -> None:
    """Write range-partitioned and sorted on `cols`, so each file covers a narrow key range."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).write.mode("errorifexists").parquet(path)
