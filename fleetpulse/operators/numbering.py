"""Gapless global row numbers without a single-partition window.

`ROW_NUMBER() OVER (ORDER BY ...)` with no partition moves every row into one task.  Here the
rows are range-partitioned on the ordering keys, sorted within each partition and written once
with their partition and place, so that partition contents are fixed.  One small aggregate counts rows per
partition; their running sums (one number per partition) give each partition's offset.  The offsets are
one number per partition, so what reaches the driver is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import written

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in the given order (ties broken arbitrarily but stably).

    The input is first written to the shared folder so that every later pass reads the same
    rows.
    """
    spark = df.sparkSession
    staged = written(spark, df, "numbering-input")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _POS_BITS) + F.lit(1)
    laid_out = written(spark, staged.repartitionByRange(n, *order).sortWithinPartitions(*order)
                       .select("*", pid.alias("__part"), place.alias("__place")), "numbered")
    per_part = {r["__part"]: r["count"] for r in laid_out.groupBy("__part").count().collect()}
    offsets, running = [], 0
    for part in range(n):
        offsets.append(running)
        running += per_part.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__part") + 1)
    return laid_out.select((offset + F.col("__place")).alias(name), *[F.col(f"`{c}`") for c in df.columns])
