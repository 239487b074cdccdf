"""Point-in-time history aggregates: "over the N days before this row's day" and "ever before".

Written as correlated subqueries, these would run in Spark as a join
quadratic in the number of rows per key.  Instead history rows are summed per (key, day),
each probe contributes a zero row for its own (key, day), a range window over days adds up
the preceding days, and the result joins back to the probes on (key, day).  Sums of
numerators and denominators stay separate until the end, so every ratio is exact.

Work per key is linear in its number of distinct days, not in its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(c))


def history_sums(history: DataFrame, probes: DataFrame, key: str, day: str,
                 measures: Sequence[str], spans: dict[str, int | None]) -> DataFrame:
    """Sum each measure over earlier days of the same key, per probe (key, day).

    `history` has columns key, day (int day number) and the measures (numeric, NULL counts as
    nothing).  `probes` has key and day.  `spans` maps an output suffix to a window length in
    days (N means days d-N .. d-1; None means every earlier day).  Returns one row per distinct
    probe (key, day) with `<measure>_<suffix>` columns; a NULL key gets no history.
    """
    h = history.filter(F.col(key).isNotNull()).select(
        key, day, *[F.col(m).cast("double").alias(m) for m in measures], F.lit(False).alias("__probe"))
    p = probes.filter(F.col(key).isNotNull()).select(
        key, day, *[F.lit(None).cast("double").alias(m) for m in measures], F.lit(True).alias("__probe"))
    daily = h.unionByName(p).groupBy(key, day).agg(
        *[F.sum(m).alias(m) for m in measures], F.max("__probe").alias("__probe"))
    cols = []
    for suffix, span in spans.items():
        lower = Window.unboundedPreceding if span is None else -int(span)
        w = Window.partitionBy(key).orderBy(day).rangeBetween(lower, -1)
        cols += [F.sum(F.col(m)).over(w).alias(f"{m}_{suffix}") for m in measures]
    return daily.select(key, day, "__probe", *cols).filter(F.col("__probe")).drop("__probe")
