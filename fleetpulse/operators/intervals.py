"""Interval join: match points to the spans that contain them, per key.

`key = key AND start <= ts <= end` would make Spark pair every span with every point of the
key and filter afterwards, which is quadratic on a hot key.  Here both sides also join on the
calendar month: each span is exploded into the months it covers (clipped to the months the
key's points occupy), each point carries its own month, and the exact bounds are checked
after the equi-join.  A hot key spreads over one join key per month, and the work is linear
in the number of (span, month) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_of(col: str) -> F.Column:
    return F.trunc(F.to_date(F.col(col)), "month")


def interval_join(points: DataFrame, spans: DataFrame, key: str, ts: str, start: str, end: str) -> DataFrame:
    """Inner join of points and spans on `key` with `start <= ts <= end` (NULL bounds never match).

    `points` and `spans` must not share column names other than `key`.
    """
    p = points.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("__month", month_of(ts))
    occupied = p.groupBy(key).agg(F.min("__month").alias("__lo"), F.max("__month").alias("__hi"))
    s = spans.filter(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                     & (F.col(end) >= F.col(start))).join(occupied, key)
    first = F.greatest(month_of(start), F.col("__lo"))
    last = F.least(month_of(end), F.col("__hi"))
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))
    s = s.withColumn("__month", F.explode(months)).drop("__lo", "__hi")
    j = s.join(p, [key, "__month"]).filter((F.col(start) <= F.col(ts)) & (F.col(ts) <= F.col(end)))
    return j.drop("__month")
