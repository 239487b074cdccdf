"""Exact k-nearest-neighbour Dice distances between indicator sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.nearest_sets import nearest_to_sets
from fleetpulse.session import written


def knn_dice(rows: DataFrame, items: str, k: int, keys: list[str]) -> DataFrame:
    """Per input row: Dice distance to its k-th nearest other row and mean distance to its k nearest.

    Distance between two empty sets is 0.  With fewer than k other rows, every other row counts.
    """
    rows = written(rows.sparkSession, rows.select(F.struct(*keys).alias("keys"), F.array_sort(F.array_distinct(items)).alias("s"),
                                                   F.monotonically_increasing_id().alias("id")), "sets")
    # The row itself is one of those at distance 0, so that the others follow it in the list.
    others = F.slice(F.transform("near", lambda n: n["distance"]), 2, k)
    near = nearest_to_sets(rows.select("id", "s"), k + 1).select("s", others.alias("others"))
    total = F.aggregate("others", F.lit(0.0), lambda a, d: a + d)
    return rows.join(near.hint("merge"), "s", "left").select(
        "keys.*", F.try_element_at("others", F.lit(-1)).alias("kth_distance"), F.when(F.size("others") > 0, total / F.size("others")).alias("mean_distance"))
