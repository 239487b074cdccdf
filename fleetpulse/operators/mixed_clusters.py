"""Clusters of rows that differ in few categories and little in two numbers (Gower distance).

The distance of two rows is the mean over all features: 0 or 1 for a category, the difference divided by
the column's range for a number.  Rows within `eps` of each other are linked, and a cluster is what links connect; this is
DBSCAN for two samples.

Linked rows differ in at most `eps` times the number of features, so they agree in all categories but a few.  Each row
therefore joins one group for every choice of categories to leave out, and only the numbers are left to compare there.
Along the axes x + y and x - y, rows within reach lie in a square.  A grid of such squares links all rows of a
cell at once; neighbouring cells are compared by their outermost rows, never row by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.components import connected_components
from fleetpulse.session import written

#: Numbers are compared in whole steps of their range, so that a distance of exactly `eps` always counts as within it.
STEPS = 1 << 40
#: Cells that touch at a corner are compared in this many strips.
STRIPS = 1024


def _place(rows: DataFrame, numbers: Sequence[str]) -> list[Column]:
    """Each number in steps of its range; a missing one stands at the mean."""
    stats = rows.agg(*[F.struct(F.min(c).cast("double"), F.max(c).cast("double"), F.avg(c).cast("double")) for c in numbers]).first()
    places = []
    for c, (low, high, mean) in zip(numbers, stats):
        if low is None or low == high:
            places.append(F.lit(0).cast("long"))
        else:
            places.append(F.round((F.coalesce(F.col(c).cast("double"), F.lit(mean)) - low) / F.lit(high - low) * STEPS).cast("long"))
    return places


def _grouped(places: DataFrame, categories: Sequence[str], eps: float) -> DataFrame:
    """Every place once for each choice of categories to leave out, with its cell and its offset (du, dv) there."""
    budget = eps * (len(categories) + 2)
    # A choice is a number with one bit for each category that it leaves out.
    choices = [(sum(1 << c for c in chosen), round((budget - size) * STEPS) + 5)
               for size in range(min(int(budget + 1e-9), len(categories)) + 1) for chosen in combinations(range(len(categories)), size)]
    choice = F.explode(F.array(*[F.struct(F.lit(bits).alias("bits"), F.lit(side).cast("long").alias("side")) for bits, side in choices]))
    kept = [F.when(F.col("choice.bits").bitwiseAND(F.lit(1 << k)) == 0, F.col(f"categories.{c}")).alias(c) for k, c in enumerate(categories)]
    return places.select("*", choice.alias("choice")).select(
        "id", F.struct(F.col("choice.bits").alias("left_out"), *kept).alias("group"), F.col("choice.side").alias("side"),
        (F.col("x") + F.col("y")).alias("u"), (F.col("x") - F.col("y") + STEPS).alias("v")).select(
        "id", "group", "side", F.expr("u div side").alias("cu"), F.expr("v div side").alias("cv"), F.expr("u % side").alias("du"), F.expr("v % side").alias("dv"))


def _beside(cells: DataFrame, right: int, up: int) -> DataFrame:
    """Cells (a) with the neighbour (b) that lies so many cells to the right and above."""
    other = cells.select("group", (F.col("cu") - right).alias("cu"), (F.col("cv") - up).alias("cv"), F.struct("name", "u0", "u1", "v0", "v1").alias("b"))
    return cells.select("group", "cu", "cv", F.struct("name", "u0", "u1", "v0", "v1").alias("a")).join(other, ["group", "cu", "cv"])


def _corner_links(points: DataFrame, cells: DataFrame, up: int) -> DataFrame:
    """Links between cells that touch at a corner: b lies to the right of a, and above (up = 1) or below it (-1).

    A row of b is within reach of a row of a if its offset is smaller along both axes (the second counted from above if
    b lies below).  Rows are first compared by strips, then within a strip.
    """
    low, high = ("b.v0", "a.v1") if up == 1 else ("a.v0", "b.v1")
    pairs = _beside(cells, 1, up).where((F.col("b.u0") < F.col("a.u1")) & (F.col(low) < F.col(high))).select(
        "group", "cu", "cv", F.col("a.name").alias("a"), F.col("b.name").alias("b"))
    offset = F.col("dv") * up
    strip = F.expr(f"du * {STRIPS} div side").alias("strip")
    nothing = F.lit(None).cast("long")
    of_a = points.select("group", "cu", "cv", strip, "du", offset.alias("of_a"), nothing.alias("of_b"))
    of_b = points.select("group", (F.col("cu") - 1).alias("cu"), (F.col("cv") - up).alias("cv"), strip, "du", nothing.alias("of_a"), offset.alias("of_b"))
    ends = (F.max("of_a").alias("of_a"), F.min("of_b").alias("of_b"))
    fine = written(points.sparkSession, of_a.unionAll(of_b).join(pairs, ["group", "cu", "cv"]).groupBy("a", "b", "group", "strip", "du").agg(*ends), "corners")

    def reached(rows: DataFrame, within: list[str], along: str) -> DataFrame:
        before = Window.partitionBy(*within).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("least", F.min("of_b").over(before)).where("least < of_a").select("a", "b")

    strips = fine.groupBy("a", "b", "group", "strip").agg(*ends)
    return reached(strips, ["a", "b", "group"], "strip").unionAll(reached(fine, ["a", "b", "group", "strip"], "du"))


def mixed_clusters(rows: DataFrame, numbers: tuple[str, str], categories: Sequence[str], eps: float) -> DataFrame:
    """The rows with a column `cluster`: a number for each cluster, or -1 for rows that have no other within `eps`.

    Repeated rows are rows of their own, so two equal ones make a cluster.  Missing categories equal each other.
    """
    spark = rows.sparkSession
    x, y = _place(rows, numbers)
    placed = rows.withColumn("__place", F.struct(F.struct(*categories).alias("categories"), x.alias("x"), y.alias("y")))
    places = written(spark, placed.groupBy("__place").agg(F.count("*").alias("rows")).select("__place", "__place.*", "rows", F.monotonically_increasing_id().alias("id")), "places")
    points = written(spark, _grouped(places, categories, eps), "place-groups")
    cells = written(spark, points.groupBy("group", "cu", "cv").agg(
        F.min("id").alias("name"), F.min("du").alias("u0"), F.max("du").alias("u1"), F.min("dv").alias("v0"), F.max("dv").alias("v1")), "cells")
    links = points.join(cells, ["group", "cu", "cv"]).select(F.col("id").alias("a"), F.col("name").alias("b"))
    for right, up, axis in ((1, 0, "u"), (0, 1, "v")):
        links = links.unionAll(_beside(cells, right, up).where(f"b.{axis}0 < a.{axis}1").select("a.name", "b.name"))
    for up in (1, -1):
        links = links.unionAll(_corner_links(points, cells, up))
    found = connected_components(links.where("a != b").distinct())
    labels = places.join(found, F.col("id") == F.col("node"), "left").select(
        "__place", F.coalesce("component", F.when(F.col("rows") > 1, F.col("id")), F.lit(-1)).alias("cluster"))
    return placed.join(labels, "__place").select(*rows.columns, "cluster")
