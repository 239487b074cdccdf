"""Density clusters of points in the plane (DBSCAN), on a grid.

A point is core if at least `min_samples` points, itself included, lie within `eps`.  Cores within
`eps` of each other belong to one cluster; other points join a cluster that has a core within `eps`, or are noise.

Points at one place count as one with a weight.  Cells are small enough that all points of one cell are
within `eps` of each other, so a cell with `min_samples` points has only cores, and all cores of a cell
belong together.  Distances are therefore only measured from the few points of thin cells; two full cells are compared
through ever smaller boxes around their points, which mostly settle the question before single points are reached.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.components import connected_components
from fleetpulse.session import written

#: Cells whose points may be within `eps`: at most two away, corners of that square left out.
NEAR = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if abs(dx) + abs(dy) < 4]


def _gap(a: str, b: str) -> tuple[Column, Column]:
    """Squares of the least and the greatest distance between two boxes with the columns x0, x1, y0, y1."""
    least, most = F.lit(0.0), F.lit(0.0)
    for c in "xy":
        low, high = f"{a}.{c}0", f"{a}.{c}1"
        other_low, other_high = f"{b}.{c}0", f"{b}.{c}1"
        apart = F.greatest(F.col(low) - F.col(other_high), F.col(other_low) - F.col(high), F.lit(0.0))
        across = F.greatest(F.col(high) - F.col(other_low), F.col(other_high) - F.col(low))
        least, most = least + apart * apart, most + across * across
    return least, most


def _boxes(points: DataFrame, side: float) -> DataFrame:
    """The boxes that hold the points of one cell (cx, cy) and one square of the given side."""
    squares = [F.floor(F.col(c) / F.lit(side)).alias(f"s{c}") for c in "xy"]
    return points.groupBy("cx", "cy", *squares).agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).drop("sx", "sy")


def _linked_cells(cores: DataFrame, eps: float, side: float) -> DataFrame:
    """Pairs of cells (a, b) that have cores within `eps` of each other."""
    spark = cores.sparkSession
    cell = F.struct("cx", "cy")
    near = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEAR if (dx, dy) > (0, 0)]))
    cells = cores.select("cx", "cy").distinct()
    other = F.struct((F.col("cx") + F.col("near.dx")).alias("cx"), (F.col("cy") + F.col("near.dy")).alias("cy"))
    open_pairs = cells.withColumn("near", near).select(cell.alias("a"), other.alias("b")).join(cells.select(cell.alias("b")), "b")
    linked = []
    while True:
        boxes = _boxes(cores, side).withColumn("cell", cell)
        least, most = _gap("p", "q")
        # Boxes around single points touch or miss exactly; all others are halved until they do.
        pairs = (open_pairs.join(boxes.alias("p"), F.col("a") == F.col("p.cell")).join(boxes.alias("q"), F.col("b") == F.col("q.cell"))
                 .where(least <= eps * eps).groupBy("a", "b").agg(F.max(most <= eps * eps).alias("sure")))
        pairs = written(spark, pairs, "near-cells")
        linked.append(pairs.where("sure").select("a", "b"))
        open_pairs, side = pairs.where("not sure").select("a", "b"), side / 4
        if open_pairs.isEmpty():
            found = linked[0]
            for more in linked[1:]:
                found = found.unionAll(more)
            return found


def density_clusters(points: DataFrame, x: str, y: str, key: str, eps: float, min_samples: int) -> DataFrame:
    """The rows with a column `cluster`: the smallest `key` among the cluster's cores, or -1 for noise.

    A point that is no core but near several clusters joins the one with the smallest name.  Rows with a null
    coordinate are noise.  Repeated rows count each.
    """
    spark = points.sparkSession
    side = eps / math.sqrt(2) * (1 - 1e-9)
    places = written(spark, points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                     .groupBy(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                     .agg(F.count("*").alias("weight"), F.min(key).alias("key"))
                     .select("*", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy")), "places")
    full = places.groupBy("cx", "cy").agg(F.sum("weight").alias("in_cell"))
    places = places.join(full, ["cx", "cy"])
    near = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEAR]))

    def beside(few: DataFrame, others: DataFrame) -> DataFrame:
        """The few points (px, py) with all others (x, y, ...) within `eps`."""
        probes = few.select(F.col("x").alias("px"), F.col("y").alias("py"), "cx", "cy", near.alias("near")).select(
            "px", "py", (F.col("cx") + F.col("near.dx")).alias("cx"), (F.col("cy") + F.col("near.dy")).alias("cy"))
        apart = (F.col("px") - F.col("x")) ** 2 + (F.col("py") - F.col("y")) ** 2
        return probes.join(others, ["cx", "cy"]).where(apart <= eps * eps)

    thin = places.where(F.col("in_cell") < min_samples)
    found = beside(thin, places).groupBy("px", "py").agg(F.sum("weight").alias("within"))
    places = written(spark, places.join(found.withColumnsRenamed({"px": "x", "py": "y"}), ["x", "y"], "left").select(
        "x", "y", "cx", "cy", "key", ((F.col("in_cell") >= min_samples) | (F.coalesce("within", F.lit(0)) >= min_samples)).alias("core")), "places")
    cores = places.where("core")
    cell = F.struct("cx", "cy")
    groups = connected_components(_linked_cells(cores, eps, side))
    cells = cores.groupBy("cx", "cy").agg(F.min("key").alias("least")).join(groups, cell == F.col("node"), "left").withColumn("group", F.coalesce("component", cell))
    names = cells.groupBy("group").agg(F.min("least").alias("cluster"))
    cells = written(spark, cells.join(names, "group").select("cx", "cy", "cluster"), "clustered-cells")
    of_cores = cores.join(cells, ["cx", "cy"]).select("x", "y", "cx", "cy", "cluster")
    of_others = beside(places.where("not core"), of_cores).groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.min("cluster").alias("cluster"))
    labels = of_cores.select("x", "y", "cluster").unionAll(of_others).withColumnsRenamed({"x": "__x", "y": "__y", "cluster": "__cluster"})
    return (points.join(labels, (F.col(x).cast("double") == F.col("__x")) & (F.col(y).cast("double") == F.col("__y")), "left")
            .select(*points.columns, F.coalesce("__cluster", F.lit(-1)).alias("cluster")))
