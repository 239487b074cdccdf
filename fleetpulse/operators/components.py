"""Connected components of a graph given as links, by contraction in random order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of the links (columns a, b): node and component, the smallest node that it reaches.

    Nodes linked only with themselves are left out, as are links with a null end.  In each round every
    node moves to the neighbour, or itself, that has the most links or, among those with about as many, comes
    first by a hash drawn for the round.  Links are then redrawn between the nodes moved to.  A hub takes in its neighbours at
    once; about half of a chain's nodes remain each time, in whatever order its ids run, so a thousand
    links in a row take about ten rounds.
    """
    spark = links.sparkSession
    links = written(spark, links.where("a != b").select("a", "b"), "component-links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(moves))
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The number of links counts by its powers of two, so that a row of slowly rising numbers is no slow chain.
        order = F.struct((-F.floor(F.log2("n"))).alias("links"), F.xxhash64("node", turn).alias("order"), F.col("node").alias("to"))
        orders = both.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n")).select("node", order.alias("own"))
        near = both.join(orders.withColumnRenamed("own", "beside"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("beside").alias("near"))
        move = written(spark, orders.join(near, F.col("node") == F.col("a")).select("node", F.least("near", "own")["to"].alias("to")), "component-moves")
        moves.append(move)
        to_a, to_b = (move.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        links = written(spark, links.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
                        .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "component-links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back to the first, so that each join only covers the nodes that were left then.
    ends = moves.pop()
    while moves:
        following = ends.select(F.col("node").alias("to"), F.col("to").alias("end"))
        ends = moves.pop().join(following, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
        if len(moves) % 4 == 3:
            ends = written(spark, ends, "component-ends")
    ends = written(spark, ends, "component-ends")
    names = ends.groupBy("to").agg(F.min("node").alias("component"))
    return ends.join(names, "to").select("node", "component")
