"""A Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are the leaves of one tree per group (for instance per language), and the groups' roots are the
leaves of a last tree.  Nodes are worked on in the order of their labels, level and place, by time-forward
processing: a node's digest waits in a priority queue under its parent's label until the parent's
turn comes.  A second sweep in reverse order hands every node the siblings on its way to the root.

One sweep covers blocks of 512 leaves.  What leaves a block is written as a row and delivered by a
shuffle to the next sweep, so the queue in memory stays small while the tree has any size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.written import written

#: Children of a node.
FAN_OUT = 8
#: Levels that one sweep climbs; a block has FAN_OUT ** LEVELS leaves.
LEVELS = 3
BLOCK = FAN_OUT**LEVELS

#: A node's siblings at one level: the digests before it and those after it, each joined to one text.
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
STEPS_DDL = "array<struct<before string, after string>>"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def sweep_up(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes of a block, by (level, place), children before parents."""
    digests: dict[tuple[int, int], str] = {}
    queue = [(0, place, 0, leaf) for place, leaf in enumerate(leaves)]
    while queue:
        level, place, _, found = heapq.heappop(queue)
        if level:
            parts = [found]
            while queue and queue[0][:2] == (level, place):
                parts.append(heapq.heappop(queue)[3])
            found = digest_of("".join(parts))
        digests[level, place] = found
        if level < levels:
            heapq.heappush(queue, (level + 1, place // FAN_OUT, place % FAN_OUT, found))
    return digests


def sweep_down(digests: dict[tuple[int, int], str], levels: int, above: list[dict[str, str]]) -> Iterator[tuple[int, list[dict[str, str]]]]:
    """For each leaf of a block its place and its siblings, level by level up to the root.

    `above` holds those of the block's own root.
    """
    queue = [(-levels, 0, above)]
    while queue:
        level, place, steps = heapq.heappop(queue)
        if not level:
            yield -place, steps
            continue
        first = -place * FAN_OUT
        children = [digests[-level - 1, k] for k in range(first, first + FAN_OUT) if (-level - 1, k) in digests]
        for k in range(len(children)):
            step = {"before": "".join(children[:k]), "after": "".join(children[k + 1:])}
            heapq.heappush(queue, (level + 1, -first - k, [step, *steps]))


def fold(leaf: str, steps: list[dict[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for step in steps:
        leaf = digest_of(step["before"] + leaf + step["after"])
    return leaf


def field_digest(*columns: Column) -> Column:
    """SHA-256 over the columns: `-` for a null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place within its tree (0, 1, ...) and the number of leaves there.

    Rows are sorted across tasks; the numbers of rows per tree and task then give each task's first place.
    """
    spark = leaves.sparkSession
    # Written first, as the ranges are chosen in a pass of its own that would digest every row again.
    laid = written(spark, written(spark, leaves, "manifest-rows").repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "manifest-leaves")
    # One row for each task and tree that meet.
    parts = laid.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "first_row", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("first"))
    same = F.col("l.tree").eqNullSafe(F.col("p.tree")) & (F.col("l.part") == F.col("p.part"))
    return laid.alias("l").join(parts.alias("p"), same).select(
        "l.*", (F.col("row") - F.col("first_row") + F.col("first")).alias("place"), "size").drop("part", "row")


def _blocks(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """One row per block: its tree, number, the tree's size, and its leaves in order."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    return nodes.groupBy("tree", block).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "digest", *carried))).alias("leaves"))


def _levels(size: int) -> int:
    """Levels that a sweep climbs in a tree of `size` nodes."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _height(size: int) -> int:
    """Levels of a whole tree of `size` leaves above these."""
    height = 0
    while size > 1:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for size, leaves in zip(batch["size"].to_pylist(), batch["digests"], strict=True):
            levels = _levels(size)
            found.append(sweep_up(leaves.as_py(), levels)[levels, 0])
        yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], batch["size"], pa.array(found, pa.string())],
                                         ["tree", "place", "size", "digest"])


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of the blocks with its siblings up to the root."""
    for batch in batches:
        for row in range(len(batch)):
            size, leaves, above = batch["size"][row].as_py(), batch["digests"][row].as_py(), batch["steps"][row].as_py()
            levels, first = _levels(size), batch["block"][row].as_py() * BLOCK
            below = list(sweep_down(sweep_up(leaves, levels), levels, above))
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch["tree"][row].as_py()] * len(below), pa.string()), pa.array([first + k for k, _ in below], pa.int64()),
                 pa.array([steps for _, steps in below], STEPS)], ["tree", "place", "steps"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each leaf of the blocks with the digest of its siblings and the root that its `claimed` digest leads to."""
    for batch in batches:
        for row in range(len(batch)):
            size, leaves, claimed = (batch[c][row].as_py() for c in ("size", "digests", "claimed"))
            levels, count = _levels(size), len(leaves)
            proofs, roots, subroot = [""] * count, [""] * count, ""
            for place, steps in sweep_down(sweep_up(leaves, levels), levels, batch["steps"][row].as_py()):
                proofs[place] = digest_of("".join([s["before"] + s["after"] for s in steps]))
                roots[place] = fold(claimed[place], steps)
                if not place:
                    subroot = fold(leaves[0], steps[:_height(size)])
            yield pa.RecordBatch.from_arrays(
                [batch["ids"][row].values, pa.array(leaves), pa.array([subroot] * count),
                 pa.array(proofs), pa.array(roots)], ["id", "leaf", "subroot", "proof_sha256", "folded_root"])


def _trees(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Climbs until each tree has one node: the blocks of every sweep, and the trees' roots (tree, digest)."""
    spark, sweeps = nodes.sparkSession, []
    while True:
        blocks = written(spark, _blocks(nodes, [] if sweeps else carried), "manifest-blocks")
        sweeps.append(blocks)
        nodes = written(spark, blocks.selectExpr("tree", "block", "size", "leaves.digest as digests").mapInArrow(
            _climb, "tree string, place long, size long, digest string"), "manifest-nodes").withColumn("size", F.ceil(F.col("size") / BLOCK))
        if nodes.where("size > 1").isEmpty():
            return sweeps, nodes.select("tree", "digest")


def _handed_down(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The blocks with the siblings that the sweep above found for their roots."""
    same = F.col("b.tree").eqNullSafe(F.col("a.tree")) & (F.col("b.block") == F.col("a.place"))
    return blocks.alias("b").join(above.alias("a"), same).select("b.*", "a.steps")


def build_manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Per leaf: id, leaf, subroot, root, proof_sha256 and folded_root.

    `leaves` has the columns tree (text or null), id (long), digest, claimed (the digest to verify, equal to `digest` in an
    untouched row) and those of `order`, by which the leaves of a tree ascend, nulls first.  Trees ascend by
    the UTF-8 bytes of their names, null first.  A tree of one leaf is that leaf.  Repeated rows are leaves of their own.
    `proof_sha256` digests the siblings from the leaf to the root, and `folded_root` is
    recomputed from the claimed digest with them.  No leaves give no rows.
    """
    spark = leaves.sparkSession
    sweeps, subroots = _trees(placed(leaves, order), ["id", "claimed"])
    top = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    names = written(spark, top, "manifest-trees")
    top_sweeps, roots = _trees(names, [])
    root = (roots.first() or {"digest": None})["digest"]

    def descend(blocks: list[DataFrame], steps: DataFrame) -> DataFrame:
        for above in reversed(blocks):
            below = _handed_down(above, steps).selectExpr("tree", "block", "size", "leaves.digest as digests", "steps")
            steps = written(spark, below.mapInArrow(_descend, f"tree string, place long, steps {STEPS_DDL}"), "manifest-steps")
        return steps

    start = roots.select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(STEPS_DDL).alias("steps"))
    of_trees = names.join(descend(top_sweeps, start).drop("tree"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "steps")
    last = _handed_down(sweeps[0], descend(sweeps[1:], of_trees)).selectExpr(
        "size", "leaves.digest as digests", "leaves.claimed as claimed", "leaves.id as ids", "steps")
    return last.mapInArrow(_prove, "id long, leaf string, subroot string, proof_sha256 string, folded_root string").select(
        "id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root")
