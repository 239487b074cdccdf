"""Exact duplicates by radix partitioning of the texts, most significant bytes first.

All documents start in one group.  Each pass reads the next bytes of every text and splits the
groups by them; a group with one document left, or whose texts have ended, is finished.  Passes
read 64 bytes, then 16 times as many each time, so a text of n bytes takes about log16(n) passes and only texts
that still have a twin are read again.  Texts are compared byte by byte, never by a digest.

Groups are summed up before each shuffle, so thousands of copies of one text reach the next stage
as one row per task, and the join that gives the documents their group may be split by Spark when
one group is large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.written import written

FIRST_BYTES = 64
GROWTH = 16


def collapse_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; a null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, keep_id (smallest id with an equal text), group_size, kept and text_sha256.

    Texts are equal when they are the same after runs of ASCII white space are made one space; null
    counts as empty.  Rows that repeat an id with an equal text all count in group_size and share
    `kept`.  A null id is never the one that stays while its group has another; if all ids of a
    group are null, its keep_id is null and all its rows are kept.  The digest is output only.
    """
    spark = docs.sparkSession
    text = F.encode(collapse_space(F.col(text_column)), "UTF-8")
    alive = docs.select(F.col(id_column).alias("id"), text.alias("rest")).select(
        "id", F.octet_length("rest").alias("size"), F.sha2("rest", 256).alias("text_sha256"), F.lit("").alias("group"), "rest")
    finished, width, seen = [], FIRST_BYTES, 0
    while True:
        step = written(spark, _split(alive, width, seen), "radix-pass")
        finished.append(step.where("done").select("id", "keep_id", "group_size", "text_sha256"))
        alive = step.where("not done").select("id", "size", "text_sha256", F.col("subgroup").alias("group"), "rest")
        if alive.isEmpty():
            break
        seen += width
        width *= GROWTH
    return reduce(DataFrame.unionAll, finished).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _split(alive: DataFrame, width: int, seen: int) -> DataFrame:
    """One pass: the groups split by the next `width` bytes and by whether the text ends there.

    A subgroup's name is its smallest id and, as ids may repeat, a hash of its path; the bytes
    themselves decide who belongs to it, as they are part of this pass's grouping key.
    """
    keys = ["group", "size", "head"]
    alive = alive.select("*", F.expr(f"substring(rest, 1, {width})").alias("head"))
    groups = (alive.groupBy(*keys).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").withColumn("subgroup", F.concat_ws(":", "keep_id", F.xxhash64(*keys))))
    ended = F.col("size") <= seen + width
    done = F.col("group_size").isNull() | ended
    return alive.join(groups, keys, "left").select(
        "id", "size", "text_sha256", "subgroup", done.alias("done"),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(~done, F.expr(f"substring(rest, {width + 1})")).alias("rest"))
