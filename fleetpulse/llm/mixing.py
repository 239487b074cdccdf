"""Mixes the documents of several sources to target weights, on a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i looks up the golden-ratio point frac(i * 0.618...) in the
cumulative shares of the sources, so every stretch of the mix holds the sources in nearly their
shares.  The documents of a source, shuffled by a hash, form one stream of words that is cut into
equal blocks; the k-th slot of the source takes its k-th block and starts over at the stream's end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.written import written

#: The schedule has about this many slots, or fewer where a slot would hold under LEAST_BLOCK words.
SLOTS = 1 << 18
LEAST_BLOCK = 64
#: Every source's shuffled stream is summed in so many pieces, so that a large source is not one task.
PIECES = 1024
GOLDEN_RATIO = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds `target`, the words each source gives to the mix.  One row per source with `source_size`.

    Sources in code point order, null last, take the weights in turn and share `share` times all
    words.  No target exceeds `most` times its source; what is above goes to the others by weight.
    With `level` words per unit of weight, a source gives min(limit, level * weight): sources sorted
    by limit / weight are full up to some point, and the level follows from what those leave.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_ratio = Window.orderBy("__ratio", F.col("source").asc_nulls_last())
    return (sources.withColumn("__weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (number - 1) % len(weights) + 1))
            .withColumn("__limit", F.col("source_size") * float(most))
            .withColumn("__ratio", F.col("__limit") / F.col("__weight"))
            .withColumn("__full_before", F.coalesce(F.sum("__limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("__weight_left", F.sum("__weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("__level", (F.sum("source_size").over(Window.partitionBy()) * float(share) - F.col("__full_before")) / F.col("__weight_left"))
            .withColumn("__level", F.first(F.when(F.col("__level") < F.col("__ratio"), F.col("__level")), ignorenulls=True)
                        .over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.coalesce(F.least("__limit", F.col("__level") * F.col("__weight")), F.col("__limit")))
            .select(*sources.columns, "target"))


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """The mix's slots: `slot` (its place), source_key, `block` (the slot's rank in its source) and `blocks`.

    Every source with a target opens with one slot, so that the smallest is not left out; `slots`
    more follow the golden-ratio points.
    """
    in_order = Window.orderBy("source_key")
    bounds = (sources.where("target > 0").withColumn("__upto", F.sum("target").over(in_order) / F.sum("target").over(Window.partitionBy()))
              .withColumn("__from", F.coalesce(F.lag("__upto").over(in_order), F.lit(0.0)))
              .withColumn("__upto", F.when(F.lead("source_key").over(in_order).isNull(), F.lit(1.0)).otherwise(F.col("__upto"))))
    # Points and shares meet in the cells of a grid as fine as the schedule.
    def cell(x: Column) -> Column:
        return F.floor(x * slots).cast("long")

    shares = bounds.withColumn("__cell", F.explode(F.sequence(cell(F.col("__from")), cell(F.col("__upto")))))
    points = (sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("__point", (F.col("slot") * GOLDEN_RATIO) % 1.0).withColumn("__cell", cell(F.col("__point"))))
    placed = points.join(shares, "__cell").where("__point >= __from and __point < __upto").select("slot", "source_key")
    opening = bounds.select(F.lit(-1).cast("long").alias("slot"), "source_key")
    of_source = Window.partitionBy("source_key")
    return (placed.unionAll(opening)
            .withColumn("block", F.row_number().over(of_source.orderBy("slot")).cast("long") - 1)
            .withColumn("blocks", F.count("*").over(of_source)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix: for each slot the stretches of documents that its block holds.

    Columns: slot, source_key, row (a number of the document's row within its source's piece) and
    piece, the id, size, source_size, target, and from_word and to_word, the stretch of the source's
    stream as words of the document.  A document that no slot takes has one row with a null slot, so
    every input row appears.  A document longer than a block lies in several slots; one that is
    taken twice appears in later slots again.  Null texts have size 0; a null source is a source of its own.
    Repeated rows are separate documents, and columns other than the three named are not read.
    The same input gives the same mix.
    """
    spark = docs.sparkSession
    source_key = F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit("null"))
    order = F.xxhash64(F.col(id_column), F.lit(seed))
    sized = written(spark, docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), source_key.alias("source_key"),
        word_count(F.col(text_column)).alias("size"), order.alias("order"), F.pmod(F.shiftright(order, 40), F.lit(PIECES)).alias("piece")), "mix-sizes")
    pieces = sized.groupBy("source", "source_key", "piece").agg(F.sum("size").alias("piece_size"))
    sources = written(spark, source_targets(
        pieces.groupBy("source", "source_key").agg(F.sum("piece_size").alias("source_size")), weights, share, most), "mix-sources")
    words = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    slots = max(1, int(words / max(LEAST_BLOCK, words / SLOTS)))
    schedule = slot_schedule(sources, slots)
    blocks = (schedule.groupBy("source_key").agg(F.max("blocks").alias("blocks")))
    targets = (sources.join(blocks, "source_key", "left")
               .withColumn("give", F.round("target").cast("long"))
               .withColumn("block_size", F.greatest(F.ceil(F.col("give") / F.col("blocks")).cast("long"), F.lit(1))))

    piece_start = pieces.join(targets.drop("source"), "source_key").withColumn(
        "piece_start", F.sum("piece_size").over(Window.partitionBy("source_key").orderBy("piece")) - F.col("piece_size")).drop("source", "piece_size")
    shuffled = Window.partitionBy("source_key", "piece").orderBy("order", "id", "size")
    stream = (sized.withColumn("row", F.row_number().over(shuffled))
              .withColumn("before", F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(piece_start, ["source_key", "piece"])
              .withColumn("start", F.col("piece_start") + F.col("before")))
    # The stream is read again from its start until the source has given its target.
    passes = F.sequence(F.lit(0), F.lit(max(int(most + 0.999) - 1, 0)))
    reads = F.transform(passes, lambda p: F.struct((F.col("start") + p * F.col("source_size")).alias("at")))
    reads = F.filter(reads, lambda r: (r["at"] < F.col("give")) & (F.col("size") > 0))
    spans = F.flatten(F.transform(reads, lambda r: F.transform(
        F.sequence(F.floor(r["at"] / F.col("block_size")).cast("long"),
                   F.floor((F.least(r["at"] + F.col("size"), F.col("give")) - 1) / F.col("block_size")).cast("long")),
        lambda k: F.struct(
            k.alias("block"), (F.greatest(r["at"], k * F.col("block_size")) - r["at"]).alias("from_word"),
            (F.least(r["at"] + F.col("size"), (k + 1) * F.col("block_size"), F.col("give")) - r["at"]).alias("to_word")))))
    return (stream.select("source_key", "piece", "row", "id", "size", "source_size", "target", F.explode_outer(spans).alias("span"))
            .select("*", "span.*").drop("span")
            .join(schedule.select("slot", "source_key", "block"), ["source_key", "block"], "left")
            .withColumnRenamed("id", id_column))


def taken_words(mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document row of a mix: size, source_size, target and taken, the words over all its slots."""
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("to_word") - F.col("from_word")).otherwise(0)).cast("long")
    return (mix.groupBy("source_key", "piece", "row", id_column, "size", "source_size", "target").agg(taken.alias("taken"))
            .select(id_column, "size", "source_size", "target", "taken"))
