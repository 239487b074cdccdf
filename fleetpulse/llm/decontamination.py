"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

The windows of all benchmark items become patterns over normalised text: lower-case words joined by
one space.  Each document is normalised the same way and scanned once; a match's offsets lead back
to its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, a-z and all non-ASCII characters; the rest of ASCII separates them.
SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Bytes of benchmark text in one automaton; a larger benchmark is scanned in blocks.
BLOCK_BYTES = 512 << 10


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased; none for a null."""
    return (text or "").encode().translate(SEPARATED).split()


def window_patterns(items: list[tuple[object, str | None]], width: int) -> dict[str, list[str]]:
    """Every window of `width` words, as a pattern, with the ids of the items that hold it.

    An item of fewer words is one window; an item without words has none.  Patterns hold UTF-8
    bytes as Latin-1 characters, so that one character is one byte.
    """
    patterns = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for k in range(max(len(words) - width, 0) + 1 if words else 0):
            patterns[f" {b' '.join(words[k:k + width]).decode('latin-1')} "].add(str(item))
    return {p: sorted(ids) for p, ids in patterns.items()}


def build_automaton(patterns: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, items in patterns.items():
        automaton.add_word(pattern, (len(pattern), items))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, hit stretches as (first word, word after the last), and matched item ids."""
    words = words_of(text)
    matches = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} ")) if words and len(automaton) else []
    if not matches:
        return len(words), [], set()
    # A word starts after the space before it: positions 1, 1 + its length + 1, ...
    starts = np.cumsum([1, *(len(w) + 1 for w in words)])
    ends = np.array([end for end, _ in matches])
    lengths = np.array([length for _, (length, _) in matches])
    first, last = np.searchsorted(starts, ends - lengths + 2), np.searchsorted(starts, ends + 1)
    stretches: list[tuple[int, int]] = []
    for a, b in sorted(zip(first.tolist(), last.tolist(), strict=True)):
        if stretches and a <= stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(b, stretches[-1][1]))
        else:
            stretches.append((a, b))
    return len(words), stretches, {item for _, (_, items) in matches for item in items}


FOUND = "struct<n_words: bigint, stretches: array<struct<first: int, after: int>>, items: array<string>>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_column: str = "text") -> DataFrame:
    """The documents with n_words, n_hit, n_items, items_sha256 and contaminated added.

    A word is hit when it lies in an occurrence of a window of `width` successive words of an item.
    Null texts have no words.  Existing columns of these names are replaced.  The benchmark (columns
    item_id and text) is read in blocks of BLOCK_BYTES, so its size has no limit; each block is one more scan.
    An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    blocks = [_hits_udf(spark.sparkContext.broadcast(window_patterns(items, width))) for items in _blocks(benchmark)]
    found = [f"__found_{k}" for k in range(len(blocks))]
    hits = docs.withColumns({name: udf(F.col(text_column)) for name, udf in zip(found, blocks, strict=True)})
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f)["items"] for f in found)))))
    stretches = F.array_sort(F.flatten(F.array(*(F.col(f)["stretches"] for f in found))))
    # Stretches of different blocks may overlap: each adds only the words after the furthest so far.
    covered = F.aggregate(
        stretches, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["after"] - F.greatest(s["first"], seen["upto"]), F.lit(0))).alias("n"),
            F.greatest(s["after"], seen["upto"]).alias("upto")),
        lambda seen: seen["n"])
    return (hits.withColumns({"n_words": F.col(found[0])["n_words"], "n_hit": covered, "n_items": F.size(items).cast("long"),
                              "items_sha256": F.sha2(F.concat_ws(",", items), 256)})
            .withColumn("contaminated", F.col("n_hit") > 0).drop(*found))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """The items in blocks of about BLOCK_BYTES; at least one, possibly empty, block."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row["text"] or "")
    yield block


def _hits_udf(patterns: Broadcast):
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(patterns.value)
        for texts in batches:
            rows = [scan(automaton, t.as_py()) for t in texts]
            yield pa.array([{"n_words": n, "stretches": [{"first": a, "after": b} for a, b in stretches], "items": sorted(items)}
                            for n, stretches, items in rows],
                           type=pa.struct([("n_words", pa.int64()), ("stretches", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
                                           ("items", pa.list_(pa.string()))]))
    return F.arrow_udf(hits, FOUND)
