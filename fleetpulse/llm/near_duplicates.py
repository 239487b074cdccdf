"""Near-duplicate documents: MinHash signatures find most links, and a search by rare shingles all others.

A document's set of word shingles becomes a signature of 8-bit MinHash values; the share of equal
values estimates the Jaccard similarity.  The first values are cut into chunks, each of which may
differ in one value: a chunk is indexed once for every value left out, so two signatures that differ
in at most one value of any chunk meet in a bucket.  Each bucket proposes a spanning tree of its closest
members, so that large groups of near copies are not paired off.

Signatures can miss a pair.  Two sets that are alike enough, though, also share one of their rarest shingles: with all
shingles in one order, a set of n has to offer only the first n * (1 - similarity) + 1 (Chaudhuri et al. 2006).
Documents that share such a shingle but no component yet are compared too, so no link between components is lost.
Large sets are searched in parts, as they share some shingle with most others: of two sets that are alike enough, so is at
least one pair of parts.

Documents are linked only after their whole shingle sets are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.components import connected_components
from fleetpulse.llm.text_arrays import runs, shingle_sets
from fleetpulse.llm.written import written

VALUES = 256
CHUNK = 7
#: Share of pairs at the similarity limit that may fail to meet by signature, or look too different there.
MISSED = 1e-4
DEVIATIONS = 3.8
#: Members of one bucket compared in one piece; larger buckets are split into blocks and pairs of blocks.
BLOCK = 2048
#: Bits that tell in short how two sets differ.
BITS = 1024
#: Shingles from which a set is searched in parts: with more in one part, BITS tell unlike sets apart badly.
PART = 2048
#: Documents in which frequent shingles are looked for, and the most that are put last in the order of shingles.
#: They only keep buckets small: any order finds all pairs.
SAMPLE, FREQUENT = 10_000, 20_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 2**63, VALUES, dtype=np.uint64)


def chunks_for(similarity: float) -> int:
    met = similarity**CHUNK + CHUNK * similarity**(CHUNK - 1) * (1 - similarity)
    return min(math.ceil(math.log(MISSED) / math.log(1 - met)), VALUES // CHUNK)


def most_differences(similarity: float) -> int:
    """Signature values in which a pair at the similarity limit still differs, but for rare exceptions."""
    return math.ceil(VALUES * (1 - similarity) + DEVIATIONS * math.sqrt(VALUES * similarity * (1 - similarity)))


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(VALUES, ~np.uint64(0))
    for k in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[k:k + 4096, None] ^ MASKS) * FACTORS).min(axis=0), out=least)
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8).tobytes()


def _shingled(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        ids, texts = batch.columns
        for start, end in runs(texts):
            yield ids.slice(start, end - start), list(shingle_sets(texts.slice(start, end - start), width))


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that several documents of a sample have in common, the rarest first."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _shingled(batches, width):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["shingle"])

    sample = docs.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1).mapInArrow(listed, "shingle long")
    often = sample.groupBy("shingle").count().where("count > 2").orderBy(F.desc("count"), "shingle").limit(FREQUENT).collect()
    return np.array([r["shingle"] for r in reversed(often)], dtype=np.int64).view(np.uint64)


def rarest(shingles: np.ndarray, frequent: np.ndarray, order: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's first shingles that any set alike enough has one of them among its own.

    All shingles are in one order: by hash, then the frequent ones, given sorted by hash with their `order`.
    """
    count = len(shingles) * (100 - percent) // 100 + 1
    place = np.searchsorted(frequent, shingles)
    often = np.append(frequent, np.uint64(0))[place] == shingles
    often &= place < len(frequent)
    first = shingles[~often][:count]
    if len(first) < count:
        first = np.concatenate([first, shingles[often][np.argsort(order[place[often]])][:count - len(first)]])
    return first


def part_count(size: int) -> int:
    """Parts that a set of this size is cut into: a power of two, so that each has about half of PART to PART shingles."""
    return 1 << (size // PART).bit_length()


def parts_of(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """A set's parts by hash, each with its number; parts with one number hold the same shingles of all.

    The differences of two sets are those of their parts, so not all parts can differ by a larger share than the sets do.
    A set that is alike enough may be smaller and have fewer parts, so this one is also cut into as few.
    """
    count = part_count(len(shingles) * percent // 100)
    while count <= part_count(len(shingles)):
        part = shingles >> np.uint64(20) & np.uint64(count - 1)
        yield from ((count + k, of_part) for k in range(count) if len(of_part := shingles[part == k]))
        count *= 2


def parities(shingles: np.ndarray, classes: int = BITS) -> bytes:
    """For each of some classes of shingles, whether the set has an odd number of them."""
    return np.packbits(np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes) % 2 == 1).tobytes()


def fine_parities(shingles: np.ndarray) -> bytes | None:
    """Parities of at least as many classes as shingles, since few classes tell large sets apart badly; null where BITS are enough."""
    classes = 1 << (len(shingles) - 1).bit_length()
    return parities(shingles, classes) if classes > BITS else None


def _sign(width: int, percent: int, frequent: np.ndarray) -> Callable:
    order = np.argsort(frequent)
    by_hash = frequent[order]

    def listed(sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
        """The keys and the parities of each set's parts, in columns of their own as no step needs both."""
        found = [list(parts_of(s, percent)) for s in sets]
        parts = [p for of_set in found for p in of_set]
        # The number is added to the keys, so that parts of different numbers do not meet.
        keys = [(rarest(s, by_hash, order, percent) + np.uint64(number)).view(np.int64) for number, s in parts]
        ends, number = pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array([number for number, _ in parts], pa.int64())
        size, parity = pa.array([len(s) for _, s in parts], pa.int64()), pa.array([parities(s) for _, s in parts], pa.binary())
        return (pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([number, pa.array(keys, pa.list_(pa.int64()))], names=["part", "keys"])),
                pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([number, size, parity], names=["part", "size", "parities"])))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingled(batches, width):
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                *listed(sets), pa.array([fine_parities(s) if len(s) else None for s in sets], pa.binary())], names=["id", "n_shingles", "set_id", "signature", "rarest", "parities", "fine"])
    return sign


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole buckets of a partition sorted by bucket, with the row each bucket starts at."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < 4 * BLOCK:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = _bucket_starts(table)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
            held = table.slice(starts[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        if len(table):
            yield table, _bucket_starts(table)


def _bucket_starts(table: pa.Table) -> np.ndarray:
    keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("key", "block_a", "block_b")])
    return np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint8).reshape(-1, VALUES)


def spanning_tree(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The edges (a, b, differences) of a tree over the rows with the fewest differences (Prim's algorithm)."""
    n = len(signatures)
    outside, beside = np.ones(n, dtype=bool), np.zeros(n, dtype=np.int64)
    apart = np.full(n, VALUES + 1)
    a, b, differences, last = [], [], [], 0
    for _ in range(n - 1):
        outside[last] = False
        now = np.count_nonzero(signatures != signatures[last], axis=1)
        closer = now < apart
        apart[closer], beside[closer] = now[closer], last
        last = int(np.argmin(np.where(outside, apart, VALUES + 2)))
        a.append(beside[last])
        b.append(last)
        differences.append(apart[last])
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64), np.array(differences, dtype=np.int64)


def _trees(limit: int) -> Callable:
    """Proposes for each bucket the edges of its spanning tree within `limit` differences."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_buckets(batches):
            signatures, sizes = _signatures(table), np.diff(np.append(starts, len(table)))
            pairs = starts[sizes == 2]
            a, b = [pairs], [pairs + 1]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                x, y, _ = spanning_tree(signatures[start:start + size])
                a.append(x + start)
                b.append(y + start)
            a, b = np.concatenate(a), np.concatenate(b)
            near = np.count_nonzero(signatures[a] != signatures[b], axis=1) <= limit
            yield _pairs(table, a[near], b[near])
    return trees


def _crossings(percent: int) -> Callable:
    """Proposes the pairs of a bucket whose components differ, unless their parts cannot be alike enough.

    Each shingle that only one of two sets has changes one parity, so the sets differ in at least as many shingles as parities.
    """
    def crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_buckets(batches):
            parity = np.frombuffer(b"".join(table["parities"].to_pylist()), dtype=np.uint64).reshape(len(table), -1)
            component, size, block = (table[c].to_numpy() for c in ("component", "size", "block"))
            apart = (table["block_a"].to_numpy() != table["block_b"].to_numpy())
            bucket_end = np.repeat(np.append(starts[1:], len(table)), np.diff(np.append(starts, len(table))))
            rows, step = np.arange(len(table)), 1
            while len(rows := rows[rows + step < bucket_end[rows]]):
                a, b = rows, rows + step
                use = (component[a] != component[b]) & (~apart[a] | (block[a] != block[b]))
                use &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                a, b = a[use], b[use]
                differ = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
                use = (100 + percent) * differ <= (100 - percent) * (size[a] + size[b])
                if use.any():
                    yield _pairs(table, a[use], b[use])
                step += 1
    return crossings


def alike_by_parities(a: bytes, b: bytes, shingles: int, percent: int) -> bool:
    """Whether two sets, of so many shingles in all, can be alike enough; the longer parities are folded to the classes of the shorter."""
    shorter = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(p, np.uint8).reshape(-1, shorter), axis=0) for p in (a, b))
    return (100 + percent) * int(np.bitwise_count(a ^ b).sum(dtype=np.int64)) <= (100 - percent) * shingles


def _possible(percent: int) -> Callable:
    """Drops pairs of large sets whose fine parities differ too much."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, sizes = (batch[c].to_pylist() for c in ("fine_a", "fine_b", "shingles"))
            kept = [x is None or y is None or alike_by_parities(x, y, n, percent) for x, y, n in zip(a, b, sizes, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return possible


def _pairs(table: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    ids = table["id"].to_numpy()
    a, b = ids[a], ids[b]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _compare(percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return compare


def shared_keys(index: DataFrame, apart: str) -> DataFrame:
    """The entries of an index whose key has entries that differ in the column `apart`, with the key's number of `members`.

    They are counted where they lie, so that the index, by far the largest table of the search, is sent around only once.
    """
    of_key = Window.partitionBy("key")
    counted = index.withColumns({"members": F.count("*").over(of_key), "first": F.min(apart).over(of_key), "last": F.max(apart).over(of_key)})
    return counted.where("first < last").drop("first", "last")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, n_shingles, component_id and kept (the id is its component's smallest).

    Documents are linked when the Jaccard similarity of their sets of distinct `width`-word
    shingles (A-Z lower-cased; a shorter text is one shingle) is at least `similarity`, in whole
    percent; a component holds all documents that links connect.  Texts without words and nulls
    have no shingles and are linked with nothing.  Ids are integers; rows with one id count as one
    document.  A row with a null id belongs to the component of an equal text, or is alone and kept.
    """
    spark = docs.sparkSession
    limit, chunks, percent = most_differences(similarity), chunks_for(similarity), round(similarity * 100)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = written(spark, docs.mapInArrow(
        _sign(width, percent, frequent_shingles(docs, width)),
        "id long, n_shingles long, set_id binary, signature binary, rarest array<struct<part: long, keys: array<long>>>, "
        "parities array<struct<part: long, size: long, parities: binary>>, fine binary")
        .withColumn("row", F.monotonically_increasing_id()), "signatures")
    # Equal sets need no comparison: the smallest id stands for all of them.
    first = written(spark, signed.where("set_id is not null and id is not null").groupBy("set_id").agg(F.min(F.struct("id", "row")).alias("first"))
                    .select("set_id", "first.*"), "distinct-sets")
    # Not written again: each step reads the few columns that it needs.
    sets = signed.join(first.select("row"), "row", "left_semi")

    def propose(shared: DataFrame, members: DataFrame, how: Callable, on: list[str]) -> DataFrame:
        """Pairs among the members (id, ...) that have a key in common, of those keys that are `shared` (id, key, members); both have the columns `on`."""
        bucket = ["key", "block_a", "block_b"]
        rows = (shared.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")).withColumn("block", F.pmod(F.hash("id"), "blocks"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select(*on, "key", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b")).join(members, on))
        return written(spark, rows.repartition(*bucket).sortWithinPartitions(*bucket, "id").mapInArrow(how, "a long, b long").where("a != b").distinct(), "near-pairs")

    def possible(pairs: DataFrame) -> DataFrame:
        """The pairs without those of large sets that cannot be alike enough, so that few large sets are sent around."""
        a, b = (sets.where("fine is not null").select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("fine").alias(f"fine_{c}")) for c in "ab")
        both = pairs.join(a, "a", "left").join(b, "b", "left").select("a", "b", "fine_a", "fine_b", (F.col("n_a") + F.col("n_b")).alias("shingles"))
        return written(spark, both.mapInArrow(_possible(percent), "a long, b long").distinct(), "possible-pairs")

    def confirm(pairs: DataFrame) -> DataFrame:
        involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        whole = written(spark, docs.join(involved, "id", "left_semi").mapInArrow(_sets(width), "id long, shingles binary"), "near-sets")
        a, b = (whole.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
        return written(spark, pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(_compare(percent), "a long, b long"), "links")

    byte = [F.substring("signature", k + 1, 1) for k in range(chunks * CHUNK)]
    keys = [F.xxhash64(F.lit(c * CHUNK + out), *(byte[c * CHUNK + k] for k in range(CHUNK) if k != out)) for c in range(chunks) for out in range(CHUNK)]
    # Only the bytes that the keys are made of are sent around.
    start = signed.select("row", "id", F.substring("signature", 1, chunks * CHUNK).alias("signature")).join(first.select("row"), "row", "left_semi")
    index = start.select("id", F.explode(F.array(*keys)).alias("key"))
    known = written(spark, connected_components(confirm(propose(shared_keys(index, "id"), sets.select("id", "signature"), _trees(limit), ["id"]))), "components")


    def parts(column: str) -> DataFrame:
        return (sets.select("id", column).join(known.withColumnRenamed("node", "id"), "id", "left")
                .select("id", F.coalesce("component", "id").alias("component"), F.explode(column).alias("of")).select("id", "component", "of.*"))

    index = parts("rarest").select("id", "part", "component", F.explode("keys").alias("key"))
    more = confirm(possible(propose(shared_keys(index, "component"), parts("parities"), _crossings(percent), ["id", "part"])))
    final = connected_components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))
    of_set = (first.join(final.withColumnRenamed("node", "id"), "id", "left")
              .select("set_id", F.coalesce("component", "id").alias("component_id")))
    return (signed.select("id", "n_shingles", "set_id").join(of_set, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def _sets(width: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _shingled(batches, width):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in found], pa.binary())], names=["id", "shingles"])
    return sets
