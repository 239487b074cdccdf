"""Token ids of a corpus in grammar-compressed shards.

Documents are encoded in ascending id order and their ids collected into shards.  Each shard is
compressed by a Re-Pair grammar: frequent pairs of neighbouring symbols are replaced by new symbols,
round after round.  The shard keeps the rules, the number of ids each symbol expands to, and the
remaining sequence, so any stretch of ids can be decoded without the rest.

A store is a Parquet table with a row per shard, so Spark's own commit protects the files when a task is lost.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.text_arrays import runs

#: A shard is closed once it holds this many ids.
SHARD_IDS = 1 << 19
MAGIC = b"RPG1"
LEAST_REPEATS = 4
ROUNDS = 12

SHARDS_DDL = "part int, shard int, start_in_part long, n_ids long, doc_ids array<long>, lengths array<int>, grammar binary"
SHARDS = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("grammar", pa.binary())])

# Texts of Latin letters are split here; any other text goes to the tokenizer whole.
LATIN = 0x250
WORDS_PER_LINE = 1000
SPACE, LETTER, DIGIT, OTHER = range(4)
KINDS = np.array([SPACE if regex.match(r"\s", chr(c)) else LETTER if regex.match(r"\p{L}", chr(c)) else DIGIT if regex.match(r"\p{N}", chr(c)) else OTHER
                  for c in range(LATIN)], dtype=np.uint8)
#: Latin letters in lower case, all white space as a space.
LOWER = np.array([0x20 if KINDS[c] == SPACE else ord(chr(c).lower()) if len(chr(c).lower()) == 1 else LATIN
                  for c in range(LATIN)], dtype=np.uint32)
#: Characters beyond these, and the few Latin letters whose lower case lies beyond.
NOT_LATIN = regex.compile(rf"[^\x00-\u024F]|[{''.join(chr(c) for c in range(LATIN) if LOWER[c] >= LATIN)}]")


class WordEncoder:
    """Encodes texts with a word-level BPE, remembering the ids of the words it has met."""

    remembered = 800_000

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.ids, self.sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        plain = ["<|" not in t and (t.isascii() or not NOT_LATIN.search(t)) for t in texts]
        words = iter(self._encode_latin([t for t, p in zip(texts, plain, strict=True) if p]))
        return [next(words) if p else np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, dtype=np.uint32)
                for t, p in zip(texts, plain, strict=True)]

    def _encode_latin(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        joined = " ".join(texts) + "    "
        codes = LOWER[np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)]
        starts, _ = split_words(codes)
        # Words with the spaces behind them lie one after another, so Arrow can tell them apart by their own bytes.
        letters = pa.py_buffer(codes.astype("<u2"))
        bounds = pa.py_buffer(2 * np.append(starts, len(codes)).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, letters]).dictionary_encode()
        if len(self.slots) > self.remembered:
            self.forget()
        met = words.dictionary.to_pylist()
        slots = [self.slots.get(w, -1) for w in met]
        new = [k for k, s in enumerate(slots) if s < 0]
        if new:
            ids, sizes = self._encode_words([met[k].decode("utf-16-le").rstrip(" ") for k in new])
            for k in new:
                slots[k] = self.slots[met[k]] = len(self.slots)
            self.ids.append(ids)
            self.sizes.append(sizes)
        table, sizes = np.concatenate(self.ids), np.concatenate(self.sizes)
        self.ids, self.sizes = [table], [sizes]
        flat, upto = gather(table, np.cumsum(sizes) - sizes, sizes, np.array(slots, dtype=np.int64)[words.indices.to_numpy()])
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        bounds = upto[np.searchsorted(starts, text_starts)]
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids one after another and their numbers, encoded many words to a text: a word's last token is marked as such."""
        lines = [" ".join(words[k:k + WORDS_PER_LINE]) for k in range(0, len(words), WORDS_PER_LINE)]
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer splits words differently")
        return ids, np.diff(ends, prepend=0)


def split_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words: runs of letters, single digits, runs of other signs, and the endings 's 't 're 've 'm 'll 'd.

    The lower-case code points must end in at least four spaces.
    """
    kind = KINDS[codes]
    before = np.concatenate([[np.uint8(SPACE)], kind[:-1]])
    start = (kind != SPACE) & ((kind != before) | (kind == DIGIT))
    quote = np.flatnonzero(start & (codes == ord("'")))
    quote = quote[kind[quote + 1] == LETTER]
    one, two = codes[quote + 1], codes[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one * 0x10000 + two, [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")])
    start[quote[short | long] + 1] = False
    for at in (quote[short] + 2, quote[long] + 3):
        start[at[kind[at] == LETTER]] = True
    after = np.concatenate([start[1:] | (kind[1:] == SPACE), [True]])
    return np.flatnonzero(start), np.flatnonzero((kind != SPACE) & after) + 1


def gather(table: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' stretches of a flat table one after another, and where each begins (n + 1 values)."""
    lengths = sizes[rows]
    upto = np.concatenate([[0], np.cumsum(lengths)])
    return table[np.arange(upto[-1]) + np.repeat(starts[rows] - upto[:-1], lengths)], upto


def compress(ids: np.ndarray) -> bytes:
    """A Re-Pair grammar of the ids.

    Each round replaces, at once, the pairs that are more frequent than the pairs they overlap.  Pairs
    are first counted by a short hash to choose places, then exactly at these places.
    """
    base = new = int(ids.max(initial=0)) + 1
    sequence, rules = ids.astype(np.uint64), [np.zeros((0, 2), dtype=np.uint32)]
    for _ in range(ROUNDS):
        if len(sequence) < 2 * LEAST_REPEATS:
            break
        pairs = sequence[:-1] << np.uint64(32) | sequence[1:]
        bucket = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
        often = np.bincount(bucket).astype(np.int32)[bucket]
        peak = often >= LEAST_REPEATS
        peak[1:] &= often[1:] > often[:-1]
        peak[:-1] &= often[:-1] >= often[1:]
        at = np.flatnonzero(peak)
        keys, which, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
        good = counts >= LEAST_REPEATS
        at, which = at[good[which]], (np.cumsum(good) - 1)[which[good[which]]]
        if len(at) < len(sequence) // 100:
            break
        keys = keys[good]
        rules.append(np.stack([keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        sequence[at] = which.astype(np.uint64) + np.uint64(new)
        keep = np.ones(len(sequence), dtype=bool)
        keep[at + 1] = False
        sequence, new = sequence[keep], new + len(keys)
    lengths = np.ones(new, dtype=np.uint32)
    at = base
    for pair in rules:
        lengths[at:at + len(pair)] = lengths[pair].sum(axis=1)
        at += len(pair)
    header = np.array([base, new - base, len(sequence)], dtype=np.uint32)
    return MAGIC + header.tobytes() + np.concatenate(rules).tobytes() + lengths[base:].tobytes() + sequence.astype(np.uint32).tobytes()


def decompress(grammar: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from `start` to `stop`, read from the symbols that reach into this stretch."""
    if grammar[:4] != MAGIC:
        raise ValueError("not a token grammar")
    base, n_rules, n_sequence = np.frombuffer(grammar, dtype=np.uint32, count=3, offset=4).tolist()
    numbers = np.frombuffer(grammar, dtype=np.uint32, offset=16)
    rules, lengths, sequence = numbers[:2 * n_rules].reshape(-1, 2), numbers[2 * n_rules:3 * n_rules], numbers[3 * n_rules:3 * n_rules + n_sequence]
    skipped = 0
    if start or stop is not None:
        sizes = np.ones(n_sequence, dtype=np.int64)
        sizes[sequence >= base] = lengths[sequence[sequence >= base] - base]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        stop = min(int(upto[-1]) if stop is None else stop, int(upto[-1]))
        first, last = np.searchsorted(upto, start, side="right") - 1, np.searchsorted(upto, stop)
        sequence, skipped = sequence[first:last], int(upto[min(first, n_sequence)])
    symbols = expand(np.arange(base, base + n_rules, dtype=np.uint32), rules, base)
    sizes = np.concatenate([np.ones(base, dtype=np.int64), lengths])
    table = np.concatenate([np.arange(base, dtype=np.uint32), symbols])
    ids, _ = gather(table, np.cumsum(sizes) - sizes, sizes, sequence)
    return ids if stop is None and not start else ids[start - skipped:max(stop, start) - skipped]


def expand(sequence: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Replaces symbols by the pairs they stand for until only ids are left."""
    while (new := sequence >= base).any():
        at = np.arange(len(sequence)) + np.cumsum(new) - new
        pair = rules[sequence[new] - base]
        wider = np.empty(len(sequence) + len(pair), dtype=np.uint32)
        wider[at] = sequence
        wider[at[new]], wider[at[new] + 1] = pair[:, 0], pair[:, 1]
        sequence = wider
    return sequence


@functools.cache
def word_encoder(file_name: str) -> WordEncoder:
    # Spark already runs a worker on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_file(SparkFiles.get(file_name)))


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text, appends `end_id` and writes the ids in ascending id order to the new folder `path`.

    Null texts are empty and hold only the end id; null ids come first; rows with one id follow each
    other in the order of their texts.  Strings of special tokens inside texts are encoded as the library does by default.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard, start = word_encoder(name), TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        end, size = np.array([end_id], dtype=np.uint32), 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "start_in_part": start, "n_ids": size, "doc_ids": doc_ids,
                "lengths": [len(h) for h in held], "grammar": compress(np.concatenate(held))}], schema=SHARDS)

        for batch in batches:
            ids, texts = batch.columns
            for a, b in runs(texts, 1 << 20):
                encoded = encoder.encode([t or "" for t in texts.slice(a, b - a).to_pylist()])
                for doc, found in zip(ids.slice(a, b - a).to_pylist(), encoded, strict=True):
                    doc_ids.append(doc)
                    held.append(np.concatenate([found, end]))
                    size += len(found) + 1
                    if size >= SHARD_IDS:
                        yield close()
                        shard, start, size, doc_ids, held = shard + 1, start + size, 0, [], []
        if held:
            yield close()

    order = [F.col("id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange(order[0]).sortWithinPartitions(*order).mapInArrow(shards, SHARDS_DDL).write.parquet(path))


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document: doc_id, start (ids before it in the whole store), n_tokens, ids_crc32 and, if wanted, ids.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(SHARDS_DDL).parquet(path)
    before, total = {}, 0
    # One number for each part that was written, as many as the writing job had tasks.
    for part, n in sorted(store.groupBy("part").agg(F.sum("n_ids")).collect()):
        before[part], total = total, total + n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = {name: batch[name][row] for name in batch.schema.names}
                ids = decompress(shard["grammar"].as_py()).astype("<u4")
                lengths = np.array(shard["lengths"].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                stretches = [ids[e - n:e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                first = before[shard["part"].as_py()] + shard["start_in_part"].as_py()
                columns = {"doc_id": shard["doc_ids"].values, "start": pa.array(first + ends - lengths), "n_tokens": pa.array(lengths),
                           "ids_crc32": pa.array([zlib.crc32(s.data) for s in stretches], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    return store.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else ""))
