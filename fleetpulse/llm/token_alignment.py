"""Which tokens of two tokenizers cover the same text, for moving scores or labels from one to the other.

A byte-level BPE (A) and a piece model with byte fallback (B) encode the same texts.  The libraries'
own spans give the coarse cuts: character offsets from the one, byte spans from the other.  Where a
token ends inside a character, the bytes that it stands for say where.  Places where both end a token
cut the text into groups, and the two tokens that end there are linked.

Both tokenizers treat each word with the space before it by itself, so a text is cut into such words
and only words not met before are encoded.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.text_arrays import runs, utf8_buffer
from fleetpulse.llm.token_store import gather

#: Words remembered per worker process before it starts anew.
REMEMBERED = 400_000
#: Links whose counts are added up at once.
LINKS_AT_ONCE = 1 << 19
#: Words encoded as one line.
WORDS_PER_LINE = 1000

# A text is cut before a lone space: the byte before it is no ASCII white space, and the one after it
# begins no white space at all (beyond ASCII, all such characters begin with one of four bytes).
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
MAY_BEGIN_SPACE = SPACE.copy()
MAY_BEGIN_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def byte_level_values() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    value = byte_level_values()
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(map(value.__getitem__, e)) if all(c in value for c in e) else e.encode() for e in entries]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


def linkable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs (id of A * size of B + id of B) that can ever end together, ascending.

    One of two tokens that end at the same place is the end of the other, so there are no more
    pairs than the vocabularies have bytes, however large the corpus is.
    """
    by_bytes: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = ({}, {})
    for found, tokens in zip(by_bytes, (a, b), strict=True):
        for i, t in enumerate(tokens):
            found.setdefault(t, []).append(i)
    pairs = {i * len(b) + k for i, t in enumerate(a) for at in range(len(t)) for k in by_bytes[1].get(t[at:], ())}
    pairs |= {i * len(b) + k for k, t in enumerate(b) for at in range(len(t)) for i in by_bytes[0].get(t[at:], ())}
    return np.array(sorted(pairs), dtype=np.int64)


def refine(coarse: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from the ends of the library's spans and the number of bytes in each token.

    Tokens that share a character have the same span or an empty one; there the tokens' own bytes are counted.
    """
    inside = np.diff(coarse, prepend=0) != sizes
    return np.where(inside, np.cumsum(sizes), coarse) if inside.any() else coarse


class WordAligner:
    """Encodes texts with both tokenizers and remembers the words it has met."""

    def __init__(self, tokenizer: Tokenizer, model: sentencepiece.SentencePieceProcessor) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self.tokenizer, self.model = tokenizer, model
        self.a_bytes, self.b_bytes = byte_level_tokens(tokenizer), piece_tokens(model)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.pairs = linkable_pairs(self.a_bytes, self.b_bytes)
        # Words can be told apart only if no piece reaches over the space before a word.
        self.by_words = not any(regex.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size()))
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        #: Per word: tokens of A and of B (0 and 0 if they do not give back the word), and links.
        self.counts = np.zeros((0, 3), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int32)
        self.groups: list[str] = []

    def encode_line(self, line: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers for a line that begins with a space, or nothing if either alters it."""
        text = line.decode()
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        a = np.array(encoded.ids, dtype=np.int64)
        if b"".join(map(self.a_bytes.__getitem__, encoded.ids)) != line:
            return None
        a_ends = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)[:, 1]
        if len(text) != len(line):
            a_ends = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text])])[a_ends]
        pieces = self.model.encode(text[1:], return_type="proto").pieces
        ids, spans = [p.id for p in pieces], [p.end for p in pieces]
        if b"".join(map(self.b_bytes.__getitem__, ids)) != line:
            return None
        b = np.array(ids, dtype=np.int64)
        return a, refine(a_ends, self.a_sizes[a]), b, refine(np.array(spans, dtype=np.int64) + 1, self.b_sizes[b])

    def align_line(self, words: list[bytes]) -> None:
        """Encodes words as one line and remembers each."""
        found = self.encode_line(b"".join(words))
        if found is None:
            if len(words) > 1:
                half = len(words) // 2
                self.align_line(words[:half])
                self.align_line(words[half:])
            else:
                self._remember(words, np.zeros((1, 3), dtype=np.int64), np.zeros(0, dtype=np.int64), [""])
            return
        a, a_ends, b, b_ends = found
        common, a_at, b_at = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        keys = a[a_at] * len(self.b_bytes) + b[b_at]
        ends = np.cumsum([len(w) for w in words])
        counts = np.diff(np.stack([np.searchsorted(e, ends, side="right") for e in (a_ends, b_ends, common)], axis=1), axis=0, prepend=0)
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups, i, k = [], 0, 0
        for i_end, k_end in zip((a_at + 1).tolist(), (b_at + 1).tolist(), strict=True):
            groups.append(f"{a_text[i]}|{b_text[k]}" if i_end == i + 1 and k_end == k + 1 else f"{','.join(a_text[i:i_end])}|{','.join(b_text[k:k_end])}")
            i, k = i_end, k_end
        upto = np.cumsum(counts[:, 2]).tolist()
        self._remember(words, counts, keys, [";".join(groups[s:e]) for s, e in zip([0, *upto], upto)])

    def _remember(self, words: list[bytes], counts: np.ndarray, keys: np.ndarray, groups: list[str]) -> None:
        for word in words:
            self.slots[word] = len(self.slots)
        self.groups += groups
        self.new.append((counts, np.searchsorted(self.pairs, keys).astype(np.int32)))

    def slots_of(self, words: list[bytes]) -> np.ndarray:
        """The words' places in the tables, after encoding those that are new.

        Words that end in white space are lines of their own, as it could join the space of the next word.
        """
        if len(self.slots) > REMEMBERED:
            self.forget()
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        unknown = [w for w in words if w not in self.slots]
        alone = [w for w in unknown if SPACE[w[-1]]]
        joined = [w for w in unknown if not SPACE[w[-1]]] if alone else unknown
        for k in range(0, len(joined), WORDS_PER_LINE):
            self.align_line(joined[k:k + WORDS_PER_LINE])
        for word in alone:
            self.align_line([word])
        if self.new:
            self.counts = np.concatenate([self.counts, *[c for c, _ in self.new]])
            self.links = np.concatenate([self.links, *[p for _, p in self.new]])
        return np.fromiter(map(self.slots.__getitem__, words), dtype=np.int64, count=len(words))

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Per text, each beginning with a space: n_a, n_b, groups and links."""
        data, offsets = utf8_buffer(texts)
        cut = np.zeros(len(data) + 1, dtype=bool)
        if self.by_words and len(data) > 2:
            cut[1:-2] = (data[1:-1] == 0x20) & ~SPACE[data[:-2]] & ~MAY_BEGIN_SPACE[data[2:]]
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
        if not len(words):
            nothing = np.zeros(len(texts), dtype=np.int64)
            return result(nothing, nothing, pa.array([""] * len(texts)), pa.array([[]] * len(texts), pa.list_(pa.int32())))
        coded = words.dictionary_encode()
        slots = self.slots_of(coded.dictionary.to_pylist())
        rows = slots[coded.indices.to_numpy()]
        first = np.searchsorted(starts, offsets)
        counts = self.counts[rows]
        upto = np.concatenate([np.zeros((1, 3), dtype=np.int64), np.cumsum(counts, axis=0)])
        altered = np.concatenate([[0], np.cumsum(counts[:, 0] == 0)])
        good = altered[first[1:]] == altered[first[:-1]]
        n_a, n_b, _ = (np.where(good, upto[first[1:], k] - upto[first[:-1], k], 0) for k in range(3))
        # Texts that a tokenizer alters have no tokens: their words are left out of what follows.
        kept = np.repeat(good, np.diff(first))
        rows, sizes = rows[kept], np.where(good, np.diff(first), 0)
        forms = pa.array([self.groups[s] for s in slots.tolist()], pa.string())
        per_text = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), forms.take(coded.indices.filter(pa.array(kept))))
        lengths = self.counts[:, 2]
        links, ends = gather(self.links, np.cumsum(lengths) - lengths, lengths, rows)
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
        return result(n_a, n_b, pc.binary_join(per_text, ";"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(links)))


def result(n_a: np.ndarray, n_b: np.ndarray, groups: pa.Array, links: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(n_a), pa.array(n_b), groups, links], ["n_a", "n_b", "groups", "links"])


@functools.cache
def word_aligner(tokenizer_name: str, model_name: str) -> WordAligner:
    # Spark already runs a worker on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordAligner(Tokenizer.from_file(SparkFiles.get(tokenizer_name)),
                       sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(model_name)))


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, n_a and n_b tokens, `groups` and `links`.

    Each text is read with one space before it.  `groups` lists the ids that cover the same bytes, as `a1,a2|b1;a3|b2,b3`.
    `links` has one entry for each place where both end a token: the pair's number in `linkable_pairs`.
    Strings of special tokens are plain text.  Null and empty texts, and texts that a tokenizer does not give back
    byte for byte, have no tokens.  Rows are neither merged nor dropped.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(tokenizer_file)
    context.addFile(model_file)
    names = os.path.basename(tokenizer_file), os.path.basename(model_file)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(*names)
        for batch in batches:
            ids, texts = batch.columns
            for a, b in runs(texts, 1 << 20):
                found = aligner.align(texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), *found.columns], [batch.schema.names[0], *found.schema.names])

    spaced = F.when(F.length(text_column) > 0, F.concat(F.lit(" "), text_column)).otherwise("")
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, spaced.alias("text")).mapInArrow(aligned, f"{id_column} {id_type}, n_a long, n_b long, groups string, links array<int>")


def count_links(aligned: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Adds to aligned texts n_best and count_sum, from how often each pair of ids is linked in all of them.

    `count_sum` adds up the counts of a text's links.  `n_best` is how many of them join an id of B to the id of A that it is linked with
    most often, ties included.  There are at most as many pairs as the vocabularies have bytes, so their counts fit every worker.
    """
    tokenizer, model = Tokenizer.from_file(tokenizer_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    pairs = linkable_pairs(byte_level_tokens(tokenizer), piece_tokens(model))
    found = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toPandas()
    counts = np.zeros(len(pairs), dtype=np.int64)
    counts[found["pair"]] = found["count"]
    b = pairs % model.get_piece_size()
    most = np.zeros(model.get_piece_size(), dtype=np.int64)
    np.maximum.at(most, b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast(np.stack([counts == most[b], counts], axis=1).astype(np.int64))

    def totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for links in batches:
            ends, values = links.offsets.to_numpy(), links.values.to_numpy()
            found, row = np.zeros((len(links), 2), dtype=np.int64), 0
            while row < len(links):
                # Whole texts of about LINKS_AT_ONCE links, or one longer text.
                after = max(int(np.searchsorted(ends, ends[row] + LINKS_AT_ONCE, side="right")) - 1, row + 1)
                upto = np.concatenate([np.zeros((1, 2), dtype=np.int64), np.cumsum(shared.value[values[ends[row]:ends[after]]], axis=0)])
                found[row:after] = np.diff(upto[ends[row:after + 1] - ends[row]], axis=0)
                row = after
            yield pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["n_best", "count_sum"])

    return aligned.withColumn("totals", F.arrow_udf(totals, "struct<n_best: bigint, count_sum: bigint>")("links")).select("*", "totals.*").drop("totals")
