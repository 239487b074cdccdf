"""Token counts of texts under a byte-level BPE tokenizer, without encoding the texts.

Byte-level BPE first splits a text into pieces (a word with its leading space, a number, a run of
punctuation or of white space) and merges bytes only inside a piece.  Most pieces are themselves
vocabulary entries that encode as exactly one token.  These entries are proved once per worker by
encoding the whole vocabulary; pieces that match one count as 1 and only the rest are merged.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE of this family splits a text into pieces.
PIECES = regex.compile(r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Outside these ranges the tokenizer's and this module's Unicode tables may class a character
#: differently; such texts are encoded whole.
UNPROVED = regex.compile(r"[^\x00-՗‐-⁠₠-₿　-ヿ一-鿿가-힣]")
#: Lengths remembered for merged pieces, per worker process.
REMEMBERED = 400_000
#: Pieces held at once for one text.
PIECES_AT_ONCE = 200_000


class PieceLengths(dict):
    """Tokens per piece: 1 for whole-token pieces, merged on first use for the others."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
        entries = [e for e in entries if e not in self.special and PIECES.fullmatch(e)]
        encoded = tokenizer.encode_batch_fast(entries, add_special_tokens=False)
        super().__init__((e, 1) for e, tokens in zip(entries, encoded, strict=True) if len(tokens.ids) == 1)
        self.whole = len(self)

    def __missing__(self, piece: str) -> int:
        length = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < self.whole + REMEMBERED:
            self[piece] = length
        return length

    def count(self, text: str) -> int:
        if any(s in text for s in self.special) or UNPROVED.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) < PIECES_AT_ONCE:
            return sum(map(self.__getitem__, PIECES.findall(text)))
        pieces, total = (m.group() for m in PIECES.finditer(text)), 0
        while some := list(islice(pieces, PIECES_AT_ONCE)):
            total += sum(map(self.__getitem__, some))
        return total


@functools.cache
def piece_lengths(file_name: str) -> PieceLengths:
    # Spark already runs a worker on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceLengths(Tokenizer.from_file(SparkFiles.get(file_name)))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    A null text counts as empty: 0 bytes and 0 tokens.  Rows are neither merged nor dropped, so
    repeated ids give repeated rows; other columns of the input do not matter.  Strings of the
    tokenizer's special tokens inside a text count as the library counts them.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_lengths(name)
        for texts in batches:
            yield pa.array((table.count(t.as_py() or "") for t in texts), type=pa.int64())

    n_tokens = F.arrow_udf(lengths, "long")
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
