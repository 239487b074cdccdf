"""Words and shingles of many documents at once, as NumPy arrays over Arrow's UTF-8 buffers.

An Arrow string column already holds its texts one after another in one buffer.  Words are found,
hashed and combined on that buffer, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
#: Words are hashed modulo two primes, each with a base of its own; modulo a power of two, long words of a regular pattern would collide.
MODULI = ((2**31 - 1, 0x2545F491), (2**31 - 19, 0x1B873593))
#: Bytes whose hashes are added up before the sum is reduced, so that it stays below 2**63.
REDUCED_BYTES = 1 << 22
#: Arrow batches are worked on in runs of documents of about this many bytes.
SLICE_BYTES = 1 << 19

#: The ASCII white space that separates words; all other bytes belong to words.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_table(base: int, modulus: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo a prime below 2**31; at least `size` of them."""
    table = _powers.get((base, modulus), np.ones(1, dtype=np.int64))
    while len(table) < max(size, SLICE_BYTES + 1):
        table = np.concatenate([table, table * pow(base, len(table), modulus) % modulus])
    _powers[base, modulus] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; different values stay different."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts) or starts[-1] == starts[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def runs(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Splits a column into runs of whole documents, each of about `size` bytes or one document."""
    _, offsets = utf8_buffer(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each document the index of its first word (n + 1 values)."""
    inside = in_word[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 62-bit hash of each word, spread over 64 bits, from prefix sums of a polynomial over the whole buffer."""
    both = np.zeros(len(starts), dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.int64)
    for modulus, base in MODULI:
        powers, inverse = (_power_table(b, modulus, len(data) + 1) for b in (base, pow(base, -1, modulus)))
        for at in range(0, len(data), REDUCED_BYTES):
            part = data[at:at + REDUCED_BYTES] + np.int64(1)
            part *= powers[at:at + len(part)]
            part[0] += sums[at] % modulus
            np.cumsum(part, out=sums[at + 1:at + 1 + len(part)])
        found = (sums[ends] - sums[starts]) % modulus * inverse[starts] % modulus
        both = both << np.uint64(31) | found.astype(np.uint64)
    return mix(both)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct `width`-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words, or a null, has none.
    """
    data, offsets = utf8_buffer(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    words = word_hashes(data, starts, ends)
    chained = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        chained = chained * np.uint64(MULTIPLIER) + words[k:k + len(chained)]
    chained = mix(chained)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(chained[a:b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = np.uint64((int(whole) * MULTIPLIER + int(w)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, dtype=np.uint64)
