"""A document quality classifier: a convolutional network over bytes, in NumPy.

Every byte is read together with one more bit: whether the six bytes that end here also occurred up
to LAGS bytes earlier, which marks repetition.  Learned filters read every byte of overlapping chunks
of CHUNK bytes over the whole document, the strongest response of each filter is kept, and a logistic layer
combines them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text_arrays import runs, utf8_buffer

FILTERS = 8
#: A filter reads every byte of its chunk; chunks start STRIDE bytes apart.
CHUNK, STRIDE = 32, 4
LAGS = 24
SYMBOLS = 512


@dataclass
class Network:
    filters: np.ndarray  # chunk x symbols x filters
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        logits = np.maximum(strongest + self.bias, 0) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The input symbols of all documents, each followed by CHUNK zeros, and the documents' starts."""
    sizes = np.diff(offsets)
    starts = offsets[:-1] + CHUNK * np.arange(len(sizes))
    padded = np.zeros(len(data) + CHUNK * len(sizes), dtype=np.uint16)
    padded[np.arange(len(data)) + np.repeat(starts - offsets[:-1], sizes)] = data
    recent = np.zeros(len(padded), dtype=np.uint64)
    for k in range(6):
        recent[k:] |= padded[:len(padded) - k].astype(np.uint64) << np.uint64(8 * k)
    again = np.zeros(len(padded), dtype=bool)
    for lag in range(1, LAGS + 1):
        again[lag:] |= recent[lag:] == recent[:-lag]
    return padded + np.uint16(256) * (again & (padded > 0)), starts


def responses(network: Network, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Responses of all chunks, the chunks' first symbols, and each document's first chunk."""
    chunks = np.maximum(-(-sizes // STRIDE), 1)
    first = np.cumsum(chunks) - chunks
    at = (np.arange(chunks.sum()) - np.repeat(first, chunks)) * STRIDE + np.repeat(starts, chunks)
    total = np.zeros((len(at), FILTERS), dtype=np.float32)
    reach = np.append(symbols, np.zeros(CHUNK, dtype=symbols.dtype))
    for k in range(CHUNK):
        total += network.filters[k].take(reach[at + k], axis=0)
    return total, at, first


def fit(samples: list[tuple[str, int]], epochs: int = 10, batch: int = 32, rate: float = 0.02, seed: int = 3) -> Network:
    """Trains on whole texts with their labels by Adam; the gradient flows through each filter's strongest chunk.

    Without samples of both labels the network gives the share of label 1, or one half without any.
    """
    random = np.random.default_rng(seed)
    known = [label for _, label in samples]
    share = np.clip(np.mean(known), 1e-3, 1 - 1e-3) if known else 0.5
    values = [random.normal(0, 0.1, (CHUNK, SYMBOLS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
              np.where(np.arange(FILTERS) % 4 < 3, -0.5, 0.5).astype(np.float32), np.array([np.log(share / (1 - share))], np.float32)]
    if len(set(known)) < 2:
        return Network(values[0], values[1], np.zeros(FILTERS, np.float32), values[3])
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = random.permutation(len(samples))
        for chosen in np.array_split(order, max(len(order) // batch, 1)):
            data, offsets = utf8_buffer(pa.array([samples[k][0] for k in chosen], pa.string()))
            labels = np.array([samples[k][1] for k in chosen], dtype=np.float32)
            network = Network(*values)
            read, starts = symbols(data, offsets)
            response, at, first = responses(network, read, starts, np.diff(offsets))
            best = np.stack([a + response[a:b].argmax(axis=0) for a, b in zip(first, np.append(first[1:], len(at)), strict=True)])
            strongest = np.take_along_axis(response, best, axis=0)
            hidden = np.maximum(strongest + network.bias, 0)
            error = (network.probability(strongest) - labels) / len(labels)
            to_hidden = error[:, None] * network.weights * (hidden > 0)
            slopes = [1e-5 * values[0], to_hidden.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            reach = np.append(read, np.zeros(CHUNK, dtype=read.dtype))
            for k in range(CHUNK):
                np.add.at(slopes[0][k], (reach[at[best] + k], np.arange(FILTERS)), to_hidden)
            step += 1
            now = rate * (1 - epoch / epochs)
            for v, m, s, g in zip(values, means, squares, slopes, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= (now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return Network(*values)


def score_texts(network: Network, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; a null is an empty text."""
    scores = [np.zeros(0)]
    for a, b in runs(texts):
        data, offsets = utf8_buffer(texts.slice(a, b - a))
        read, starts = symbols(data, offsets)
        response, _, first = responses(network, read, starts, np.diff(offsets))
        scores.append(network.probability(np.maximum.reduceat(response, first, axis=0)))
    return np.concatenate(scores).astype(np.float64)


def quality_score(docs: DataFrame, network: Network, text_column: str = "text") -> Column:
    """A column with the network's probability that a document is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(shared.value, texts), pa.float64())

    return F.arrow_udf(score, "double")(F.col(text_column))
