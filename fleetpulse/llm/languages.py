"""Languages of texts and of the passages within them.

Every word gets a score per language from the byte sequences that it is made of.  The script of its
letters narrows the languages that it may belong to.  A Viterbi search then labels all words of a text,
paying a penalty for each change of language, so that a foreign name does not break a passage but
a foreign sentence does.

Texts are worked on as NumPy arrays over Arrow's UTF-8 buffers, many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text_arrays import LOWER, runs, utf8_buffer, word_bounds

#: Documents learned from per language, in the mean.
SAMPLE = 400
#: Sequences of this many bytes are counted, in 2**BITS buckets.
WIDTH = 4
BITS = 17
#: Logarithmic cost of changing the language between two words.
SWITCH = 12.0
#: Logarithmic cost of a script that a language is not written in.
FOREIGN = 1e4
#: What a sequence counts that a language lacks, against 1 for one that is as usual in it as in all languages.
UNSEEN = 1e-3
#: A script belongs to a language if at least this share of its words is written in it.
SCRIPT_SHARE = 0.01
#: Bytes of text that are labelled at once; a longer text is a run of its own.
RUN_BYTES = 1 << 23

#: Words are runs of ASCII letters and of all characters beyond ASCII.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

#: Scripts by the first byte of their letters in UTF-8.
SCRIPTS = {"latin": (0x00, 0xCC), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "armenian": (0xD5, 0xD6), "hebrew": (0xD7, 0xD7),
           "arabic": (0xD8, 0xDF), "indic": (0xE0, 0xE0), "other": (0xE1, 0xE2), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED), "rare": (0xEE, 0xFF)}
SCRIPT = np.zeros(256, dtype=np.uint8)
for _number, (_first, _last) in enumerate(SCRIPTS.values()):
    SCRIPT[_first:_last + 1] = _number
# Bytes within a character, and Latin letters and signs beyond ASCII, do not set a word's script.
SCRIPT[0x80:0xCD] = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Per language and bucket, the logarithm of the bucket's share.
    weights: np.ndarray
    #: Per language and script, 0 or -FOREIGN.
    scripts: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the texts' words, each text's first word, the words' scripts and the buckets of the sequences that end at each byte."""
    data, offsets = utf8_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, IN_WORD)
    data = np.where(IN_WORD[data], LOWER[data], np.uint8(0x20))
    scripts = np.maximum.reduceat(SCRIPT[data], starts) if len(starts) else np.zeros(0, dtype=np.uint8)
    padded = np.concatenate([np.full(WIDTH - 1, 0x20, dtype=np.uint8), data, [np.uint8(0x20)]]).astype(np.uint32)
    codes = padded[:len(data) + 1].copy()
    for k in range(1, WIDTH):
        codes = codes << np.uint32(8) | padded[k:k + len(codes)]
    return starts, ends, first, scripts, ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches from each start to and including its end."""
    upto = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return upto[ends + 1] - upto[starts]


def learn_languages(docs: DataFrame, known: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text") -> LanguageModel:
    """A model from about `sample` whole documents of each language, or all if it has fewer.

    `known` lists ids and their `lang`; null languages are left out.  The choice follows a hash of the ids.
    Sequences are counted where the texts are; only the counts, one per language and bucket, are gathered.
    """
    known = known.where("lang is not null").select(id_column, "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.join(F.broadcast(sizes), "lang").where(share < sample / F.col("n")).select(id_column, "lang").distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in set(labels):
                texts = batch["text"].filter(pa.array(labels == lang))
                for a, b in runs(texts):
                    starts, ends, _, script, codes = _words(texts.slice(a, b - a))
                    inside = np.zeros(len(codes) + 1, dtype=np.int32)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends + 1, -1)
                    sums[lang] = sums.get(lang, 0) + np.bincount(codes[np.cumsum(inside[:-1]) > 0], minlength=1 << BITS)
                    scripts[lang] = scripts.get(lang, 0) + np.bincount(script, minlength=len(SCRIPTS))
        for lang, found in sums.items():
            both = np.concatenate([found, scripts[lang]])
            at = np.flatnonzero(both)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(both[at])], ["lang", "bucket", "n"])

    # About `sample` ids per language are broadcast.
    rows = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column).select("lang", "text")
    counts = rows.mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), (1 << BITS) + len(SCRIPTS)))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    found, scripts = table[:, :1 << BITS], table[:, 1 << BITS:]
    # A bucket that a language lacks gets a part of its share in all languages, the same part however much was learned of each.
    overall = (found.sum(axis=0) + 0.5) / (found.sum() + 0.5 * found.shape[1])
    weights = np.log(found / np.maximum(found.sum(axis=1, keepdims=True), 1) / overall + UNSEEN)
    usual = scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)
    usual |= ~usual.any(axis=0)
    return LanguageModel(languages, weights.astype(np.float32), np.where(usual, 0.0, -FOREIGN))


def viterbi(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word; `first` gives each text's first word (n + 1 values).

    All texts are gone through side by side, the longest first, so that the texts which still have words come first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    rows = np.arange(len(order))
    n_languages = scores.shape[1]
    changed = np.zeros(scores.shape, dtype=bool)
    came_from = np.zeros(len(scores), dtype=np.int16)
    state = np.zeros((len(order), n_languages))
    longest = int(lengths[0]) if len(lengths) else 0
    still = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for step in range(longest):
        active = still[step]
        words, now = begins[:active] + step, state[:active]
        if step:
            best = now.argmax(axis=1)
            moved = now[rows[:active], best][:, None] - switch
            changed[words] = moved > now
            came_from[words] = best
            np.maximum(now, moved, out=now)
        now += scores[words]
    labels = np.zeros(len(scores), dtype=np.int16)
    current = state.argmax(axis=1) if len(state) else np.zeros(0, dtype=np.int64)
    for step in range(longest - 1, -1, -1):
        active = still[step]
        words, now = begins[:active] + step, current[:active]
        labels[words] = now
        current[:active] = np.where(changed[words, now], came_from[words], now)
    return labels


def label_words(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the texts' words in bytes, each text's first word, and the words' languages."""
    found, at, words = [], 0, 0
    for a, b in runs(texts):
        starts, ends, first, scripts, codes = _words(texts.slice(a, b - a))
        scores = np.stack([_sums(w[codes], starts, ends) + s[scripts] for w, s in zip(model.weights, model.scripts, strict=True)], axis=1)
        found.append((starts + at, ends + at, first[:-1] + words, scores))
        at, words = at + len(codes) - 1, words + len(starts)
    starts, ends, first, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    first = np.append(first, words)
    return starts, ends, first, viterbi(scores, first)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
RESULT = pa.struct([("lang", pa.string()), ("share", pa.float64()), ("spans", SPANS)])
SPANS_DDL = "array<struct<start: bigint, end: bigint, lang: string>>"
RESULT_DDL = f"struct<lang: string, share: double, spans: {SPANS_DDL}>"


def _labelled(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Per text its main language, that language's share of the letters, and the spans."""
    n, n_languages = len(texts), len(model.languages)
    starts, ends, first, labels = label_words(model, texts)
    doc = np.repeat(np.arange(n), np.diff(first))
    letters = np.bincount(doc * n_languages + labels, weights=ends - starts, minlength=n * n_languages).reshape(n, n_languages)
    total = letters.sum(axis=1)
    share = letters.max(axis=1) / np.maximum(total, 1)
    names = pa.array([*model.languages, "und"])
    main = np.where(total > 0, letters.argmax(axis=1), n_languages)
    # A span runs from the first word of a language to the word before the next one.
    begins = np.ones(len(labels), dtype=bool)
    begins[1:] = (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])
    opens = np.flatnonzero(begins)
    closes = np.append(opens[1:], len(labels)) - 1 if len(opens) else opens
    data, offsets = utf8_buffer(texts)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    zero = characters[offsets[doc[opens]]]
    spans = pa.StructArray.from_arrays(
        [pa.array(characters[starts[opens]] - zero), pa.array(characters[ends[closes]] - zero), names.take(pa.array(labels[opens]))], ["start", "end", "lang"])
    upto = np.searchsorted(doc[opens], np.arange(n + 1))
    return pa.StructArray.from_arrays([names.take(pa.array(main)), pa.array(share), pa.ListArray.from_arrays(pa.array(upto, pa.int32()), spans)],
                                      ["lang", "share", "spans"])


def find_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Adds `language`: a text's main language, that language's share of its letters, and the spans of each language.

    Spans give the offsets of their first and last character, the end exclusive.  A null text, one without
    letters and every text under an empty model is `und` with share 0 and no spans.  Rows are neither merged nor dropped.
    """
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumn("language", F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("share"), F.array().cast(SPANS_DDL).alias("spans")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.chunked_array([_labelled(shared.value, texts.slice(a, b - a)) for a, b in runs(texts, RUN_BYTES)], RESULT).combine_chunks()

    return docs.withColumn("language", F.arrow_udf(label, RESULT_DDL)(F.when(letters, F.col(text_column))))
