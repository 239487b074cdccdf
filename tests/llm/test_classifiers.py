"""Held-out accuracy of the classifiers on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm import quality, samples, toxicity


def sentence(rng: random.Random, words: int = 60) -> list[str]:
    return ["".join(rng.choice("aeinorstl") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def test_quality_of_held_out_texts():
    rng = random.Random(2)

    def text(good: int) -> str:
        words = sentence(rng)
        return " ".join(words) if good else rng.choice([" ".join(w for w in words[:6] for _ in range(10)), " ".join(w.upper() + "!!" for w in words)])

    rows = [(text(k % 2), k % 2) for k in range(400)]
    scores = quality.score_texts(quality.fit(rows[:300]), pa.array([t for t, _ in rows[300:]]))
    assert sum((s >= 0.3) == bool(y) for s, (_, y) in zip(scores, rows[300:], strict=True)) >= 95


def test_quality_filters_read_every_byte():
    rng = np.random.default_rng(6)
    filters = rng.normal(size=(quality.CHUNK, quality.SYMBOLS, quality.FILTERS)).astype(np.float32)
    network = quality.Network(filters, np.zeros(quality.FILTERS), np.zeros(quality.FILTERS), np.zeros(1))
    text = rng.permutation(np.arange(1, 102)).astype(np.uint8)  # no byte twice, so that nothing counts as repeated

    def responses(data: np.ndarray) -> np.ndarray:
        read, starts = quality.symbols(data, np.array([0, len(data)]))
        return quality.responses(network, read, starts, np.array([len(data)]))[0]

    before = responses(text)
    for k in range(len(text)):
        changed = text.copy()
        changed[k] = 200
        assert (responses(changed) != before).any(), f"byte {k} is not read"


def test_quality_without_labels_and_odd_texts():
    scores = quality.score_texts(quality.fit([]), pa.array([None, "", "a", "word " * 300_000]))
    assert scores.tolist() == pytest.approx([0.5] * 4, abs=1e-3)


def test_toxicity_of_held_out_texts():
    rng = random.Random(4)

    def text(toxic: int) -> str:
        words = sentence(rng)
        for _ in range(3 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["zumblok", "Krazzit", "kr4zzit"])  # insults made up for the test
        return " ".join(words)

    rows = [(text(k % 2), k % 2) for k in range(400)]
    lexicon = toxicity.learn_lexicon(rows[:300])
    automaton = lexicon.automaton()
    right = [(lexicon.probability(*toxicity.passage_strengths(automaton, toxicity.fold(t))) >= 0.3) == bool(y) for t, y in rows[300:]]
    assert sum(right) >= 98


def test_exception_phrases_and_folding():
    automaton = toxicity.Lexicon({" trash ": 3.0}, [" trash can "]).automaton()
    assert toxicity.passage_strengths(automaton, toxicity.fold("the trash can is full"))[0].max(initial=0) == 0
    assert toxicity.passage_strengths(automaton, toxicity.fold("You are TR4SH!"))[0].max() > 0
    assert toxicity.passage_strengths(automaton, toxicity.fold(None))[0].max(initial=0) == 0


def test_toxicity_does_not_grow_with_length():
    """A long clean text with a hit here and there stays clean; one toxic passage in it stands out."""
    lexicon = toxicity.Lexicon({" trash ": 5.0}, slope=60.0, offset=-3.0)

    def score(text):
        return lexicon.probability(*toxicity.passage_strengths(lexicon.automaton(), toxicity.fold(text)))
    scattered = ("word " * 999 + "trash ") * 100
    assert score(scattered) < 0.3
    assert score("word " * 30 + "trash trash") >= 0.3
    assert score(scattered + "trash and more " * 60 + "word " * 500) >= 0.3


def test_samples_leave_out_held_out_rows(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(200)] + [(None, "x"), (5, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1), (7, None)], "doc_id long, good int")
    held = {r.doc_id for r in docs.where(samples.held_out("doc_id", 5, 0)).collect()}
    chosen = samples.labelled_texts(docs, labels, "good", parts=5, part=0, per_class=30)
    assert len(chosen) == 60 and sum(y for _, y in chosen) == 30
    assert not held & {int(t.split()[1]) for t, _ in chosen}
