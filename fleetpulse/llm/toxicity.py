"""A toxicity score from a weighted lexicon, matched by one Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts as Latin ones, digits and
signs that stand for letters as these letters.  Lexicon entries are whole words or word beginnings
with a weight; a phrase may except the entries inside it.  Weights are added up over passages of PASSAGE
words and divided by the passage's length, and a logistic curve makes odds of each passage's strength.  A text has the
mean odds of its passages: scattered hits in a long clean text stay rare, and one passage full of toxic words still stands out.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухікмнтвѕјԁɡαεορτυνικ", "aeopcyxikmhtbsjdgaeoptuvik", strict=True))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES | {chr(c): " " for c in range(128) if not chr(c).isalnum() and chr(c) not in "@$'"} | {"'": None})

#: Words of a passage, and the least number that a short text counts as.
PASSAGE = 200
LEAST_WORDS = 50

#: Evidence that an entry needs, as a share of the logarithm of the number of entries.
EVIDENCE = 0.6
#: Parts of the texts that take turns in fitting the curve.
PARTS = 5
#: Entries are word beginnings of these lengths, or whole words.
BEGINNINGS = range(4, 9)


def fold(text: str | None) -> str:
    """The folded words of a text between single spaces; a space for a text without words, or a null."""
    words = (text or "").lower().translate(FOLD).split()
    return f" {' '.join(words)} " if words else " "


@dataclass
class Lexicon:
    """Weights of entries (" word " or " beginning"), exception phrases, and the logistic curve."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        automaton.make_automaton()
        return automaton

    def odds(self, strength: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.slope * strength + self.offset, -30, 30))

    def probability(self, strengths: np.ndarray, passages: int) -> float:
        """That of a text with these passages; those not listed have strength 0."""
        odds = (self.odds(strengths).sum() + (passages - len(strengths)) * self.odds(np.zeros(1))[0]) / passages
        return float(odds / (1 + odds))


def passage_strengths(automaton: ahocorasick.Automaton, folded: str) -> tuple[np.ndarray, int]:
    """Weight per word of each passage with entries outside exception phrases, and the number of all passages.

    Passages overlap by half.  One of fewer than LEAST_WORDS words counts as that long.
    """
    words = max(folded.count(" ") - 1, 0)
    passages = max(-(-words // (PASSAGE // 2)) - 1, 1)
    if not len(automaton):
        return np.zeros(0), passages
    found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
    excepted = [(a, b) for a, b, weight in found if weight is None]
    # Entries that begin at one word count once, with the largest weight.
    at: dict[int, float] = {}
    for a, b, weight in found:
        if weight is not None and not any(x <= a and b <= y for x, y in excepted):
            at[a] = max(weight, at.get(a, 0.0))
    halves: Counter[int] = Counter()
    word = before = 0
    for a in sorted(at):
        word, before = word + folded.count(" ", before, a), a
        halves[word // (PASSAGE // 2)] += at[a]
    # Passage k is made of the halves k and k + 1; a short text is one passage of what it has.
    near = {min(max(k, 0), passages - 1) for h in halves for k in (h - 1, h)}
    found_in = np.array([halves.get(k, 0.0) + halves.get(k + 1, 0.0) for k in sorted(near)])
    return found_in / min(max(words, LEAST_WORDS), PASSAGE), passages


def _entries(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n} | {f" {w} " for w in words}


def _without_copies(folded: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Leaves out texts that share one of their three least four-word hashes with an earlier text."""
    seen, kept = set(), []
    for text, label in folded:
        words = text.split()
        least = {(label, h) for h in sorted({zlib.crc32(" ".join(words[k:k + 4]).encode()) for k in range(max(len(words) - 3, 1))})[:3]}
        if not least & seen:
            kept.append((text, label))
        seen |= least
    return kept


def learn_lexicon(samples: list[tuple[str, int]], least_weight: float = 2.5, least_share: float = 0.01) -> Lexicon:
    """Learns entries, exception phrases and the curve from texts labelled 1 (toxic) or 0.

    An entry occurs in at least `least_share` of the toxic texts (five at least), and its odds of being toxic are
    exp(least_weight) or more, which is more than chance would bring forth among so many words.  Copies of a text count once.  Of a word's beginnings that occur in nearly the same texts the longest
    counts; longer words with an entry's beginning add nothing.  A two-word phrase with an entry
    becomes an exception when at least three texts labelled 0 and none labelled 1 hold it.

    The curve is fitted on strengths that each part of the texts has under a lexicon of the other parts, as words that
    are toxic by chance only fit the texts that they were taken from.
    """
    folded = _without_copies([(fold(text), label) for text, label in samples])
    lexicon = _learn_entries(folded, least_weight, least_share)
    x, y = [], []
    for part in range(PARTS):
        others = _learn_entries([f for k, f in enumerate(folded) if k % PARTS != part], least_weight, least_share).automaton()
        x += [passage_strengths(others, text)[0].max(initial=0.0) for text, _ in folded[part::PARTS]]
        y += [label for _, label in folded[part::PARTS]]
    _fit_curve(lexicon, np.array(x), np.array(y, dtype=float))
    return lexicon


def _evidence(toxic: int, clean: int, share: float) -> float:
    """How unlikely these numbers of texts are for an entry that is as toxic as all texts, as a logarithm."""
    n = toxic + clean
    return sum(k * math.log(k / n / q) for k, q in ((toxic, share), (clean, 1 - share)) if k and q)


def _learn_entries(folded: list[tuple[str, int]], least_weight: float, least_share: float) -> Lexicon:
    toxic, clean = (sum(label == value for _, label in folded) for value in (1, 0))
    in_toxic = Counter(e for text, label in folded if label for e in _entries(text))
    often = {e for e, n in in_toxic.items() if n >= max(5, least_share * toxic)}
    in_clean = Counter(e for text, label in folded if not label for e in _entries(text) & often)
    weights = {e: math.log((in_toxic[e] + 0.5) / (toxic + 1)) - math.log((in_clean[e] + 0.5) / (clean + 1)) for e in often}
    # Among many entries some are toxic by chance: the evidence must stand out from their number.
    share, needed = toxic / max(toxic + clean, 1), EVIDENCE * math.log(max(len(often), 1))
    weights = {e: w for e, w in weights.items() if w >= least_weight and _evidence(in_toxic[e], in_clean[e], share) >= needed}
    longer: dict[str, int] = {}
    for entry in weights:
        for n in range(2, len(entry)):
            longer[entry[:n]] = max(longer.get(entry[:n], 0), in_toxic[entry])
    kept: dict[str, float] = {}
    for entry in sorted(weights, key=len):
        specific = longer.get(entry, 0) < 0.9 * in_toxic[entry]
        if specific and not any(entry[:n] in kept for n in range(2, len(entry))):
            kept[entry] = weights[entry]
    lexicon = Lexicon(dict(sorted(kept.items(), key=lambda x: (-x[1], x[0]))))
    phrases = {0: Counter(), 1: Counter()}
    automaton = lexicon.automaton()
    for text, label in folded if len(automaton) else []:
        near = set()
        for end, (size, _) in automaton.iter(text):
            start = end - size + 1
            stop = text.index(" ", start + 1)
            near |= {text[text.rfind(" ", 0, start) if start else 0:stop + 1], text[start:text.find(" ", stop + 1) + 1 or stop + 1]}
        phrases[label].update(p for p in near if p.strip().count(" ") == 1)
    lexicon.exceptions = sorted(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p])
    return lexicon


def _fit_curve(lexicon: Lexicon, x: np.ndarray, y: np.ndarray) -> None:
    """Logistic regression on one feature by Newton steps, with a small penalty on the slope."""
    if not len(y):
        lexicon.offset = -3.0
        return
    for _ in range(100):
        p = lexicon.odds(x) / (1 + lexicon.odds(x))
        r = np.maximum(p * (1 - p), 1e-9)
        slope = np.array([(x * (p - y)).sum() + 1e-4 * lexicon.slope, (p - y).sum() + 1e-4 * lexicon.offset])
        curve = np.array([[(r * x * x).sum() + 1e-4, (r * x).sum()], [(r * x).sum(), r.sum() + 1e-4]])
        step = np.linalg.solve(curve, slope)
        lexicon.slope -= float(np.clip(step[0], -20, 20))
        lexicon.offset -= float(np.clip(step[1], -2, 2))


def toxicity_score(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> Column:
    """A column with each text's probability of being toxic; a null is an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value.automaton()
        for texts in batches:
            yield pa.array([shared.value.probability(*passage_strengths(automaton, fold(t.as_py()))) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(F.col(text_column))
