"""Personal data in texts: email and IP addresses, card and phone numbers.

Strict formats find what is certainly personal data.  Looser generators propose more spans, such as
"name (at) host (dot) org" or a phone number without a country code; these may overlap.  Boosted trees rate each
proposal by its format and the words around it, and a threshold per kind, set on lines that were not trained on,
decides which to add.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.boosting import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, str]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Looser forms, by kind.  Each begins at a word's or number's start, so that long texts take linear time.
PROPOSALS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:\(at\)|\[at\]|\bat\b|@) ?[\w-]{1,63}+(?:(?: ?(?:\(dot\)|\[dot\]|\bdot\b) ?|\.)[a-z]{2,12}){1,3}", re.I),
    "ip": re.compile(r"(?<![\w:.])(?:[0-9a-f]{1,4}:){3,7}[0-9a-f]{1,4}(?![\w:])", re.I),
    "card": re.compile(r"(?<![\w+.-])[0-9](?:[ .-]?[0-9]){12,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:00[ .-]?)?\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,5}(?![\w-])"),
}
OBFUSCATED = re.compile(r"[\[( ]dot[\]) ]|[\[(]at[\])]|@", re.I)
LONG_NUMBER = re.compile(r"[0-9][0-9 ()./-]{6}|[0-9a-fA-F]:[0-9a-fA-F]+:")

CONTEXT = [re.compile(p, re.I) for p in (
    r"\b(?:tel|phone|call|fax|mobile|cell|whatsapp|ring)", r"\b(?:card|visa|mastercard|amex|credit|debit|payment)", r"\b(?:e-?mail|contact|write|reach)",
    r"\b(?:ip|host|server|address|login)\b", r"\b(?:order|invoice|ref|version|isbn|total|price|id|no|part|page|serial|date|since)\b")]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """All spans of the strict formats as (start, end, kind), by start and then kind; end is exclusive."""
    found: list[tuple[int, int, int]] = []
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part reaches back to the last match or "@", so each stretch is read once.
        local = LOCAL_PART.match(text[done:at][::-1]).end()
        host = HOST.match(text, at + 1) if local else None
        if host:
            found.append((at - local, 0, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if 14 <= len(m[0]) and len(digits := NOT_DIGIT.sub("", m[0])) in range(14, 20) and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def proposals(text: str) -> list[Span]:
    """Possible spans of all looser forms; they may overlap."""
    kinds = (("email",) if OBFUSCATED.search(text) else ()) + (("ip", "card", "phone") if LONG_NUMBER.search(text) else ())
    return [(m.start(), m.end(), kind) for kind in kinds for m in PROPOSALS[kind].finditer(text)]


def features(text: str, span: Span) -> list[float]:
    start, end, kind = span
    found, around = text[start:end], text[max(start - 40, 0):start] + " | " + text[end:end + 15]
    digits = NOT_DIGIT.sub("", found)
    groups = [len(g) for g in re.findall("[0-9]+", found)] or [0]
    return [*(float(kind == k) for k in KINDS), len(digits), sum(map(str.isalpha, found)), len(found), len(groups), max(groups), groups[-1],
            float(len(digits) > 12 and luhn(digits)), float("(" in found), float("-" in found), float("/" in found or "." in found), float("  " in found), *(float(bool(c.search(around))) for c in CONTEXT)]


@dataclass
class Selector:
    """Decides which proposals to add: those whose probability reaches their kind's threshold."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def added(self, text: str, sure: list[Span]) -> list[Span]:
        """The chosen proposals that overlap neither a sure span nor a more probable one."""
        possible = [p for p in proposals(text) if not any(p[0] < b and a < p[1] for a, b, _ in sure)]
        if not possible:
            return []
        rated = self.trees.probability(np.array([features(text, p) for p in possible]))
        chosen: list[Span] = []
        for p, (start, end, kind) in sorted(zip(-rated, possible, strict=True)):
            if -p >= self.thresholds[kind] and not any(start < b and a < end for a, b, _ in chosen):
                chosen.append((start, end, kind))
        return chosen


def practice_line(rng: random.Random) -> tuple[str, str | None]:
    """A made-up line for training with one candidate, and its kind if it is personal data.  No real person's data is used."""
    def number(pattern: str) -> str:
        return re.sub("9", lambda _: str(rng.randrange(10)), pattern)

    def word() -> str:
        return "".join(rng.choice("abdeghilmnorstu") for _ in range(rng.randint(2, 9)))

    kind = rng.choice([*KINDS, None, None, None, None])
    if kind == "email":
        at, dot = rng.choice([(" (at) ", "."), ("[at]", "[dot]"), (" at ", " dot "), ("(at)", ".")])
        core, lead = f"{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'net'])}", rng.choice(["mail", "contact", "write to", word()])
    elif kind == "ip":
        core, lead = ":".join(f"{rng.randrange(1, 65536):x}" for _ in range(8)), rng.choice(["server", "host", "from", word()])
    elif kind == "card":
        core, lead = number(rng.choice(["4999 9999 9999 9999", "5999-9999-9999-9999", "4999999999999999"])), rng.choice(["card", "visa", "credit card", "paid by card"])
    elif kind == "phone":
        core, lead = number(rng.choice(["(999) 999-9999", "999-999-9999", "0099 99 9999 999", "099 9999 9999"])), rng.choice(["call", "tel", "phone", "fax"])
    else:
        core = number(rng.choice(["9999-99-99", "99/99/9999", "99.99.99", "9999 9999", "999 999 999", "9999999999999999", "99-99", "99:99:99:99", "1999-1999", "9999999999999",
                                  "9999-9999-9999-9999", "999-999-9999", "999 999 9999"])) if rng.random() < 0.8 else f"{word()} at {word()}.{word()}"
        lead = rng.choice(["order", "ref", "version", "total", "page", "since", word(), word(), word()])
    return f"{word()} {word()} {lead} {core} {word()} {word()}", kind


@functools.cache
def trained_selector(lines: int = 4000, precision: float = 0.99, seed: int = 5) -> Selector:
    """Trains on half of the practice lines; each kind's threshold gives at least `precision` on the other half."""
    rng, rows = random.Random(seed), []
    for k in range(lines):
        text, kind = practice_line(rng)
        rows += [(k % 2, p[2], features(text, p), float(p[2] == kind)) for p in proposals(text)]
    half, x, y = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    trees = fit_trees(x[half == 0], y[half == 0])
    rated, thresholds = trees.probability(x), {}
    for kind in KINDS:
        of_kind = (half == 1) & np.array([r[1] == kind for r in rows])
        p, right = rated[of_kind], y[of_kind]
        order = np.argsort(-p, kind="stable")
        good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision)
        thresholds[kind] = max(0.5, float(p[order[good[-1]]])) if len(good) else 2.0
    return Selector(trees, thresholds)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_format", pa.bool_())]))


def find_spans(docs: DataFrame, selector: Selector, text_column: str = "text") -> Column:
    """A column with the spans of each text, by start and then kind, in code points with an exclusive end.

    `by_format` marks the spans of the strict formats, which always stay and may overlap across kinds.
    Texts without personal data, empty ones and nulls have an empty list.
    """
    shared = docs.sparkSession.sparkContext.broadcast(selector)

    def spans(text: str) -> list[dict]:
        sure = strict_spans(text)
        found = [(a, KINDS.index(k), b, True) for a, b, k in sure] + [(a, KINDS.index(k), b, False) for a, b, k in shared.value.added(text, sure)]
        return [{"kind": KINDS[k], "start": a, "end": b, "by_format": sure} for a, k, b, sure in sorted(found)]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([spans(t.as_py() or "") for t in texts], SPANS)

    return F.arrow_udf(find, "array<struct<kind: string, start: int, end: int, by_format: boolean>>")(F.col(text_column))
