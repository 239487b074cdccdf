"""Weighted linear scores: one global score and one score per tag, all in a single projection.

score = sum(w_i * x_i) / sum(w_i) over the weighted features, a NULL or NaN feature counting
as 0.  Weights are a small configuration table; they become literals in the expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Weight:
    feature: str
    weight: float
    tag: str


def validate_weights(weights: Sequence[Weight]) -> None:
    if not weights:
        raise ValueError("no weights given")
    if abs(sum(w.weight for w in weights)) < 1e-12:
        raise ValueError("weights sum to zero")
    tags = {w.tag for w in weights}
    if "global" in tags:
        raise ValueError("a tag may not be named 'global'")
    for tag in tags:
        if abs(sum(w.weight for w in weights if w.tag == tag)) < 1e-12:
            raise ValueError(f"weights of tag {tag!r} sum to zero")


def _weighted_mean(weights: Sequence[Weight]) -> Column:
    total = sum(w.weight for w in weights)
    terms = [F.nanvl(F.coalesce(F.col(w.feature).cast("double"), F.lit(0.0)), F.lit(0.0)) * F.lit(float(w.weight))
             for w in weights]
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    return acc / F.lit(float(total))


def linear_score(features: DataFrame, weights: Sequence[Weight], keys: Sequence[str]) -> DataFrame:
    """Keys plus `score_global` and one `score_<tag>` column per tag (tags in sorted order)."""
    validate_weights(weights)
    missing = [w.feature for w in weights if w.feature not in features.columns]
    if missing:
        raise ValueError(f"features missing from the input: {missing}")
    tags = sorted({w.tag for w in weights})
    cols = [F.col(k) for k in keys] + [_weighted_mean(weights).alias("score_global")]
    cols += [_weighted_mean([w for w in weights if w.tag == t]).alias(f"score_{t}") for t in tags]
    return features.select(*cols)
