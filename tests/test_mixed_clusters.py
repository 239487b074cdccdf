"""Clusters by mixed distance against a comparison of all pairs in exact fractions."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from fleetpulse.operators.mixed_clusters import mixed_clusters

SCHEMA = "id long, a string, b long, c string, x double, y long"


def brute_force(rows, eps):
    """The sets of ids that links connect; single ids are noise."""
    spans = [max(r[i] for r in rows) - min(r[i] for r in rows) for i in (4, 5)]

    def distance(p, q):
        numbers = sum(abs(Fraction(p[i]) - Fraction(q[i])) / Fraction(s) for i, s in zip((4, 5), spans) if s)
        return (sum(p[i] != q[i] for i in (1, 2, 3)) + numbers) / 5
    left, groups = list(range(len(rows))), []
    while left:
        group, edge = [], [left.pop()]
        while edge:
            p = edge.pop()
            group.append(p)
            near = [q for q in left if distance(rows[p], rows[q]) <= eps]
            left = [q for q in left if q not in near]
            edge += near
        groups.append(frozenset(rows[p][0] for p in group))
    return set(groups)


def clusters(spark, rows, eps):
    found = mixed_clusters(spark.createDataFrame(rows, SCHEMA), ("x", "y"), ["a", "b", "c"], float(eps)).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r["cluster"] if r["cluster"] != -1 else ("noise", r["id"])].add(r["id"])
    assert len(found) == len(rows)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("eps", [Fraction(1, 64), Fraction(1, 16), Fraction(1, 4), Fraction(5, 16)])
def test_equals_all_pairs(spark, eps):
    """Numbers in sixty-fourths of their range, so that many pairs lie exactly at the limit."""
    rng = random.Random(3)
    rows = [(k, rng.choice("pqrs"), rng.randrange(4), rng.choice(["s", None, "t"]), rng.randrange(65) / 64, rng.randrange(65)) for k in range(150)]
    rows += [(900, "p", 0, "s", 0.0, 0), (901, "q", 1, "t", 1.0, 64), (902, "z", 77, "z", 0.5, 9), (903, "z", 77, "z", 0.5, 9), (904, "y", 78, "y", 0.5, 9)]
    assert clusters(spark, rows, eps) == brute_force(rows, eps)


@pytest.mark.parametrize("eps", [Fraction(1, 80), Fraction(1, 64)])
def test_equals_all_pairs_in_one_group(spark, eps):
    """All categories alike: only the grid decides, with many cells that touch at corners."""
    rng = random.Random(5)
    rows = [(k, "p", 0, "s", rng.randrange(257) / 256, rng.randrange(257)) for k in range(220)] + [(900, "p", 0, "s", 0.0, 0), (901, "p", 0, "s", 1.0, 256)]
    expected = brute_force(rows, eps)
    assert 5 < len(expected) < 200
    assert clusters(spark, rows, eps) == expected


def test_missing_numbers_constant_columns_and_no_rows(spark):
    assert clusters(spark, [(1, "p", 0, "s", None, 5), (2, "p", 0, "s", None, 5), (3, "q", 1, "t", None, 5)], Fraction(1, 4)) == {frozenset({1, 2}), frozenset({3})}
    assert mixed_clusters(spark.createDataFrame([], SCHEMA), ("x", "y"), ["a", "b", "c"], 0.25).count() == 0
