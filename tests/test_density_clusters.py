"""Components and density clusters against brute force."""

import random

import pytest

from fleetpulse.operators import components
from fleetpulse.operators.density_clusters import density_clusters


def roots(nodes, links):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark, monkeypatch):
    rounds = []
    keep = components.written
    monkeypatch.setattr(components, "written", lambda s, df, label: (rounds.append(label), keep(s, df, label))[1])
    chain = [(k, k + 1) for k in range(1000)]
    links = [*chain, *[(5000, k) for k in range(5001, 5050)], (7000, 7001), (7001, 7002), (7002, 7000), (9000, 9000), (7000, 7001)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: r for n, r in roots({n for p in links for n in p}, links).items() if n != 9000}
    assert rounds.count("component-moves") <= 20


def test_a_hub_takes_in_its_neighbours_at_once(spark, monkeypatch):
    rounds = []
    keep = components.written
    monkeypatch.setattr(components, "written", lambda s, df, label: (rounds.append(label), keep(s, df, label))[1])
    found = components.connected_components(spark.createDataFrame([(500, k) for k in range(3000) if k != 500], "a long, b long"))
    assert {r["component"] for r in found.collect()} == {0}
    assert rounds.count("component-moves") == 1


def test_components_without_links(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def brute_force(rows, eps, min_samples):
    points = [(k, x, y) for k, x, y in rows if x is not None and y is not None]
    near = {k: [j for j, u, v in points if (x - u) ** 2 + (y - v) ** 2 <= eps * eps] for k, x, y in points}
    cores = {k for k in near if len(near[k]) >= min_samples}
    group = roots(cores, [(k, j) for k in cores for j in near[k] if j in cores])
    return {k: group[k] if k in cores else min([group[j] for j in near.get(k, []) if j in cores], default=-1) for k, _, _ in rows}


@pytest.mark.parametrize("eps", [0.3, 1.0])
@pytest.mark.parametrize("min_samples", [1, 5])
def test_equals_brute_force(spark, eps, min_samples):
    rng = random.Random(7)
    places = [(rng.gauss(c, 0.35), rng.gauss(-c, 0.35)) for c in (0, 1, 4) for _ in range(120)] + [(rng.uniform(-5, 9), rng.uniform(-9, 5)) for _ in range(60)]
    places += places[:20] * 3 + [(20.0, 20.0)] * 6 + [(20.0, 20.0 + eps), (30.0, 0.0), (None, 1.0), (1.0, None)]
    rows = [(k, x, y) for k, (x, y) in enumerate(places)]
    found = density_clusters(spark.createDataFrame(rows, "id long, x double, y double"), "x", "y", "id", eps, min_samples).collect()
    assert {r["id"]: r["cluster"] for r in found} == brute_force(rows, eps, min_samples)


def test_full_cells_that_barely_miss_each_other(spark):
    """Two dense columns of points, first just within reach of each other and then just beyond it."""
    for gap, clusters in ((1.0, 1), (1.0 + 1e-9, 2)):
        rows = [(k, 0.0 if k % 2 else gap, k // 2 / 50) for k in range(100)]
        found = density_clusters(spark.createDataFrame(rows, "id long, x double, y double"), "x", "y", "id", 1.0, 5)
        assert found.select("cluster").distinct().count() == clusters


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], "id long, x double, y double"), "x", "y", "id", 1.0, 5).count() == 0
