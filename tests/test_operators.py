"""Hand-built cases for the distributed operators, each against a brute-force answer."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.columns import minute_diff, day_diff, contains_code
from fleetpulse.functions.geo import EARTH_RADIUS_M, nearest_box
from fleetpulse.operators.history import history_sums
from fleetpulse.operators.intervals import interval_join
from fleetpulse.operators.merge import merge_upsert
from fleetpulse.operators.numbering import global_row_number
from fleetpulse.operators.scoring import Weight, linear_score
from fleetpulse.plans.clustering import feature_histograms
from fleetpulse.sources.change_log import changed_since, latest_per_key, snapshot_as_of


def test_minute_boundaries_and_days(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 10, 0, 50), dt.datetime(2023, 1, 1, 10, 1, 10)),
                                (dt.datetime(2023, 1, 1, 23, 50), dt.datetime(2023, 1, 2, 0, 10)),
                                (dt.datetime(2023, 1, 1, 10, 5), dt.datetime(2023, 1, 1, 10, 1, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [tuple(r) for r in df.select(minute_diff("a", "b"), day_diff("a", "b")).collect()]
    assert got == [(1, 0), (20, 1), (-4, 0)]


def test_code_matching(spark):
    df = spark.createDataFrame([("110",), ("2,11",), (None,), ("211,3",)], "codes string")
    got = df.select(contains_code("codes", 11).alias("s"), contains_code("codes", 11, exact=True).alias("e")).collect()
    assert [(r.s, r.e) for r in got] == [(True, False), (True, True), (False, False), (True, False)]


def test_linear_score_worked_example(spark):
    df = spark.createDataFrame([(1, 1.0, None, 0.5)], "k int, x1 double, x2 double, x3 double")
    w = [Weight("x1", 2, "a"), Weight("x2", 1, "a"), Weight("x3", 1, "b")]
    r = linear_score(df, w, ["k"]).collect()[0]
    assert r.score_global == pytest.approx(0.625)
    assert r.score_a == pytest.approx(2 / 3)
    assert r.score_b == pytest.approx(0.5)
    scaled = linear_score(df, [Weight(x.feature, x.weight * 7, x.tag) for x in w], ["k"]).collect()[0]
    assert scaled.score_global == pytest.approx(r.score_global)


def test_linear_score_rejects_bad_weights(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0)], "k int, x1 double, x2 double")
    with pytest.raises(ValueError):
        linear_score(df, [Weight("x1", 1, "a"), Weight("x2", -1, "b")], ["k"])
    with pytest.raises(ValueError):
        linear_score(df, [Weight("x1", 1, "global")], ["k"])


def test_merge_upsert_overwrites_with_nulls_and_keeps_absent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, v string, s long")
    source = spark.createDataFrame([(1, None, 30), (3, "c", 5)], "id int, v string, s long")
    got = sorted(tuple(r) for r in merge_upsert(target, source, "id").collect())
    assert got == [(1, None, 30), (2, "b", 20), (3, "c", 5)]
    stale = spark.createDataFrame([(2, "old", 1)], "id int, v string, s long")
    got = sorted(tuple(r) for r in merge_upsert(target, stale, "id", stamp="s").collect())
    assert got == [(1, "a", 10), (2, "b", 20)]


def _changes(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, datastream_metadata struct<source_timestamp: long>")


def test_snapshot_and_changed_since(spark):
    # Versions arrive out of stamp order and one row is replayed.
    ch = _changes(spark, [(1, "new", (300,)), (1, "old", (100,)), (2, "x", (200,)), (2, "x", (200,)), (3, "late", (400,))])
    snap = {r.id: (r.v, r.source_timestamp) for r in snapshot_as_of(ch, "id", 250).collect()}
    assert snap == {1: ("old", 100), 2: ("x", 200)}
    assert sorted(r.id for r in changed_since(ch, 200).collect()) == [1, 3]
    cur = {r.id: r.v for r in snapshot_as_of(ch).collect()}
    assert cur == {1: "new", 2: "x", 3: "late"}


def test_global_row_number_is_gapless_and_ordered(spark):
    random.seed(7)
    rows = [(random.randint(0, 50), random.choice([None, random.randint(0, 9)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    out = global_row_number(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "n", partitions=7)
    got = [(r.n, r.a, r.b) for r in out.orderBy("n").collect()]
    assert [g[0] for g in got] == list(range(1, 501))
    expected = sorted(rows, key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert [(g[1], g[2]) for g in got] == expected


def test_history_windows_exclude_same_day(spark):
    day = 19000
    hist = spark.createDataFrame([("d", day), ("d", day - 1), ("d", day - 30), ("d", day - 31), (None, day - 1)],
                                 "k string, day int").withColumn("n", F.lit(1))
    probes = spark.createDataFrame([("d", day), (None, day), ("e", day)], "k string, day int")
    out = {r.k: r for r in history_sums(hist, probes, "k", "day", ["n"], {"w": 30, "all": None}).collect()}
    assert out["d"].n_w == 2 and out["d"].n_all == 3
    assert out["e"].n_w is None and None not in out


def test_interval_join_matches_brute_force(spark):
    random.seed(3)
    base = dt.datetime(2023, 1, 1)
    points = [(i, random.randint(1, 3), base + dt.timedelta(days=random.randint(0, 200))) for i in range(200)]
    spans = []
    for j in range(60):
        s = base + dt.timedelta(days=random.randint(-20, 220), hours=random.choice([0, 12]))
        e = s + dt.timedelta(days=random.randint(-5, 90))
        spans.append((j, random.choice([1, 2, 3, None]), s, random.choice([e, None])))
    p = spark.createDataFrame(points, "pid int, k int, ts timestamp_ntz")
    s = spark.createDataFrame(spans, "sid int, k int, start timestamp_ntz, end timestamp_ntz")
    got = sorted((r.pid, r.sid) for r in interval_join(p, s, "k", "ts", "start", "end").collect())
    want = sorted((pi, sj) for pi, pk, pt in points for sj, sk, ss, se in spans
                  if sk is not None and se is not None and pk == sk and ss <= pt <= se)
    assert got == want


def _brute_box_distance(lat, lng, w, s, e, n, steps=4000):
    """Distance to the box by sampling its great-circle edges densely (metres), 0 inside."""
    def unit(la, lo):
        la, lo = math.radians(la), math.radians(lo)
        return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))
    p = unit(lat, lng)
    corners = [unit(s, w), unit(s, e), unit(n, e), unit(n, w)]
    if s <= lat <= n and w <= lng <= e:
        return 0.0
    best = math.inf
    for i in range(4):
        a, b = corners[i], corners[(i + 1) % 4]
        for t in range(steps + 1):
            f = t / steps
            q = [a[k] * (1 - f) + b[k] * f for k in range(3)]
            norm = math.sqrt(sum(x * x for x in q))
            q = [x / norm for x in q]
            best = min(best, math.acos(max(-1.0, min(1.0, sum(p[k] * q[k] for k in range(3))))))
    return best * EARTH_RADIUS_M


def test_nearest_box_matches_dense_sampling(spark):
    boxes = [("Alba", 1.0, 41.0, 2.0, 42.0), ("Beta", 3.0, 40.0, 3.5, 40.5), ("Ceta", -1.0, 38.0, 0.0, 39.0)]
    pts = [(41.5, 1.5), (40.2, 2.5), (37.0, -3.0), (45.0, 10.0), (None, 1.0)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    got = df.select(nearest_box("lat", "lng", boxes).alias("b")).collect()
    for (lat, lng), r in zip(pts, got):
        if lat is None:
            assert r.b is None
            continue
        dists = {name: _brute_box_distance(lat, lng, w, s, e, n) for name, w, s, e, n in boxes}
        city = min(sorted(dists), key=lambda c: dists[c])
        assert r.b.city == city
        assert r.b.distance_m == pytest.approx(dists[city], rel=1e-4, abs=1.0)


def test_nearest_box_ties_go_to_least_name(spark):
    boxes = [("Zed", 1.0, 41.0, 2.0, 42.0), ("Ana", 1.0, 41.0, 2.0, 42.0)]
    r = spark.createDataFrame([(41.5, 1.5)], "lat double, lng double").select(
        nearest_box("lat", "lng", boxes).alias("b")).collect()[0]
    assert r.b.city == "Ana" and r.b.distance_m == 0.0


def test_latest_per_key_collapses_hot_replays(spark):
    # One id holds most of the rows, replayed with many stamps.
    rows = [(1, f"v{i}", i) for i in range(3000)] + [(2, "only", 5)]
    df = spark.createDataFrame(rows, "id int, v string, source_timestamp long").repartition(8)
    got = {r.id: r.v for r in latest_per_key(df, "id").collect()}
    assert got == {1: "v2999", 2: "only"}


def test_knn_dice_matches_brute_force(spark):
    from fleetpulse.operators.set_neighbours import knn_dice
    random.seed(5)
    universe = [f"c{j}={v}" for j in range(5) for v in range(3)]
    rows = []
    for i in range(90):
        items = sorted({random.choice(universe[j * 3:(j + 1) * 3]) for j in range(5) if random.random() < 0.7})
        rows.append((i, items))
    rows += [(500 + i, ["c0=1", "c1=2"]) for i in range(30)]  # one set repeated by a quarter of the rows
    rows += [(900, []), (901, [])]
    df = spark.createDataFrame(rows, "id int, active array<string>")
    k = 20

    def dice(a, b):
        a, b = set(a), set(b)
        x = len(a ^ b)
        return 0.0 if not a and not b else x / (2 * len(a & b) + x)

    got = {r.id: (r.kth_distance, r.mean_distance) for r in knn_dice(df, "active", k, ["id"]).collect()}
    for i, a in rows:
        d = sorted(dice(a, b) for j, b in rows if j != i)[:k]
        assert got[i][0] == pytest.approx(d[-1]) and got[i][1] == pytest.approx(sum(d) / k)


def test_knn_dice_of_large_sets(spark):
    from fleetpulse.operators.set_neighbours import knn_dice
    sets = [list(range(n, n + 30)) for n in (0, 3, 9)]
    df = spark.createDataFrame([(i, [str(x) for x in s]) for i, s in enumerate(sets)], "id int, active array<string>")
    got = {r.id: (r.kth_distance, r.mean_distance) for r in knn_dice(df, "active", 2, ["id"]).collect()}
    assert got == {0: pytest.approx((0.3, 0.2)), 1: pytest.approx((0.2, 0.15)), 2: pytest.approx((0.3, 0.25))}


def test_embedding_views(spark):
    from fleetpulse.plans.clustering import CATEGORICAL, TARGETS, feature_views
    random.seed(9)
    rows = []
    for i in range(60):
        base = {c: str(random.randint(0, 2)) for c in CATEGORICAL + TARGETS}
        rows.append(dict(service_id=i, perc_pressed_play_driver=random.random(),
                         num_past_services_driver=random.randint(0, 40), **base))
    rows.append(dict(rows[0], service_id=100))  # an exact copy of row 0
    cols = ["service_id"] + CATEGORICAL + TARGETS + ["perc_pressed_play_driver", "num_past_services_driver"]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               ", ".join(f"{c} {'double' if c == 'perc_pressed_play_driver' else 'bigint' if c in ('service_id', 'num_past_services_driver') else 'string'}" for c in cols))
    df = df.withColumn("driver_id", F.col("driver_id").cast("bigint"))
    out = {(r.service_id, r.view): (r.x, r.y) for r in feature_views(df).collect()}
    assert {v for _, v in out} == {"categorical", "numeric", "united"}
    for view in ("categorical", "numeric", "united"):
        assert out[(0, view)] == pytest.approx(out[(100, view)])
    xs = [out[(i, "categorical")][0] for i in range(60)]
    ys = [out[(i, "categorical")][1] for i in range(60)]
    var = lambda v: sum((a - sum(v) / len(v)) ** 2 for a in v)
    assert var(xs) >= var(ys) - 1e-9


def test_embedding_keeps_many_categories_apart(spark):
    import numpy as np
    from fleetpulse.plans.clustering import CATEGORICAL, NUMERIC, TARGETS, feature_views
    rng = random.Random(12)
    names = CATEGORICAL + TARGETS
    rows = []
    for i in range(900):
        kind = rng.random() < 0.4
        levels = {c: rng.randint(0, 2) if rng.random() < 0.5 else int(kind) for c in names}
        levels |= {"driver_id": i % 400, "route_id": rng.randint(0, 300)}
        rows.append((i, *[levels[c] for c in names], rng.random() + kind, rng.randint(0, 40)))
    df = spark.createDataFrame(rows, ["service_id", *names, *NUMERIC])
    out = {(r.service_id, r.view): (r.x, r.y) for r in feature_views(df).collect()}
    assert len(out) == 3 * len(rows)

    table = np.array([r[1:] for r in rows], dtype=float)
    indicators = np.column_stack([table[:, k] == v for k in range(len(names)) for v in np.unique(table[:, k])]).astype(float)
    numbers = table[:, len(names):]
    scaled = (numbers - numbers.mean(axis=0)) / numbers.std(axis=0)
    assert indicators.shape[1] > 650
    for view, block in (("categorical", indicators), ("united", np.column_stack([indicators, scaled]))):
        _, axes = np.linalg.eigh(np.cov(block.T))
        for k in (0, 1):
            wanted, got = block @ axes[:, -1 - k], np.array([out[(i, view)][k] for i in range(len(rows))])
            assert min(abs(wanted - got).max(), abs(wanted + got).max()) < 1e-4


def test_histograms_of_columns_with_and_without_values(spark):
    rows = spark.createDataFrame([(0.0, None), (1.0, None), (4.0, None)], "a double, b double")
    got = [tuple(r) for r in feature_histograms(rows, ["a", "b"], bins=2).orderBy("bin").collect()]
    assert got == [("a", 1, 0.0, 2.0, 2, 1.0), ("a", 2, 2.0, 4.0, 1, 1.0)]
    assert feature_histograms(rows.limit(0), ["a", "b"]).collect() == []
