"""Preparing, encoding, clustering and profiling of services made up for the tests, with values worked out by hand."""

from datetime import date, datetime

import pytest

from fleetpulse.plans import clustering

FEATURES = ("service_id long, timestamp timestamp_ntz, season_of_year string, month_of_year int, day_of_week int, hour_of_day int, driver_id long, "
            "operator_id long, route_id long, perc_pressed_play_driver double, num_past_services_driver long, did_service_end_on_time int, "
            "did_service_start_on_time int, has_reserved_stops_executed int, is_play_pressed int")


@pytest.fixture()
def rows(spark):
    # Service 3 has no driver and is left out.  Service 2 lacks its play rate, which becomes the mean of 0.5 and 1.
    return clustering.cluster_input(spark.createDataFrame([
        (1, datetime(2024, 1, 10), "winter", 1, 4, 8, 5, 30, 7, 0.5, 4, 1, 1, None, 1),
        (2, datetime(2024, 1, 11), "winter", 1, 5, 8, 6, 30, 7, None, 8, 0, None, 1, 1),
        (3, datetime(2024, 1, 12), "winter", 1, 6, 9, None, 30, 7, 0.0, 8, 0, 0, 1, 1),
        (4, datetime(2024, 2, 3), "winter", 2, 7, 9, 5, 31, 8, 1.0, 6, 1, 1, 1, 0)], FEATURES))


def test_clustering_input(rows):
    found = {r.service_id: r for r in rows.collect()}
    assert set(found) == {1, 2, 4}
    assert found[2].perc_pressed_play_driver == 0.75 and found[1].perc_pressed_play_driver == 0.5
    assert (found[2].did_service_start_on_time, found[1].has_reserved_stops_executed, found[4].is_play_pressed) == ("na", "na", "0")


def test_shares_of_categories(rows):
    found = {(r["column"], r.value): (r.rows, r.share) for r in clustering.category_shares(rows).collect()}
    assert found["driver_id", "5"] == (2, pytest.approx(200 / 3)) and found["day_of_week", "Wednesday"] == (1, pytest.approx(100 / 3))
    assert found["did_service_start_on_time", "na"] == (1, pytest.approx(100 / 3)) and found["season_of_year", "winter"] == (3, 100)
    # Season 1 value, month, hour, driver, operator and route 2 each, day 3; the four targets 2 each.
    assert len(found) == 1 + 5 * 2 + 3 + 4 * 2


def test_scaling_and_indicators(rows):
    scaled = {r.service_id: (r.perc_pressed_play_driver_z, r.num_past_services_driver_z) for r in clustering.standard_scaled(rows).collect()}
    far = 1.5 ** 0.5
    assert scaled == {1: pytest.approx((-far, -far)), 2: pytest.approx((0, far)), 4: pytest.approx((far, 0))}
    assert {r.service_id: r.active for r in clustering.one_hot(rows).collect()} == {
        1: ["did_service_end_on_time=1", "has_reserved_stops_executed=na", "is_play_pressed=1"],
        2: ["day_of_week=5", "did_service_start_on_time=na", "driver_id=6", "is_play_pressed=1"],
        4: ["day_of_week=7", "did_service_end_on_time=1", "hour_of_day=9", "month_of_year=2", "operator_id=31", "route_id=8"]}


def test_cluster_profile(rows):
    labelled = rows.selectExpr("*", "if(service_id = 4, 1, 0) as cluster")
    found = {(r.cluster, r.feature, r.level): tuple(r)[3:] for r in clustering.cluster_profile(labelled, max_levels=2).collect()}
    assert found[0, "num_past_services_driver", None] == (4, 4, 8, None) and found[1, "perc_pressed_play_driver", None] == (1, 1, 1, None)
    assert found[0, "driver_id", "6"] == (None, None, None, 0.5) and found[1, "driver_id", "5"] == (None, None, None, 1)
    assert not [key for key in found if key[1] == "day_of_week"]


def test_scores_of_clusters(spark):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, -1)], "service_id long, cluster long")
    latest = spark.createDataFrame([(1, 0.52), (2, 1.0), (9, 0.1)], "service_id long, score_global double")
    found = {r.cluster: tuple(r)[1:] for r in clustering.cluster_score_summary(labels, latest).collect()}
    assert found == {0: (3, 2, pytest.approx(0.76), 0.52, {11: 1, 20: 1}), -1: (1, 0, None, None, None)}


def test_hierarchy_splits_what_lies_apart(spark):
    services = [(k, datetime(2024, 1, 10), "winter" if k % 2 else "summer", 1 if k % 2 else 7, 4, 8, k % 2, k % 2, k % 2, float(k % 2), 50 * (k % 2) + k // 10, 1, 1, 1, 1)
                for k in range(20)]
    found = clustering.hierarchical_clusters(clustering.cluster_input(spark.createDataFrame(services, FEATURES)), k=2).collect()
    assert len(found) == 20 and len({(r.service_id % 2, r.cluster) for r in found}) == 2 == len({r.cluster for r in found})


def test_clusters_of_one_month(spark, rows):
    assert {r.service_id for r in clustering.rows_of_month(rows, date(2024, 1, 1)).collect()} == {1, 2}
    assert {r.service_id for r in clustering.rows_of_month(rows, date(2023, 12, 1)).collect()} == {4}
    assert clustering.rows_of_month(rows.where("false"), date(2024, 1, 1)).count() == 0
    # Service 9 equals service 1; service 2 differs from both in two categories and too much in numbers.
    more = rows.unionAll(rows.where("service_id = 1").selectExpr("9L", *rows.columns[1:]))
    assert sorted(map(tuple, clustering.mixed_cluster_sizes(more).collect())) == [(False, 2, 1), (True, 2, 2)]
    assert [tuple(r) for r in clustering.mixed_cluster_sizes(rows.where("false")).collect()] == [(True, 0, None)]
