"""Feature models on small rows made up for the tests, with expected values worked out by hand."""

from datetime import date, datetime, timezone

import pytest

from fleetpulse.config import ModelConfig
from fleetpulse.functions.columns import json_true
from fleetpulse.functions.geo import nearest_box
from fleetpulse.plans import clustering, features, scores
from fleetpulse.sources.coerce import parse_decimal
from fleetpulse.sources.tables import Tables
from pyspark.sql import functions as F
from tests.tables_builder import write_tables

STOPS = ("service_id long, ontime_id long, route_id long, driver_id long, country_id long, route_stop_id long, stop_type_id long, "
         "is_stop_reserved int, is_stop_executed_from_ontime int, is_stop_executed_from_boardings int, is_stop_on_time int, "
         "is_pickup_stop int, has_stop_boardings int, num_boardings_in_place double, departure_time_expected timestamp_ntz, "
         "departure_time_actual timestamp_ntz, arrival_time_expected timestamp_ntz, arrival_time_actual timestamp_ntz")
FACTS = ("id long, route_id long, provider long, country_id long, assigned_driver long, assigned_operator long, assigned_vehicle long, "
         "timestamp timestamp_ntz, departure_timestamp timestamp_ntz, assignation_modified timestamp_ntz, status long, error_type long, "
         "traffic_control_incident_code string, passengers_expected long, pax long")


def at(day: int, hour: int = 8, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


@pytest.fixture()
def stops(spark):
    # Service 1: an origin, a pickup and a destination; only the origin ran on time.  Service 2: one unknown stop.
    rows = [
        (1, 11, 7, 5, 73, 101, 1, 1, 1, 0, 1, 1, 1, 0.5, at(10), at(10, 8, 1), at(10), at(10)),
        (1, 12, 7, 5, 73, 102, 2, 1, 0, 1, 0, 1, 0, None, at(10, 9), at(10, 9, 30), at(10, 9), at(10, 9)),
        (1, 13, 7, 5, 73, 103, 3, 0, 1, 0, None, 0, 0, None, at(10, 10), None, at(10, 10), at(10, 11)),
        (2, 21, 7, 5, 73, 101, 2, 0, 0, 0, None, 0, 0, None, at(20), None, None, None)]
    return spark.createDataFrame(rows, STOPS)


@pytest.fixture()
def facts(spark):
    # Service 1 has two assignations, so it has two fact rows; service 2 was cancelled.
    return spark.createDataFrame([
        (1, 7, 3, 73, 5, 30, 900, at(10, 0), at(10), at(9), 40, None, None, 10, 40),
        (1, 7, 3, 73, 6, 31, None, at(10, 0), at(10), at(10, 7, 30), 40, None, "5,11", 10, 40),
        (2, 7, 3, 73, 5, 30, 900, at(20, 0), at(20), None, -40, None, "3", 0, 40)], FACTS)


@pytest.fixture()
def reported(facts):
    """The facts with what the buses report: play was pressed on the 10th at 7:45."""
    return facts.select("*", F.lit("2024-01-10 07:45:00").cast("timestamp_ntz").alias("reported_departure_timestamp"),
                        F.lit('{"tracking": true}').alias("status_info"), F.lit("Alba").alias("nearest_city"))


@pytest.fixture()
def per_service(spark, reported, stops):
    holidays = spark.createDataFrame([("Alba", date(2024, 1, 10), "Fair")], "city string, date date, description string")
    return features.service_features(reported, stops, ModelConfig(), holidays)


def values(row, *keys):
    """The row's other values, rounded."""
    return {c: round(v, 6) if isinstance(v, float) else v for c, v in row.asDict().items() if c not in keys}


def test_service_rollups(stops):
    one, two = (r.asDict() for r in features.service_stop_rollups(stops).orderBy("service_id").collect())
    assert one == {
        "service_id": 1, "num_stops_with_reservations_executed_from_ontime": 0.5, "num_stops_with_reservations_executed_from_boardings": 0.5,
        "num_stops_on_time": pytest.approx(1 / 3), "num_pickup_stops_with_reservations": 1.0, "num_pickup_stops_with_boardings": 0.5,
        "num_boardings_in_place": 0.5, "did_service_start_on_time": 1, "did_service_end_on_time": None, "has_reserved_stops_executed": 0}
    assert two["num_stops_on_time"] == 0 and two["has_reserved_stops_executed"] is None


def test_history_counts_earlier_days_only(stops, facts):
    rows = {(r.service_id, r.driver_id): r for r in features.service_history_features(facts, stops, ModelConfig()).collect()}
    first, later = rows[1, 5], rows[2, 5]
    assert first.num_past_services_driver == 0 and first.perc_pressed_play_driver is None
    # Before the 20th, driver 5 ran service 1: one of its three stops was on time, one of two reserved ones was executed.
    assert later.num_past_services_driver == 1 and later.perc_pressed_play_driver == 1
    assert later.perc_stop_on_time_driver == pytest.approx(1 / 3)
    assert later.perc_reserved_stop_executed_from_on_time_driver == 0.5 == later.perc_reserved_stop_executed_from_on_time_route


def test_operator_features(facts):
    row = features.operator_features(facts, ModelConfig()).first()
    assert (row.operator_id, row.country_id) == (3, 73)
    assert row.num_services_vehicle_assigned_per_operator == pytest.approx(2 / 3)
    assert row.num_services_driver_assigned_per_operator == 1
    # Incident 3 is a broken-down bus, on one of the three rows.
    assert row.num_services_without_incident_bus_broke_down_per_operator == pytest.approx(2 / 3)


def test_route_features_repeat_stops_per_assignation(stops, facts):
    row = features.route_features(stops, facts, ModelConfig()).first()
    # Service 1 counts twice, service 2 once: expected occupancy (6 * 0.25 + 0) / 7.
    assert row.route_expected_occupancy == pytest.approx(1.5 / 7)
    assert row.num_pickup_stops_with_reservations_executed_from_ontime_per_route == 0.5
    assert row.num_stops_on_time_per_route == 0.5


def test_json_flag_needs_valid_json(spark):
    texts = ['{"tracking": true}', '{"tracking": "true"}', '{"tracking": false}', "{'tracking': true}", '{"tracking": true} junk', "null", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", json_true("t", "tracking").alias("v")).orderBy("k")
    assert [r.v for r in rows.collect()] == [1, 1, 0, 0, 0, 0, 0, 0]


def test_numbers_ignore_all_surrounding_white_space(spark):
    rows = spark.createDataFrame([("\t1.5\n",), (" 2 ",), ("1 5",)], "t string").select(parse_decimal(F.col("t")).alias("v"))
    assert [r.v for r in rows.collect()] == [1.5, 2.0, None]


def test_box_without_width_is_a_line(spark):
    point = spark.createDataFrame([(41.0, 2.0), (41.0, 3.0)], "lat double, lng double")
    found = [r.b for r in point.select(nearest_box("lat", "lng", [("line", 3.0, 40.0, 3.0, 42.0)]).alias("b")).collect()]
    assert found[0].distance_m == pytest.approx(83_919, rel=1e-3) and found[1].distance_m == pytest.approx(0, abs=1)


def test_prototypes_keep_every_row_and_ignore_their_order(spark):
    rows = [(k, 1.0 if k % 2 else 9.0, None if k == 3 else 2.0, "a" if k % 2 else "b") for k in range(40)]
    schema, how = "service_id int, x double, y double, c string", {"k": 2, "numeric": ["x", "y"], "categorical": ["c"]}
    found = [{r.service_id: r.cluster for r in clustering.k_prototypes(spark.createDataFrame(part, schema), **how).collect()} for part in (rows, rows[::-1])]
    assert found[0] == found[1] and len(found[0]) == 40
    assert len({found[0][k] for k in range(0, 40, 2)}) == 1 and found[0][0] != found[0][1]


def test_service_features(per_service):
    """Service 1 as driven by driver 6: no vehicle, incident 5 (15 minutes late), assigned half an hour before the start."""
    row = per_service.where("service_id = 1 and driver_id = 6").first()
    assert values(row) == {
        "service_id": 1, "country_id": 73, "timestamp": at(10, 0), "is_play_10_mins_before_start": 1,
        "is_assignation_not_modified_1_hour_before_start": 0, "num_stops_on_time_per_service": 0.333333, "is_vehicle_assigned": 0,
        "is_driver_assigned": 1, "is_no_holiday": 0, "has_no_incident_driver_bad_behavior": 1, "has_no_incident_bus_broke_down": 1,
        "has_no_incident_no_play_unresponsive": 1, "has_no_incident_delayed_15": 0, "has_no_incident_vehicle_in_bad_condition": 1,
        "is_track_recorded": 1, "is_play_pressed": 1, "is_play_pressed_from_status_info": 0, "did_service_start_on_time": 1,
        "did_service_end_on_time": None, "num_pickup_stops_with_reservations_per_service": 1.0, "num_pickup_stops_with_boardings_per_service": 0.5,
        "num_pickup_stops_with_reservations_executed_from_ontime_per_service": 0.5, "has_reserved_stops_executed": 0,
        "num_pickup_stops_with_reservations_executed_from_boardings_per_service": 0.5, "num_pickup_stops_with_boardings_in_place_per_service": 0.5,
        "route_id": 7, "driver_id": 6, "operator_id": 31, "season_of_year": "winter", "month_of_year": 1, "day_of_week": 4, "hour_of_day": 8,
        "perc_pressed_play_driver": None, "num_past_services_driver": 0, "perc_stop_on_time_driver": None,
        "perc_reserved_stop_executed_from_on_time_driver": None, "perc_reserved_stop_executed_from_on_time_route": None}


def test_driver_features_and_scores(per_service, reported):
    """Service 1 counts once for each of its two assignations, service 2 (cancelled, no reserved stop) once."""
    found = features.driver_features(per_service, reported, ModelConfig())
    five = found.where("driver_id = 5").first()
    assert values(five) == {
        "driver_id": 5, "country_id": 73, "operator_id": 30, "num_play_pressed_per_driver": 0.666667, "num_play_10_mins_before_start_per_driver": 0.666667,
        "num_services_without_driver_incident_bad_behavior_per_driver": 1.0, "num_pickup_stops_with_reservations_executed_from_ontime_per_driver": 0.5,
        "num_pickup_stops_with_reservations_executed_from_boardings_per_driver": 0.5, "num_pickup_stops_with_boardings_per_driver": 0.5,
        "num_pickup_stops_with_boardings_in_place_per_driver": 0.5, "num_services_started_on_time_per_driver": 1.0}
    # (2 * 2/3 + 1 * 2/3 + 3 * 1 + 2 * 1) / 8
    assert values(scores.driver_scores(found).where("driver_id = 5").first(), "driver_id", "operator_id", "country_id") == {
        "score_global": 0.875, "score_app": 0.666667, "score_conduct": 1.0, "score_punctuality": 1.0}


def test_route_stop_features_and_scores(stops):
    """Stop 101 was visited by both services, and only the first had riders."""
    found = features.route_stop_features(stops)
    rows = {r.route_stop_id: tuple(r)[2:] for r in found.collect()}
    assert rows == {101: (0.5, 1.0, 0.0, 1.0, 0.5, 0.5), 102: (None, 0.0, 1.0, 0.0, 1.0, 0.0), 103: (None, None, None, None, 0.0, 0.0)}
    scored = {r.route_stop_id: values(r, "route_stop_id", "country_id") for r in scores.route_stop_scores(found).collect()}
    assert scored[101] == {"score_global": 0.9, "score_boarding": 0.5, "score_execution": 1.0, "score_punctuality": 1.0}
    assert set(scored[103].values()) == {0.0}


def test_planned_services_know_the_days_before(spark, facts, stops):
    """Of the planned services only the one with a driver counts; past ones don't."""
    planned = [{"id": k, "route_id": 7, "timestamp": ts, "departure_timestamp": ts, "status": status}
               for k, ts, status in [(50, datetime(2024, 2, 5, 17), 10), (51, datetime(2024, 2, 5, 17), 20), (52, at(25), 10), (53, datetime(2024, 2, 5, 17), 40)]]
    folder = write_tables(spark, {
        "countries": [{"id": 73, "name": "Uno"}], "sites": [{"id": 1, "country_id": 73}], "routes": [{"id": 7, "primary_site": 1, "circular": 0}],
        "services": planned, "service_assignation": [{"id": k, "service_id": k, "driver": None if k == 51 else 5} for k in (50, 51, 52, 53)]})
    rows = features.future_service_features(Tables(spark, folder), ModelConfig(), facts, stops).collect()
    # Driver 5 ran two services in the 30 days before, one of them cancelled; one of four stops was on time, one of two reserved ones executed.
    assert [tuple(r) for r in rows] == [(50, 5, 7, datetime(2024, 2, 5, 17), 0.5, 2, 0.25, 0.5, 0.5, 73, "winter", 2, 2, 17)]


def test_service_operator_and_route_scores(reported, stops):
    cfg = ModelConfig()
    of_services = scores.service_scores(features.service_flags(reported, cfg), features.service_stop_rollups(stops))
    one, two = (values(r, "service_id") for r in of_services.orderBy("service_id").collect())
    # (2 * 1 + 3 * 1/3 + 1 * 1 + 2 * 0 + 1 * 0.5) / 9
    assert one == {"score_global": 0.5, "score_driver": 1.0, "score_execution": 0.166667, "score_punctuality": 0.5}
    assert set(two.values()) == {0.0}
    # (2/3 + 1 + 2/3 + 3 * 1 + 2/3 + 2 * 1) / 9
    assert values(scores.operator_scores(features.operator_features(reported, cfg)).first(), "operator_id", "country_id") == {
        "score_global": 0.888889, "score_assignment": 0.777778, "score_continuity": 1.0, "score_incidents": 0.916667}
    # (3 * 0.5 + 2 * 0.5 + 1.5/7 + 0.5) / 7
    assert values(scores.route_scores(features.route_features(stops, reported, cfg)).first(), "route_id", "country_id") == {
        "score_global": 0.459184, "score_demand": 0.357143, "score_execution": 0.5, "score_punctuality": 0.5}


def test_score_history_keeps_every_run(spark, tmp_path):
    path, schema = str(tmp_path / "history"), "service_id long, score_global double, score_driver double"
    runs = [datetime(2024, 2, day, tzinfo=timezone.utc) for day in (1, 2)]
    scores.append_scores(spark.createDataFrame([(1, 0.9, 1.0), (2, 0.4, 0.0)], schema), runs[0], path)
    scores.append_scores(spark.createDataFrame([(1, 0.2, None)], schema), runs[1], path)
    history = spark.read.parquet(path)
    stamped = history.select("service_id", F.unix_seconds("calculated_at_utc"), "score_global", "score_driver").collect()
    first, second = (int(r.timestamp()) for r in runs)
    assert sorted(map(tuple, stamped), key=lambda r: r[:2]) == [(1, first, 0.9, 1.0), (1, second, 0.2, None), (2, first, 0.4, 0.0)]
    assert {r.service_id: (r.score_global, r.score_driver) for r in scores.latest_scores(history).collect()} == {1: (0.2, None), 2: (0.4, 0.0)}


def test_best_drivers_of_each_operator(spark):
    rows = [(1, 30, 73, 0.5), (2, 30, 73, 0.9), (3, 30, 73, 0.5), (4, 30, 74, 0.1), (5, None, 73, 1.0), (6, 30, 73, None)]
    found = scores.top_drivers_per_operator(spark.createDataFrame(rows, "driver_id long, operator_id long, country_id long, score_global double"), 2)
    assert sorted(map(tuple, found.collect())) == [(30, 73, 1, 2, 0.9), (30, 73, 2, 1, 0.5), (30, 74, 1, 4, 0.1)]
