"""Scores of services, drivers, operators, routes and route stops, and the service score history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.scoring import Weight, linear_score

# Default weights per entity: (feature, weight, tag).
SERVICE_WEIGHTS = (
    Weight("is_play_pressed", 2, "driver"),
    Weight("num_stops_on_time", 3, "punctuality"),
    Weight("did_service_start_on_time", 1, "punctuality"),
    Weight("has_reserved_stops_executed", 2, "execution"),
    Weight("num_pickup_stops_with_boardings", 1, "execution"),
)
DRIVER_WEIGHTS = (
    Weight("num_play_pressed_per_driver", 2, "app"),
    Weight("num_play_10_mins_before_start_per_driver", 1, "app"),
    Weight("num_services_without_driver_incident_bad_behavior_per_driver", 3, "conduct"),
    Weight("num_services_started_on_time_per_driver", 2, "punctuality"),
)
OPERATOR_WEIGHTS = (
    Weight("num_services_vehicle_assigned_per_operator", 1, "assignment"),
    Weight("num_services_driver_assigned_per_operator", 1, "assignment"),
    Weight("num_services_assignation_not_modified_1_hour_before_start_per_operator", 1, "assignment"),
    Weight("num_services_without_incident_service_not_performed_per_operator", 3, "incidents"),
    Weight("num_services_without_incident_bus_broke_down_per_operator", 1, "incidents"),
    Weight("num_routes_driver_assignation_continuous_per_operator", 2, "continuity"),
)
ROUTE_WEIGHTS = (
    Weight("num_stops_on_time_per_route", 3, "punctuality"),
    Weight("num_pickup_stops_with_reservations_executed_from_ontime_per_route", 2, "execution"),
    Weight("route_expected_occupancy", 1, "demand"),
    Weight("num_pickup_stops_with_boardings_per_route", 1, "demand"),
)
ROUTE_STOP_WEIGHTS = (
    Weight("num_stops_on_time_per_stop", 2, "punctuality"),
    Weight("num_stops_boardings_in_place_per_stop", 1, "boarding"),
    Weight("num_stops_with_reservations_executed_from_ontime_per_stop", 2, "execution"),
)


def service_score_input(flags: DataFrame, rollups: DataFrame) -> DataFrame:
    """One row per service: its play flag and its stop roll-ups (NULL when it has none)."""
    play = flags.groupBy("service_id").agg(F.max("is_play_pressed").alias("is_play_pressed"))
    return play.join(rollups, "service_id", "left")


def service_scores(flags: DataFrame, rollups: DataFrame, weights=SERVICE_WEIGHTS) -> DataFrame:
    return linear_score(service_score_input(flags, rollups), weights, ["service_id"])


def driver_scores(driver_features: DataFrame, weights=DRIVER_WEIGHTS) -> DataFrame:
    return linear_score(driver_features, weights, ["driver_id", "operator_id", "country_id"])


def operator_scores(operator_features: DataFrame, weights=OPERATOR_WEIGHTS) -> DataFrame:
    return linear_score(operator_features, weights, ["operator_id", "country_id"])


def route_scores(route_features: DataFrame, weights=ROUTE_WEIGHTS) -> DataFrame:
    return linear_score(route_features, weights, ["route_id", "country_id"])


def route_stop_scores(route_stop_features: DataFrame, weights=ROUTE_STOP_WEIGHTS) -> DataFrame:
    return linear_score(route_stop_features, weights, ["route_stop_id", "country_id"])


def stamp_run(scores: DataFrame, calculated_at_utc: datetime) -> DataFrame:
    """Scores of one run, stamped with the run's UTC instant."""
    cols = [c for c in scores.columns if c != "service_id"]
    at = calculated_at_utc if calculated_at_utc.tzinfo else calculated_at_utc.replace(tzinfo=timezone.utc)
    return scores.select("service_id", F.lit(at).cast("timestamp").alias("calculated_at_utc"), *cols)


def append_scores(scores: DataFrame, calculated_at_utc: datetime, history_path: str) -> None:
    """Append one scoring run to the score history; earlier runs are never rewritten."""
    stamp_run(scores, calculated_at_utc).write.mode("append").parquet(history_path)


def latest_scores(history: DataFrame) -> DataFrame:
    """Per service, the most recent history row (ties: the greater global score)."""
    cols = [c for c in history.columns if c != "service_id"]
    best = F.max(F.struct("calculated_at_utc", "score_global", *[c for c in cols if c not in
                                                                  ("calculated_at_utc", "score_global")]))
    return history.groupBy("service_id").agg(best.alias("b")).select(
        "service_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def top_drivers_per_operator(driver_scores_df: DataFrame, k: int = 10) -> DataFrame:
    """The k best-scored drivers per operator and country (ties by driver id)."""
    s = driver_scores_df.filter(F.col("operator_id").isNotNull() & F.col("score_global").isNotNull())
    w = Window.partitionBy("operator_id", "country_id").orderBy(F.col("score_global").desc(), F.col("driver_id").asc())
    return (s.select("operator_id", "country_id", "driver_id", "score_global", F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= k).select("operator_id", "country_id", "rank", "driver_id", "score_global"))
