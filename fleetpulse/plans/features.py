"""Feature models for services, future services, drivers, operators, routes and route stops.

All history features are point-in-time: a service only sees rows dated on earlier days.  They
are computed with daily sums and range windows (see `operators.history`), never with a join
of every service to every earlier service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import ModelConfig
from fleetpulse.functions.columns import (contains_code, day_diff, indicator, json_true, minute_diff, ratio,
                                          season_of_year, wall_clock)
from fleetpulse.operators.history import day_number, history_sums
from fleetpulse.plans.facts import scoped_services
from fleetpulse.sources.tables import Tables


def _sum_if(cond: Column) -> Column:
    return F.sum(indicator(cond))


# ---------------------------------------------------------------- per-service roll-ups

def service_stop_rollups(stops: DataFrame) -> DataFrame:
    """Per service: execution, reservation, boarding and punctuality rates of its classified stop visits."""
    reserved = F.col("is_stop_reserved") == 1
    pickup = F.col("is_pickup_stop") == 1
    g = stops.groupBy("service_id").agg(
        ratio(_sum_if(reserved & (F.col("is_stop_executed_from_ontime") == 1)), F.sum("is_stop_reserved"))
        .alias("num_stops_with_reservations_executed_from_ontime"),
        ratio(_sum_if(reserved & (F.col("is_stop_executed_from_boardings") == 1)), F.sum("is_stop_reserved"))
        .alias("num_stops_with_reservations_executed_from_boardings"),
        F.avg(F.coalesce(F.col("is_stop_on_time"), F.lit(0)).cast("double")).alias("num_stops_on_time"),
        ratio(_sum_if(pickup & reserved), F.sum("is_pickup_stop")).alias("num_pickup_stops_with_reservations"),
        ratio(_sum_if(pickup & (F.col("has_stop_boardings") == 1)), F.sum("is_pickup_stop"))
        .alias("num_pickup_stops_with_boardings"),
        F.avg("num_boardings_in_place").alias("num_boardings_in_place"),
        F.max(F.when(F.col("stop_type_id") == 1, F.col("is_stop_on_time"))).cast("int").alias("did_service_start_on_time"),
        F.max(F.when(F.col("stop_type_id") == 3, F.col("is_stop_on_time"))).cast("int").alias("did_service_end_on_time"),
    )
    executed = F.col("num_stops_with_reservations_executed_from_ontime")
    return g.select("*", F.when(executed.isNull(), F.lit(None).cast("int")).when(executed == 1.0, F.lit(1))
                    .otherwise(F.lit(0)).alias("has_reserved_stops_executed"))


def is_play_pressed(status: Column, error_type: Column) -> Column:
    """0 for a cancelled service, or one finished with problems and an error type; else 1."""
    bad = (status == -40) | (status.isin(-50, -60) & error_type.isNotNull())
    return F.when(F.coalesce(bad, F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def calendar_columns(ts: str = "timestamp", departure: str = "departure_timestamp") -> list[Column]:
    return [season_of_year(ts).alias("season_of_year"), F.month(ts).alias("month_of_year"),
            F.dayofweek(ts).alias("day_of_week"), F.hour(departure).alias("hour_of_day")]


def service_flags(facts: DataFrame, cfg: ModelConfig, extra: list[Column] | None = None) -> DataFrame:
    """Per fact row: 0/1 quality flags and calendar columns (plus any `extra` columns)."""
    codes = F.col("traffic_control_incident_code")
    no_incident = lambda code: F.when(contains_code(codes, code, cfg.exact_incident_match), F.lit(0)).otherwise(F.lit(1))
    play_lead = minute_diff("reported_departure_timestamp", "departure_timestamp")
    assign_lead = minute_diff("assignation_modified", "departure_timestamp")
    return facts.select(
        F.col("id").alias("service_id"), "country_id", "route_id", "timestamp",
        F.col("assigned_driver").alias("driver_id"), F.col("assigned_operator").alias("operator_id"),
        indicator(play_lead.between(10, 60)).alias("is_play_10_mins_before_start"),
        F.when(assign_lead.between(cfg.assignation_min_minutes, 60), F.lit(0)).otherwise(F.lit(1))
        .alias("is_assignation_not_modified_1_hour_before_start"),
        indicator(F.col("assigned_vehicle").isNotNull()).alias("is_vehicle_assigned"),
        indicator(F.col("assigned_driver").isNotNull()).alias("is_driver_assigned"),
        no_incident(cfg.incident_driver_bad_behavior).alias("has_no_incident_driver_bad_behavior"),
        no_incident(cfg.incident_bus_broke_down).alias("has_no_incident_bus_broke_down"),
        no_incident(cfg.incident_no_play_unresponsive).alias("has_no_incident_no_play_unresponsive"),
        no_incident(cfg.incident_delayed_15).alias("has_no_incident_delayed_15"),
        no_incident(cfg.incident_vehicle_in_bad_condition).alias("has_no_incident_vehicle_in_bad_condition"),
        json_true("status_info", "tracking").alias("is_track_recorded"),
        is_play_pressed(F.col("status"), F.col("error_type")).alias("is_play_pressed"),
        json_true("status_info", "play_service").alias("is_play_pressed_from_status_info"),
        *calendar_columns(),
        *(extra or []),
    )


# ---------------------------------------------------------------- point-in-time history

HISTORY_COLUMNS = ["perc_pressed_play_driver", "num_past_services_driver", "perc_stop_on_time_driver",
                   "perc_reserved_stop_executed_from_on_time_driver", "perc_reserved_stop_executed_from_on_time_route"]


def history_features(probes: DataFrame, facts: DataFrame, stops: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Driver and route track record before each probe's day.

    `probes` has driver_id, route_id and timestamp; each gets the five history columns.  History
    comes from past fact rows (dated by service timestamp) and classified stop visits (dated by
    planned departure); only days strictly before the probe's day count.
    """
    n = cfg.rolling_window_days
    p = probes.withColumn("__day", day_number("timestamp"))
    svc_hist = facts.select(F.col("assigned_driver").alias("driver_id"), day_number("timestamp").alias("__day"),
                            is_play_pressed(F.col("status"), F.col("error_type")).alias("play"),
                            F.lit(1).alias("n"))
    drv_svc = history_sums(svc_hist, p.select("driver_id", "__day"), "driver_id", "__day", ["play", "n"],
                           {"w": n, "all": None})
    stop_hist = stops.filter(F.col("departure_time_expected").isNotNull()).select(
        "driver_id", "route_id", day_number("departure_time_expected").alias("__day"),
        indicator(F.col("is_stop_on_time") == 1).alias("on_time"), F.lit(1).alias("stops"),
        indicator((F.col("is_stop_reserved") == 1) & (F.col("is_stop_executed_from_ontime") == 1)).alias("res_exec"),
        indicator(F.col("is_stop_reserved") == 1).alias("res"))
    drv_stop = history_sums(stop_hist, p.select("driver_id", "__day"), "driver_id", "__day",
                            ["on_time", "stops", "res_exec", "res"], {"w": n})
    route_stop = history_sums(stop_hist, p.select("route_id", "__day"), "route_id", "__day", ["res_exec", "res"],
                              {"all": None})
    out = (p.join(drv_svc, ["driver_id", "__day"], "left").join(drv_stop, ["driver_id", "__day"], "left")
           .join(route_stop.withColumnRenamed("res_exec_all", "r_res_exec").withColumnRenamed("res_all", "r_res"),
                 ["route_id", "__day"], "left"))
    return out.select(
        *[c for c in probes.columns],
        ratio(F.col("play_w"), F.col("n_w")).alias("perc_pressed_play_driver"),
        F.coalesce(F.col("n_all"), F.lit(0.0)).cast("bigint").alias("num_past_services_driver"),
        ratio(F.col("on_time_w"), F.col("stops_w")).alias("perc_stop_on_time_driver"),
        ratio(F.col("res_exec_w"), F.col("res_w")).alias("perc_reserved_stop_executed_from_on_time_driver"),
        ratio(F.col("r_res_exec"), F.col("r_res")).alias("perc_reserved_stop_executed_from_on_time_route"),
    )


def service_history_features(facts: DataFrame, stops: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Per fact row: driver and route history before the service's day."""
    probes = facts.select(F.col("id").alias("service_id"), F.col("assigned_driver").alias("driver_id"),
                          "route_id", "timestamp")
    return history_features(probes, facts, stops, cfg)


def with_holidays(facts: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """Attach the holiday of the service's nearest city and date (NULL without a holiday lookup).

    A day that is listed without a description is a holiday named ''.
    """
    if holidays is None:
        return facts.withColumn("holiday_description", F.lit(None).cast("string"))
    hol = (holidays.select(F.col("city").alias("__city"), F.col("date").alias("__date"),
                           F.col("description").alias("holiday_description"))
           .groupBy("__city", "__date").agg(F.coalesce(F.min("holiday_description"), F.lit("")).alias("holiday_description")))
    return (facts.join(hol, (facts["nearest_city"] == hol["__city"]) & (F.to_date(facts["timestamp"]) == hol["__date"]),
                       "left").drop("__city", "__date"))


def service_features(facts: DataFrame, stops: DataFrame, cfg: ModelConfig,
                     holidays: DataFrame | None = None) -> DataFrame:
    """All past-service features in one table: roll-ups, flags, calendar and history, one row per fact row."""
    f = with_holidays(facts, holidays)
    flags = service_flags(f, cfg, [indicator(F.col("holiday_description").isNull()).alias("is_no_holiday")])
    feats = history_features(flags.join(service_stop_rollups(stops), "service_id", "left"), facts, stops, cfg)
    return feats.select(
        "service_id", "country_id", "timestamp", "is_play_10_mins_before_start",
        "is_assignation_not_modified_1_hour_before_start",
        F.col("num_stops_on_time").alias("num_stops_on_time_per_service"), "is_vehicle_assigned", "is_driver_assigned",
        "is_no_holiday", "has_no_incident_driver_bad_behavior", "has_no_incident_bus_broke_down",
        "has_no_incident_no_play_unresponsive", "has_no_incident_delayed_15",
        "has_no_incident_vehicle_in_bad_condition", "is_track_recorded",
        "is_play_pressed", "is_play_pressed_from_status_info", "did_service_start_on_time", "did_service_end_on_time",
        F.col("num_pickup_stops_with_reservations").alias("num_pickup_stops_with_reservations_per_service"),
        F.col("num_pickup_stops_with_boardings").alias("num_pickup_stops_with_boardings_per_service"),
        F.col("num_stops_with_reservations_executed_from_ontime")
        .alias("num_pickup_stops_with_reservations_executed_from_ontime_per_service"),
        "has_reserved_stops_executed",
        F.col("num_stops_with_reservations_executed_from_boardings")
        .alias("num_pickup_stops_with_reservations_executed_from_boardings_per_service"),
        F.col("num_boardings_in_place").alias("num_pickup_stops_with_boardings_in_place_per_service"),
        "route_id", "driver_id", "operator_id", "season_of_year", "month_of_year", "day_of_week", "hour_of_day",
        *HISTORY_COLUMNS,
    )


def future_service_features(t: Tables, cfg: ModelConfig, facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Planned services after `as_of` with a driver, with calendar columns and history before their day.

    History comes only from past fact rows and stop visits, so future services never see each
    other.
    """
    cols = ["id", "route_id", "timestamp", "departure_timestamp", "status"]
    svc = scoped_services(t, cfg, cols, cfg.future_statuses, require_country=True)
    svc = svc.filter(F.col("timestamp") > wall_clock(cfg.as_of))
    sa = t.current("service_assignation", ["service_id", "driver"]).filter(F.col("driver").isNotNull())
    rows = svc.join(sa.select(F.col("service_id").alias("id"), F.col("driver").alias("driver_id")), "id")
    probes = rows.select(F.col("id").alias("service_id"), "driver_id", "route_id", "timestamp", "country_id",
                         *calendar_columns())
    return history_features(probes, facts, stops, cfg).select(
        "service_id", "driver_id", "route_id", "timestamp", *HISTORY_COLUMNS, "country_id", "season_of_year",
        "month_of_year", "day_of_week", "hour_of_day")


# ---------------------------------------------------------------- entity features

def driver_features(features: DataFrame, facts: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Per (driver, country, operator): means of the drivers' per-service features.

    Service features join fact rows on the service id, so a service with k assignations
    contributes k*k rows; this fan-out is part of the feature's definition.
    """
    f = facts.select(F.col("id").alias("service_id"), F.col("assigned_driver").alias("g_driver"),
                     F.col("country_id").alias("g_country"), F.col("assigned_operator").alias("g_operator"),
                     "traffic_control_incident_code")
    j = features.drop("country_id", "driver_id", "operator_id").join(f, "service_id", "left").filter(
        F.col("g_driver").isNotNull())
    no_bad = F.when(contains_code("traffic_control_incident_code", cfg.incident_driver_bad_behavior,
                                  cfg.exact_incident_match), F.lit(0)).otherwise(F.lit(1))
    return j.groupBy(F.col("g_driver").alias("driver_id"), F.col("g_country").alias("country_id"),
                     F.col("g_operator").alias("operator_id")).agg(
        F.avg("is_play_pressed").alias("num_play_pressed_per_driver"),
        F.avg("is_play_10_mins_before_start").alias("num_play_10_mins_before_start_per_driver"),
        F.avg(no_bad).alias("num_services_without_driver_incident_bad_behavior_per_driver"),
        F.avg("num_pickup_stops_with_reservations_executed_from_ontime_per_service")
        .alias("num_pickup_stops_with_reservations_executed_from_ontime_per_driver"),
        F.avg("num_pickup_stops_with_reservations_executed_from_boardings_per_service")
        .alias("num_pickup_stops_with_reservations_executed_from_boardings_per_driver"),
        F.avg("num_pickup_stops_with_boardings_per_service").alias("num_pickup_stops_with_boardings_per_driver"),
        F.avg("num_pickup_stops_with_boardings_in_place_per_service")
        .alias("num_pickup_stops_with_boardings_in_place_per_driver"),
        F.avg("did_service_start_on_time").alias("num_services_started_on_time_per_driver"),
    )


def operator_features(facts: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Per (operator, country): assignment and incident rates, and route continuity of drivers.

    The operator is the service's own provider.  Continuity is the share of the operator's
    routes served by at most `max_distinct_drivers_per_route` distinct drivers over the two
    months before `as_of`.  It is grouped by country but joined on the operator only (so an
    operator active in two countries repeats), unless `join_operator_continuity_on_country` is set.
    """
    codes = F.col("traffic_control_incident_code")
    none_of = lambda code: F.when(contains_code(codes, code, cfg.exact_incident_match), F.lit(0)).otherwise(F.lit(1))
    assign_lead = minute_diff("assignation_modified", "departure_timestamp")
    rows = facts.select(
        "route_id", F.col("provider").alias("operator_id"), "country_id",
        F.col("assigned_driver").alias("driver_id"), "departure_timestamp",
        indicator(F.col("assigned_vehicle").isNotNull()).alias("is_vehicle_assigned"),
        indicator(F.col("assigned_driver").isNotNull()).alias("is_driver_assigned"),
        none_of(cfg.incident_service_not_performed).alias("no_incident_service_not_performed"),
        none_of(cfg.incident_bus_broke_down).alias("no_incident_bus_broke_down"),
        none_of(cfg.incident_no_play_unresponsive).alias("no_incident_no_play_unresponsive"),
        none_of(cfg.incident_vehicle_in_bad_condition).alias("no_incident_vehicle_in_bad_condition"),
        F.when(assign_lead.between(cfg.assignation_min_minutes, 60), F.lit(0)).otherwise(F.lit(1))
        .alias("is_assignation_not_modified_1_hour_before_start"),
    )
    since = F.add_months(F.lit(cfg.as_of.date()), -2).cast("timestamp_ntz")
    per_route = (rows.filter(F.col("departure_timestamp") >= since)
                 .groupBy("operator_id", "route_id", "country_id")
                 .agg(F.count_distinct("driver_id").alias("drivers_route")))
    continuity = per_route.groupBy("operator_id", "country_id").agg(
        F.avg(F.when(F.col("drivers_route") > cfg.max_distinct_drivers_per_route, F.lit(0)).otherwise(F.lit(1)))
        .alias("num_routes_driver_assignation_continuous_per_operator"))
    feats = rows.groupBy("operator_id", "country_id").agg(
        F.avg("is_vehicle_assigned").alias("num_services_vehicle_assigned_per_operator"),
        F.avg("is_driver_assigned").alias("num_services_driver_assigned_per_operator"),
        F.avg("is_assignation_not_modified_1_hour_before_start")
        .alias("num_services_assignation_not_modified_1_hour_before_start_per_operator"),
        F.avg("no_incident_service_not_performed").alias("num_services_without_incident_service_not_performed_per_operator"),
        F.avg("no_incident_bus_broke_down").alias("num_services_without_incident_bus_broke_down_per_operator"),
        F.avg("no_incident_no_play_unresponsive").alias("num_services_without_incident_no_play_unresponsive_per_operator"),
        F.avg("no_incident_vehicle_in_bad_condition")
        .alias("num_services_without_incident_vehicle_in_bad_condition_per_operator"),
    ).filter(F.col("operator_id").isNotNull())
    on = ["operator_id", "country_id"] if cfg.join_operator_continuity_on_country else ["operator_id"]
    cont = continuity if cfg.join_operator_continuity_on_country else continuity.withColumnRenamed("country_id", "__c")
    return feats.join(cont, on, "left").drop("__c")


def service_first_last_stop(stops: DataFrame) -> DataFrame:
    """Per service: planned and actual departure at the first origin row and arrival at the last destination row.

    Rows of stop types 1 and 3 are ordered by stop type, then visit id; NULL values are kept.
    """
    ends = stops.filter(F.col("stop_type_id").isin(1, 3))
    key = F.struct(F.col("stop_type_id"), F.col("ontime_id"))
    g = ends.groupBy("service_id").agg(
        F.min_by(F.struct("departure_time_expected", "departure_time_actual"), key).alias("first"),
        F.max_by(F.struct("arrival_time_expected", "arrival_time_actual"), key).alias("last"))
    return g.select("service_id", F.col("first.departure_time_expected").alias("departure_expected"),
                    F.col("first.departure_time_actual").alias("departure_actual"),
                    F.col("last.arrival_time_expected").alias("arrival_expected"),
                    F.col("last.arrival_time_actual").alias("arrival_actual"))


def route_features(stops: DataFrame, facts: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Per (route, country): execution, punctuality, demand and start/end punctuality rates over stop visits.

    Stop visits join fact rows on the service id (fan-out kept by definition).
    Start and end punctuality keep the historical inverted convention (1 = late) unless
    `fix_route_punctuality` is set.
    """
    fl = service_first_last_stop(stops)
    f = facts.select(F.col("id").alias("service_id"), F.col("route_id").alias("g_route"),
                     F.col("country_id").alias("g_country"), "passengers_expected", "pax")
    j = stops.select("service_id", "is_stop_executed_from_ontime", "is_stop_reserved", "is_stop_executed_from_boardings",
                     "is_stop_on_time", "is_pickup_stop", "has_stop_boardings").join(f, "service_id", "left").join(
        fl, "service_id", "left")

    def punctual(actual: str, expected: str) -> Column:
        on_time = F.lit(False)
        for country, limit in cfg.delay_limit_map.items():
            diff = minute_diff(expected, actual)
            within = (diff < limit) if cfg.fix_route_punctuality else (diff <= limit)
            on_time = on_time | (F.coalesce(F.col("g_country") == country, F.lit(False)) & within)
        good, bad = (1, 0) if cfg.fix_route_punctuality else (0, 1)
        return (F.when(F.col(actual).isNull() | F.col(expected).isNull(), F.lit(None).cast("int"))
                .when(on_time, F.lit(good)).otherwise(F.lit(bad)))

    reserved = F.col("is_stop_reserved") == 1
    pickup = F.col("is_pickup_stop") == 1
    return j.groupBy(F.col("g_route").alias("route_id"), F.col("g_country").alias("country_id")).agg(
        ratio(_sum_if((F.col("is_stop_executed_from_ontime") == 1) & reserved), F.sum("is_stop_reserved"))
        .alias("num_pickup_stops_with_reservations_executed_from_ontime_per_route"),
        ratio(_sum_if((F.col("is_stop_executed_from_boardings") == 1) & reserved), F.sum("is_stop_reserved"))
        .alias("num_pickup_stops_with_reservations_executed_from_boardings_per_route"),
        F.avg("is_stop_on_time").alias("num_stops_on_time_per_route"),
        ratio(_sum_if(pickup & reserved), F.sum("is_pickup_stop")).alias("num_pickup_stops_with_reservations_per_route"),
        ratio(_sum_if(pickup & (F.col("has_stop_boardings") == 1)), F.sum("is_pickup_stop"))
        .alias("num_pickup_stops_with_boardings_per_route"),
        ratio(_sum_if(pickup & (F.col("has_stop_boardings") == 1) & (F.col("is_stop_executed_from_boardings") == 1)),
              F.sum("is_pickup_stop")).alias("num_pickup_stops_with_boardings_in_place_per_route"),
        F.avg(ratio(F.col("passengers_expected"), F.col("pax"))).alias("route_expected_occupancy"),
        F.avg(punctual("departure_actual", "departure_expected")).alias("num_did_service_start_on_time"),
        F.avg(punctual("arrival_actual", "arrival_expected")).alias("num_did_service_end_on_time"),
    )


def route_stop_features(stops: DataFrame) -> DataFrame:
    """Per (route stop, country): boardings in place, executed reserved visits, punctuality, reservations, boardings."""
    reserved = F.col("is_stop_reserved") == 1
    return stops.groupBy("route_stop_id", "country_id").agg(
        F.avg("num_boardings_in_place").alias("num_stops_boardings_in_place_per_stop"),
        ratio(_sum_if((F.col("is_stop_executed_from_ontime") == 1) & reserved), F.sum("is_stop_reserved"))
        .alias("num_stops_with_reservations_executed_from_ontime_per_stop"),
        ratio(_sum_if((F.col("is_stop_executed_from_boardings") == 1) & reserved), F.sum("is_stop_reserved"))
        .alias("num_stops_with_reservations_executed_from_boardings_per_stop"),
        F.avg("is_stop_on_time").alias("num_stops_on_time_per_stop"),
        F.avg("is_stop_reserved").alias("num_stops_with_reservations_per_stop"),
        F.avg("has_stop_boardings").alias("num_stops_with_boardings_per_stop"),
    )
