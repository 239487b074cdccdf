"""Fact models: passengers per service, service facts, stop visits and classified stop visits.

Dependency order: passenger_list -> service_facts -> stop_visits -> service_stops.  Every
function takes current tables and returns a lazy DataFrame; nothing is collected except the
city lookup and a two-number date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ModelConfig
from fleetpulse.functions.columns import (at_seconds_of_day, contains_code, indicator, minute_diff, wall_clock)
from fleetpulse.functions.geo import nearest_box
from fleetpulse.operators.intervals import interval_join
from fleetpulse.operators.numbering import global_row_number
from fleetpulse.sources.tables import Tables

# City boxes inlined into one nearest-city projection; more cities are measured in blocks of this size.
CITY_BLOCK = 20_000

SERVICE_COLUMNS = [
    "id", "route_id", "track_id", "plan_id", "vehicle", "provider", "timestamp", "arrival_address",
    "arrival_timestamp", "departure_address", "departure_timestamp", "pax", "reported_departure_timestamp",
    "reported_arrival_timestamp", "status", "status_info", "error_type", "error_description", "return",
    "tracking_quality", "tracking_lost", "created", "modified", "with_incidents", "incident_code_id",
]


# ---------------------------------------------------------------- routes and cities

def route_centroids(t: Tables) -> DataFrame:
    """Per route: number of current stops and the plain mean of their latitude and longitude."""
    stops = t.current("route_stops", ["route_id", "lat", "lng"])
    return (stops.filter(F.col("route_id").isNotNull()).groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("stops"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))


def city_boxes(t: Tables) -> list[tuple[str, float, float, float, float]]:
    """City boxes with all four bounds, by name."""
    boxes = (t.lookup("city_coordinates")
             .filter(F.col("west").isNotNull() & F.col("south").isNotNull()
                     & F.col("east").isNotNull() & F.col("north").isNotNull())
             .select("city", "west", "south", "east", "north"))
    return sorted((r["city"], r["west"], r["south"], r["east"], r["north"]) for r in boxes.collect())


def nearest_city(t: Tables, centroids: DataFrame | None = None) -> DataFrame:
    """Per route with a centre: the city whose box is geodesically nearest (0 inside), ties to the least name."""
    c = centroids if centroids is not None else route_centroids(t)
    boxes = city_boxes(t)
    blocks = [nearest_box("lat", "lng", boxes[k:k + CITY_BLOCK]) for k in range(0, max(len(boxes), 1), CITY_BLOCK)]
    best = F.least(*blocks) if len(blocks) > 1 else blocks[0]
    return (c.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("route_id", best.alias("best"))
            .select("route_id", F.col("best.city").alias("city"), F.col("best.distance_m").alias("distance_m")))


# ---------------------------------------------------------------- incidents and scope

def service_incident_codes(t: Tables) -> DataFrame:
    """Per service: active incidents, their distinct codes as sorted comma-joined text, force-majeure flags."""
    inc = t.current("traffic_control_incidents", ["service_id", "traffic_control_incident_code", "deleted_at"])
    active = inc.filter(F.col("deleted_at").isNull())
    code_set = F.array_sort(F.collect_set(F.col("traffic_control_incident_code").cast("string")))
    g = active.groupBy("service_id").agg(F.count(F.lit(1)).alias("incidents"), code_set.alias("code_set"))
    codes = F.when(F.size("code_set") > 0, F.array_join("code_set", ","))
    return g.select(
        "service_id", "incidents", codes.alias("codes"),
        contains_code(codes, 11).alias("has_force_majeure"),
        F.array_contains("code_set", "11").alias("has_force_majeure_exact"),
    )


def excluded_services(t: Tables, cfg: ModelConfig) -> DataFrame:
    """Services with an active incident of exactly the excluded code."""
    inc = t.current("traffic_control_incidents", ["service_id", "traffic_control_incident_code", "deleted_at"])
    return (inc.filter(F.col("deleted_at").isNull() & F.col("service_id").isNotNull()
                       & (F.col("traffic_control_incident_code") == F.lit(cfg.incident_to_exclude)))
            .select("service_id").distinct())


def scoped_services(t: Tables, cfg: ModelConfig, columns: list[str], statuses: tuple[int, ...],
                    require_country: bool = False) -> DataFrame:
    """Current services from the start date with a valid status, on non-circular routes of in-scope countries.

    Returns the requested service columns plus `route_circular`, `country_id` and (with
    `require_country`) `country_name`, keeping only sites whose country exists.
    """
    svc = t.current("services", sorted(set(columns) | {"route_id", "timestamp", "status"}))
    svc = svc.filter((F.col("timestamp") >= wall_clock(cfg.start_date)) & F.col("status").isin(*statuses))
    routes = t.current("routes", ["primary_site", "circular"]).filter(~F.col("circular"))
    sites = t.current("sites", ["country_id"]).filter(F.col("country_id").isin(*cfg.countries))
    out = (svc.join(routes.select(F.col("id").alias("route_id"), F.col("primary_site"),
                                  F.col("circular").alias("route_circular")), "route_id")
           .join(sites.select(F.col("id").alias("primary_site"), "country_id"), "primary_site"))
    extra = ["route_circular", "country_id"]
    if require_country:
        countries = t.current("countries", ["name"])
        out = out.join(countries.select(F.col("id").alias("country_id"), F.col("name").alias("country_name")),
                       "country_id")
        extra.append("country_name")
    return out.select(*columns, *extra)


# ---------------------------------------------------------------- passenger_list

def passenger_list(t: Tables, cfg: ModelConfig, number_rows: bool = True) -> DataFrame:
    """Each booking expanded into the in-scope services of its route within its validity, with its boardings.

    One row per (booking, service) with start <= service timestamp <= end, times each error-free
    boarding of that booking on that service (one row with NULL boarding columns if none).  The
    booking-to-service range join is bucketed by calendar month, so a hot route is split into
    one join key per month instead of pairing all its bookings with all its services
    (see `operators.intervals`).
    """
    svc = scoped_services(t, cfg, ["id", "route_id", "timestamp", "status"], cfg.past_statuses)
    svc = svc.join(excluded_services(t, cfg), svc["id"] == F.col("service_id"), "left_anti")
    svc = svc.select(F.col("id").alias("service_id"), "route_id", F.col("timestamp").alias("service_ts"),
                     F.col("status").alias("service_status"))
    bookings = t.current("bookings", ["route_id", "route_stop_id", "status", "start_timestamp", "end_timestamp"])
    b = bookings.select(F.col("id").alias("booking_id"), "route_id", F.col("route_stop_id").alias("reservation_route_stop_id"),
                        F.col("status").alias("booking_status"), "start_timestamp", "end_timestamp")
    pairs = interval_join(svc, b, "route_id", "service_ts", "start_timestamp", "end_timestamp").select(
        "booking_id", "service_id", "route_id", "reservation_route_stop_id", "booking_status", "service_status")
    tc = t.current("ticket_consumptions", ["booking_id", "service_id", "timestamp", "error", "route_stop_id",
                                           "distance_route_stop"])
    valid = tc.filter(~F.col("error") & F.col("booking_id").isNotNull() & F.col("service_id").isNotNull()).select(
        F.col("booking_id"), F.col("service_id"), F.col("id").alias("boarding_id"),
        F.col("timestamp").alias("boarding_timestamp"), F.col("route_stop_id").alias("boarding_route_stop_id"),
        F.col("distance_route_stop").alias("boarding_distance_to_stop"))
    rows = pairs.join(valid, ["booking_id", "service_id"], "left")
    cols = ["booking_id", "service_id", "route_id", "reservation_route_stop_id", "booking_status", "service_status",
            "boarding_id", "boarding_timestamp", "boarding_route_stop_id", "boarding_distance_to_stop"]
    rows = rows.select(*cols)
    if not number_rows:
        return rows
    order = [F.col("booking_id").asc_nulls_first(), F.col("service_id").asc_nulls_first(),
             F.col("boarding_id").asc_nulls_first()]
    return global_row_number(rows, order, "reservation_id")


# ---------------------------------------------------------------- service_facts

def passengers_expected(passengers: DataFrame) -> DataFrame:
    return (passengers.filter(F.col("service_id").isNotNull()).groupBy(F.col("service_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("passengers_expected")))


def passengers_boarded(t: Tables) -> DataFrame:
    tc = t.current("ticket_consumptions", ["service_id", "error"])
    return (tc.filter(F.col("service_id").isNotNull() & ~F.col("error")).groupBy(F.col("service_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("passengers_boarded")))


def service_facts(t: Tables, cfg: ModelConfig, passengers: DataFrame) -> DataFrame:
    """One row per past in-scope service and each of its current assignations (any status).

    Services whose active incident codes match the excluded code are dropped (substring match
    by default, so 11 also matches 110 and 211).
    """
    svc = scoped_services(t, cfg, SERVICE_COLUMNS, cfg.past_statuses, require_country=True)
    codes = service_incident_codes(t).select(F.col("service_id").alias("id"),
                                             F.col("codes").alias("traffic_control_incident_code"))
    svc = svc.join(codes, "id", "left").filter(
        ~contains_code("traffic_control_incident_code", cfg.incident_to_exclude, cfg.exact_incident_match))
    sa = t.current("service_assignation", ["service_id", "driver", "vehicle", "provider", "modified"]).select(
        F.col("service_id").alias("id"), F.col("driver").alias("assigned_driver"),
        F.col("vehicle").alias("assigned_vehicle"), F.col("provider").alias("assigned_operator"),
        F.col("modified").alias("assignation_modified"))
    cents = route_centroids(t)
    near = nearest_city(t, cents).select("route_id", F.col("city").alias("nearest_city"))
    cents = cents.select("route_id", F.col("lat").alias("service_approx_lat"), F.col("lng").alias("service_approx_lng"))
    out = (svc.join(sa, "id", "left")
           .join(passengers_expected(passengers), "id", "left")
           .join(passengers_boarded(t), "id", "left")
           .join(cents, "route_id", "left")
           .join(near, "route_id", "left"))
    return out.select(*SERVICE_COLUMNS, "assigned_driver", "assigned_vehicle", "assigned_operator",
                      "route_circular", "country_id", "country_name", "assignation_modified",
                      "traffic_control_incident_code", "passengers_expected", "passengers_boarded",
                      "service_approx_lat", "service_approx_lng", "nearest_city")


# ---------------------------------------------------------------- stop_visits

STOP_VISIT_COLUMNS = [
    "id", "service_id", "route_id", "mode", "route_stop_id", "track_stop_id", "stop_type_id", "arrivaltime",
    "departuretime", "status", "bypassed", "arrivallat", "arrivallng", "arrivaldistance", "departurelat",
    "departurelng", "departuredistance", "stop_arrival_hour", "stop_departure_hour", "created_at", "updated_at",
]


def stop_visits(t: Tables, facts: DataFrame) -> DataFrame:
    """Stop visits of fact services (repeated per fact row), stop resolved through route or track.

    In mode 'track' the stop comes from the track stop's `stop_id`, otherwise from the route
    stop itself.  Planned hours are placed on the date of the service's departure.
    """
    ot = t.current("ontime", ["service_id", "mode", "stop_id", "arrivaltime", "departuretime", "status", "bypassed",
                              "arrivallat", "arrivallng", "arrivaldistance", "departurelat", "departurelng",
                              "departuredistance", "stop_arrival_hour", "stop_departure_hour", "created_at",
                              "updated_at"])
    f = facts.select(F.col("id").alias("service_id"), "route_id", F.col("departure_timestamp").alias("dep"))
    ts = t.current("track_stops", ["stop_id", "stop_type_id"]).select(
        F.col("id").alias("stop_id"), F.col("id").alias("track_stop_id"), F.col("stop_id").alias("ts_route_stop_id"),
        F.col("stop_type_id").alias("ts_stop_type_id"))
    rs = t.current("route_stops", ["stop_type_id"]).select(
        F.col("id").alias("stop_id"), F.col("id").alias("rs_route_stop_id"), F.col("stop_type_id").alias("rs_stop_type_id"))
    j = ot.join(f, "service_id").join(ts, "stop_id", "left").join(rs, "stop_id", "left")
    is_track = F.coalesce(F.col("mode") == F.lit("track"), F.lit(False))
    j = j.select(
        "*",
        F.when(is_track, F.col("ts_route_stop_id")).otherwise(F.col("rs_route_stop_id")).alias("route_stop_id"),
        F.when(is_track, F.col("ts_stop_type_id")).otherwise(F.col("rs_stop_type_id")).alias("stop_type_id"),
    ).filter(F.col("route_stop_id").isNotNull() & F.col("stop_type_id").isin(1, 2, 3))
    return j.select(
        *[at_seconds_of_day("dep", c).alias(c) if c in ("stop_arrival_hour", "stop_departure_hour") else F.col(c)
          for c in STOP_VISIT_COLUMNS])


# ---------------------------------------------------------------- service_stops

def _on_time(cfg: ModelConfig, stop_type: Column, country: Column, delay: Column, to_departure: Column) -> Column:
    limits = cfg.delay_limit_map
    late = F.lit(False)
    punctual = F.lit(False)
    has_limit = F.lit(False)
    for country_id, limit in limits.items():
        here = F.coalesce(country == F.lit(country_id), F.lit(False))
        late = late | (here & (delay >= F.lit(limit)))
        punctual = punctual | (here & (delay < F.lit(limit)))
        has_limit = has_limit | here
    pickup = stop_type.isin(1, 2)
    return (F.when(delay.isNull(), F.lit(None).cast("int"))
            .when(pickup & (late | (to_departure < 0)), F.lit(0))
            .when(pickup, F.lit(1))
            .when((stop_type == 3) & late, F.lit(0))
            .when((stop_type == 3) & punctual, F.lit(1))
            .otherwise(F.lit(None).cast("int")))


def stop_passengers(passengers: DataFrame, cfg: ModelConfig) -> tuple[DataFrame, DataFrame]:
    """Per (service, stop): passengers reserving it, and passengers boarding there with the in-place share."""
    expected = (passengers.filter(F.col("reservation_route_stop_id").isNotNull())
                .groupBy("service_id", F.col("reservation_route_stop_id").alias("route_stop_id"))
                .agg(F.count(F.lit(1)).alias("passengers_expected")))
    in_place = (F.when(F.col("boarding_distance_to_stop").isNull(), F.lit(None).cast("double"))
                .when(F.col("boarding_distance_to_stop") <= F.lit(cfg.max_distance_to_stop), F.lit(1.0))
                .otherwise(F.lit(0.0)))
    boarded = (passengers.filter(F.col("boarding_route_stop_id").isNotNull())
               .groupBy("service_id", F.col("boarding_route_stop_id").alias("route_stop_id"))
               .agg(F.count(F.lit(1)).alias("passengers_boarded"), F.avg(in_place).alias("num_boardings_in_place")))
    return expected, boarded


def service_stops(cfg: ModelConfig, visits: DataFrame, facts: DataFrame, passengers: DataFrame) -> DataFrame:
    """Each stop visit joined to each fact row of its service, classified for delay, execution and demand."""
    f = facts.select(F.col("id").alias("service_id"), "track_id", F.col("route_id").alias("f_route_id"),
                     "country_id", F.col("assigned_driver").alias("driver_id"))
    v = visits.select(F.col("id").alias("ontime_id"), "route_stop_id", "stop_type_id", "service_id", "mode",
                      F.col("arrivaltime").alias("arrival_time_actual"),
                      F.col("stop_arrival_hour").alias("arrival_time_expected"),
                      F.col("departuretime").alias("departure_time_actual"),
                      F.col("stop_departure_hour").alias("departure_time_expected"), "bypassed")
    expected, boarded = stop_passengers(passengers, cfg)
    j = (v.join(f, "service_id").join(expected, ["service_id", "route_stop_id"], "left")
         .join(boarded, ["service_id", "route_stop_id"], "left"))
    delay = minute_diff("departure_time_expected", "arrival_time_actual")
    to_dep = F.coalesce(minute_diff("departure_time_expected", "departure_time_actual"), F.lit(0).cast("bigint"))
    j = j.select("*", delay.alias("mins_delay"), to_dep.alias("mins_to_departure"))
    executed = F.when(F.col("bypassed").isNull(), F.lit(None).cast("int")).when(F.col("bypassed"), F.lit(0)).otherwise(F.lit(1))
    from_boardings = (F.when(F.col("num_boardings_in_place").isNull(), F.lit(None).cast("int"))
                      .when(F.col("num_boardings_in_place") > 0, F.lit(1)).otherwise(F.lit(0)))
    return j.select(
        "ontime_id", "route_stop_id", "stop_type_id", "service_id", "track_id", F.col("f_route_id").alias("route_id"),
        "country_id", "driver_id", "mode", "arrival_time_actual", "arrival_time_expected", "departure_time_actual",
        "departure_time_expected", "mins_delay", "mins_to_departure",
        executed.alias("is_stop_executed_from_ontime"),
        indicator(F.col("stop_type_id").isin(1, 2)).alias("is_pickup_stop"),
        "passengers_expected", "passengers_boarded", "num_boardings_in_place",
        _on_time(cfg, F.col("stop_type_id"), F.col("country_id"), F.col("mins_delay"),
                 F.col("mins_to_departure")).alias("is_stop_on_time"),
        indicator(F.col("passengers_expected") > 0).alias("is_stop_reserved"),
        indicator(F.col("passengers_boarded") > 0).alias("has_stop_boardings"),
        from_boardings.alias("is_stop_executed_from_boardings"),
    )
