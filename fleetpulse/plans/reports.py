"""Reports over the fact models: punctuality, occupancy, riders, delay quantiles, first and last stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ratio, year_month
from fleetpulse.sources.tables import Tables


def stop_on_time_rate(stops: DataFrame) -> DataFrame:
    """Which stops are punctual: visits, known and on-time visits and their share, per route stop and country."""
    return stops.groupBy("route_stop_id", "country_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("is_stop_on_time") == 1).alias("on_time_visits"),
        F.count("is_stop_on_time").alias("known_visits"),
    ).select("route_stop_id", "country_id", "visits", "on_time_visits", "known_visits",
             ratio(F.col("on_time_visits"), F.col("known_visits")).alias("on_time_rate"))


def monthly_punctuality_by_country(stops: DataFrame) -> DataFrame:
    """Per month of planned arrival, country and stop kind (pickup / destination): on-time share and mean delay."""
    kind = F.when(F.col("stop_type_id").isin(1, 2), "pickup").when(F.col("stop_type_id") == 3, "destination")
    return (stops.select(year_month("arrival_time_expected").alias("year_month"), "country_id",
                         kind.alias("stop_kind"), "is_stop_on_time", "mins_delay")
            .groupBy("year_month", "country_id", "stop_kind").agg(
                F.count(F.lit(1)).alias("visits"), F.count("is_stop_on_time").alias("known"),
                F.count_if(F.col("is_stop_on_time") == 1).alias("on_time"),
                F.avg("mins_delay").alias("mean_delay"))
            .select("year_month", "country_id", "stop_kind", "visits", "known", "on_time",
                    ratio(F.col("on_time"), F.col("known")).alias("on_time_share"), "mean_delay"))


def route_occupancy_by_month(facts: DataFrame) -> DataFrame:
    """Per route and month: services, expected and boarded passengers, seats, load factor and show rate."""
    per_service = facts.groupBy("id").agg(
        F.first("route_id").alias("route_id"), F.first("timestamp").alias("timestamp"), F.first("pax").alias("pax"),
        F.first("passengers_expected").alias("passengers_expected"),
        F.first("passengers_boarded").alias("passengers_boarded"))
    g = per_service.groupBy("route_id", year_month("timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).alias("services"),
        F.sum(F.coalesce("passengers_expected", F.lit(0))).cast("bigint").alias("expected"),
        F.sum(F.coalesce("passengers_boarded", F.lit(0))).cast("bigint").alias("boarded"),
        F.coalesce(F.sum("pax"), F.lit(0)).cast("bigint").alias("seats"))
    return g.select("route_id", "year_month", "services", "expected", "boarded", "seats",
                    ratio(F.col("boarded"), F.col("seats")).alias("load_factor"),
                    ratio(F.col("boarded"), F.col("expected")).alias("show_rate"))


def approx_distinct_riders_per_route(t: Tables) -> DataFrame:
    """Per route of the service and month of boarding: distinct riders and boardings.

    Boardings are summed per rider first, so the riders of a busy route are counted in many tasks, and exactly.
    """
    tc = t.current("ticket_consumptions", ["booking_id", "service_id", "timestamp", "error"]).filter(~F.col("error"))
    bk = t.current("bookings", ["user_id"]).select(F.col("id").alias("booking_id"), "user_id")
    sv = t.current("services", ["route_id"]).select(F.col("id").alias("service_id"), "route_id")
    j = tc.join(bk, "booking_id").join(sv, "service_id")
    per_rider = j.groupBy("route_id", year_month("timestamp").alias("year_month"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_rider.groupBy("route_id", "year_month").agg(F.count("user_id").alias("riders"), F.sum("n").alias("boardings"))


def approx_delay_quantiles_per_route(stops: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: visits with a known delay and the approximate median and 90th percentile of the delay."""
    s = stops.filter(F.col("mins_delay").isNotNull())
    q = F.percentile_approx("mins_delay", [0.5, 0.9], accuracy)
    return s.groupBy("route_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("q")).select(
        "route_id", "visits", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def reconstruct_schedule(t: Tables, visits: DataFrame, facts: DataFrame) -> DataFrame:
    """Fill missing planned departures of stop visits from the service departure and the stop's offset.

    The first visit of a service (least route stop end time, ties least id) departs at the
    service departure; in track mode a visit adds its track stop's seconds until departure,
    otherwise the seconds between its route stop's end time and the first one's.
    """
    rs = t.current("route_stops", ["end_timestamp"]).select(F.col("id").alias("route_stop_id"), "end_timestamp")
    ts = t.current("track_stops", ["seconds_until_departure"]).select(F.col("id").alias("track_stop_id"),
                                                                      "seconds_until_departure")
    dep = facts.groupBy(F.col("id").alias("service_id")).agg(F.first("departure_timestamp").alias("departure_timestamp"))
    v = (visits.select("id", "service_id", "mode", "route_stop_id", "track_stop_id", "stop_departure_hour")
         .join(rs, "route_stop_id", "left").join(ts, "track_stop_id", "left").join(dep, "service_id", "left"))
    first = (v.filter(F.col("end_timestamp").isNotNull()).groupBy("service_id")
             .agg(F.min(F.struct("end_timestamp", "id")).alias("first")))
    v = v.join(first, "service_id", "left")
    is_first = F.col("id") == F.col("first.id")
    offset = F.unix_micros(F.col("end_timestamp").cast("timestamp")) - F.unix_micros(
        F.col("first.end_timestamp").cast("timestamp"))
    rebuilt = (F.when(is_first, F.col("departure_timestamp"))
               .when(F.coalesce(F.col("mode") == "track", F.lit(False)),
                     F.timestamp_add("SECOND", F.col("seconds_until_departure"), F.col("departure_timestamp")))
               .otherwise(F.timestamp_add("MICROSECOND", offset, F.col("departure_timestamp"))))
    filled = F.coalesce(F.col("stop_departure_hour"), rebuilt)
    return v.select("id", "service_id", filled.alias("stop_departure_hour"),
                    (F.col("stop_departure_hour").isNull() & rebuilt.isNotNull()).alias("reconstructed"))
