"""Data checks: raw counts of in-scope rows against the models, NULL profiles and volume counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ModelConfig
from fleetpulse.functions.columns import contains_code, wall_clock, year_month
from fleetpulse.plans.facts import excluded_services, scoped_services, service_incident_codes
from fleetpulse.sources.tables import Tables

CHECK_FROM = datetime(2023, 5, 15)
CHECK_TO = datetime(2023, 12, 31)


def _raw_scoped(t: Tables, cfg: ModelConfig, start: datetime, end: datetime, circular_filter: bool = True,
                incident_filter: bool = True) -> DataFrame:
    """Current services in [start, end] with a past status in the configured countries (country must exist)."""
    c = cfg
    svc = t.current("services", ["route_id", "timestamp", "status"])
    svc = svc.filter((F.col("timestamp") >= wall_clock(start)) & (F.col("timestamp") <= wall_clock(end))
                     & F.col("status").isin(*c.past_statuses))
    routes = t.current("routes", ["primary_site", "circular"])
    if circular_filter:
        routes = routes.filter(~F.col("circular"))
    sites = t.current("sites", ["country_id"]).filter(F.col("country_id").isin(*c.countries))
    countries = t.current("countries", []).select(F.col("id").alias("country_id"))
    out = (svc.join(routes.select(F.col("id").alias("route_id"), "primary_site"), "route_id")
           .join(sites.select(F.col("id").alias("primary_site"), "country_id"), "primary_site")
           .join(countries, "country_id"))
    if incident_filter:
        codes = service_incident_codes(t).select(F.col("service_id").alias("id"), "codes")
        out = out.join(codes, "id", "left").filter(~contains_code("codes", c.incident_to_exclude))
    return out


def _reconcile(raw: DataFrame, model: DataFrame) -> DataFrame:
    r = raw.groupBy(year_month("timestamp").alias("year_month")).agg(F.count(F.lit(1)).alias("raw_count"))
    m = model.groupBy(year_month("timestamp").alias("year_month")).agg(F.count(F.lit(1)).alias("model_count"))
    j = r.join(m, "year_month", "full_outer")
    return j.select("year_month", F.coalesce("raw_count", F.lit(0)).alias("raw_count"),
                    F.coalesce("model_count", F.lit(0)).alias("model_count")).withColumn(
        "difference", F.col("model_count") - F.col("raw_count"))


def reconcile_services(t: Tables, cfg: ModelConfig, facts: DataFrame) -> DataFrame:
    """Monthly raw in-scope services against service_facts rows in the same period."""
    raw = _raw_scoped(t, cfg, CHECK_FROM, CHECK_TO)
    model = facts.filter((F.col("timestamp") >= wall_clock(CHECK_FROM)) & (F.col("timestamp") <= wall_clock(CHECK_TO)))
    return _reconcile(raw, model.select("timestamp"))


def reconcile_stop_visits(t: Tables, cfg: ModelConfig, visits: DataFrame, facts: DataFrame) -> DataFrame:
    """Monthly raw stop visits of in-scope services against stop_visits rows in the same period."""
    svc = _raw_scoped(t, cfg, CHECK_FROM, CHECK_TO).select(F.col("id").alias("service_id"), "timestamp")
    raw = t.current("ontime", ["service_id"]).join(svc, "service_id")
    ts = facts.groupBy(F.col("id").alias("service_id")).agg(F.first("timestamp").alias("timestamp"))
    model = visits.select("service_id").join(ts, "service_id").filter(
        (F.col("timestamp") >= wall_clock(CHECK_FROM)) & (F.col("timestamp") <= wall_clock(CHECK_TO)))
    return _reconcile(raw.select("timestamp"), model.select("timestamp"))


def null_time_profile(t: Tables, cfg: ModelConfig, start: datetime = datetime(2023, 1, 1),
                      end: datetime = datetime(2023, 11, 30)) -> DataFrame:
    """Monthly counts of missing planned and actual stop times among visits of finished in-country services."""
    svc = _raw_scoped(t, cfg, start, end, circular_filter=False, incident_filter=False).select(
        F.col("id").alias("service_id"), "timestamp")
    ot = t.current("ontime", ["service_id", "stop_arrival_hour", "stop_departure_hour", "arrivaltime",
                              "departuretime"]).join(svc, "service_id")
    return ot.groupBy(year_month("timestamp").alias("y_month")).agg(
        F.count_if(F.col("stop_arrival_hour").isNull()).alias("count_null_stop_arrival_hour"),
        F.count_if(F.col("stop_departure_hour").isNull()).alias("count_null_stop_departure_hour"),
        F.count_if(F.col("arrivaltime").isNull()).alias("count_null_arrivaltime"),
        F.count_if(F.col("departuretime").isNull()).alias("count_null_departuretime"),
        F.count(F.lit(1)).alias("total"))


def count_scoped_boardings(t: Tables, cfg: ModelConfig) -> DataFrame:
    """Boardings (errors included) on in-scope services without an excluded incident."""
    svc = scoped_services(t, cfg, ["id"], cfg.past_statuses)
    svc = svc.join(excluded_services(t, cfg), svc["id"] == F.col("service_id"), "left_anti")
    tc = t.current("ticket_consumptions", ["service_id"])
    return tc.join(svc.select(F.col("id").alias("service_id")), "service_id").agg(
        F.count(F.lit(1)).alias("boardings"))
