"""Daily operations: stops detected from positions, riders' bookings, double bookings of drivers, holidays and travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.sources.tables import Tables

EARTH_RADIUS_M = 6_371_008.8
#: A bus has been at a stop if it came within the first distance, or else within the second, in metres.
STOP_RADII = (80, 160)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one wall-clock time to another, fractions included."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end) / 1e6


def great_circle_metres(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Distance on a sphere between two points given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin((F.radians(other_lng) - F.radians(lng)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def detect_stop_visits(t: Tables) -> DataFrame:
    """When each tracked service reached and left each stop of its route, from its first and last position near it.

    Services meet their route's few stops first, and positions then join by service, so a busy route spreads over tasks.
    """
    pings = t.current("tracking", ["service_id", "timestamp", "lat", "lng"]).dropna(subset=["service_id", "timestamp", "lat", "lng"]).drop("id")
    stops = t.current("route_stops", ["route_id", "lat", "lng"]).dropna(subset=["route_id", "lat", "lng"])
    calls = t.current("services", ["route_id"]).withColumnRenamed("id", "service_id").join(
        stops.select("route_id", F.col("id").alias("stop_id"), F.col("lat").alias("stop_lat"), F.col("lng").alias("stop_lng")), "route_id").drop("route_id")
    seen = pings.join(calls, "service_id").select(
        "service_id", "stop_id", "timestamp", great_circle_metres("lat", "lng", "stop_lat", "stop_lng").alias("distance"))
    # Of positions at one time the nearest counts, at both ends of the visit.
    visits = []
    for radius in STOP_RADII:
        first = F.min(F.when(F.col("distance") <= radius, F.struct("timestamp", "distance")))
        last = F.max(F.when(F.col("distance") <= radius, F.struct("timestamp", (-F.col("distance")).alias("nearness"))))
        visits.append(F.when(first.isNotNull(), F.struct(F.lit(radius).alias("radius"), first.alias("first"), last.alias("last"))))
    visit = seen.groupBy("service_id", "stop_id").agg(F.coalesce(*visits).alias("v"))
    return visit.select(
        "service_id", "stop_id", F.col("v.radius").alias("radius_m"), F.col("v.first.timestamp").alias("arrivaltime"),
        F.col("v.last.timestamp").alias("departuretime"), F.col("v.first.distance").alias("arrivaldistance"),
        (-F.col("v.last.nearness")).alias("departuredistance"), (F.col("v.first.timestamp") == F.col("v.last.timestamp")).alias("bypassed"))


def boarding_bookings(t: Tables) -> DataFrame:
    """Each boarding's booking and where it was found: in the boarding, through its ticket, or through the rider's plan.

    A ticket may name the reserved tariff, whose id is the booking's.  If it does not, the plan's bookings on
    the ticket's route are taken.  Of several the smallest id counts.
    """
    boardings = t.current("ticket_consumptions", ["booking_id"])
    tariffs = t.current("routes_rates_user_plans", ["user_plan_id"]).select(F.col("id").alias("tariff"), F.col("user_plan_id").alias("plan"))
    tickets = (t.current("tickets", ["ticket_consumption_id", "route_id", "user_plan_id", "route_rate_user_plan_id"])
               .withColumnRenamed("ticket_consumption_id", "boarding")
               .join(boardings.where("booking_id is null").select(F.col("id").alias("boarding")), "boarding", "left_semi"))
    named = (tickets.join(tariffs.select(F.col("tariff").alias("route_rate_user_plan_id")), "route_rate_user_plan_id")
             .select("boarding", F.lit(1).alias("rank"), F.col("route_rate_user_plan_id").alias("found")))
    of_route = t.current("bookings", ["route_id"]).select(F.col("id").alias("tariff"), F.col("route_id").alias("booked_route"))
    planned = (tickets.where("route_rate_user_plan_id is null").join(tariffs.join(of_route, "tariff"), F.col("user_plan_id") == F.col("plan"))
               .where("route_id = booked_route").select("boarding", F.lit(2).alias("rank"), F.col("tariff").alias("found")))
    found = named.unionAll(planned).groupBy("boarding").agg(F.min(F.struct("rank", "found")).alias("f"))
    return boardings.join(found, boardings["id"] == found["boarding"], "left").select(
        F.col("id").alias("boarding_id"), F.coalesce("booking_id", "f.found").alias("booking_id"),
        F.when(F.col("booking_id").isNotNull(), "boarding").when(F.col("f.rank") == 1, "ticket").when(F.col("f.rank") == 2, "plan").alias("found_by"))


def boarding_entitlement(t: Tables) -> DataFrame:
    """Whether each boarding was covered by its rider's booking, and if not, the first reason why."""
    boardings = t.current("ticket_consumptions", ["service_id", "route_stop_id"]).select(F.col("id").alias("boarding_id"), "service_id", "route_stop_id")
    bookings = t.current("bookings", ["route_id", "route_stop_id", "start_timestamp", "end_timestamp"]).select(
        F.col("id").alias("booking_id"), F.struct("route_id", "route_stop_id", "start_timestamp", "end_timestamp").alias("booked"))
    services = t.current("services", ["route_id", "timestamp"]).select(F.col("id").alias("service_id"), F.struct("route_id", "timestamp").alias("run"))

    def unless(holds: Column) -> Column:
        return ~F.coalesce(holds, F.lit(False))

    within = (F.col("run.timestamp") >= F.col("booked.start_timestamp")) & (F.col("run.timestamp") <= F.col("booked.end_timestamp"))
    verdict = (F.when(F.col("booked").isNull(), "no booking").when(F.col("run").isNull(), "no service")
               .when(unless(F.col("booked.route_id") == F.col("run.route_id")), "other route").when(unless(within), "other day")
               .when(unless(F.col("booked.route_stop_id") == F.col("route_stop_id")), "other stop").otherwise("entitled"))
    return (boarding_bookings(t).join(boardings, "boarding_id").join(bookings, "booking_id", "left").join(services, "service_id", "left")
            .select("boarding_id", "booking_id", "found_by", verdict.alias("verdict")))


def double_assignments(t: Tables) -> DataFrame:
    """Pairs of services that need the same driver or vehicle at the same time.

    Services meet only within the hours that both run in, and a pair counts in the first hour they share.
    """
    times = ["departure_timestamp", "arrival_timestamp"]
    runs = (t.current("services", ["status", *times]).where("(status is null or status <> -40) and arrival_timestamp > departure_timestamp")
            .select(F.col("id").alias("service"), F.col(times[0]).alias("departs"), F.col(times[1]).alias("arrives")))
    held = t.current("service_assignation", ["service_id", "driver", "vehicle", "status"]).where("status = 1")
    resources = F.explode(F.array(*[F.struct(F.lit(r).alias("resource"), F.col(r).alias("resource_id")) for r in ("driver", "vehicle")]))
    held = held.select(F.col("service_id").alias("service"), resources.alias("r")).select("service", "r.*").where("resource_id is not null").distinct()
    hour = F.expr("explode(sequence(date_trunc('HOUR', departs), date_trunc('HOUR', arrives), interval 1 hour))")
    busy = held.join(runs, "service").withColumn("hour", hour)
    other = busy.select("resource", "resource_id", "hour", F.col("service").alias("second"), F.col("departs").alias("second_departs"), F.col("arrives").alias("second_arrives"))
    start, end = F.greatest("departs", "second_departs"), F.least("arrives", "second_arrives")
    return (busy.join(other, ["resource", "resource_id", "hour"]).where(F.col("service") < F.col("second")).where(start < end)
            .where(F.col("hour") == F.date_trunc("HOUR", start))
            .select("resource", "resource_id", F.col("service").alias("first_service_id"), F.col("second").alias("second_service_id"),
                    seconds_between(start, end).alias("overlap_seconds")))


def holiday_ridership(facts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Services and passengers of each city's holidays, beside the means of its ordinary days of the same weekday."""
    per_service = facts.groupBy("id").agg(F.first("timestamp").alias("timestamp"), F.first("nearest_city").alias("city"),
                                          F.first("passengers_boarded").alias("boarded"))
    days = per_service.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("services"), F.sum(F.coalesce("boarded", F.lit(0))).cast("long").alias("boarded"))
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    named = holidays.where(F.col("date").between(F.lit(span["first"]), F.lit(span["last"]))).groupBy("city", "date").agg(
        F.array_sort(F.collect_set("description")).alias("names"))
    named = named.select("city", "date", F.when(F.size("names") > 0, F.array_join("names", "; ")).alias("description"))
    ordinary = days.join(named, ["city", "date"], "left_anti").groupBy("city", F.dayofweek("date").alias("weekday")).agg(
        F.avg("services").alias("usual_services"), F.avg("boarded").alias("usual_boarded"))
    return (named.join(days, ["city", "date"], "left").fillna(0, ["services", "boarded"]).withColumn("weekday", F.dayofweek("date"))
            .join(ordinary, ["city", "weekday"], "left").select(
                "city", "date", "description", "services", "boarded", "usual_services", "usual_boarded",
                F.try_divide("boarded", "usual_boarded").alias("boarded_ratio")))


def leg_travel_times(visits: DataFrame) -> DataFrame:
    """Median time that buses take from stop to stop by hour of departure, beside the planned one."""
    columns = ["service_id", "route_stop_id", "arrivaltime", "departuretime", "stop_arrival_hour", "stop_departure_hour"]
    once = visits.where("arrivaltime is not null").select("id", *columns).dropDuplicates(["id"])
    ordered = Window.partitionBy("service_id").orderBy("arrivaltime", "id")
    following = F.lead(F.struct("route_stop_id", "arrivaltime", "stop_arrival_hour")).over(ordered)
    legs = once.withColumn("next", following).where("route_stop_id <> next.route_stop_id").select(
        F.col("route_stop_id").alias("from_stop_id"), F.col("next.route_stop_id").alias("to_stop_id"), F.hour("departuretime").alias("hour"),
        seconds_between("departuretime", F.col("next.arrivaltime")).alias("actual"), seconds_between("stop_departure_hour", F.col("next.stop_arrival_hour")).alias("planned"))
    return (legs.where("actual >= 0").groupBy("from_stop_id", "to_stop_id", "hour").agg(
        F.count("*").alias("legs"), F.median("actual").alias("actual_median"), F.median(F.when(F.col("planned") >= 0, F.col("planned"))).alias("planned_median"))
        .withColumn("missing_seconds", F.col("actual_median") - F.col("planned_median")))
