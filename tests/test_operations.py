"""Daily operations on small made-up tables with answers worked out by hand."""

import math
from datetime import date
from datetime import datetime as D

from fleetpulse.config import ModelConfig
from fleetpulse.plans import features, operations
from fleetpulse.sources.tables import Tables
from tests.tables_builder import write_tables

METRES_PER_DEGREE = math.radians(1) * operations.EARTH_RADIUS_M


def tables(spark, **rows):
    return Tables(spark, write_tables(spark, rows))


def test_stops_are_reached_within_80_or_160_metres(spark):
    """Stops and positions lie on one meridian, so distances follow from latitudes."""
    def north(metres):
        return metres / METRES_PER_DEGREE

    at = [D(2023, 6, 1, 8, m) for m in range(6)]
    pings = [(1, at[0], 80.0), (1, at[1], 30.0), (1, at[1], 10.0), (1, at[2], 79.0), (1, at[3], 80.1), (1, at[4], 5000.0), (2, at[0], 160.0),
             (2, at[1], 160.1), (3, at[0], 160.1), (None, at[0], 1.0), (1, None, 1.0), (9, at[0], 1.0)]
    t = tables(spark, services=[{"id": i, "route_id": 7} for i in (1, 2, 3, 4)],
               route_stops=[{"id": 70, "route_id": 7, "lat": 0.0, "lng": 2.0}, {"id": 71, "route_id": 7, "lat": None, "lng": 2.0}, {"id": 80, "route_id": 8, "lat": 0.0, "lng": 2.0}],
               tracking=[{"id": k, "service_id": s, "timestamp": ts, "lat": north(m) * (1 - 1e-12), "lng": 2.0} for k, (s, ts, m) in enumerate(pings)])
    found = {r["service_id"]: tuple(r)[1:] for r in operations.detect_stop_visits(t).collect()}
    assert found.keys() == {1, 2, 3}
    assert found[1][:4] == (70, 80, at[0], at[2])
    assert [round(d, 3) for d in found[1][4:6]] == [80.0, 79.0]
    assert found[1][6] is False
    assert found[2][:4] == (70, 160, at[0], at[0])
    assert found[2][6] is True
    assert found[3] == (70, None, None, None, None, None, None)


def test_bookings_come_from_the_riders_own_ticket_or_plan(spark):
    day = {"start_timestamp": D(2023, 6, 1), "end_timestamp": D(2023, 6, 30)}
    t = tables(
        spark, services=[{"id": 1, "route_id": 7, "timestamp": D(2023, 6, 30)}, {"id": 2, "route_id": 7, "timestamp": D(2023, 7, 1)}],
        bookings=[{"id": b, "route_id": r, "route_stop_id": 70, **day} for b, r in ((50, 7), (51, 7), (52, 8), (53, 7))],
        routes_rates_user_plans=[{"id": 50, "user_plan_id": 5}, {"id": 51, "user_plan_id": 5}, {"id": 52, "user_plan_id": 5}, {"id": 53, "user_plan_id": 6}],
        ticket_consumptions=[{"id": 900 + k, "booking_id": b, "service_id": s, "route_stop_id": stop} for k, (b, s, stop) in enumerate(
            [(52, 1, 70), (None, 1, 70), (None, 1, 71), (None, 1, 70), (None, 1, 70), (50, 2, 70), (50, None, 70), (99, 1, 70)])],
        tickets=[{"id": 1, "ticket_consumption_id": 901, "route_id": 7, "user_plan_id": 6, "route_rate_user_plan_id": 51},
                 {"id": 2, "ticket_consumption_id": 902, "route_id": 7, "user_plan_id": 5},
                 {"id": 3, "ticket_consumption_id": 903, "route_id": 7, "user_plan_id": 6, "route_rate_user_plan_id": 999},
                 {"id": 4, "ticket_consumption_id": 900, "route_id": 7, "user_plan_id": 5, "route_rate_user_plan_id": 50}])
    found = {r["boarding_id"]: tuple(r)[1:] for r in operations.boarding_entitlement(t).collect()}
    assert found == {900: (52, "boarding", "other route"), 901: (51, "ticket", "entitled"), 902: (50, "plan", "other stop"), 903: (None, None, "no booking"),
                     904: (None, None, "no booking"), 905: (50, "boarding", "other day"), 906: (50, "boarding", "no service"), 907: (99, "boarding", "no booking")}


def test_services_that_touch_do_not_clash(spark):
    runs = {1: (8, 10), 2: (9, 11), 3: (10, 12), 4: (9, 10), 5: (30, 8)}
    t = tables(spark, services=[{"id": i, "status": -40 if i == 4 else None, "departure_timestamp": D(2023, 6, 1 + a // 24, a % 24), "arrival_timestamp": D(2023, 6, 1, b)}
                                for i, (a, b) in runs.items()],
               service_assignation=[{"id": 10 * i + k, "service_id": i, "driver": 7, "vehicle": None if i == 1 else 8, "status": 1} for i in runs for k in (0, 1)])
    found = sorted(tuple(r) for r in operations.double_assignments(t).collect())
    assert found == [("driver", 7, 1, 2, 3600.0), ("driver", 7, 2, 3, 3600.0), ("vehicle", 8, 2, 3, 3600.0)]


def test_holidays(spark):
    """A Monday holiday against two ordinary Mondays with 10 and 30 passengers."""
    days = [(1, D(2023, 6, 5), 10), (2, D(2023, 6, 12), 5), (3, D(2023, 6, 19), 20), (4, D(2023, 6, 19), 10), (4, D(2023, 6, 19), 10)]
    facts = spark.createDataFrame([(i, ts, "Alba", n) for i, ts, n in days], "id long, timestamp timestamp_ntz, nearest_city string, passengers_boarded long")
    holidays = spark.createDataFrame([("Alba", date(2023, 6, 12), "B"), ("Alba", date(2023, 6, 12), "A"), ("Alba", date(2023, 6, 12), "A"), ("Alba", date(2023, 6, 6), None),
                                      ("alba", date(2023, 6, 19), "C"), ("Alba", date(2024, 1, 1), "D"), ("Alba", None, "E")], "city string, date date, description string")
    found = sorted(tuple(r) for r in operations.holiday_ridership(facts, holidays).where("city = 'Alba'").collect())
    assert found == [("Alba", date(2023, 6, 6), None, 0, 0, None, None, None), ("Alba", date(2023, 6, 12), "A; B", 1, 5, 1.5, 20.0, 0.25)]
    marked = features.with_holidays(facts, holidays).where("holiday_description is not null").collect()
    assert [r["id"] for r in marked] == [2]


def test_service_features_know_holidays(spark, data_root):
    from fleetpulse.jobs import ModelChain
    chain = ModelChain(spark, f"{data_root}/sf0.001", ModelConfig())
    on_holidays = {r["id"] for r in features.with_holidays(chain.service_facts, chain.t.holidays).where("holiday_description is not null").select("id").collect()}
    found = {r["service_id"]: r["is_no_holiday"] for r in chain.service_features.select("service_id", "is_no_holiday").collect()}
    assert {s for s, free in found.items() if not free} == on_holidays


def test_travel_times(spark):
    """Two runs from stop 1 to stop 2 take 10 and 20 minutes; a repeated visit and one without arrival change nothing."""
    h = D(2023, 6, 1, 8)
    visit = [(1, 1, 1, h, h, h, h), (2, 1, 2, h.replace(minute=10), h.replace(minute=11), h.replace(minute=12), h), (2, 1, 2, h.replace(minute=10), h.replace(minute=11), h.replace(minute=12), h),
             (3, 2, 1, h, h, h, h), (4, 2, 2, h.replace(minute=20), None, None, None), (5, 2, 3, None, None, None, None), (6, 2, 2, h.replace(minute=30), None, None, None)]
    visits = spark.createDataFrame(visit, "id long, service_id long, route_stop_id long, arrivaltime timestamp_ntz, departuretime timestamp_ntz, "
                                          "stop_arrival_hour timestamp_ntz, stop_departure_hour timestamp_ntz")
    assert [tuple(r) for r in operations.leg_travel_times(visits).collect()] == [(1, 2, 8, 2, 900.0, 720.0, 180.0)]
