"""Hand-built cases for the fact models: punctuality rules, fan-out, repeat boardings, overnight
stops and incident matching.  All rows are made up for the tests."""

import datetime as dt

import pytest

from fleetpulse.config import ModelConfig
from fleetpulse.jobs import ModelChain
from fleetpulse.sources.tables import Tables
from tests.tables_builder import write_tables

D = dt.datetime


def _base(services, ontime, route_stops, assignations=(), incidents=(), bookings=(), boardings=()):
    return {
        "countries": [{"id": 73, "name": "Uno", "is_available": 1}, {"id": 74, "name": "Dos", "is_available": 1}],
        "sites": [{"id": 1, "name": "S1", "country_id": 73}, {"id": 2, "name": "S2", "country_id": 74}],
        "routes": [{"id": 10, "primary_site": 1, "circular": 0}, {"id": 20, "primary_site": 2, "circular": None}],
        "route_stops": route_stops, "services": services, "ontime": ontime,
        "service_assignation": list(assignations), "traffic_control_incidents": list(incidents),
        "bookings": list(bookings), "ticket_consumptions": list(boardings),
        "city_coordinates": [{"city": "Uno", "west": 1.0, "south": 41.0, "east": 2.0, "north": 42.0}],
    }


def _stops(route, ids_types):
    return [{"id": i, "route_id": route, "stop_type_id": t, "lat": 41.5, "lng": 1.5} for i, t in ids_types]


def _service(sid, route, dep):
    return {"id": sid, "route_id": route, "timestamp": D(dep.year, dep.month, dep.day), "departure_timestamp": dep,
            "status": 40}


def _visit(vid, sid, stop, planned_s, arrival, departure=None):
    return {"id": vid, "service_id": sid, "mode": "route", "stop_id": stop, "stop_departure_hour": planned_s,
            "stop_arrival_hour": planned_s, "arrivaltime": arrival, "departuretime": departure or arrival, "bypassed": 0}


CFG = ModelConfig(countries=(73, 74))


def _stops_of(spark, tables, cfg=CFG):
    return ModelChain(spark, write_tables(spark, tables), cfg, materialize=False).service_stops


def test_punctuality_truth_table(spark):
    dep = D(2023, 6, 1, 8, 0)
    tables = _base(
        services=[_service(1, 10, dep), _service(2, 20, dep)],
        route_stops=_stops(10, [(101, 1), (102, 2), (103, 3)]) + _stops(20, [(201, 1), (203, 3)]),
        ontime=[
            _visit(1, 1, 101, 8 * 3600, D(2023, 6, 1, 8, 4)),                          # pickup 4 late: on time
            _visit(2, 1, 102, 8 * 3600, D(2023, 6, 1, 8, 5)),                          # pickup 5 late: late
            _visit(3, 1, 103, 8 * 3600, D(2023, 6, 1, 7, 57), D(2023, 6, 1, 7, 59)),   # destination early: on time
            _visit(4, 1, 101, 9 * 3600, D(2023, 6, 1, 8, 57), D(2023, 6, 1, 8, 59)),   # pickup leaving early: late
            _visit(5, 2, 201, 8 * 3600, D(2023, 6, 1, 9, 0)),                          # no limit, pickup: on time
            _visit(6, 2, 203, 8 * 3600, D(2023, 6, 1, 9, 0)),                          # no limit, destination: NULL
        ])
    got = {r.ontime_id: (r.mins_delay, r.is_stop_on_time) for r in _stops_of(spark, tables).collect()}
    assert got == {1: (4, 1), 2: (5, 0), 3: (-3, 1), 4: (-3, 0), 5: (60, 1), 6: (60, None)}


def test_fan_out_repeat_boarding_and_overnight(spark):
    dep = D(2023, 6, 1, 23, 50)
    tables = _base(
        services=[_service(1, 10, dep)],
        route_stops=_stops(10, [(101, 1), (103, 3)]),
        ontime=[_visit(1, 1, 103, 600, D(2023, 6, 2, 0, 10))],
        assignations=[{"id": 1, "service_id": 1, "driver": 7, "status": 1},
                      {"id": 2, "service_id": 1, "driver": 8, "status": 2}],
        bookings=[{"id": 50, "route_id": 10, "route_stop_id": 101, "status": 1,
                   "start_timestamp": D(2023, 5, 1), "end_timestamp": D(2023, 7, 1)}],
        boardings=[{"id": 900, "booking_id": 50, "service_id": 1, "error": 0, "route_stop_id": 101,
                    "distance_route_stop": 20.0},
                   {"id": 901, "booking_id": 50, "service_id": 1, "error": None, "route_stop_id": 101,
                    "distance_route_stop": 500.0}])
    chain = ModelChain(spark, write_tables(spark, tables), CFG, materialize=False)
    facts = chain.service_facts.collect()
    assert len(facts) == 2 and {f.passengers_expected for f in facts} == {2}
    assert chain.stop_visits.count() == 2
    stops = chain.service_stops.collect()
    assert len(stops) == 4
    assert {s.mins_delay for s in stops} == {1440}  # the planned time lands on the departure's date
    assert chain.passenger_list.count() == 2


def test_incident_codes_substring_versus_equality(spark):
    dep = D(2023, 6, 1, 8, 0)
    tables = _base(
        services=[_service(1, 10, dep), _service(2, 10, dep)],
        route_stops=_stops(10, [(101, 1)]), ontime=[],
        incidents=[{"id": 1, "service_id": 1, "traffic_control_incident_code": 110},
                   {"id": 2, "service_id": 2, "traffic_control_incident_code": 11},
                   {"id": 3, "service_id": None, "traffic_control_incident_code": 11}],
        bookings=[{"id": 50, "route_id": 10, "status": 1, "start_timestamp": D(2023, 5, 1),
                   "end_timestamp": D(2023, 7, 1)}])
    chain = ModelChain(spark, write_tables(spark, tables), CFG, materialize=False)
    assert sorted(r.service_id for r in chain.passenger_list.collect()) == [1]
    assert chain.service_facts.count() == 0
    exact = ModelChain(spark, write_tables(spark, tables), ModelConfig(countries=(73, 74), exact_incident_match=True),
                       materialize=False)
    assert [r.id for r in exact.service_facts.collect()] == [1]


def test_current_rows_take_the_latest_stamp(spark):
    dep = D(2023, 6, 1, 8, 0)
    tables = _base(services=[dict(_service(1, 10, dep), status=20, _stamp=2), dict(_service(1, 10, dep), _stamp=5),
                             dict(_service(1, 10, dep), status=-40, _stamp=3)],
                   route_stops=_stops(10, [(101, 1)]), ontime=[])
    t = Tables(spark, write_tables(spark, tables))
    assert [r.status for r in t.current("services", ["status"]).collect()] == [40]
