"""Declared schemas of the replicated change rows and of the warehouse tables.

Change rows carry the source's columns with flags as 0/1 integers, plus the replication
stamp `datastream_metadata.source_timestamp` in epoch milliseconds.  Warehouse tables hold
the same columns with flags as booleans (true only when the source value is 1).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STAMP = "datastream_metadata.source_timestamp"
META_DDL = "datastream_metadata struct<source_timestamp: bigint>"

# Source columns of each replicated table, in source order.
COLUMNS_DDL: dict[str, str] = {
    "countries": "id bigint, name string, is_available bigint",
    "sites": (
        "id bigint, name string, country_id bigint, promoter_id bigint, shape string, site_status bigint, "
        "site_crosselling bigint, site_type bigint, updated_at timestamp_ntz, created_at timestamp_ntz, "
        "deleted_at timestamp_ntz"
    ),
    "routes": (
        "id bigint, province_id bigint, primary_site bigint, route_code string, title string, pax bigint, "
        "time bigint, distance bigint, status bigint, circular bigint, on_demand bigint, created timestamp_ntz, "
        "modified timestamp_ntz"
    ),
    "route_stops": (
        "id bigint, ag_stop string, route_id bigint, stop_type_id bigint, province_id bigint, "
        "requested_address string, known_title string, title string, description string, notes string, "
        "start_timestamp timestamp_ntz, end_timestamp timestamp_ntz, lat double, lng double, "
        "created timestamp_ntz, modified timestamp_ntz"
    ),
    "track_stops": (
        "id bigint, track_id bigint, stop_id bigint, ag_stop bigint, stop_type_id bigint, province_id bigint, "
        "name string, passenger_notice string, lat double, lng double, time int, seconds_until_arrival bigint, "
        "seconds_until_departure bigint"
    ),
    "services": (
        "id bigint, route_id bigint, track_id bigint, plan_id bigint, vehicle bigint, provider bigint, "
        "timestamp timestamp_ntz, arrival_address string, arrival_timestamp timestamp_ntz, "
        "departure_address string, departure_timestamp timestamp_ntz, pax bigint, "
        "reported_departure_timestamp timestamp_ntz, reported_arrival_timestamp timestamp_ntz, status bigint, "
        "status_info string, error_type bigint, error_description string, return bigint, "
        "tracking_quality bigint, tracking_lost bigint, created timestamp_ntz, modified timestamp_ntz, "
        "with_incidents bigint, incident_code_id bigint"
    ),
    "service_assignation": (
        "id bigint, provider bigint, vehicle bigint, driver bigint, service_id bigint, status bigint, "
        "created timestamp_ntz, modified timestamp_ntz"
    ),
    "traffic_control_incidents": (
        "id bigint, service_id bigint, traffic_control_incident_code bigint, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "ontime": (
        "id bigint, service_id bigint, mode string, stop_id bigint, arrivaltime timestamp_ntz, "
        "departuretime timestamp_ntz, status string, bypassed bigint, arrivallat string, arrivallng string, "
        "arrivaldistance string, departurelat string, departurelng string, departuredistance string, "
        "stop_arrival_hour int, stop_departure_hour int, stop_address string, stop_title string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "bookings": (
        "id bigint, user_id bigint, route_id bigint, route_rate bigint, route_stop_id bigint, "
        "route_stop_destination_id bigint, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz, "
        "financiation bigint, accept_financiation bigint, status bigint, price bigint, credits double, "
        "created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "ticket_consumptions": (
        "id bigint, booking_id bigint, service_id bigint, timestamp timestamp_ntz, error bigint, message string, "
        "lat double, lng double, route_stop_id bigint, distance_route_stop double, created timestamp_ntz"
    ),
    "tracking": (
        "id bigint, service_id bigint, driver_id bigint, vehicle_id bigint, lat double, lng double, "
        "timestamp timestamp_ntz, created timestamp_ntz"
    ),
    "routes_rates_user_plans": "id bigint, user_plan_id bigint, routes_rate_id bigint, status bigint, created timestamp_ntz",
    "tickets": (
        "id bigint, ticket_consumption_id bigint, route_id bigint, user_plan_id bigint, route_rate_user_plan_id bigint, "
        "created timestamp_ntz"
    ),
}

# 0/1 integer columns that the warehouse stores as booleans.
FLAGS: dict[str, tuple[str, ...]] = {
    "countries": ("is_available",),
    "sites": ("site_crosselling",),
    "routes": ("circular", "on_demand"),
    "route_stops": (),
    "track_stops": (),
    "services": ("return", "tracking_lost", "with_incidents"),
    "service_assignation": (),
    "traffic_control_incidents": (),
    "ontime": ("bypassed",),
    "bookings": ("financiation", "accept_financiation"),
    "ticket_consumptions": ("error",),
    "tracking": (),
    "routes_rates_user_plans": (),
    "tickets": (),
}

# Plain lookup files (not change captures).
LOOKUP_DDL: dict[str, str] = {
    "city_coordinates": "city string, west double, south double, east double, north double",
    "holiday": "city string, date date, description string",
}

CHANGE_TABLES = tuple(COLUMNS_DDL)


def change_schema(table: str) -> StructType:
    """Schema of the change rows of `table`: source columns plus the replication stamp."""
    return StructType.fromDDL(f"{COLUMNS_DDL[table]}, {META_DDL}")


def columns_of(table: str) -> list[str]:
    """Source column names of `table`, in order (the column lists hold only flat types)."""
    return [part.strip().split(" ")[0] for part in COLUMNS_DDL[table].split(",")]


def lookup_schema(name: str) -> StructType:
    return StructType.fromDDL(LOOKUP_DDL[name])
