"""Frozen configuration shared by the models.

The values here are the defaults used by the fact and feature models; callers pass their own
`ModelConfig` to change scope, limits or windows.  Nothing reads the wall clock: `as_of`
stands in for "now" so that a rebuild from the same inputs gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone


def epoch_ms(ts: datetime) -> int:
    """Epoch milliseconds of a UTC instant (naive datetimes are read as UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() * 1000)


@dataclass(frozen=True)
class ModelConfig:
    # Services on or after this day are in scope of the past-service models.
    start_date: datetime = datetime(2023, 5, 15)
    # Statuses of finished services (40 done, -50 done with problems).
    past_statuses: tuple[int, ...] = (40, -50)
    # Statuses of planned services (10, 20).
    future_statuses: tuple[int, ...] = (10, 20)
    # Countries in scope, by id.
    countries: tuple[int, ...] = (73,)
    # Incident code that removes a service from the models (11 = force majeure).
    incident_to_exclude: int = 11
    # Delay limit in minutes per country id; countries absent here have no limit.
    delay_limits: tuple[tuple[int, int], ...] = ((73, 5),)
    # A boarding within this many metres of its stop counts as "in place".
    max_distance_to_stop: float = 100.0
    # Length of the trailing history window, in days.
    rolling_window_days: int = 30
    # An assignation changed between this many minutes and 60 before departure is "late".
    assignation_min_minutes: int = 0
    # A route with at most this many distinct drivers counts as continuously assigned.
    max_distinct_drivers_per_route: int = 3
    # Incident codes used by the quality flags.
    incident_driver_bad_behavior: int = 2
    incident_bus_broke_down: int = 3
    incident_no_play_unresponsive: int = 4
    incident_delayed_15: int = 5
    incident_vehicle_in_bad_condition: int = 6
    incident_service_not_performed: int = 7
    # The instant that stands for "now".
    as_of: datetime = datetime(2024, 2, 1)
    # Options that correct known quirks of the historical feature definitions; off keeps them.
    exact_incident_match: bool = False
    fix_route_punctuality: bool = False
    join_operator_continuity_on_country: bool = False

    @property
    def delay_limit_map(self) -> dict[int, int]:
        return dict(self.delay_limits)
