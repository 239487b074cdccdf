"""Scalar column helpers: time arithmetic, calendar parts, JSON flags and ratios.

All helpers work on `timestamp_ntz` wall-clock values and never depend on the session time
zone, so results are the same on any cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def minute_index(ts: str | Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock timestamp (minute truncated)."""
    t = _c(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 1440
            + F.hour(t).cast("bigint") * 60 + F.minute(t).cast("bigint"))


def minute_diff(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from `start` to `end` (10:00:50 to 10:01:10 is 1)."""
    return minute_index(end) - minute_index(start)


def wall_clock(at: datetime) -> Column:
    """A constant to compare with wall-clock columns, the same in every session time zone."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def day_diff(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of `start` to the date of `end`."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def at_seconds_of_day(day_of: str | Column, seconds: str | Column) -> Column:
    """The date of `day_of` plus `seconds` since midnight, as `timestamp_ntz` (NULL if either is)."""
    midnight = F.to_date(_c(day_of)).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _c(seconds).cast("bigint"), midnight)


def season_of_year(ts: str | Column) -> Column:
    """Meteorological season of the timestamp's month: Dec-Feb winter, then spring, summer, autumn."""
    m = F.month(_c(ts))
    return (F.when(m.isin(12, 1, 2), "winter")
            .when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .when(m.isin(9, 10, 11), "autumn"))


def year_month(ts: str | Column) -> Column:
    """'yyyy-MM' label of a timestamp or date."""
    return F.date_format(_c(ts), "yyyy-MM")


def json_true(json_text: str | Column, key: str) -> Column:
    """1 if the top-level `key` of a JSON object is true (boolean or the string 'true'), else 0, also for invalid JSON."""
    text = _c(json_text)
    value = F.try_variant_get(F.try_parse_json(text), f"$.{key}", "string")
    # The parser stops after the first value, so what follows an object is checked here.
    return F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$") & (value == F.lit("true")), F.lit(1)).otherwise(F.lit(0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def indicator(cond: Column) -> Column:
    """1 when `cond` is true, 0 otherwise (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def contains_code(codes_text: str | Column, code: int, exact: bool = False) -> Column:
    """Whether a comma-joined code text holds `code`.

    By default this is a substring test, as the historical feature definitions match codes (so 11 also
    matches 110 and 211); `exact=True` compares whole codes.
    """
    t = _c(codes_text)
    if exact:
        return F.coalesce(F.array_contains(F.split(t, ","), F.lit(str(code))), F.lit(False))
    return F.coalesce(t.contains(str(code)), F.lit(False))
