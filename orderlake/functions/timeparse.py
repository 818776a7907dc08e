"""Parsing of ISO-8601 event times into UTC instants.

Event times arrive as text.  A value parses when it has the shape
``yyyy-MM-dd[T| ]HH:mm:ss[.fraction][Z|+hh:mm|-hh:mm]`` and names a real
calendar instant; a missing offset means UTC.  The result is a
``timestamp_ntz`` holding the UTC wall-clock time, so it does not depend on
the session time zone.  Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, time of day with optional fraction, optional zone suffix
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"
)
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_instant(text: Column) -> Column:
    """UTC ``timestamp_ntz`` of an ISO-8601 string, or null if it does not parse."""
    date_part = F.regexp_extract(text, ISO_INSTANT_PATTERN, 1)
    time_part = F.regexp_extract(text, ISO_INSTANT_PATTERN, 2)
    zone = F.regexp_extract(text, ISO_INSTANT_PATTERN, 3)
    local = F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz")
    zone_hours = F.substring(zone, 2, 2).try_cast("int")
    zone_minutes = F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = (
        F.when((zone == "") | (zone == "Z"), F.lit(0))
        .when((zone_hours <= 23) & (zone_minutes <= 59), sign * (zone_hours * 60 + zone_minutes))
    )
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN) & offset_minutes.isNotNull(),
        F.timestamp_add("MINUTE", -offset_minutes, local),
    )


def parse_date_key(text: Column) -> Column:
    """Date written as exactly ``yyyy-MM-dd`` naming a real day, else null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_prefix(text: Column) -> Column:
    """The calendar date in the first ten characters of a time string, else null."""
    return parse_date_key(F.substring(text, 1, 10))


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a zoned ``timestamp``, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", start, end)
