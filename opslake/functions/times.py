"""Timestamp parsing for the feeds' formats, and date arithmetic in UTC.

Unparseable values become null. All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from opslake.functions.numbers import floor_divide

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Start of each year in microseconds since the Unix epoch.
_YEAR_1_MICROS = -62_135_596_800 * MICROS_PER_SECOND
_YEAR_1601_MICROS = -11_644_473_600 * MICROS_PER_SECOND
_YEAR_10000_MICROS = 253_402_300_800 * MICROS_PER_SECOND

_SPREADSHEET_EPOCH = date(1899, 12, 30)

# Capture groups: (1) date with optional time, (2) optional UTC offset.
_ISO_8601_PATTERN = r"\A(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?\z"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def start_of_day(dt: datetime) -> datetime:
    """Truncate a datetime to the start of its UTC day."""
    return to_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(to_utc(dt))


def days_before(dt: datetime, days: int) -> Column:
    """Return a timestamp literal ``days`` 24-hour periods before ``dt``."""
    return timestamp_literal(to_utc(dt) - timedelta(days=days))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from start to end, negative if end precedes start."""
    return F.unix_micros(end) - F.unix_micros(start)


def hour_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from start to end: 10:59 to 11:01 counts as one."""
    start_hour, end_hour = (
        floor_divide(F.unix_micros(ts), MICROS_PER_HOUR) for ts in (start, end)
    )
    return end_hour - start_hour


def from_epoch(epoch_time: Column, unit_micros: int) -> Column:
    """Convert Unix time in the given unit to a timestamp, or null outside years 1 to 9999."""
    in_range = epoch_time.between(
        _YEAR_1_MICROS // unit_micros, _YEAR_10000_MICROS // unit_micros - 1
    )
    return F.when(in_range, F.timestamp_micros(epoch_time * unit_micros))


def from_ticks(text: Column) -> Column:
    """Parse a Windows FILETIME (100 ns ticks since 1601).

    Non-positive values and the out-of-range 'never' sentinel return null.
    """
    ticks = text.try_cast("bigint")
    in_range = ticks.between(1, (_YEAR_10000_MICROS - _YEAR_1601_MICROS) * 10 - 1)
    return F.when(
        in_range, F.timestamp_micros(floor_divide(ticks, 10) + _YEAR_1601_MICROS)
    )


def from_generalized_time(text: Column) -> Column:
    """A directory time such as ``20240131093000.0Z``."""
    return F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss[.SSSSSS]XX"))


def from_iso(text: Column) -> Column:
    """Parse ISO 8601 with a ``T`` or space separator and optional fractional seconds.

    Values without an offset are interpreted as UTC.
    """
    local_time = F.regexp_extract(text, _ISO_8601_PATTERN, 1)
    padding = F.substr(F.lit("0000-00-00T00:00:00"), F.length(local_time) + 1)
    offset = F.regexp_extract(text, _ISO_8601_PATTERN, 2)
    normalized = F.concat(
        local_time, padding, F.when(offset == "", "Z").otherwise(offset)
    )
    return F.when(local_time != "", normalized.try_cast("timestamp"))


def from_report_time(text: Column) -> Column:
    """Parse a whole-second UTC timestamp, either year-first or like ``31/1/2024 9:30:00``."""
    utc_text = F.concat(text, F.lit("Z"))
    is_year_first = text.rlike(r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\z")
    is_day_first = text.rlike(r"\A\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?\z")
    return F.when(is_year_first, utc_text.try_cast("timestamp")).when(
        is_day_first, F.try_to_timestamp(utc_text, F.lit("d/M/yyyy H:m:sX"))
    )


def from_sheet_date(text: Column) -> Column:
    """Parse a spreadsheet date: year-first (time ignored), ``1/31/2024`` or a serial number."""
    is_year_first = text.rlike(r"\A\d{4}-\d\d-\d\d(?:\z|[T ]\d\d?:\d\d)")
    is_month_first = text.rlike(r"\A\d\d?/\d\d?/\d{4}\z")
    is_serial_date = text.rlike(r"\A\d{5}\z")
    return (
        F.when(is_year_first, F.substring(text, 1, 10).try_cast("date"))
        .when(is_month_first, F.try_to_date(text, "M/d/yyyy"))
        .when(
            is_serial_date, F.date_add(F.lit(_SPREADSHEET_EPOCH), text.try_cast("int"))
        )
    )
