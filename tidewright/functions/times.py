"""Parsing, formatting and arithmetic for UTC timestamps."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    rlike,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tidewright.functions.numbers import column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Output formats.
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
ISO_OFFSET_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
ISO_ZULU_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
LABEL_MINUTES_FORMAT = "yyyy-MM-dd HH:mm 'UTC'"
LABEL_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

# Accepted input formats. Spark's cast is far more lenient (a bare year, padding, zone names), so the regex
# validates the format and the cast only checks that the date exists.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
REQUEST_TIME_PATTERN = rf"{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?{_ZONE_PATTERN}?)?"
GRID_TIME_PATTERN = rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\dZ"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(dt).isoformat()).cast("timestamp")


def parse_request_time(text: Column | str) -> Column:
    """Parse an ISO 8601 date or date-time, defaulting to UTC if it has no offset. Malformed input yields null."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    return when(
        rlike(text, lit(rf"\A{REQUEST_TIME_PATTERN}\z")),
        with_seconds.try_cast("timestamp"),
    )


def format_iso_time(time: Column | str) -> Column:
    """Format ``time`` as ISO 8601 with ``+00:00``, including microseconds only when they are non-zero."""
    is_whole_second = unix_micros(time) % 1_000_000 == 0
    return when(is_whole_second, date_format(time, ISO_OFFSET_FORMAT)).otherwise(
        date_format(time, ISO_OFFSET_MICROS_FORMAT)
    )


def epoch_hour(time: Column | str) -> Column:
    """Convert ``time`` to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(time) / SECONDS_PER_HOUR)


def epoch_hour_range(start: Column | str, end: Column | str) -> Column:
    """Return the array of epoch hours from ``start`` to ``end``, inclusive."""
    return sequence(epoch_hour(start), epoch_hour(end))


def epoch_hour_to_timestamp(hour: Column | str) -> Column:
    """Convert an epoch hour to a timestamp. This is the inverse of :func:`epoch_hour`."""
    return timestamp_seconds(column(hour).cast("long") * SECONDS_PER_HOUR)


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    return epoch_hour_to_timestamp(epoch_hour(time))


def is_multiple_of_hours(time: Column | str, hours: int = 1) -> Column:
    """Check whether ``time`` falls on a multiple of ``hours``, such as UTC midnight for ``hours=24``."""
    return unix_micros(time) % (hours * MICROS_PER_HOUR) == 0


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to ``time``."""
    return timestamp_micros(unix_micros(time) + hours * MICROS_PER_HOUR)


def add_minutes(time: Column | str, minutes: int) -> Column:
    """Add a whole number of minutes to ``time``."""
    return timestamp_micros(unix_micros(time) + minutes * MICROS_PER_MINUTE)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_MINUTE


def abs_diff_micros(left: Column | str, right: Column | str) -> Column:
    """Return the absolute difference between two timestamps in microseconds."""
    return F.abs(unix_micros(left) - unix_micros(right))


def window_around(time: Column | str, minutes: int) -> dict[str, Column]:
    """Return inclusive ``window_start`` and ``window_end`` bounds, ``minutes`` before and after ``time``."""
    return {
        "window_start": add_minutes(time, -minutes),
        "window_end": add_minutes(time, minutes),
    }


def is_in_timestamps(time_col: str, micros: Collection[int]) -> Column:
    """Check whether ``time_col`` is in the given epoch microseconds, adding a range filter for Parquet pushdown."""
    if not micros:
        return lit(False)
    range_filter = f"{time_col} BETWEEN timestamp_micros({min(micros)}) AND timestamp_micros({max(micros)})"
    return expr(
        f"{range_filter} AND unix_micros({time_col}) IN ({', '.join(map(str, sorted(micros)))})"
    )
