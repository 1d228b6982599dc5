"""Date helpers for epoch seconds and timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The operational database stores times as 32-bit epoch seconds. Out-of-range values,
# such as -1 or a time in milliseconds, are invalid and map to no date.
MAX_EPOCH_SECOND = 2**31 - 1

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def is_valid_time(seconds_col: str) -> Column:
    """Return whether epoch seconds are in the valid range. Supports predicate pushdown."""
    return F.expr(f"{seconds_col} BETWEEN 0 AND {MAX_EPOCH_SECOND}")


def epoch_day(seconds_col: str, utc_offset: timedelta = timedelta(0)) -> Column:
    """Convert epoch seconds to a date at a fixed UTC offset, or null if out of range."""
    return F.when(
        is_valid_time(seconds_col),
        _epoch_seconds_to_date(f"{seconds_col} + {int(utc_offset.total_seconds())}"),
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return _epoch_seconds_to_date(f"unix_seconds({timestamp_col})")


def within_days(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Return whether a timestamp is in an inclusive UTC date range. Supports predicate pushdown."""
    timestamp = F.col(timestamp_col)
    return (timestamp >= start_of_day(start_date)) & (
        timestamp < start_of_day(end_date + ONE_DAY)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def date_to_epoch_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - EPOCH.date()).days * SECONDS_PER_DAY


def from_micros(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def format_display_date(day: date) -> str:
    """Format a date for the report, e.g. ``09 Mar 2024``, regardless of locale."""
    return f"{day.day:02d} {MONTH_NAMES[day.month - 1]} {day.year}"


def _epoch_seconds_to_date(seconds_expr: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(({seconds_expr}) / {SECONDS_PER_DAY})))"
    )
