"""Date and time expressions that are independent of the session time zone.

Business timestamps are store-local ``timestamp_ntz`` values and are never converted. Load timestamps are instants.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def min_valid_from() -> Column:
    """Return the ``valid_from`` of a key's first version, early enough to match facts older than its first record."""
    return timestamp_ntz_literal(datetime(1900, 1, 1))


def max_valid_to() -> Column:
    """Return the open-ended ``valid_to`` used for current versions."""
    return timestamp_ntz_literal(datetime(9999, 12, 31))


def clock_seconds(time: Column) -> Column:
    """Return the whole seconds from 0001-01-01 to a store-local timestamp."""
    return (time - timestamp_ntz_literal(datetime.min)).cast("bigint")


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a store-local timestamp."""
    return F.floor(clock_seconds(time) / width.total_seconds())


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes between two store-local timestamps, truncating each to the minute first."""
    minute = timedelta(minutes=1)
    return time_bucket(end, minute) - time_bucket(start, minute)


def seconds_since(instant: Column, now: datetime) -> Column:
    """Return the seconds from a load timestamp to ``now``, negative if the timestamp is after ``now``."""
    return (F.unix_micros(F.lit(now)) - F.unix_micros(instant)) / 1e6


def to_local_date(time: str) -> Column:
    """Return the calendar date of a store-local timestamp column."""
    return F.col(time).cast("date")


def hour_start(time: Column) -> Column:
    """Truncate a store-local timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return (
        F.year(date_col).cast("bigint") * 10000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def in_month(date_col: Column, month: str) -> Column:
    """Check whether a date falls in ``month`` (yyyy-MM), using a range predicate to enable data skipping."""
    month_start = F.lit(date.fromisoformat(f"{month}-01"))
    return date_col.between(month_start, F.last_day(month_start))


def in_last_days(date_col: Column, days: int, end_date: date | None) -> Column:
    """Check whether a date falls in the window of ``days`` days ending on ``end_date``, inclusive."""
    window_end = F.lit(end_date).cast("date")
    return date_col.between(F.date_sub(window_end, days - 1), window_end)
