"""Date and time arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` interpret these values in the
session time zone, which shifts them around DST transitions. These expressions avoid that.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Scheduled times for reporting on the previous day and loading it into the report table.
REPORT_TIME = timedelta(hours=11)
LOAD_TIME = timedelta(hours=23)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval(duration: timedelta) -> Column:
    """Return ``duration`` as a day-time interval literal."""
    return F.expr(f"INTERVAL {duration.total_seconds():f} SECONDS")


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to midnight."""
    return F.to_date(timestamp).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (_to_column(end) - _to_column(start)).cast("long")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration.total_seconds():.0f} seconds"


def time_window_start(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Return the start of the window containing ``time``, using fast integer arithmetic.

    Spark allows only one time window per projection and drops rows with a null time. With a
    ``slide``, windows overlap and a row is emitted once for each window that contains it.
    """
    return F.window(
        "time", format_duration(duration), format_duration(slide or duration)
    )["start"]


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a whole-second ``timestamp``, the type watermarks need."""
    return F.timestamp_seconds(seconds_between(_epoch(), timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of :func:`to_instant`."""
    return _epoch() + interval(SECOND) * F.unix_seconds(instant)


def to_local_date(instant: Column | str, time_zone: str) -> Column:
    """Return the date in ``time_zone``, using the UTC offset in effect at ``instant``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(instant, time_zone))
    return F.date_from_unix_date(
        F.floor(local_seconds / DAY.total_seconds()).cast("int")
    )


def missed_cutoff(cutoff_time: timedelta) -> Column:
    """Check whether a log row was loaded at or after ``cutoff_time`` on the day after its event."""
    return F.col("loaded_at") >= start_of_day("time") + interval(DAY + cutoff_time)


def arrived_within(max_delay: timedelta) -> Column:
    """Check whether ingestion delay is between 0 and ``max_delay``. False if ``time`` is null."""
    is_on_time = F.col("loaded_at").between(
        F.col("time"), F.col("time") + interval(max_delay)
    )
    return F.col("time").isNotNull() & is_on_time
