"""Wall-clock date and timestamp expressions.

Trip timestamps have no time zone. Several built-in functions (``date_trunc``, ``date_format``, ``timestampdiff``,
``unix_timestamp``) first convert them to the session time zone, which shifts values that fall in a daylight saving
gap. These expressions avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names used in reports, in ``dayofweek`` order.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date(text: Column) -> Column:
    """Parse the text before the first space as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}( |\z)"),
        F.substring(text, 1, 10).try_cast("date"),
    )


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def weekday_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.dayofweek(day) - 1)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``, which must be at most 100 days apart."""
    return ((end - start) * MICROS_PER_SECOND).cast("bigint")


def window_start(timestamp: Column | str, duration: str) -> Column:
    """Round a timestamp down to a multiple of ``duration``, such as ``"1 hour"``.

    This uses a tumbling window, so Spark allows only one per projection and drops rows with a null timestamp.
    """
    return F.window(timestamp, duration)["start"]
