"""Resolve equivalent columns whose names differ across services and layouts."""

from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import parse_date, parse_timestamp
from curbline.functions.values import quoted_col, quoted
from curbline.layouts import PLACE_COLUMNS
from curbline.operators.frames import union_all

# Column name patterns for each logical field. Matching is case-insensitive and * is a wildcard.
REQUEST = ("request_datetime",)
ON_SCENE = ("on_scene_datetime",)
PICKUP = ("*pickup_datetime",)
DROPOFF = ("*dropoff_datetime",)
PICKUP_ZONE = ("pulocationid",)
DROPOFF_ZONE = ("dolocationid",)
MILES = ("trip_miles", "trip_distance")
FARE = ("base_passenger_fare", "fare_amount", "fare_amt")

TRIP_DAYS_INPUTS = (*PICKUP, *REQUEST, *DROPOFF, *MILES)


def matching_columns(trips: DataFrame, patterns: Sequence[str]) -> list[str]:
    """Return the column names that match any pattern, in schema order."""
    return [
        column
        for column in trips.columns
        if any(fnmatchcase(column.lower(), pattern.lower()) for pattern in patterns)
    ]


def select_columns(trips: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Select the source metadata columns and the data columns that match any pattern."""
    return trips.select(
        *map(quoted, matching_columns(trips, [*patterns, *PLACE_COLUMNS]))
    )


def find_column(trips: DataFrame, patterns: Sequence[str]) -> tuple[Column, str]:
    """Return the single matching column and its data type, or an untyped null if none matches."""
    matches = matching_columns(trips, patterns)
    if len(matches) > 1:
        raise ValueError(f"columns {matches} all match {list(patterns)}")
    return (
        (quoted_col(matches[0]), dict(trips.dtypes)[matches[0]])
        if matches
        else (F.lit(None), "void")
    )


def date_column(trips: DataFrame, patterns: Sequence[str]) -> Column:
    """Return the stored date of the matching time column, parsing it if it is a string."""
    column, source_type = find_column(trips, patterns)
    return (
        parse_date(column)
        if source_type == "string"
        else _cast_time(column, source_type, "date")
    )


def timestamp_column(trips: DataFrame, patterns: Sequence[str]) -> Column:
    """Return the matching time column as a wall-clock timestamp, parsing it if it is a string."""
    column, source_type = find_column(trips, patterns)
    return (
        parse_timestamp(column)
        if source_type == "string"
        else _cast_time(column, source_type, "timestamp_ntz")
    )


def numeric_column(
    trips: DataFrame, patterns: Sequence[str], target_type: str = "double"
) -> Column:
    """Cast the matching column to ``target_type``, returning null if it is missing or the cast fails."""
    return find_column(trips, patterns)[0].try_cast(target_type)


def _cast_time(column: Column, source_type: str, target_type: str) -> Column:
    """Cast to a date or timestamp. Publishers store all-null columns as ``int``, which cannot be cast directly."""
    return (F.lit(None) if source_type == "int" else column).cast(target_type)


def trip_days(layouts: DataFrame | Iterable[DataFrame]) -> DataFrame:
    """Union trips from any layouts into one narrow table for the calendar operators.

    Returns the available source metadata columns, the ``pickup``, ``request`` and ``dropoff`` dates, and
    ``miles``. Fields missing from a layout are null.
    """
    return union_all(
        trips.select(
            *[name for name in PLACE_COLUMNS if name in trips.columns],
            date_column(trips, PICKUP).alias("pickup"),
            date_column(trips, REQUEST).alias("request"),
            date_column(trips, DROPOFF).alias("dropoff"),
            numeric_column(trips, MILES).alias("miles"),
        )
        for trips in ([layouts] if isinstance(layouts, DataFrame) else layouts)
    )


def unify_trips(layouts: Iterable[DataFrame]) -> DataFrame:
    """Union trips from any services and layouts into one table of times, zones, miles and fare, keeping all rows."""
    return union_all(
        trips.select(
            "service",
            "source_year",
            F.year(timestamp_column(trips, PICKUP)).alias("pickup_year"),
            timestamp_column(trips, PICKUP).alias("pickup_at"),
            timestamp_column(trips, DROPOFF).alias("dropoff_at"),
            numeric_column(trips, PICKUP_ZONE, "bigint").alias("pickup_zone"),
            numeric_column(trips, DROPOFF_ZONE, "bigint").alias("dropoff_zone"),
            numeric_column(trips, MILES).alias("miles"),
            numeric_column(trips, FARE).alias("fare"),
        )
        for trips in layouts
    )
