"""Range checks for high-volume trips, used to keep faulty meter readings from distorting metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MILES = 100
MIN_SECONDS = 60
MAX_SECONDS = 10_800
MAX_FARE = 500


def is_plausible_distance() -> Column:
    return (F.col("trip_miles") > 0) & (F.col("trip_miles") <= MAX_MILES)


def is_plausible_duration(min_seconds: int = MIN_SECONDS) -> Column:
    return F.col("trip_time").between(min_seconds, MAX_SECONDS)


def is_plausible_fare() -> Column:
    return (F.col("base_passenger_fare") > 0) & (
        F.col("base_passenger_fare") <= MAX_FARE
    )
