"""Build the daily report, its individual time series and its summaries.

``days`` is the narrow DataFrame returned by ``roles.trip_days``. ``keys`` are additional grouping columns, such as
``source_year`` or ``service``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import weekday_name
from curbline.functions.values import finite_or_null
from curbline.operators import roles

# The seven columns of a saved daily report, in file order.
REPORT_SCHEMA = """week string, week_number int, pickup date, trip_count bigint, request_count bigint,
    drop_count bigint, average_miles double"""

TOTALS_SCHEMA = """day date, pickups bigint, requests bigint, dropoffs bigint, measured_trips bigint,
    measured_miles double"""

EVENTS = {
    "request": roles.REQUEST,
    "on_scene": roles.ON_SCENE,
    "pickup": roles.PICKUP,
    "dropoff": roles.DROPOFF,
}

_TOTALS = ("pickups", "requests", "dropoffs", "measured_trips", "measured_miles")


def daily_report(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute pickups, requests, drop-offs and mean miles for each day with a pickup, in one scan without joins.

    Each event is counted on its own date. A metric is null if the day has no requests, drop-offs or finite miles.
    """
    return report_from_totals(day_totals(days, keys), keys)


def day_totals(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the report's additive totals, which ``merge_day_totals`` can combine. Undated events have a null ``day``.

    A trip's three dates nearly always match, so trips are pre-aggregated by those dates. Each trip then costs
    one hash lookup, and only the few aggregated rows are unpivoted into one row per event.
    """
    aggregated = days.groupBy(*keys, "pickup", "request", "dropoff").agg(
        F.count("*").alias("trips"),
        F.count(finite_or_null("miles")).alias("measured_trips"),
        F.sum(finite_or_null("miles")).alias("measured_miles"),
    )
    return merge_day_totals(_explode_event_days(aggregated, keys), keys)


def _explode_event_days(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    events = F.expr("""stack(3,
            pickup, trips, NULL, NULL, measured_trips, measured_miles,
            request, NULL, trips, NULL, NULL, NULL,
            dropoff, NULL, NULL, trips, NULL, NULL)""")
    return trips.select(*keys, events.alias("day", *_TOTALS))


def merge_day_totals(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum partial daily totals by ``keys`` and day."""
    return totals.groupBy(*keys, "day").agg(
        *[F.sum(name).alias(name) for name in _TOTALS]
    )


def report_from_totals(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert daily totals to report rows with ``keys`` and the ``REPORT_SCHEMA`` columns."""
    day = F.col("day")
    return totals.filter(day.isNotNull() & (F.col("pickups") > 0)).select(
        *keys,
        weekday_name(day).alias("week"),
        F.dayofweek(day).alias("week_number"),
        day.alias("pickup"),
        F.col("pickups").alias("trip_count"),
        F.col("requests").alias("request_count"),
        F.col("dropoffs").alias("drop_count"),
        F.try_divide("measured_miles", "measured_trips").alias("average_miles"),
    )


def count_per_day(
    days: DataFrame,
    event: str = "pickup",
    output_col: str = "trip_count",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences of ``event`` per date. The date column is always named ``pickup``."""
    counts = days.groupBy(*keys, F.col(event).alias("pickup")).agg(
        F.count(event).alias(output_col)
    )
    return counts.filter(F.col(output_col) > 0)


def miles_per_day(days: DataFrame) -> DataFrame:
    """Compute pickups and mean finite miles per day. Undated trips form a separate row with zero pickups."""
    return days.groupBy("pickup").agg(
        F.count("pickup").alias("pickup_total"),
        F.avg(finite_or_null("miles")).alias("average_miles"),
    )


def series_from_totals(totals: DataFrame) -> list[DataFrame]:
    """Split totals into pickup, request, drop-off and mean miles series, each omitting days with no value."""
    measures = {
        "trip_count": F.col("pickups"),
        "request_count": F.col("requests"),
        "drop_count": F.col("dropoffs"),
        "average_miles": F.try_divide("measured_miles", "measured_trips"),
    }
    dated = totals.filter(F.col("day").isNotNull()).withColumnRenamed("day", "pickup")
    return [
        dated.filter(value.isNotNull()).select("pickup", value.alias(name))
        for name, value in measures.items()
    ]


def join_daily_series(
    first: DataFrame, *others: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join the other daily series to the first on ``keys`` and date, leaving nulls for missing days.

    Use this to extend a report with series from other tables. Each input must have one row per join key.
    """
    return reduce(
        lambda joined, series: joined.join(series, [*keys, "pickup"], "left"),
        others,
        first,
    )


def event_counts(trips: DataFrame) -> DataFrame:
    """Count requests, on-scene arrivals, pickups and drop-offs per date, including dates without a pickup."""
    aggregated = trips.groupBy(
        *[roles.date_column(trips, role).alias(event) for event, role in EVENTS.items()]
    ).count()
    return (
        aggregated.unpivot("count", list(EVENTS), "event", "event_date")
        .filter(F.col("event_date").isNotNull())
        .groupBy("event", "event_date")
        .agg(F.sum("count").alias("event_count"))
    )


def weekday_means(report: DataFrame) -> DataFrame:
    """Average a report's trips and miles by weekday, Sunday first. All days are weighted equally."""
    return (
        report.groupBy("week", (F.col("week_number") - 1).alias("sort_dow"))
        .agg(
            F.avg("trip_count").alias("trip_count"),
            F.avg("average_miles").alias("average_miles"),
        )
        .orderBy("sort_dow")
    )


def yearly_totals(reports: DataFrame) -> DataFrame:
    """Sum the trips in each yearly report.

    ``year`` comes from the report's earliest date, so a single early outlier can make it differ from ``source_year``.
    """
    return reports.groupBy("source_year").agg(
        F.year(F.min("pickup")).alias("year"), F.sum("trip_count").alias("trip")
    )
