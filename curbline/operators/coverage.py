"""Date coverage checks for trip data. ``days`` is the narrow DataFrame returned by ``roles.trip_days``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.file_names import file_month
from curbline.functions.values import quoted_col
from curbline.operators.roles import date_column
from curbline.services import SERVICES, Service
from curbline.sources.tables import create_small_table


def date_parts(trips: DataFrame, time_column: str) -> DataFrame:
    """Select a typed or string time column with its ``year``, ``month`` and ``day``, null for invalid dates."""
    day = date_column(trips, [time_column])
    return trips.select(
        quoted_col(time_column),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.day(day).alias("day"),
    )


def calendar_histogram(days: DataFrame, keep_undated: bool = True) -> DataFrame:
    """Count trips by month and day of month across all years, in calendar order with undated trips first."""
    filtered_days = days if keep_undated else days.filter(F.col("pickup").isNotNull())
    return (
        filtered_days.groupBy(
            F.month("pickup").alias("month"), F.day("pickup").alias("day")
        )
        .count()
        .orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("day"))
    )


def find_date_gaps(
    days: DataFrame, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Return the date ranges with no trips within each service's year range.

    Gaps are found between consecutive dates that have trips. Sentinel dates just before and after the year range
    detect leading and trailing gaps without building a calendar table.
    """
    date_bounds = create_small_table(
        days.sparkSession,
        [
            (
                service.name,
                date(service.first_year - 1, 12, 31),
                date(service.last_year + 1, 1, 1),
            )
            for service in services
        ],
        "service string, before date, after date",
    )
    covered_dates = (
        days.select("service", "pickup")
        .distinct()
        .join(date_bounds, "service")
        .filter(F.col("pickup").between(F.col("before"), F.col("after")))
        .select("service", "pickup")
        .union(date_bounds.select("service", F.explode(F.array("before", "after"))))
    )
    next_date = F.lead("pickup").over(Window.partitionBy("service").orderBy("pickup"))
    return covered_dates.select(
        "service",
        F.date_add("pickup", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.datediff(next_date, "pickup") - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def count_date_mismatches_by_file(days: DataFrame) -> DataFrame:
    """Count the trips in each monthly file that are undated or fall before or after the month in its name.

    Trips are pre-aggregated by day, so the file name is parsed once per day rather than once per trip.
    """
    file_keys = ["service", "source_year", "source_file"]
    day = F.col("pickup")
    month = file_month(F.col("source_file"))

    def trip_count_if(condition):
        return F.when(condition, F.col("count")).otherwise(0)

    return (
        days.groupBy(*file_keys, day)
        .count()
        .groupBy(*file_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(trip_count_if(day.isNull())).alias("undated_count"),
            F.when(month.isNotNull(), F.sum(trip_count_if(day < month))).alias(
                "before_count"
            ),
            F.when(
                month.isNotNull(), F.sum(trip_count_if(day > F.last_day(month)))
            ).alias("after_count"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
