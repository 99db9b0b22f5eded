"""Demand trends over time. ``trip_days`` is the narrow DataFrame returned by ``roles.trip_days``.

Trips are first aggregated by day, hour or month. Every window function here runs over those aggregates, so
window partition sizes are bounded by the date range regardless of trip volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.plausibility import is_plausible_duration, is_plausible_distance
from curbline.functions.times import month_start, weekday_name
from curbline.functions.windows import moving_sum
from curbline.operators.daily import count_per_day
from curbline.operators.frames import drop_null_rows


def monthly_shares(trip_days: DataFrame) -> DataFrame:
    """Compute each service's monthly trip count, market share and year-over-year growth."""
    month_index = F.year("pickup_month") * 12 + F.month("pickup_month")
    prior_year_window = (
        Window.partitionBy("service").orderBy(month_index).rangeBetween(-12, -12)
    )
    trip_count = F.col("trip_count")
    return (
        trip_days.groupBy("service", month_start(F.col("pickup")).alias("pickup_month"))
        .agg(F.count("pickup").alias("trip_count"))
        .filter(trip_count > 0)
        .withColumns(
            {
                "share": trip_count
                / F.sum(trip_count).over(Window.partitionBy("pickup_month")),
                "growth": trip_count / F.sum(trip_count).over(prior_year_window) - 1,
            }
        )
    )


def volume_rollup(trip_days: DataFrame) -> DataFrame:
    """Count rows and active days by service, year and month, with subtotals.

    ``level`` is the number of those columns that a row is grouped by. It distinguishes a subtotal from the group
    of trips with a null pickup date.
    """
    rollup_columns = ["service", "pickup_year", "pickup_month"]
    return (
        trip_days.groupBy("service", "pickup")
        .count()
        .withColumns(
            {"pickup_year": F.year("pickup"), "pickup_month": F.month("pickup")}
        )
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("count").alias("row_count"),
            F.count_distinct("pickup").alias("active_days"),
        )
        .select("level", *rollup_columns, "row_count", "active_days")
    )


def rolling_trend(
    trip_days: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each service's daily trip count, trailing means and year-to-date total. Missing days count as zero."""
    daily_window = Window.partitionBy("service").orderBy(F.unix_date("pickup"))
    means = {
        f"mean_{size}": moving_sum("trip_count", daily_window, size - 1, 0) / size
        for size in window_sizes
    }
    ytd_window = Window.partitionBy("service", F.year("pickup")).orderBy("pickup")
    return (
        count_per_day(trip_days, keys=["service"])
        .withColumns(means)
        .withColumn("year_to_date", F.sum("trip_count").over(ytd_window))
    )


def busiest_days(
    trip_days: DataFrame,
    keys: Sequence[str] = ("service", "source_year"),
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` days by trip count in each group, breaking ties by earliest date."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("trip_count"), "pickup")
    )
    return (
        count_per_day(trip_days, keys=keys)
        .select(
            *keys,
            rank.alias("day_rank"),
            "pickup",
            weekday_name(F.col("pickup")).alias("week"),
            "trip_count",
        )
        .filter(F.col("day_rank") <= top)
    )


def unusual_days(
    trip_days: DataFrame,
    weeks: int = 4,
    low_ratio: float = 0.5,
    high_ratio: float = 1.5,
) -> DataFrame:
    """Find days whose trip count is far from the median for the same weekday in the ``weeks`` before and after.

    Days without trips are excluded from the baseline, and a day is evaluated only if at least half of its
    neighbours have trips. Each day's count is exploded onto its neighbours' dates to avoid a self-join.
    """
    day_offsets = F.explode(F.lit([7 * week for week in range(-weeks, weeks + 1)]))
    current, neighbours = (
        F.when(cond, F.col("trip_count"))
        for cond in (F.col("shift") == 0, F.col("shift") != 0)
    )
    trip_count = F.col("trip_count")
    baseline = F.col("baseline")
    direction = F.when(trip_count > baseline * high_ratio, "high").when(
        trip_count < baseline * low_ratio, "low"
    )
    return (
        count_per_day(trip_days)
        .withColumn("shift", day_offsets)
        .groupBy(F.date_add("pickup", "shift").alias("pickup"))
        .agg(
            F.max(current).alias("trip_count"),
            F.when(F.count(neighbours) >= weeks, F.median(neighbours)).alias(
                "baseline"
            ),
        )
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )


def demand_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Compute high-volume trip counts and average speed by weekday and hour. Speed excludes implausible trips."""
    is_plausible = is_plausible_distance() & is_plausible_duration(min_seconds=1)
    hourly_totals = (
        drop_null_rows(trips, "pickup_datetime")
        .groupBy(
            F.col("pickup_datetime").cast("date").alias("day"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum(F.when(is_plausible, F.col("trip_miles"))).alias("miles"),
            F.sum(F.when(is_plausible, F.col("trip_time"))).alias("seconds"),
        )
        .withColumn("week_number", F.dayofweek("day"))
    )
    weekday_window = Window.partitionBy("week_number")
    return (
        hourly_totals.withColumn(
            "day_number", F.dense_rank().over(weekday_window.orderBy("day"))
        )
        .withColumn("days", F.max("day_number").over(weekday_window))
        .groupBy("week_number", "pickup_hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            (F.sum("trips") / F.max("days")).alias("trips_per_day"),
            (F.sum("miles") / F.sum("seconds") * 3600).alias("miles_per_hour"),
        )
    )
