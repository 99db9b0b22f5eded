"""Short-term forecast of daily pickups per zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.frames import drop_null_rows
from curbline.sources.workspace import materialize

_HALF_LIFE_DAYS = 180
_RECENT_WEEKS = 4

# Prior strength: at this many recent pickups, a zone's weekday profile and the citywide one are weighted equally.
_PRIOR_PICKUPS = 100


def forecast_pickups(
    trips: DataFrame, history_start: date, history_end: date, days_ahead: int = 28
) -> DataFrame:
    """Return ``actual_count`` and ``forecast_count`` for each zone in the history and each forecast day.

    Most zones have too few pickups to estimate their own level, so this uses top-down forecasting.
    The citywide weekly forecast is allocated to zones and weekdays by their historical shares, weighted
    towards recent days. Data after ``history_end`` does not affect the forecast.
    """
    day = F.col("pickup_datetime").cast("date")
    daily_counts = (
        drop_null_rows(trips, "pulocationid")
        .filter(day.between(history_start, F.date_add(F.lit(history_end), days_ahead)))
        .groupBy("pulocationid", day.alias("day"))
        .count()
    )
    daily_counts = materialize(daily_counts, "zone-days")
    history = daily_counts.withColumn(
        "age", F.datediff(F.lit(history_end), "day")
    ).filter(F.col("age") >= 0)

    forecast_dates = F.sequence(
        F.date_add(F.lit(history_end), 1), F.date_add(F.lit(history_end), days_ahead)
    )
    return (
        _weekday_shares(history)
        .withColumn("day", F.explode(forecast_dates))
        .join(
            daily_counts.filter(F.col("day") > history_end),
            ["pulocationid", "day"],
            "left",
        )
        .select(
            "pulocationid",
            F.col("day").alias("forecast_day"),
            F.coalesce("count", F.lit(0)).alias("actual_count"),
            (
                _forecast_weekly_pickups(history)
                * F.element_at("shares", F.dayofweek("day"))
            ).alias("forecast_count"),
        )
    )


def _forecast_weekly_pickups(history: DataFrame) -> Column:
    """Scale the recent citywide weekly median by the change that followed the same weeks in earlier years.

    Medians make the forecast robust to a festival or an outage in a single week or year.
    """
    weekly_counts = history.groupBy(F.floor(F.col("age") / 7).alias("weeks_ago")).agg(
        F.sum("count").alias("count")
    )
    week_offset = F.col("weeks_ago") + _RECENT_WEEKS
    period_index = F.floor(week_offset % 52 / _RECENT_WEEKS)
    yearly_medians = weekly_counts.groupBy(
        F.floor(week_offset / 52).alias("years_ago")
    ).agg(
        F.median(F.when(period_index == 1, F.col("count"))).alias("before"),
        F.median(F.when(period_index == 0, F.col("count"))).alias("after"),
    )
    baseline = F.coalesce(
        F.max(F.when(F.col("years_ago") == 0, F.col("before"))), F.lit(0.0)
    )
    return yearly_medians.agg(
        baseline * F.coalesce(F.median(F.col("after") / F.col("before")), F.lit(1.0))
    ).scalar()


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Return ``shares``: each zone's fraction of citywide weekly pickups on each weekday, starting with Sunday."""
    weight = F.col("count") * F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS)
    weekday_sums = [
        F.sum(F.when(F.dayofweek("day") == weekday, weight).otherwise(0))
        for weekday in range(1, 8)
    ]
    totals = F.struct(
        F.sum(weight).alias("week"), F.array(*weekday_sums).alias("weekdays")
    )
    zone_total = F.col("zone.week")
    city_total = F.col("city.week")

    def smoothed_share(zone_day_total: Column, city_day_total: Column) -> Column:
        weekday_share = (
            zone_day_total + _PRIOR_PICKUPS * city_day_total / city_total
        ) / (zone_total + _PRIOR_PICKUPS)
        return zone_total / city_total * weekday_share

    return (
        history.groupBy("pulocationid")
        .agg(totals.alias("zone"))
        .withColumn("city", history.agg(totals).scalar())
        .select(
            "pulocationid",
            F.zip_with("zone.weekdays", "city.weekdays", smoothed_share).alias(
                "shares"
            ),
        )
    )
