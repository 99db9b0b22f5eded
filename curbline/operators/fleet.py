"""Fleet metrics inferred from high-volume trip records, which have no vehicle identifier."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import interval, seconds_between, window_start
from curbline.functions.values import (
    normalize_base_number,
    flag_is_set,
    ratio_of_totals,
)
from curbline.operators.frames import drop_null_rows
from curbline.operators.intervals import daily_peaks, merge_overlapping
from curbline.operators.percentiles import exact_percentiles
from curbline.operators.time_joins import time_to_next_event

_SPAN_COLUMN_MAP = {"pickup_datetime": "start", "dropoff_datetime": "end"}


def wait_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of request-to-pickup seconds, per source year and pickup zone."""
    request = F.col("request_datetime")
    pickup = F.col("pickup_datetime")
    waits = trips.filter(pickup >= request).withColumn(
        "wait", seconds_between(request, pickup)
    )
    fractions = {"p50_wait": 0.5, "p90_wait": 0.9, "p99_wait": 0.99}
    percentiles = exact_percentiles(
        waits, ["source_year", "pulocationid"], "wait", fractions
    )
    return percentiles.withColumnsRenamed(
        {"value_count": "trip_count", "mean": "mean_wait"}
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total that resets at midnight."""
    events = trips.selectExpr("""stack(2,
            dolocationid, dropoff_datetime, 1, 0,
            pulocationid, pickup_datetime, 0, 1
        ) AS (location_id, at, arrivals, departures)""")
    day_window = Window.partitionBy(
        F.col("hour_start").cast("date"), "location_id"
    ).orderBy("hour_start")
    return (
        drop_null_rows(events, "location_id")
        .withColumn("hour_start", window_start("at", "1 hour"))
        .groupBy("location_id", "hour_start")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("day_balance", F.sum("net_flow").over(day_window))
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the maximum number of concurrent trips per day, excluding trips recorded as longer than a day."""
    start, end = F.col("start"), F.col("end")
    spans = trips.withColumnsRenamed(_SPAN_COLUMN_MAP).filter(
        (end > start) & (end - start <= interval(timedelta(days=1)))
    )
    return daily_peaks(spans).withColumnsRenamed(
        {"day": "pickup", "peak": "peak_trips"}
    )


def idle_gaps(trips: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Per operator and zone, count drop-offs followed by a pickup within ``within_seconds`` and average the gap."""
    keys = ["hvfhs_license_num", "location_id"]
    dropoffs = trips.selectExpr(
        "hvfhs_license_num", "dolocationid AS location_id", "dropoff_datetime AS at"
    )
    pickups = trips.selectExpr(
        "hvfhs_license_num", "pulocationid AS location_id", "pickup_datetime AS at"
    )
    count = F.col("probe_count")
    wait = F.col("wait_seconds")
    return (
        time_to_next_event(dropoffs, pickups, keys, "at", within_seconds)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("dropoff_count"),
            F.sum(F.when(wait.isNotNull(), count).otherwise(0)).alias("followed_count"),
            ratio_of_totals(wait * count, count, wait.isNotNull()).alias(
                "mean_gap_seconds"
            ),
        )
    )


def pooled_chains(trips: DataFrame) -> DataFrame:
    """Merge matched pooled trips that overlap in time into chains, per base and pickup zone."""
    keys = ["base", "pulocationid"]
    pooled_trips = (
        trips.filter(
            flag_is_set("shared_match_flag")
            & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        )
        .withColumn("base", normalize_base_number("dispatching_base_num"))
        .withColumnsRenamed(_SPAN_COLUMN_MAP)
    )
    chains = merge_overlapping(drop_null_rows(pooled_trips, *keys), keys)
    return chains.withColumnsRenamed(
        {"start": "chain_start", "end": "chain_end", "span_count": "trip_count"}
    )
