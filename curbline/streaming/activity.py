"""Streaming window and session aggregations that support late-arriving data.

Spark's built-in window and session state either drops rows behind a watermark or grows without bound. These jobs
aggregate each micro-batch and merge it into the stored table instead, so they drop no rows and need no state store.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.functions.times import interval
from curbline.functions.values import normalize_base_number, finite_or_null
from curbline.layouts import FHV_TRIPS, HV_TRIPS
from curbline.operators.frames import cached, distinct_values, drop_null_rows
from curbline.operators.intervals import activity_spans, merge_sessions
from curbline.operators.validation import conform
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.sources.workspace import scratch_tables
from curbline.streaming.runner import commit_trips

_ZONE_DEMAND_JOB = "live_zone_demand"
_BASE_SESSIONS_JOB = "live_base_sessions"

EXCLUDED_TRIPS = StoredTable("set_aside", HV_TRIPS.schema)
WINDOWS = StoredTable(
    "windows",
    """window_day int, pulocationid bigint, window_start timestamp_ntz, trip_count bigint, measured_trips bigint,
    measured_miles double, average_miles double""",
    sliced_by="window_day",
)
SESSIONS = StoredTable(
    "sessions",
    "base string, session_start timestamp_ntz, session_end timestamp_ntz, trip_count bigint, end_day int",
    sliced_by="end_day",
)


def start_zone_demand(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain pickup counts and average miles per zone over 1-hour windows that slide every 30 minutes.

    Trips with no pickup time or zone, or whose pickup month is not in the source file name, are written unchanged
    to ``EXCLUDED_TRIPS``. Each batch overwrites only the affected day partitions.
    """
    pickup_month = F.substring(
        F.col("pickup_datetime").cast("date").cast("string"), 1, 7
    )
    is_valid = (
        F.col("source_file").contains(pickup_month) & F.col("pulocationid").isNotNull()
    )
    store = BatchStore(spark, output, _ZONE_DEMAND_JOB)

    def write_batch(batch_id: int, trips: DataFrame) -> None:
        excluded_row = F.when(~is_valid.eqNullSafe(True), F.struct("*")).alias("aside")
        routed = trips.select(
            "pulocationid", "pickup_datetime", "trip_miles", excluded_row
        )
        with cached(routed), scratch_tables(spark, "windows") as materialize:
            store.write(
                batch_id,
                EXCLUDED_TRIPS,
                drop_null_rows(routed, "aside").select("aside.*").hint("rebalance"),
            )
            updates = materialize(
                _window_totals(routed.filter(F.col("aside").isNull()))
            )
            days = distinct_values(updates, "window_day")
            store.write_slices(
                batch_id,
                WINDOWS,
                _merge_windows(store.slices(WINDOWS, days), updates),
                replacing=days,
            )

    transform = partial(
        conform, layout=HV_TRIPS, required=["pulocationid", "trip_miles"]
    )
    return commit_trips(spark, inbox, HV_TRIPS, transform, write_batch, store, every)


def _day_number(timestamp_col: str) -> Column:
    return F.unix_date(F.col(timestamp_col).cast("date"))


def _window_totals(trips: DataFrame) -> DataFrame:
    miles = finite_or_null("trip_miles")
    return (
        trips.withColumn(
            "window_start", F.window("pickup_datetime", "1 hour", "30 minutes")["start"]
        )
        .groupBy("pulocationid", "window_start")
        .agg(
            F.count("*").alias("trip_count"),
            F.count(miles).alias("measured_trips"),
            F.sum(miles).alias("measured_miles"),
        )
        .withColumn("window_day", _day_number("window_start"))
    )


def _merge_windows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        updates.unionByName(existing.drop("average_miles"))
        .groupBy("window_day", "pulocationid", "window_start")
        .agg(
            *[
                F.sum(metric).alias(metric)
                for metric in ("trip_count", "measured_trips", "measured_miles")
            ]
        )
        .withColumn("average_miles", F.try_divide("measured_miles", "measured_trips"))
    )


def read_zone_demand(spark: SparkSession, output: str) -> DataFrame:
    """Return the window aggregates as of the last committed batch, including open windows."""
    windows = BatchStore(spark, output, _ZONE_DEMAND_JOB).slices(WINDOWS)
    return windows.select("pulocationid", "window_start", "trip_count", "average_miles")


def read_excluded_trips(spark: SparkSession, output: str) -> DataFrame:
    """Return the trips excluded from the window aggregates."""
    return BatchStore(spark, output, _ZONE_DEMAND_JOB).appended(EXCLUDED_TRIPS)


def start_base_sessions(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    max_gap: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Sessionize trips by for-hire base, ending a session after inactivity longer than ``max_gap``.

    Open sessions are included, and a late trip may merge two sessions. Each batch merges only the sessions within
    ``max_gap`` of its time range for that base, and overwrites only their end-day partitions.
    """
    store = BatchStore(spark, output, _BASE_SESSIONS_JOB)

    def write_batch(batch_id: int, trips: DataFrame) -> None:
        pickups = drop_null_rows(
            trips.withColumn("base", normalize_base_number("dispatching_base_num")),
            "base",
        )
        with scratch_tables(spark, "sessions") as materialize:
            spans = materialize(
                activity_spans(pickups, ["base"], "pickup_datetime", max_gap)
            )
            since = F.min("start") - interval(max_gap)
            until = F.max("end") + interval(max_gap)
            bounds = materialize(
                spans.groupBy("base").agg(since.alias("since"), until.alias("until"))
            )
            first_day = bounds.agg(F.min(_day_number("since"))).first()[0]
            scan_days = [
                day
                for day in store.slice_numbers(SESSIONS)
                if first_day is not None and day >= first_day
            ]
            overlaps = F.expr(
                "session_end >= since AND session_start <= until"
            ).eqNullSafe(True)
            overlapping = (
                store.slices(SESSIONS, scan_days).join(bounds, "base").filter(overlaps)
            )
            spans_to_merge = materialize(
                spans.union(overlapping.select(*SESSIONS.columns[:-1]))
            )

            days = distinct_values(spans_to_merge, _day_number("end"))
            unchanged = (
                store.slices(SESSIONS, days)
                .join(bounds, "base", "left")
                .filter(~overlaps)
                .select(*SESSIONS.columns)
            )
            merged = merge_sessions(spans_to_merge, ["base"], max_gap).withColumn(
                "end_day", _day_number("end")
            )
            store.write_slices(
                batch_id, SESSIONS, unchanged.union(merged), replacing=days
            )

    transform = partial(
        conform, layout=FHV_TRIPS, required=["dispatching_base_num"], whole_rows=False
    )
    return commit_trips(spark, inbox, FHV_TRIPS, transform, write_batch, store, every)


def read_base_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return the sessions as of the last committed batch."""
    return (
        BatchStore(spark, output, _BASE_SESSIONS_JOB).slices(SESSIONS).drop("end_day")
    )
