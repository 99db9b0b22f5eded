"""Run the streaming jobs on historical data by replaying each table as a file stream and reading the output."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.layouts import FHV_TRIPS, HV_TRIPS, TRIP_LAYOUTS, YELLOW_TRIPS, TripLayout
from curbline.plans import sql_parts as sql
from curbline.sources.tables import read_pages, read_trips, read_zones
from curbline.sources.workspace import new_folder
from curbline.streaming import activity, ingest, reports
from curbline.streaming.replay import replay


def _replay_trips(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[SparkSession, str, str], StreamingQuery],
    layouts: Sequence[TripLayout],
) -> str:
    """Replay whole monthly files through a streaming job in file name order and return its output directory."""
    sink_dir = new_folder(spark, "stream")
    tables = {
        f"{layout.service}/{layout.table}": read_trips(spark, data_dir, layout)
        for layout in layouts
    }
    replay(
        spark,
        tables,
        F.col("source_file"),
        lambda src_dir: start_job(spark, src_dir, sink_dir),
    )
    return sink_dir


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the streaming high-volume daily report per source year."""
    sink_dir = _replay_trips(spark, data_dir, reports.start_daily_report, [HV_TRIPS])
    return reports.read_daily_report(spark, sink_dir)


STREAM_DAILY_REPORT_SQL = sql.daily_report(sql.HV_DAYS, "source_year")


def stream_lake_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all six layouts and count rows and null timestamps per service and source year."""
    sink_dir = _replay_trips(spark, data_dir, reports.start_census, TRIP_LAYOUTS)
    return reports.read_census(spark, sink_dir)


STREAM_LAKE_CENSUS_SQL = """
    SELECT service, source_year, count(*) AS row_count, count(*) FILTER (no_pickup) AS null_pickups,
        count(*) FILTER (no_dropoff) AS null_dropoffs
    FROM ({}) AS trips(service, source_year, no_pickup, no_dropoff) GROUP BY ALL""".format(
    " UNION ALL ".join(
        f"""SELECT '{layout.service}', source_year, COLUMNS('pickup_datetime$') IS NULL,
        COLUMNS('dropoff_datetime$') IS NULL FROM {layout.table}"""
        for layout in TRIP_LAYOUTS
    )
)


def stream_yellow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns and pickup borough of the yellow taxi trips accepted by the ingest stream."""
    start_job = partial(ingest.start_yellow_ingest, zones=read_zones(spark, data_dir))
    return ingest.read_accepted(
        spark, _replay_trips(spark, data_dir, start_job, [YELLOW_TRIPS])
    ).select(
        "source_year",
        "source_file",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pulocationid",
        "pickup_borough",
        "dolocationid",
        "trip_distance",
        "total_amount",
    )


STREAM_YELLOW_INGEST_SQL = """
    SELECT source_year, source_file, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        borough AS pickup_borough, dolocationid, trip_distance, total_amount
    FROM yellow_trips JOIN taxi_zones ON pulocationid = location_id
    WHERE tpep_dropoff_datetime >= tpep_pickup_datetime"""


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct for-hire trips emitted by the deduplication stream."""
    return ingest.read_distinct_trips(
        spark, _replay_trips(spark, data_dir, ingest.start_distinct_trips, [FHV_TRIPS])
    )


STREAM_DEDUPE_TRIPS_SQL = (
    "SELECT DISTINCT * EXCLUDE (source_year, source_file) FROM fhv_trips"
)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-volume pickup counts and mean miles per zone and sliding one-hour window, excluding late data."""
    return activity.read_zone_demand(
        spark, _replay_trips(spark, data_dir, activity.start_zone_demand, [HV_TRIPS])
    )


STREAM_ZONE_DEMAND_SQL = f"""
    SELECT pulocationid, window_start, count(*) AS trip_count, avg({sql.finite("trip_miles")}) AS average_miles
    FROM (
        SELECT pulocationid, trip_miles,
            time_bucket(INTERVAL 30 MINUTES, pickup_datetime) - to_minutes(unnest([0, 30])) AS window_start
        FROM hv_trips WHERE pulocationid IS NOT NULL AND contains(source_file, strftime(pickup_datetime, '%Y-%m')))
    GROUP BY ALL"""


def stream_base_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per for-hire base, closing a session after more than 24 hours of inactivity."""
    return activity.read_base_sessions(
        spark, _replay_trips(spark, data_dir, activity.start_base_sessions, [FHV_TRIPS])
    )


STREAM_BASE_SESSIONS_SQL = f"""
    WITH pickups AS (SELECT {sql.BASE} AS base, pickup_datetime FROM fhv_trips),
    breaks AS (
        SELECT *, pickup_datetime > lag(pickup_datetime) OVER (PARTITION BY base ORDER BY pickup_datetime)
            + INTERVAL 24 HOURS AS after_silence
        FROM pickups WHERE base IS NOT NULL AND pickup_datetime IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY base ORDER BY pickup_datetime) AS spell
        FROM breaks)
    SELECT base, min(pickup_datetime) AS session_start, max(pickup_datetime) AS session_end, count(*) AS trip_count
    FROM numbered GROUP BY base, spell"""


def stream_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all page snapshots and return the deduplicated download queue for the configured services and years."""
    sink_dir = new_folder(spark, "stream")
    tables = {"pages": read_pages(spark, data_dir)}
    replay(
        spark,
        tables,
        F.to_date("fetched_at"),
        lambda src_dir: ingest.start_download_queue(spark, src_dir, sink_dir),
    )
    return ingest.read_download_queue(spark, sink_dir)
