"""Queries for the daily report, its individual time series and derived aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.jobs import daily_reports
from curbline.jobs.backfill import backfill_reports
from curbline.jobs.reissues import ReissueJob
from curbline.layouts import HV_TRIPS, TRIP_LAYOUTS
from curbline.operators import daily
from curbline.operators.roles import TRIP_DAYS_INPUTS, trip_days
from curbline.plans import sql_parts as sql
from curbline.plans.staging import temporary_lake
from curbline.services import HIGH_VOLUME, SERVICE_NAMES
from curbline.sources.lake import Lake
from curbline.sources.lake_writer import write_monthly_files
from curbline.sources.tables import read_downloads, read_layouts, read_trips
from curbline.sources.workspace import materialize, new_folder


def _hv_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_days(read_trips(spark, data_dir, HV_TRIPS))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the high-volume daily report per source year directly from the table, sorted by year and date."""
    return daily.daily_report(_hv_days(spark, data_dir), ["source_year"]).orderBy(
        "source_year", "pickup"
    )


DAILY_REPORT_SQL = (
    sql.daily_report(sql.HV_DAYS, "source_year") + " ORDER BY source_year, pickup"
)


def daily_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: write one CSV report per configured high-volume year partition and read the results back."""
    with temporary_lake(spark, data_dir, [HV_TRIPS]) as lake_root:
        return daily_reports.save_yearly_reports(
            spark, lake_root, HIGH_VOLUME.years, new_folder(spark, "reports")
        )


DAILY_REPORT_BY_YEAR_SQL = sql.daily_report(
    f"{sql.HV_DAYS} WHERE source_year BETWEEN 2019 AND 2024", "source_year"
)


def overall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the high-volume daily report across all years to a single CSV and read it back."""
    with temporary_lake(
        spark, data_dir, [HV_TRIPS], columns=TRIP_DAYS_INPUTS
    ) as lake_root:
        return daily_reports.save_overall_report(
            spark, lake_root, new_folder(spark, "reports")
        )


OVERALL_REPORT_SQL = sql.daily_report(sql.HV_DAYS)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the saved overall report's daily trip counts and mean miles by day of week, Sunday first."""
    return daily.weekday_means(overall_report(spark, data_dir))


WEEKDAY_PROFILE_SQL = f"""
    SELECT week, week_number - 1 AS sort_dow, avg(trip_count) AS trip_count, avg(average_miles) AS average_miles
    FROM ({OVERALL_REPORT_SQL}) GROUP BY ALL ORDER BY sort_dow"""


def yearly_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly reports and sum their trip counts per year."""
    output_dir = new_folder(spark, "reports")
    filtered_trips = _hv_days(spark, data_dir).filter(
        F.col("source_year").isin(*HIGH_VOLUME.years)
    )
    daily_reports.YEARLY_REPORTS.write(
        daily.daily_report(filtered_trips, ["source_year"]), output_dir
    )
    return daily_reports.sum_saved_reports(spark, output_dir)


YEARLY_TRIP_TOTALS_SQL = """
    SELECT source_year, CAST(year(min(pickup_datetime)) AS INT) AS year, count(*) AS trip
    FROM hv_trips WHERE source_year BETWEEN 2019 AND 2024 AND pickup_datetime IS NOT NULL
    GROUP BY ALL ORDER BY source_year"""


def daily_report_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back one CSV report per service across all years, regardless of source column names."""
    return daily_reports.save_service_reports(
        read_layouts(spark, data_dir), new_folder(spark, "reports")
    )


DAILY_REPORT_ALL_SERVICES_SQL = sql.daily_report(sql.TRIP_DAYS, "service")


def report_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reports for half of the lake's partitions, resume in a second run and return the ledger."""
    output_dir = new_folder(spark, "backfill")
    with temporary_lake(
        spark, data_dir, TRIP_LAYOUTS, columns=TRIP_DAYS_INPUTS
    ) as lake_root:
        first_run_limit = len(Lake(spark, lake_root).year_folders()) // 2
        backfill_reports(
            spark,
            lake_root,
            SERVICE_NAMES,
            None,
            output_dir,
            stop_after=first_run_limit,
        )
        return backfill_reports(spark, lake_root, SERVICE_NAMES, None, output_dir)


REPORT_BACKFILL_RESUME_SQL = f"""
    SELECT service, source_year, count(*) AS rows_read, count(pickup) AS trip_count,
        count(DISTINCT pickup) AS report_days, min(pickup) AS first_day, max(pickup) AS last_day
    FROM ({sql.TRIP_DAYS}) GROUP BY ALL"""


def apply_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace reissued files in a lake with their latest downloads and return the updated yearly reports."""
    with temporary_lake(
        spark, data_dir, [HV_TRIPS], write=write_monthly_files
    ) as lake_root:
        job = ReissueJob(spark, lake_root, new_folder(spark, "reissues"))
        job.refresh_reports()
        job.apply(read_downloads(spark, data_dir))
        return job.reports()


APPLY_REISSUED_FILES_SQL = f"""
    WITH lake AS (
        SELECT source_year, pickup_datetime, trip_miles, false AS reissued
        FROM hv_trips ANTI JOIN hv_reissued_trips USING (source_year, source_file)
        UNION ALL
        SELECT source_year, pickup_datetime, trip_miles, true FROM hv_reissued_trips
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY source_year, source_file))
    SELECT source_year, pickup_datetime::DATE AS pickup, count(*) AS trip_count,
        count(*) FILTER (reissued) AS reissued_count, avg({sql.finite("trip_miles")}) AS average_miles
    FROM lake WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-volume requests, arrivals, pickups and drop-offs per day, using each event's own timestamp."""
    return daily.event_counts(read_trips(spark, data_dir, HV_TRIPS))


DAILY_EVENT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{event}' AS event, {event}_datetime::DATE AS event_date, count(*) AS event_count
    FROM hv_trips WHERE {event}_datetime IS NOT NULL GROUP BY event_date"""
    for event in ("request", "on_scene", "pickup", "dropoff")
)


def daily_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-volume pickups per day."""
    return daily.count_per_day(_hv_days(spark, data_dir), "pickup", "trip_count")


DAILY_PICKUP_COUNTS_SQL = sql.daily_count("pickup_datetime", "trip_count")


def daily_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-volume requests per day, including days with no pickups."""
    return daily.count_per_day(_hv_days(spark, data_dir), "request", "request_count")


DAILY_REQUEST_COUNTS_SQL = sql.daily_count("request_datetime", "request_count")


def daily_dropoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-volume drop-offs per day, including days with no pickups."""
    return daily.count_per_day(_hv_days(spark, data_dir), "dropoff", "drop_count")


DAILY_DROPOFF_COUNTS_SQL = sql.daily_count("dropoff_datetime", "drop_count")


def daily_miles_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-volume pickup counts and mean miles per day, with an extra row for null pickup times."""
    return daily.miles_per_day(_hv_days(spark, data_dir))


DAILY_MILES_WITH_TOTAL_SQL = f"""
    SELECT pickup, count(pickup) AS pickup_total, avg({sql.finite("miles")}) AS average_miles
    FROM ({sql.HV_DAYS}) GROUP BY pickup"""


def daily_series_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickup, request, drop-off and mean miles series in a single scan and join them on date."""
    totals = materialize(daily.day_totals(_hv_days(spark, data_dir)), "day-totals")
    return daily.join_daily_series(*daily.series_from_totals(totals))


DAILY_SERIES_JOIN_SQL = (
    f"SELECT * EXCLUDE (week, week_number) FROM ({OVERALL_REPORT_SQL})"
)
