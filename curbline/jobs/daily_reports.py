"""Compute daily reports and save them as CSV."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.daily import REPORT_SCHEMA, daily_report, yearly_totals
from curbline.operators.roles import trip_days
from curbline.services import HIGH_VOLUME
from curbline.sources.csv_reports import CsvReport
from curbline.sources.lake import Lake, Years

YEARLY_REPORTS = CsvReport(
    "daily_by_year", f"source_year int, {REPORT_SCHEMA}", ("pickup",), ("source_year",)
)
SERVICE_REPORTS = CsvReport(
    "daily_by_service", f"service string, {REPORT_SCHEMA}", ("pickup",), ("service",)
)
OVERALL_REPORT = CsvReport("daily_overall", REPORT_SCHEMA, ("pickup",))


def save_yearly_reports(
    spark: SparkSession,
    lake_root: str,
    years: Years,
    output: str,
    service: str = HIGH_VOLUME.name,
) -> DataFrame:
    """Save one report per requested year partition in a single pass, and return the saved reports.

    ``years`` selects source partitions rather than filtering by date, so out-of-range dates stay in their partition's
    report. Existing reports for other years are unchanged.
    """
    lake = Lake(spark, lake_root)
    source_years = [folder.year for folder in lake.year_folders(service, years)]
    report = daily_report(
        trip_days(lake.layouts(service, source_years)), ["source_year"]
    )
    YEARLY_REPORTS.write(report, output, covering=[(year,) for year in source_years])
    return YEARLY_REPORTS.read(spark, output).filter(
        F.col("source_year").isin(source_years)
    )


def save_overall_report(
    spark: SparkSession, lake_root: str, output: str, service: str = HIGH_VOLUME.name
) -> DataFrame:
    """Save a single report across all year partitions of a service, and return the saved report."""
    OVERALL_REPORT.write(
        daily_report(trip_days(Lake(spark, lake_root).layouts(service))), output
    )
    return OVERALL_REPORT.read(spark, output)


def save_service_reports(trip_dfs: Iterable[DataFrame], output: str) -> DataFrame:
    """Save one report per service across all years, and return the saved reports."""
    report = daily_report(trip_days(trip_dfs), ["service"])
    SERVICE_REPORTS.write(report, output)
    return SERVICE_REPORTS.read(report.sparkSession, output)


def sum_saved_reports(spark: SparkSession, output: str) -> DataFrame:
    """Sum trip counts per year from the saved yearly reports, without scanning the trip data."""
    return yearly_totals(YEARLY_REPORTS.read(spark, output)).orderBy("source_year")
