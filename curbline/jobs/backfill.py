"""Resumable backfill of daily reports for an entire lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.daily import (
    REPORT_SCHEMA,
    TOTALS_SCHEMA,
    day_totals,
    report_from_totals,
)
from curbline.operators.roles import trip_days
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.sources.csv_reports import CsvReport
from curbline.sources.lake import Lake, LakeLocation, Services, Years
from curbline.sources.tables import create_small_table

_PARTITION_COLUMNS = ("service", "source_year")
_PARTITION_SCHEMA = "service string, source_year int"

REPORTS = CsvReport(
    "daily_by_folder",
    f"{_PARTITION_SCHEMA}, {REPORT_SCHEMA}",
    ("pickup",),
    _PARTITION_COLUMNS,
)
TOTALS = StoredTable("day_totals", f"{_PARTITION_SCHEMA}, {TOTALS_SCHEMA}")
LEDGER = StoredTable(
    "ledger",
    f"{_PARTITION_SCHEMA}, rows_read bigint, trip_count bigint, report_days bigint, first_day date, last_day date",
)
VERSIONS = StoredTable("folder_versions", f"{_PARTITION_SCHEMA}, version bigint")


def backfill_reports(
    spark: SparkSession,
    lake_root: str,
    services: Services,
    years: Years,
    output: str,
    folders_per_commit: int = 32,
    stop_after: int | None = None,
) -> DataFrame:
    """Save a report for each requested year partition that is unprocessed or has changed, and return the ledger.

    Partitions are processed in batches of ``folders_per_commit``, so a failure loses at most one batch. They are
    added to the ledger only after their reports are complete. ``stop_after`` limits the run to that many partitions,
    for example to fit a maintenance window; the next run resumes with the rest.
    """
    lake = Lake(spark, lake_root)
    store = BatchStore(spark, output, "backfill")
    processed_versions = {
        LakeLocation(*folder): version
        for *folder, version in store.latest(VERSIONS).collect()
    }
    current_versions = lake.versions(lake.year_folders(services, years))
    pending = sorted(current_versions.items() - processed_versions.items())[:stop_after]
    for start in range(0, len(pending), folders_per_commit):
        _backfill_batch(
            dict(pending[start : start + folders_per_commit]), lake, store, output
        )
    return store.latest(LEDGER)


def _backfill_batch(
    versions: Mapping[LakeLocation, int], lake: Lake, store: BatchStore, output: str
) -> None:
    batch = store.next_batch()
    totals = store.write(
        batch,
        TOTALS,
        day_totals(trip_days(lake.layouts_in(list(versions))), _PARTITION_COLUMNS),
    )
    REPORTS.write(
        report_from_totals(totals, _PARTITION_COLUMNS),
        output,
        [folder[:2] for folder in versions],
    )
    versions_df = create_small_table(
        lake.spark,
        [(*folder[:2], version) for folder, version in versions.items()],
        VERSIONS.schema,
    )
    for table, updates in (
        (LEDGER, _build_ledger_entries(totals)),
        (VERSIONS, versions_df),
    ):
        unchanged = store.latest(table).join(
            versions_df, list(_PARTITION_COLUMNS), "left_anti"
        )
        store.write(batch, table, unchanged.unionByName(updates).hint("rebalance"))
    store.commit(batch)


def _build_ledger_entries(totals: DataFrame) -> DataFrame:
    dated_pickups = F.when(F.col("day").isNotNull(), F.col("pickups")).otherwise(0)
    return (
        totals.filter(F.col("pickups") > 0)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum("pickups").alias("rows_read"),
            F.sum(dated_pickups).alias("trip_count"),
            F.count("day").alias("report_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
