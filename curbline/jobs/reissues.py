"""Replace monthly files in the lake with newer downloads and refresh only the affected yearly reports.

A ledger under ``_reissues/<service>``, which is excluded from lake scans, records the installed download of each
replaced file. New files are first written to a staging directory and marked as pending in the ledger. Only then are
they renamed into the lake, so the next run can complete an interrupted one. Replaced files are archived next to the
ledger. Each output directory tracks the data version behind each yearly report in order to detect stale reports.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.values import finite_or_null
from curbline.operators.frames import distinct_values, drop_null_rows
from curbline.operators.roles import trip_days
from curbline.services import HIGH_VOLUME
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.sources.csv_reports import CsvReport
from curbline.sources.lake import Lake, LakeLocation, Years
from curbline.sources.lake_writer import write_monthly_files
from curbline.sources.tables import create_small_table
from curbline.sources.workspace import materialize

_FILE_KEY = ["source_year", "source_file"]

LEDGER = StoredTable(
    "file_versions",
    "source_year int, source_file string, fetched_at timestamp_ntz, pending_in string",
)
REPORTED = StoredTable("reported_versions", "source_year int, version bigint")
REPORTS = CsvReport(
    "daily_with_reissues",
    "source_year int, pickup date, trip_count bigint, reissued_count bigint, average_miles double",
    sorted_by=("pickup",),
    one_per=("source_year",),
)


class ReissueJob:
    """Applies reissued files for one service in a lake and maintains the reports under ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        lake_root: str,
        output: str,
        service: str = HIGH_VOLUME.name,
    ):
        self._spark = spark
        self._lake = Lake(spark, lake_root)
        self._store = BatchStore(spark, f"{self._lake.root}/_reissues", service)
        self._report_store = BatchStore(spark, output, "reissues")
        self._output = output
        self._service = service

    def reports(self) -> DataFrame:
        """Read the stored reports: daily trip count, average miles and number of trips from reissued files."""
        return REPORTS.read(self._spark, self._output)

    def refresh_reports(self, years: Years = None) -> None:
        """Recompute the reports for the given years from the lake."""
        versions = self._versions(years)
        report = _build_report(
            trip_days(self._lake.layouts(self._service, list(versions))),
            self._store.latest(LEDGER),
        )
        REPORTS.write(report, self._output, covering=[(year,) for year in versions])
        reported_versions = create_small_table(
            self._spark, (self._reported() | versions).items(), REPORTED.schema
        )
        _commit(self._report_store, REPORTED, reported_versions)

    def apply(self, downloads: DataFrame) -> None:
        """Install the latest download of each file, unless the lake already has the same or a newer version.

        ``downloads`` must contain complete files: data columns, ``source_year``, ``source_file`` and ``fetched_at``.
        """
        self._finish_pending()
        self._stage(downloads)
        self._finish_pending()
        reported_versions = self._reported()
        versions = self._versions(
            {
                *reported_versions,
                *distinct_values(self._store.latest(LEDGER), "source_year"),
            }
        )
        if stale_years := [
            year
            for year, version in versions.items()
            if reported_versions.get(year) != version
        ]:
            self.refresh_reports(stale_years)

    def _versions(self, years: Years) -> dict[int, int]:
        versions = self._lake.versions(self._lake.year_folders(self._service, years))
        return {folder.year: version for folder, version in versions.items()}

    def _reported(self) -> dict[int, int]:
        return dict(self._report_store.latest(REPORTED).collect())

    def _stage(self, downloads: DataFrame) -> None:
        ledger = self._store.latest(LEDGER)
        updates = (
            downloads.groupBy(*_FILE_KEY)
            .agg(F.max("fetched_at").alias("fetched_at"))
            .join(
                ledger.select(*_FILE_KEY, F.col("fetched_at").alias("installed")),
                _FILE_KEY,
                "left",
            )
            .filter(
                F.col("installed").isNull() | (F.col("fetched_at") > F.col("installed"))
            )
            .drop("installed")
        )
        updates = materialize(updates, "newer-downloads")
        if updates.isEmpty():
            return
        staging_dir = f"_reissues/{self._service}/{uuid.uuid4().hex}"
        rows = downloads.join(updates, updates.columns, "left_semi").drop("fetched_at")
        write_monthly_files(
            self._side_lake(staging_dir, "new"),
            [rows.withColumn("service", F.lit(self._service))],
        )
        pending_entries = updates.withColumn("pending_in", F.lit(staging_dir))
        _commit(
            self._store,
            LEDGER,
            ledger.join(updates, _FILE_KEY, "left_anti").unionByName(pending_entries),
        )

    def _finish_pending(self) -> None:
        ledger = self._store.latest(LEDGER)
        if pending_entries := drop_null_rows(ledger, "pending_in").collect():
            for entry in pending_entries:
                self._install(
                    LakeLocation(self._service, entry.source_year, entry.source_file),
                    entry.pending_in,
                )
            _commit(
                self._store,
                LEDGER,
                ledger.withColumn("pending_in", F.lit(None).cast("string")),
            )

    def _install(self, location: LakeLocation, staging_dir: str) -> None:
        filesystem = self._lake.filesystem
        target_path = self._lake.path(location)
        staged_path = self._side_lake(staging_dir, "new").path(location)
        if filesystem.exists(staged_path):
            if filesystem.exists(target_path):
                filesystem.move(
                    target_path, self._side_lake(staging_dir, "replaced").path(location)
                )
            filesystem.move(staged_path, target_path)

    def _side_lake(self, staging_dir: str, name: str) -> Lake:
        return Lake(self._spark, f"{self._lake.root}/{staging_dir}/{name}")


def _commit(store: BatchStore, table: StoredTable, df: DataFrame) -> None:
    batch = store.next_batch()
    store.write(batch, table, df.hint("rebalance"))
    store.commit(batch)


def _build_report(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    return (
        drop_null_rows(trips, "pickup")
        .groupBy(*_FILE_KEY, "pickup")
        .agg(
            F.count("*").alias("trips"),
            F.count(finite_or_null("miles")).alias("measured_trips"),
            F.sum(finite_or_null("miles")).alias("measured_miles"),
        )
        .join(ledger, _FILE_KEY, "left")
        .groupBy("source_year", "pickup")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(
                F.when(F.col("fetched_at").isNotNull(), F.col("trips")).otherwise(0)
            ).alias("reissued_count"),
            F.try_divide(F.sum("measured_miles"), F.sum("measured_trips")).alias(
                "average_miles"
            ),
        )
    )
