"""Incrementally update a daily report across all years, reading only new or changed monthly files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from curbline.layouts import PLACE_COLUMNS, PLACE_SCHEMA
from curbline.operators.daily import (
    REPORT_SCHEMA,
    TOTALS_SCHEMA,
    merge_day_totals,
    day_totals,
    report_from_totals,
)
from curbline.operators.roles import trip_days
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.sources.lake import Lake, LakeLocation
from curbline.sources.tables import create_small_table

_JOB = "incremental_report"
_FILE_SCHEMA = f"service string, {PLACE_SCHEMA}"

TOTALS = StoredTable("day_totals", f"{_FILE_SCHEMA}, {TOTALS_SCHEMA}")
REPORT = StoredTable("report", REPORT_SCHEMA)
LOADED_FILES = StoredTable("loaded_files", f"{_FILE_SCHEMA}, version bigint")


def merge_new_files(
    spark: SparkSession, lake_root: str, files: Iterable[LakeLocation], output: str
) -> DataFrame:
    """Merge the ``files`` that are new or have changed since their last load into the report, and return it.

    The store holds sums per file and day rather than means, even for days with no pickups yet. Late-arriving rows
    therefore correct earlier days exactly, and a replaced file's old totals are retracted. Previously loaded files not
    in ``files`` stay in the report. The totals, report and loaded files table are committed atomically.
    """
    lake = Lake(spark, lake_root)
    store = BatchStore(spark, output, _JOB)
    loaded = {
        LakeLocation(*file): version
        for *file, version in store.latest(LOADED_FILES).collect()
    }
    versions = lake.versions(sorted(set(files)))
    if changed := [
        file for file, version in versions.items() if loaded.get(file) != version
    ]:
        updates = day_totals(trip_days(lake.layouts_in(changed)), PLACE_COLUMNS)
        unchanged = store.latest(TOTALS).join(
            create_small_table(spark, changed, _FILE_SCHEMA),
            list(PLACE_COLUMNS),
            "left_anti",
        )
        batch = store.next_batch()
        version_rows = [
            (*file, version) for file, version in (loaded | versions).items()
        ]
        totals = store.write(
            batch, TOTALS, unchanged.unionByName(updates).hint("rebalance")
        )
        store.write(batch, REPORT, report_from_totals(merge_day_totals(totals)))
        store.write(
            batch,
            LOADED_FILES,
            create_small_table(spark, version_rows, LOADED_FILES.schema).hint(
                "rebalance"
            ),
        )
        store.commit(batch)
    return read_merged_report(spark, output)


def read_merged_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report as of the last committed merge."""
    return BatchStore(spark, output, _JOB).latest(REPORT)
