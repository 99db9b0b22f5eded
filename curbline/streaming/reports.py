"""Incremental aggregations over incoming trip files of any layout.

Each micro-batch is aggregated and merged into stored totals, with one row per day or year partition. The totals need
no watermark to bound their size, so late rows are never dropped and an erroneous future date evicts nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.layouts import HV_TRIPS
from curbline.operators.daily import (
    REPORT_SCHEMA,
    TOTALS_SCHEMA,
    merge_day_totals,
    day_totals,
    report_from_totals,
)
from curbline.operators.roles import DROPOFF, PICKUP, find_column, trip_days
from curbline.services import SERVICE_NAMES
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.streaming.runner import commit_trips

_DAILY_REPORT_JOB = "live_daily_report"
_ROW_COUNTS_JOB = "live_census"

DAY_TOTALS = StoredTable("day_totals", f"source_year int, {TOTALS_SCHEMA}")
DAILY_REPORT = StoredTable("daily_report", f"source_year int, {REPORT_SCHEMA}")
ROW_COUNTS = StoredTable(
    "census",
    "service string, source_year int, row_count bigint, null_pickups bigint, null_dropoffs bigint",
)


def start_daily_report(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily report per source year for a single service. Late rows update earlier days."""
    store = BatchStore(spark, output, _DAILY_REPORT_JOB)
    keys = ["source_year"]

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        totals = merge_day_totals(
            day_totals(batch_df, keys).unionByName(store.latest(DAY_TOTALS)), keys
        )
        store.write(
            batch_id,
            DAILY_REPORT,
            report_from_totals(store.write(batch_id, DAY_TOTALS, totals), keys),
        )

    return commit_trips(spark, inbox, HV_TRIPS, trip_days, write_batch, store, every)


def read_daily_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the daily report as of the last committed batch."""
    return BatchStore(spark, output, _DAILY_REPORT_JOB).latest(DAILY_REPORT)


def start_census(
    spark: SparkSession,
    lake_root: str,
    output: str,
    every: str | None = None,
    services: Sequence[str] = SERVICE_NAMES,
) -> StreamingQuery:
    """Maintain the lake's row and null timestamp counts by service and year. Service directories need not exist yet."""
    store = BatchStore(spark, output, _ROW_COUNTS_JOB)
    keys = ROW_COUNTS.columns[:2]
    metrics = ROW_COUNTS.columns[2:]

    def to_row_counts(trips: DataFrame) -> DataFrame:
        null_flags = [
            find_column(trips, role)[0].isNull().cast("bigint")
            for role in (PICKUP, DROPOFF)
        ]
        return trips.select(*keys, F.lit(1), *null_flags).toDF(*ROW_COUNTS.columns)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        grouped = batch_df.unionByName(store.latest(ROW_COUNTS)).groupBy(*keys)
        store.write(
            batch_id,
            ROW_COUNTS,
            grouped.agg(*[F.sum(metric).alias(metric) for metric in metrics]),
        )

    return commit_trips(
        spark, lake_root, HV_TRIPS, to_row_counts, write_batch, store, every, services
    )


def read_census(spark: SparkSession, output: str) -> DataFrame:
    """Return the row and null timestamp counts as of the last committed batch."""
    return BatchStore(spark, output, _ROW_COUNTS_JOB).latest(ROW_COUNTS)
