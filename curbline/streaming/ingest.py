"""Exactly-once streaming ingestion of validated trips, deduplicated trips and new download links."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.layouts import LATEST_LAYOUT_BY_SERVICE, PAGES_SCHEMA, YELLOW_TRIPS
from curbline.operators.frames import distinct_values
from curbline.operators.links import page_links, wanted_links
from curbline.operators.roles import PICKUP, date_column
from curbline.operators.validation import VALID, conform, with_yellow_verdicts
from curbline.services import FOR_HIRE, SERVICES, Service
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.sources.workspace import Store, scratch_tables
from curbline.streaming.runner import read_parquet_stream, commit_batches, commit_trips

_YELLOW_INGEST_JOB = "live_yellow_ingest"
_DISTINCT_TRIPS_JOB = "live_distinct_trips"
_DOWNLOAD_QUEUE_JOB = "live_download_queue"

# Trips without a pickup date are hashed into reserved partitions, numbered below any valid day.
_UNDATED_SLICES = range(-(2**30), -(2**30) + 256)

VALIDATED_TRIPS = StoredTable(
    "trips",
    f"{YELLOW_TRIPS.schema}, pickup_borough string, reason string, outcome string",
    ("outcome", "source_year"),
)
QUEUE = StoredTable("download_queue", "service string, year int, href string")


def start_yellow_ingest(
    spark: SparkSession,
    inbox: str,
    output: str,
    zones: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid yellow trips, enriched with their pickup borough, and quarantine invalid ones.

    Both outputs are partitions of a single write and are committed atomically, so each row lands in exactly one.
    """
    store = BatchStore(spark, output, _YELLOW_INGEST_JOB)

    def write_batch(batch_id: int, trips: DataFrame) -> None:
        reason = F.nullif(F.col("verdict"), F.lit(VALID))
        outcome = F.when(reason.isNull(), "accepted").otherwise("quarantine")
        validated = with_yellow_verdicts(trips, zones)
        store.write(
            batch_id,
            VALIDATED_TRIPS,
            validated.withColumns({"reason": reason, "outcome": outcome}),
        )

    transform = partial(
        conform, layout=YELLOW_TRIPS, required=["tpep_dropoff_datetime", "pulocationid"]
    )
    return commit_trips(
        spark, inbox, YELLOW_TRIPS, transform, write_batch, store, every
    )


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    """Return the yellow trips that passed validation."""
    validated = BatchStore(spark, output, _YELLOW_INGEST_JOB).appended(VALIDATED_TRIPS)
    return validated.filter(F.col("outcome") == "accepted").drop("reason", "outcome")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the quarantined yellow trips with their rejection ``reason``."""
    validated = BatchStore(spark, output, _YELLOW_INGEST_JOB).appended(VALIDATED_TRIPS)
    return validated.filter(F.col("outcome") == "quarantine").drop(
        "pickup_borough", "outcome"
    )


def start_distinct_trips(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    service: str = FOR_HIRE.name,
) -> StreamingQuery:
    """Append the first occurrence of each trip for a service, dropping duplicates however late they arrive.

    No watermark can safely expire a trip, so ``dropDuplicates`` would need unbounded state.
    Deduplication runs against the output table instead. It is partitioned by pickup day, and each batch reads only
    the partitions for the days it contains.
    """
    layout = LATEST_LAYOUT_BY_SERVICE[service]
    table = _distinct_trips_table(service)
    store = BatchStore(spark, output, _DISTINCT_TRIPS_JOB)

    def write_batch(batch_id: int, trips: DataFrame) -> None:
        undated_bucket = _UNDATED_SLICES.start + F.pmod(
            F.hash(*layout.columns), len(_UNDATED_SLICES)
        )
        day = F.coalesce(F.unix_date(date_column(trips, PICKUP)), undated_bucket)
        incoming = trips.select(*layout.columns, day.alias("pickup_day"))
        existing = store.slices(table, only=distinct_values(incoming, "pickup_day"))
        with scratch_tables(spark, "arrivals") as materialize:
            store.write_slices(
                batch_id, table, _deduplicate_new_rows(incoming, existing, materialize)
            )

    return commit_trips(
        spark, inbox, layout, partial(conform, layout=layout), write_batch, store, every
    )


def read_distinct_trips(
    spark: SparkSession, output: str, service: str = FOR_HIRE.name
) -> DataFrame:
    """Return the deduplicated trips as of the last committed batch."""
    return (
        BatchStore(spark, output, _DISTINCT_TRIPS_JOB)
        .slices(_distinct_trips_table(service))
        .drop("pickup_day")
    )


def _distinct_trips_table(service: str) -> StoredTable:
    return StoredTable(
        "distinct_trips",
        f"{LATEST_LAYOUT_BY_SERVICE[service].data_schema}, pickup_day int",
        sliced_by="pickup_day",
    )


def start_download_queue(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    services: Sequence[Service] = SERVICES,
) -> StreamingQuery:
    """Queue download links for ``services`` from incoming page snapshots, deduplicating across all pages."""
    store = BatchStore(spark, output, _DOWNLOAD_QUEUE_JOB)

    def write_batch(batch_id: int, links: DataFrame) -> None:
        with scratch_tables(spark, "arrivals") as materialize:
            store.write(
                batch_id,
                QUEUE,
                _deduplicate_new_rows(
                    materialize(links.distinct()), store.appended(QUEUE), materialize
                ),
            )

    stream = wanted_links(
        page_links(read_parquet_stream(spark, inbox, PAGES_SCHEMA)), services
    ).filter(F.col("href") != "")
    return commit_batches(stream.select(*QUEUE.columns), write_batch, store, every)


def read_download_queue(spark: SparkSession, output: str) -> DataFrame:
    """Return the queued links as of the last committed batch."""
    return BatchStore(spark, output, _DOWNLOAD_QUEUE_JOB).appended(QUEUE)


def _deduplicate_new_rows(
    incoming: DataFrame, existing: DataFrame, materialize: Store
) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``.

    Unlike an anti join, the aggregation combines duplicates before the shuffle. Incoming row hashes are materialized
    first so that, if there are few, Spark broadcasts them and shuffles only the matching existing rows.
    """
    row_hash = F.xxhash64(*incoming.columns).alias("row_hash")
    candidates = existing.select("*", row_hash).join(
        materialize(incoming.select(row_hash).distinct()), "row_hash", "left_semi"
    )
    return (
        incoming.withColumn("seen", F.lit(False))
        .unionByName(candidates.drop("row_hash").withColumn("seen", F.lit(True)))
        .groupBy(*incoming.columns)
        .agg(F.max("seen").alias("seen"))
        .filter(~F.col("seen"))
        .drop("seen")
    )
