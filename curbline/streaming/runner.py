"""File source and exactly-once sink shared by all streaming jobs.

Every job takes an ``inbox`` directory to monitor and an ``output`` directory for its tables and checkpoint.
With ``every=None`` it processes the available files and stops; with a trigger interval such as ``"5 minutes"`` it
keeps running. In both modes, a restart resumes from the checkpoint.

Trip files have schema drift, but a Parquet stream applies one schema to all files, so renamed columns are read as
nulls. Trip jobs therefore stream file paths. Each batch inspects the Parquet footers, reads every layout with its
own schema and converts it to the job's schema, or raises an error naming the incompatible file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from curbline.functions.file_names import decode_uri_file_name
from curbline.layouts import TripLayout
from curbline.operators.frames import union_all
from curbline.operators.roles import PICKUP, find_column, matching_columns
from curbline.sources.batch_store import BatchStore
from curbline.sources.filesystem import FileSystem, literal_path
from curbline.sources.footers import FILE_URI, load_footers, read_layout
from curbline.sources.tables import create_empty_table

MAX_BYTES_PER_BATCH = 64 * 2**30

# By default, Spark ignores files whose modification time is more than a week older than the newest file's.
_UNLIMITED_FILE_AGE = "36500d"

_YEAR_AND_FILE_PATTERN = r".*/([0-9]{4})/([^/]+)(?:/part-[^/]+)?\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` with a fixed schema."""
    return _stream_reader(spark, schema).parquet(literal_path(inbox))


def commit_trips(
    spark: SparkSession,
    inbox: str,
    default_layout: TripLayout,
    transform: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[int, DataFrame], object],
    store: BatchStore,
    every: str | None,
    services: Sequence[str] | None = None,
) -> StreamingQuery:
    """Run ``commit_batches`` on trip files under ``inbox``, optionally limited to the ``services`` subdirectories.

    ``transform`` receives one DataFrame per layout, with ``service``, ``source_year`` and ``source_file`` added, and
    returns the job's columns or raises ``ValueError``. Files must either contain the last two columns or follow the
    lake's ``<year>/<monthly file>`` path convention. If ``services`` is given, the service is the first directory
    under the inbox. A batch without trip files uses ``default_layout``.
    """
    root = FileSystem(spark, inbox).qualified(inbox)
    service = (
        F.substring_index(F.substr("path", F.lit(len(root) + 2)), "/", 1)
        if services
        else F.lit("")
    )
    files = (
        _stream_reader(spark, _BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .load(literal_path(root))
    )
    files = files.select("path", service.alias("service")).filter(
        F.col("service").isin(*services or [""])
    )

    def read_file_group(service: str, layout: str, paths: list[str]) -> DataFrame:
        trips = read_layout(spark, layout, paths)
        try:
            if not matching_columns(trips, PICKUP):
                raise ValueError("it has no pickup time")
            return transform(_with_source_columns(trips, service))
        except ValueError as exc:
            raise ValueError(f"cannot take {min(paths)}: {exc}") from exc

    def write_trips(batch_id: int, new_files: DataFrame) -> None:
        groups = (
            load_footers(new_files, root)
            .groupBy("service", "layout")
            .agg(F.collect_list("path"))
            .collect()
        )
        empty_df = create_empty_table(spark, f"service string, {default_layout.schema}")
        write_batch(
            batch_id,
            union_all(
                [read_file_group(*group) for group in groups] or [transform(empty_df)]
            ),
        )

    return commit_batches(files, write_trips, store, every)


def commit_batches(
    stream: DataFrame,
    write_batch: Callable[[int, DataFrame], object],
    store: BatchStore,
    every: str | None,
) -> StreamingQuery:
    """Call ``write_batch(batch_id, batch_df)`` for each micro-batch and commit its output to the store exactly once."""
    checkpoint = f"{store.root}/checkpoint"
    if store.is_committed(0) and not FileSystem(stream.sparkSession, checkpoint).exists(
        checkpoint
    ):
        raise FileNotFoundError(
            f"without {checkpoint} there is no telling which files the tables beside it hold"
        )

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        # Spark replays the last batch after a failure, so the write must be idempotent.
        if not store.is_committed(batch_id):
            write_batch(batch_id, batch_df)
            store.commit(batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(write_if_uncommitted).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def _stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options)


def _with_source_columns(trips: DataFrame, service: str) -> DataFrame:
    uri_year, uri_file = (
        F.regexp_extract(FILE_URI, _YEAR_AND_FILE_PATTERN, group) for group in (1, 2)
    )
    existing_year, existing_file = (
        find_column(trips, [column])[0] for column in ("source_year", "source_file")
    )
    source_columns = {
        "service": F.lit(service),
        "source_year": F.coalesce(
            existing_year.try_cast("int"), uri_year.try_cast("int")
        ),
        "source_file": F.coalesce(
            existing_file.cast("string"), decode_uri_file_name(uri_file)
        ),
    }
    return trips.withColumns(source_columns).drop(FILE_URI)
