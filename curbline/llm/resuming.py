"""Durable checkpoints that persist across Spark applications, so long-running jobs can resume after a failure."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.sources.filesystem import FileSystem, literal_path

_COMPLETION_MARKER = "_complete"


def fingerprint_files(df: DataFrame) -> str:
    """Fingerprint a DataFrame's source files by path, size and modification time, without reading any data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hashes = df.select(
        F.xxhash64(
            metadata.file_path, metadata.file_size, metadata.file_modification_time
        ).alias("file")
    )
    return f"{(file_hashes.distinct().agg(F.bit_xor('file')).first()[0] or 0) % 2**64:016x}"


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``checkpoint_dir``, computing and writing it first if none exists.

    Each attempt writes to its own subdirectory and creates a completion marker last, so partial output is never read
    and nothing needs to be overwritten.
    """
    filesystem = FileSystem(spark, checkpoint_dir)
    attempts = (
        f"{checkpoint_dir}/{name}" for name in filesystem.names_in(checkpoint_dir)
    )
    path = next(
        (
            attempt
            for attempt in attempts
            if filesystem.exists(f"{attempt}/{_COMPLETION_MARKER}")
        ),
        None,
    )
    if path is None:
        path = f"{checkpoint_dir}/{uuid.uuid4().hex}"
        compute().write.parquet(path)
        filesystem.create_marker(f"{path}/{_COMPLETION_MARKER}")
    return spark.read.parquet(literal_path(path))
