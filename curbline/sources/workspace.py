"""Shared storage for intermediate data that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbline.sources.filesystem import FileSystem, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def application_folder(spark: SparkSession) -> str:
    """This application's own part of the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/curbline-{sc.applicationId}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for output that must remain readable by the caller."""
    return f"{application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a temporary directory in shared storage and deletes it on exit."""
    parent = application_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent, label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics: a later join broadcasts the result only if it is under the broadcast threshold, and otherwise
    uses a shuffle join, whose skewed partitions adaptive query execution can split.
    """
    return _write_and_read_back(df, new_folder(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with scratch_folder(spark, label) as scratch_dir:
        yield lambda df: _write_and_read_back(df, f"{scratch_dir}/{uuid.uuid4().hex}")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
