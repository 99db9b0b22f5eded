"""Stage flat trip tables as a data lake for queries whose jobs read from one."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbline.layouts import TripLayout
from curbline.operators.roles import select_columns
from curbline.sources.lake import Lake
from curbline.sources.lake_writer import write_year_folders
from curbline.sources.tables import read_stored_layouts
from curbline.sources.workspace import materialize, new_folder, scratch_folder

LakeWriter = Callable[[Lake, Sequence[DataFrame]], None]


@contextmanager
def temporary_lake(
    spark: SparkSession, data_dir: str, layouts: Sequence[TripLayout], **options
) -> Iterator[str]:
    """Yield the root path of a lake that is deleted on exit, for jobs that persist their own results."""
    with scratch_folder(spark, "lake") as lake_root:
        yield populate_lake(Lake(spark, lake_root), data_dir, layouts, **options).root


def create_persistent_lake(
    spark: SparkSession, data_dir: str, layouts: Sequence[TripLayout], **options
) -> Lake:
    """Create a lake that outlives the call, for results that read from it lazily."""
    return populate_lake(
        Lake(spark, new_folder(spark, "lake")), data_dir, layouts, **options
    )


def lake_footers(
    spark: SparkSession, data_dir: str, layouts: Sequence[TripLayout], **options
) -> DataFrame:
    """Stage the tables in a temporary lake and materialize ``Lake.footers``. The staged trip data is discarded."""
    with temporary_lake(spark, data_dir, layouts, **options) as lake_root:
        return materialize(Lake(spark, lake_root).footers(), "footers")


def populate_lake(
    lake: Lake,
    data_dir: str,
    layouts: Sequence[TripLayout],
    write: LakeWriter = write_year_folders,
    columns: Sequence[str] | None = None,
) -> Lake:
    """Copy all rows of the tables into a lake. Pass ``columns`` to write only the columns a job reads."""
    tables = read_stored_layouts(lake.spark, data_dir, layouts)
    write(
        lake,
        [select_columns(trips, columns) for trips in tables] if columns else tables,
    )
    return lake
