"""Read published flat Parquet tables from ``<data_dir>/<table>.parquet`` and write job output tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.layouts import (
    DOWNLOADS_SCHEMA,
    PAGES_SCHEMA,
    TRIP_LAYOUTS,
    ZONES_SCHEMA,
    TripLayout,
)
from curbline.session import run_concurrently
from curbline.sources.filesystem import FileSystem, literal_path


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read a table with the given schema, or with its stored schema if none is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(literal_path(f"{data_dir}/{table}.parquet"))


def read_trips(spark: SparkSession, data_dir: str, layout: TripLayout) -> DataFrame:
    """Read a trip table with its layout's data columns, ``source_year`` and ``source_file``."""
    return read_table(spark, data_dir, layout.table, layout.schema)


def read_layouts(
    spark: SparkSession, data_dir: str, layouts: Iterable[TripLayout] = TRIP_LAYOUTS
) -> list[DataFrame]:
    """Read one DataFrame per trip table with a leading ``service`` column, matching ``Lake.layouts``."""
    return [
        _with_service(read_trips(spark, data_dir, layout), layout) for layout in layouts
    ]


def read_stored_layouts(
    spark: SparkSession, data_dir: str, layouts: Iterable[TripLayout] = TRIP_LAYOUTS
) -> list[DataFrame]:
    """Like ``read_layouts``, but use each table's stored schema instead of the declared one."""
    return run_concurrently(
        spark,
        lambda layout: _with_service(read_table(spark, data_dir, layout.table), layout),
        layouts,
    )


def _with_service(trips_df: DataFrame, layout: TripLayout) -> DataFrame:
    return trips_df.select(F.lit(layout.service).alias("service"), "*")


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read downloads of reissued high-volume files; ``fetched_at`` distinguishes the versions of a file."""
    return read_table(spark, data_dir, "hv_reissued_trips", DOWNLOADS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read snapshots of the HTML pages that link to the monthly files.

    HTML compresses so well that even a small file is costly to process, so repartition if cores outnumber splits.
    """
    pages_df = read_table(spark, data_dir, "index_pages", PAGES_SCHEMA)
    cores = spark.sparkContext.defaultParallelism
    return (
        pages_df.repartition(cores, "page_id")
        if pages_df.rdd.getNumPartitions() < cores
        else pages_df
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi zone lookup table, with each zone's borough, name, type and boundary."""
    return read_table(spark, data_dir, "taxi_zones", ZONES_SCHEMA)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as settings or file names, via Arrow so the planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return create_small_table(spark, [], schema)


def save_table(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``<output>/<name>`` and read it back. Nothing else in ``output`` is modified."""
    path = f"{output}/{name}"
    _overwrite_writer(df, "static").partitionBy(*partition_by).parquet(path)
    return _read_with_matching_schema(df, path)


def overwrite_year_partitions(
    df: DataFrame, output: str, name: str, years: Iterable[int] = ()
) -> DataFrame:
    """Overwrite selected ``source_year`` partitions of ``<output>/<name>`` and read the whole table back.

    Partitions present in ``df`` are overwritten, and any other partition listed in ``years`` is truncated.
    """
    path = f"{output}/{name}"
    filesystem = FileSystem(df.sparkSession, output)
    previous_files = {
        year: filesystem.names_in(f"{path}/source_year={year}") for year in years
    }
    _overwrite_writer(df, "dynamic").partitionBy("source_year").parquet(path)
    for year, file_names in previous_files.items():
        if (
            file_names
            and filesystem.names_in(partition_dir := f"{path}/source_year={year}")
            == file_names
        ):
            _overwrite_writer(
                df.drop("source_year").where(F.lit(False)), "static"
            ).parquet(partition_dir)
    return _read_with_matching_schema(df, path)


def _overwrite_writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    return df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)


def _read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    """Read a table with the schema and column order of ``df``, even if it has no data files."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(literal_path(path))
        .select(*df.columns)
    )
