"""Compact trips into files sorted by pickup time, so that date range reads can skip most files."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.layouts import HV_TRIPS
from curbline.sources.filesystem import literal_path
from curbline.sources.tables import create_empty_table, save_table

ROWS_PER_FILE = 5_000_000

_TRIPS = "trips_by_time"
_INDEX = "trips_by_time_index"


def compact_by_time(
    trips: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite ``trips_by_time`` and its file index under ``output``, and return the index.

    The index has columns ``file_number, first_pickup, last_pickup, row_count, size_bytes, file_name`` and is built from
    the written files. Trips with a null pickup time go to separate files, indexed last. Each range partition may end
    in an undersized file, so the partition count is limited to keep the file count below 1.5 times the minimum.
    """
    num_partitions = max(1, math.ceil(trips.count() / rows_per_file) // 2)
    # The row id is a tiebreaker that lets equal timestamps span partitions, so a hot key need not fit in one task.
    keyed = trips.withColumns(
        {
            "undated": F.col("pickup_datetime").isNull(),
            "_row": F.monotonically_increasing_id(),
        }
    )
    partitioned = keyed.repartitionByRange(
        num_partitions, "undated", "pickup_datetime", "_row"
    ).drop("_row")
    writer = (
        partitioned.sortWithinPartitions("undated", "pickup_datetime")
        .write.mode("overwrite")
        .partitionBy("undated")
    )
    writer.options(
        maxRecordsPerFile=rows_per_file, partitionOverwriteMode="static"
    ).parquet(f"{output}/{_TRIPS}")

    compacted = trips.sparkSession.read.schema(trips.schema).parquet(
        literal_path(f"{output}/{_TRIPS}")
    )
    file_order = Window.orderBy(
        F.asc_nulls_last("first_pickup"), "last_pickup", "file_name"
    )
    file_stats = compacted.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.count("*").alias("row_count"),
    )
    index = file_stats.withColumn(
        "file_name", F.substring_index("file_path", "/", -2)
    ).select(
        (F.row_number().over(file_order) - 1).alias("file_number"),
        *[
            "first_pickup",
            "last_pickup",
            "row_count",
            F.col("file_size").alias("size_bytes"),
            "file_name",
        ],
    )
    return save_table(index, output, _INDEX)


def read_date_range(
    spark: SparkSession,
    output: str,
    start_date: date,
    end_date: date,
    schema: str = HV_TRIPS.schema,
) -> DataFrame:
    """Read compacted trips in an inclusive pickup date range. Files outside it are neither listed nor opened."""
    index = spark.read.parquet(literal_path(f"{output}/{_INDEX}"))
    overlapping = index.filter(
        (F.col("first_pickup").cast("date") <= end_date)
        & (F.col("last_pickup").cast("date") >= start_date)
    )
    paths = [
        literal_path(f"{output}/{_TRIPS}/{name}")
        for (name,) in overlapping.select("file_name").collect()
    ]
    trips = (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_table(spark, schema)
    )
    return trips.filter(
        F.col("pickup_datetime").cast("date").between(start_date, end_date)
    )
