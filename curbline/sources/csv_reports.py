"""Spreadsheet-friendly CSV reports, each a single sorted file with a header and nulls written as empty fields.

A single task writes each file, so use this for small aggregates (e.g. one row per day or column), not trip-level data.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from curbline.layouts import column_types
from curbline.sources.filesystem import FileSystem, literal_path
from curbline.sources.tables import create_empty_table


@dataclass(frozen=True)
class CsvReport:
    """Definition of a report stored in ``<output>/<name>``.

    Output is partitioned by the ``one_per`` columns, with one file per ``column=value`` directory. An
    unpartitioned report is a single file.
    """

    name: str
    schema: str
    sorted_by: tuple[str, ...]
    one_per: tuple[str, ...] = ()

    def write(self, df: DataFrame, output: str, covering: Iterable[tuple] = ()) -> None:
        """Overwrite the report partitions present in ``df``, leaving the others unchanged.

        ``covering`` lists the ``one_per`` values that ``df`` was computed for. Any of these partitions with no
        rows gets a header-only file, so that a stale report is not mistaken for the current one.
        """
        spark = df.sparkSession
        root = f"{output}/{self.name}"
        filesystem = FileSystem(spark, root)
        partition_dirs = [
            "/".join(
                [
                    root,
                    *(
                        f"{column}={value}"
                        for column, value in zip(self.one_per, values)
                    ),
                ]
            )
            for values in covering
        ]
        previous_files = {
            partition_dir: filesystem.names_in(partition_dir)
            for partition_dir in partition_dirs
        }

        df = df.select(*column_types(self.schema))
        partitioned_df = (
            df.repartition(*self.one_per) if self.one_per else df.repartition(1)
        )
        sorted_df = partitioned_df.sortWithinPartitions(*self.one_per, *self.sorted_by)
        _csv_writer(sorted_df).option("partitionOverwriteMode", "dynamic").partitionBy(
            *self.one_per
        ).save(root)

        for partition_dir, file_names in previous_files.items():
            if filesystem.names_in(partition_dir) == file_names:
                _csv_writer(
                    create_empty_table(spark, self.schema).drop(*self.one_per)
                ).save(partition_dir)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read all report partitions as one DataFrame, failing on a mismatched header or malformed row."""
        reader = spark.read.schema(self.schema).options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        return reader.csv(literal_path(f"{output}/{self.name}")).select(
            *column_types(self.schema)
        )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            header=True,
            maxRecordsPerFile=0,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
