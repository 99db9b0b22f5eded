"""Small helpers for filtering and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.layouts import PLACE_COLUMNS


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def drop_null_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to Parquet."""
    return frame.filter(
        reduce(and_, [F.col(column).isNotNull() for column in columns], F.lit(True))
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on ``keys`` with null-safe equality, so null keys match each other."""
    right_keys = {key: f"group_{key}" for key in keys}
    join_conditions = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions).drop(
        *right_keys.values()
    )


def replicate_rows(
    frame: DataFrame, count_column: str, part_rows: int = 100_000
) -> DataFrame:
    """Replicate each row by its positive ``count_column`` value. Large counts are split into chunks across tasks."""
    columns = [name for name in frame.columns if name != count_column]
    count = F.col(count_column)
    chunks = frame.select(
        *columns,
        F.explode(F.sequence(count, F.lit(1), F.lit(-part_rows))).alias(count_column),
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least(count, F.lit(part_rows))))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(count_column, copy_index)
        .drop(count_column)
    )


def distinct_values(frame: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as months or monthly files."""
    return sorted(row[0] for row in frame.select(column).distinct().collect())


def data_columns(trips: DataFrame) -> list[str]:
    """Return the trip data columns, excluding those that identify a row's location in the lake."""
    return [name for name in trips.columns if name not in PLACE_COLUMNS]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
