"""Column profiling. Null counts include only SQL nulls, not NaN, blank strings or the string "null"."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.values import finite_or_null, quoted_col
from curbline.operators.frames import data_columns, union_all

HV_MEASURES = (
    "trip_miles",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
)


def _count_nulls(column: str) -> Column:
    return F.count("*") - F.count(quoted_col(column))


def null_profile(trips: DataFrame) -> DataFrame:
    """Return one row with each data column's null count under the same name; all zeros for empty input."""
    return trips.agg(
        *[_count_nulls(column).alias(column) for column in data_columns(trips)]
    )


def null_counts(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``column_name, null_count, row_count`` per group and data column, unpivoting after aggregation."""
    map_args = [
        arg
        for column in data_columns(trips)
        for arg in (F.lit(column), _count_nulls(column))
    ]
    return (
        trips.groupBy(*keys)
        .agg(F.create_map(*map_args).alias("nulls"), F.count("*").alias("row_count"))
        .select(
            *keys, F.explode("nulls").alias("column_name", "null_count"), "row_count"
        )
    )


def null_counts_by_year(layouts: Iterable[DataFrame]) -> DataFrame:
    """Return null counts per source year across layouts. A column missing from a year has no row for that year."""
    return (
        union_all(null_counts(trips, ["source_year"]) for trips in layouts)
        .groupBy("source_year", "column_name")
        .agg(
            F.sum("null_count").alias("null_count"),
            F.sum("row_count").alias("row_count"),
        )
    )


def null_rate_shifts(
    trips: DataFrame, threshold: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Return each column's null rate per monthly file, flagging changes from the previous file above ``threshold``.

    Rates are compared as exact fractions so that rounding error cannot flag a change equal to the threshold.
    """
    file_window = Window.partitionBy("column_name").orderBy("source_file")
    null_count, row_count = (
        F.col(column).cast("decimal(16, 0)") for column in ("null_count", "row_count")
    )
    prev_null_count, prev_row_count = (
        F.lag(count).over(file_window) for count in (null_count, row_count)
    )
    scaled_change = F.abs(null_count * prev_row_count - prev_null_count * row_count)
    exceeds_threshold = (
        scaled_change * threshold.denominator
        > row_count * prev_row_count * threshold.numerator
    )
    null_rate = F.col("null_count") / F.col("row_count")
    return null_counts(trips, ["source_file"]).select(
        "source_file",
        "column_name",
        null_rate.alias("null_share"),
        F.lag(null_rate).over(file_window).alias("previous_share"),
        F.coalesce(exceeds_threshold, F.lit(False)).alias("shifted"),
    )


def numeric_profile(
    trips: DataFrame,
    measures: Sequence[str] = HV_MEASURES,
    keys: Sequence[str] = ("source_year",),
) -> DataFrame:
    """Return finite, unusable and exact distinct counts, min, max, mean and standard deviation per group and measure.

    The distinct count makes Spark pre-aggregate by value before the shuffle, so a heavily skewed value, such as
    a toll of zero, is shuffled as a single row per task.
    """
    finite_values = trips.select(
        *keys, *[finite_or_null(measure).alias(measure) for measure in measures]
    )
    stack_args = [
        arg
        for index, measure in enumerate(measures)
        for arg in (F.lit(index), F.col(measure))
    ]
    return (
        finite_values.select(
            *keys,
            F.stack(F.lit(len(measures)), *stack_args).alias("column_name", "value")
        )
        .groupBy(*keys, "column_name")
        .agg(
            F.count("value").alias("finite_count"),
            (F.count("*") - F.count("value")).alias("unusable_count"),
            F.count_distinct("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_dev"),
        )
        .withColumn("column_name", F.get(F.lit(list(measures)), "column_name"))
    )
