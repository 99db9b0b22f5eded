"""Measure distribution drift between consecutive monthly files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.values import is_finite
from curbline.operators.percentiles import value_bucket
from curbline.sources.workspace import materialize

_SAMPLE_KEYS = ["source_file", "measure"]


def drift_between_files(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per file and measure, count finite values and compute ``drift`` from the nearest ``previous_file`` with any.

    Drift is the exact Kolmogorov-Smirnov distance: the maximum difference between the two files' empirical CDFs.
    Trips are scanned once. The difference is accumulated in integer arithmetic, in parallel within narrow value
    buckets, so the cumulative sum across buckets only processes one row per bucket.
    """
    counts = materialize(_value_counts(trips, measures), "value-counts")
    file_window = Window.partitionBy("measure").orderBy("source_file")
    files = counts.groupBy(*_SAMPLE_KEYS).agg(F.sum("count").alias("value_count"))
    files = files.withColumn("previous_file", F.lag("source_file").over(file_window))
    files = materialize(
        files.withColumn("previous_count", F.lag("value_count").over(file_window)),
        "file-sizes",
    )

    # Scale the CDFs by the product of both sample sizes, so each value adds or subtracts the other file's sample size.
    file_weights = files.filter(F.col("previous_file").isNotNull()).selectExpr(
        "measure",
        "source_file AS later_file",
        "stack(2, source_file, previous_count, previous_file, -value_count) AS (source_file, weight)",
    )
    pair_keys = ["later_file", "measure"]
    cumulative_diff = F.sum("step").over(
        Window.partitionBy(*pair_keys, "band").orderBy("value", "whole_value")
    )
    buckets = (
        counts.join(file_weights, _SAMPLE_KEYS)
        .withColumn("step", F.col("count").cast("decimal(18, 0)") * F.col("weight"))
        .withColumn("band", value_bucket(F.col("value")))
        .withColumn("gap", cumulative_diff)
        .groupBy(*pair_keys, "band")
        .agg(
            F.sum("step").alias("step"),
            F.min("gap").alias("lowest"),
            F.max("gap").alias("highest"),
        )
    )
    offset = F.sum("step").over(Window.partitionBy(*pair_keys).orderBy("band")) - F.col(
        "step"
    )
    max_diffs = (
        buckets.withColumn(
            "gap",
            F.greatest(
                F.abs(offset + F.col("lowest")), F.abs(offset + F.col("highest"))
            ),
        )
        .groupBy(F.col("later_file").alias("source_file"), "measure")
        .agg(F.max("gap").cast("double").alias("gap"))
    )
    drift = F.col("gap") / (
        F.col("value_count").cast("double") * F.col("previous_count")
    )
    return files.join(max_diffs, _SAMPLE_KEYS, "left").select(
        *_SAMPLE_KEYS, "value_count", "previous_file", drift.alias("drift")
    )


def _value_counts(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count occurrences of each finite value. ``whole_value`` distinguishes integers that exceed double precision."""
    bigint_cols = {name.lower() for name, dtype in trips.dtypes if dtype == "bigint"}
    stack_args = []
    for name in measures:
        stack_args += [
            F.lit(name),
            F.col(name).cast("double"),
            F.col(name) if name.lower() in bigint_cols else F.expr("0L"),
        ]
    values = trips.select(
        "source_file",
        F.stack(F.lit(len(measures)), *stack_args).alias(
            "measure", "value", "whole_value"
        ),
    )
    return (
        values.filter(is_finite("value"))
        .groupBy(*_SAMPLE_KEYS, "value", "whole_value")
        .count()
    )
