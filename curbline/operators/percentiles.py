"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.frames import null_safe_join

# Buckets are evenly spaced on a log scale; at this resolution each spans about 3% of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 32


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    repeats: str | None = None,
) -> DataFrame:
    """Return ``value_count``, ``mean`` and the named percentiles per group, using linear interpolation.

    Values in ``value_col`` must be finite. Spark's built-in ``percentile`` holds all of a group's distinct values
    in one task's memory. This instead builds a histogram to find the buckets that contain the target ranks, then
    sorts only those buckets, each independently. ``repeats`` names an optional column of frequency weights.
    """
    value = F.col("value")
    value_counts = (
        df.groupBy(*keys, F.col(value_col).cast("double").alias("value"))
        .agg((F.sum(repeats) if repeats else F.count("*")).alias("count"))
        .withColumn("band", value_bucket(value))
    )
    positions = {
        name: (F.col("value_count") - 1) * fraction
        for name, fraction in fractions.items()
    }
    target_ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "band")
        .agg(
            F.sum("count").alias("count"), F.sum(value * F.col("count")).alias("total")
        )
        .withColumns(
            {
                "below": F.sum("count").over(group_window.orderBy("band"))
                - F.col("count"),
                "value_count": F.sum("count").over(group_window),
                "mean": F.sum("total").over(group_window)
                / F.sum("count").over(group_window),
            }
        )
        .filter(reduce(or_, map(_covers_rank, target_ranks)))
        .drop("count", "total")
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(value)
    return (
        null_safe_join(value_counts, target_buckets, [*keys, "band"])
        .withColumn(
            "below",
            F.col("below") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .groupBy(*keys, "value_count")
        .agg(
            F.max("mean").alias("mean"),
            *[
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            ]
        )
    )


def value_bucket(value: Column) -> Column:
    """Map a finite value to an order-preserving integer bucket ID on a log scale."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _covers_rank(rank: Column) -> Column:
    """Check whether a row representing ``count`` values, preceded by ``below`` smaller ones, covers a 0-based rank."""
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))


def _interpolate_at(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(_covers_rank(round_fn(position)), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
