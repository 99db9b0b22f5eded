"""Deterministic stratified sampling of data that has no primary key and may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.frames import null_safe_join
from curbline.sources.workspace import materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    seed: int = 0,
    bucket_bits: int = 14,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per stratum, or all rows of a smaller one, and add a sampling ``weight``.

    Uses systematic sampling: rows are ordered by a seeded content hash, and evenly spaced ranks are selected from
    a random start. Every row, including each duplicate, has the same inclusion probability within its stratum.
    The result is independent of input order, partitioning and task retries.

    Two passes avoid sorting a whole stratum. The first counts rows per hash bucket to find the buckets containing
    a sampled rank. The second shuffles only those buckets, about ``sample_size / 2 ** bucket_bits`` of the rows.
    """
    hashed = df.withColumn("_order", F.xxhash64(F.lit(seed), *df.columns)).withColumn(
        "_bucket", F.shiftright("_order", 64 - bucket_bits)
    )
    stratum_window = Window.partitionBy(*strata)
    population = F.sum("_rows").over(stratum_window)
    sampled_buckets = (
        hashed.groupBy(*strata, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(stratum_window.orderBy("_bucket"))
                - F.col("_rows"),
                "_population": population,
                "_size": F.least(population, F.lit(sample_size)),
                "_start": F.pmod(F.xxhash64(F.lit(seed), *strata), population),
            }
        )
        .filter(_count_sampled_ranks() > 0)
        .drop("_rows")
    )
    bucket_window = Window.partitionBy("_bucket", *strata).orderBy(
        "_order", *df.columns
    )
    candidates = null_safe_join(
        hashed, materialize(sampled_buckets, "drawn-buckets"), [*strata, "_bucket"]
    )
    return (
        candidates.groupBy(*candidates.columns)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
        )
        .withColumn(
            "weight",
            F.explode(
                F.array_repeat(
                    F.col("_population") / F.col("_size"), _count_sampled_ranks()
                )
            ),
        )
        .select(*df.columns, "weight")
    )


def _count_sampled_ranks() -> Column:
    """Count the sampled ranks among the ``_rows`` consecutive rows starting at offset ``_before``."""
    return F.expr(
        "int(((_before + _rows) * _size + _start) DIV _population - (_before * _size + _start) DIV _population)"
    )
