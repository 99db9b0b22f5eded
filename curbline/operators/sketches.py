"""Approximate aggregates from fixed-size sketches, which can be merged without shuffling the trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.values import normalize_base_number, finite_or_null
from curbline.operators.frames import drop_null_rows
from curbline.operators.routes import ROUTE

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def route_sketches(trips: DataFrame) -> DataFrame:
    """Return the exact ``trip_count`` and a mergeable HLL sketch of distinct ``routes`` per base and source year."""
    return (
        drop_null_rows(
            trips.withColumn("base", normalize_base_number("dispatching_base_num")),
            "base",
            *ROUTE
        )
        .groupBy("base", "source_year")
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), _REGISTER_BITS).alias("routes"),
        )
    )


def route_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per base and year from ``route_sketches``. A null year marks the all-years rollup."""
    return sketches.groupingSets(
        [["base", "source_year"], ["base"]], "base", "source_year"
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_estimate"),
    )


def approximate_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = ("trip_miles", "trip_time", "base_passenger_fare"),
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate quantiles of each measure's finite values per source year, with rank error at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, fractions, accuracy).alias("estimates"),
        )
        for measure, value in (
            (measure, finite_or_null(F.col(measure).cast("double")))
            for measure in measures
        )
    ]
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "estimates")
    ).alias("percent", "estimate")
    return (
        trips.groupBy("source_year")
        .agg(F.array(*summaries).alias("summaries"))
        .select("source_year", F.inline("summaries"))
        .select("*", exploded_estimates)
        .select("source_year", "measure", "percent", "value_count", "estimate")
    )
