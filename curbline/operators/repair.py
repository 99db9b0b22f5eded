"""Impute trip distances that are missing or implausible because of a faulty meter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.plausibility import is_plausible_distance
from curbline.operators.percentiles import exact_percentiles
from curbline.operators.routes import ROUTE
from curbline.sources.workspace import materialize, scratch_tables


def with_repaired_miles(trips: DataFrame) -> DataFrame:
    """Add ``repaired_miles`` and ``miles_source``, leaving existing columns unchanged.

    Uses the ``recorded`` distance if plausible, then falls back to the median plausible distance for the ``route``,
    the pickup ``zone`` and ``overall``, in that order. Failing that, the distance is null and the source is ``none``.
    """
    medians = compute_median_miles(trips)

    def select_medians(level: str, *keys: str) -> DataFrame:
        return medians.filter(F.col("level") == level).select(
            *keys, F.col("median").alias(f"{level}_miles")
        )

    candidates = {
        "recorded": F.when(is_plausible_distance(), F.col("trip_miles")),
        "route": F.col("route_miles"),
        "zone": F.col("zone_miles"),
        "overall": select_medians("overall").scalar(),
    }
    source = F.coalesce(
        *[F.when(miles.isNotNull(), name) for name, miles in candidates.items()],
        F.lit("none"),
    )
    return (
        trips.join(select_medians("route", *ROUTE), list(ROUTE), "left")
        .join(select_medians("zone", ROUTE[0]), ROUTE[0], "left")
        .select(
            *trips.columns,
            F.coalesce(*candidates.values()).alias("repaired_miles"),
            source.alias("miles_source"),
        )
    )


def compute_median_miles(trips: DataFrame) -> DataFrame:
    """Compute the exact ``median`` plausible distance per ``level``, materialized to give joins size statistics."""
    with scratch_tables(trips.sparkSession, "distances") as write_scratch:
        counts = write_scratch(
            trips.filter(is_plausible_distance())
            .groupBy(*ROUTE, "trip_miles")
            .agg(F.count("*").alias("trips"))
        )
        level_counts = counts.selectExpr(
            "trip_miles",
            "trips",
            """stack(3, 'route', pulocationid, dolocationid, 'zone', pulocationid, NULL, 'overall', NULL, NULL)
                AS (level, pulocationid, dolocationid)""",
        )
        medians = exact_percentiles(
            level_counts,
            ["level", *ROUTE],
            "trip_miles",
            {"median": 0.5},
            repeats="trips",
        )
        return materialize(medians.select("level", *ROUTE, "median"), "typical-miles")
