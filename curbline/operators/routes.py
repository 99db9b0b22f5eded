"""Route metrics. A route is an ordered pair of pickup and drop-off zone IDs, which need not be in the zone lookup.

Trips are aggregated by route first, so the zone lookup is only joined to the aggregated counts.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.values import finite_or_null
from curbline.operators.frames import union_all, drop_null_rows
from curbline.operators.percentiles import exact_percentiles
from curbline.sources.workspace import materialize

ROUTE = ["pulocationid", "dolocationid"]
UNKNOWN_BOROUGH = "Unknown"


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the busiest routes per source year with zone names and mean miles, breaking ties by lowest zone IDs."""
    rank = F.row_number().over(
        Window.partitionBy("source_year").orderBy(F.desc("trip_count"), *ROUTE)
    )
    ranked_routes = (
        drop_null_rows(trips, *ROUTE)
        .groupBy("source_year", *ROUTE)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(finite_or_null("trip_miles")).alias("average_miles"),
        )
        .withColumn("route_rank", rank)
        .filter(F.col("route_rank") <= top_n)
    )
    return join_zone_attribute(
        ranked_routes, zones, "zone_name", "pickup_name", "dropoff_name"
    ).select(
        "source_year",
        "route_rank",
        *ROUTE,
        "pickup_name",
        "dropoff_name",
        "trip_count",
        "average_miles"
    )


def borough_flows(layouts: Iterable[DataFrame], zones: DataFrame) -> DataFrame:
    """Count trips between boroughs per service and source year, with each flow's share of its origin's trips."""
    partition_cols = ["service", "source_year"]
    route_counts = (
        union_all(trips.select(*partition_cols, *ROUTE) for trips in layouts)
        .groupBy(*partition_cols, *ROUTE)
        .count()
    )
    origin_window = Window.partitionBy(*partition_cols, "from_borough")
    return (
        join_zone_attribute(
            route_counts, zones, "borough", "from_borough", "to_borough"
        )
        .fillna(UNKNOWN_BOROUGH, ["from_borough", "to_borough"])
        .groupBy(*partition_cols, "from_borough", "to_borough")
        .agg(F.sum("count").alias("trip_count"))
        .withColumn(
            "share", F.col("trip_count") / F.sum("trip_count").over(origin_window)
        )
    )


def join_zone_attribute(
    routes: DataFrame,
    zones: DataFrame,
    attribute: str,
    pickup_alias: str,
    dropoff_alias: str,
) -> DataFrame:
    """Look up a zone attribute for each route's pickup and drop-off zones; null for unmatched IDs."""
    for join_key, alias in zip(ROUTE, (pickup_alias, dropoff_alias)):
        routes = routes.join(
            zones.select(
                F.col("location_id").alias(join_key), F.col(attribute).alias(alias)
            ),
            join_key,
            "left",
        )
    return routes


def frequent_routes(layouts: Iterable[DataFrame], one_in: int = 1000) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of all trips.

    Route cardinality is low relative to the trip count, so map-side aggregation costs no more than a heavy-hitter
    sketch would. ``trip_estimate`` is therefore exact.
    """
    route_counts = (
        drop_null_rows(union_all(trips.select(*ROUTE) for trips in layouts), *ROUTE)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("trip_estimate"))
    )
    route_counts = materialize(route_counts, "route-counts")
    return route_counts.withColumn(
        "total_trips", route_counts.select(F.sum("trip_estimate")).scalar()
    ).filter(F.col("trip_estimate") * one_in >= F.col("total_trips"))


def slow_trips(
    trips: DataFrame, median_multiplier: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Return trips that took more than ``median_multiplier`` times their route's exact median duration.

    Routes with fewer than ``min_trips`` trips are excluded. The medians are materialized first, so the join
    shuffles the trips only if that table is too large to broadcast.
    """
    valid_trips = drop_null_rows(trips, *ROUTE).filter(F.col("trip_time") > 0)
    route_medians = (
        exact_percentiles(valid_trips, ROUTE, "trip_time", {"route_median": 0.5})
        .filter(F.col("value_count") >= min_trips)
        .select(*ROUTE, F.col("value_count").alias("route_trips"), "route_median")
    )
    return (
        valid_trips.select(*ROUTE, "pickup_datetime", "trip_time")
        .join(materialize(route_medians, "route-medians"), ROUTE)
        .filter(F.col("trip_time") > F.col("route_median") * median_multiplier)
    )
