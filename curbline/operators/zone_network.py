"""Zone graph analysis: one graph per source year, with zones as vertices and travelled routes as edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.plausibility import is_plausible_duration
from curbline.operators.frames import drop_null_rows
from curbline.operators.graphs import connected_components, page_rank, shortest_paths

_EDGE_COLUMN_MAP = {
    "source_year": "graph",
    "pulocationid": "source",
    "dolocationid": "target",
}


def rank_zones(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, weighting edges by trip count."""
    return page_rank(_edges(trips, F.count("*"))).toDF(
        "source_year", "location_id", "score"
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting edges by median trip duration.

    Only plausible durations are included, so the exact median buffers at most 10,741 distinct values.
    """
    edges = _edges(
        _filter_interzone_trips(trips).filter(is_plausible_duration()),
        F.median("trip_time"),
    )
    return shortest_paths(edges).toDF(
        "source_year", "from_zone", "to_zone", "travel_seconds", "leg_count"
    )


def travel_regions(trips: DataFrame) -> DataFrame:
    """Detect communities by linking each zone to the neighbour it shares the most trips with, in either direction."""
    strongest_edges = (
        _edges(_filter_interzone_trips(trips), F.count("*"))
        .selectExpr(
            "graph",
            "stack(2, source, target, target, source) AS (source, target)",
            "weight",
        )
        .groupBy("graph", "source", "target")
        .agg(F.sum("weight").alias("strength"))
        .groupBy("graph", "source")
        .agg(F.min_by("target", F.struct(-F.col("strength"), "target")).alias("target"))
    )
    members = connected_components(strongest_edges).toDF(
        "source_year", "location_id", "community_id"
    )
    community_sizes = members.groupBy("source_year", "community_id").agg(
        F.count("*").alias("community_size")
    )
    return members.join(community_sizes, ["source_year", "community_id"]).select(
        *members.columns, "community_size"
    )


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pulocationid") != F.col("dolocationid"))


def _edges(trips: DataFrame, weight: Column) -> DataFrame:
    routes = drop_null_rows(
        trips.withColumnsRenamed(_EDGE_COLUMN_MAP), "source", "target"
    )
    return routes.groupBy("graph", "source", "target").agg(weight.alias("weight"))
