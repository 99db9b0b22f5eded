"""k-means clustering of zones' hourly pickup profiles and of pickup points."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.frames import drop_null_rows
from curbline.operators.spatial import BoundingBox, Grid
from curbline.sources.workspace import materialize

Centre = tuple[float, ...]

_MAX_PASSES = 200


def cluster_zones(
    trips: DataFrame, k: int = 4, min_trips: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` pickups by their hourly pickup distribution."""
    share_cols = [f"share_{hour}" for hour in range(24)]
    profiles = (
        drop_null_rows(trips, "pulocationid", "pickup_datetime")
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trip_count"),
            F.min_by("hour", F.struct(-F.col("count"), "hour")).alias("peak_hour"),
            *[
                F.expr(f"sum(if(hour = {hour}, count, 0)) / sum(count) AS {name}")
                for hour, name in enumerate(share_cols)
            ],
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    profiles = materialize(profiles, "zone-profiles")
    initial_centres = initialize_centres(
        profiles.withColumn("weight", F.lit(1.0)), share_cols, k, seed
    )
    clustered = with_nearest_centre(
        profiles,
        share_cols,
        refine_centres(profiles, share_cols, initial_centres, k, tolerance=1e-12),
    )
    return clustered.select(
        "pulocationid", "trip_count", "peak_hour", "cluster_id", "distance"
    )


def place_stands(
    points: DataFrame,
    city: BoundingBox,
    k: int = 20,
    tolerance: float = 5e-4,
    grid_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster the ``lon, lat`` points within the city into ``k`` stand locations, numbered from west to east.

    Most k-means iterations run on a fixed-size weighted grid. The raw points are scanned only to build
    that grid, to refine the resulting centres, and to count the points in each cluster.
    """
    features = ["lon", "lat"]
    city_points = points.filter(city.contains(F.col("lon"), F.col("lat")))
    cells = city_points.groupBy(
        Grid(city, grid_size).cell("lon", "lat").alias("cell")
    ).agg(
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
        F.count("*").alias("weight"),
    )
    initial_centres = initialize_centres(
        materialize(cells, "pickup-cells"), features, k, seed
    )
    centres = refine_centres(city_points, features, initial_centres, k, tolerance)
    coords = F.get(
        F.lit([list(centre) for centre in centres]).cast("array<array<double>>"),
        "centre_id",
    )
    return (
        with_nearest_centre(city_points, features, centres)
        .groupBy(F.col("cluster_id").alias("centre_id"))
        .agg(F.count("*").alias("pickup_count"))
        .select(
            "centre_id",
            coords[0].alias("centre_lon"),
            coords[1].alias("centre_lat"),
            "pickup_count",
        )
    )


def initialize_centres(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> list[Centre]:
    """Fit up to ``k`` centres with MLlib, weighted by ``weight``. Return the distinct points if at most ``k`` exist."""
    if len(distinct_points := points.select(*features).distinct().take(k + 1)) <= k:
        return [tuple(point) for point in distinct_points]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        points
    )
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=_MAX_PASSES).fit(vectors)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def refine_centres(
    points: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    k: int,
    tolerance: float,
) -> list[Centre]:
    """Run Lloyd's algorithm on all points until each centre is within ``tolerance`` of its cluster mean.

    MLlib may return fewer centres than requested, or empty clusters. This returns ``k`` sorted centres with no
    empty clusters, or fewer only if there are fewer than ``k`` distinct points.
    """
    # Clamp to correct floating-point error, so the mean of identical points is exactly that point.
    mean = F.array(
        *[F.expr(f"least(greatest(avg({x}), min({x})), max({x}))") for x in features]
    )
    for _ in range(_MAX_PASSES):
        centres = sorted(set(centres))
        clusters = (
            with_nearest_centre(points, features, centres)
            .groupBy("cluster_id")
            .agg(mean)
            .collect()
        )
        means = [tuple(cluster_mean) for _, cluster_mean in sorted(clusters)]
        extra_centres = (
            _find_farthest_points(points, features, means, k - len(means))
            if len(means) < k
            else []
        )
        is_count_stable = not extra_centres and len(means) == len(centres)
        if is_count_stable and all(
            math.dist(old, new) <= tolerance for old, new in zip(centres, means)
        ):
            return centres
        centres = means + extra_centres
    raise RuntimeError(f"the centres still move after {_MAX_PASSES} passes")


def with_nearest_centre(
    points: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centre (the first on ties), and the ``distance`` to it."""
    squared_distances = [
        " + ".join(
            f"({x} - {value!r}D) * ({x} - {value!r}D)"
            for x, value in zip(features, centre)
        )
        for centre in centres
    ]
    return (
        points.withColumn(
            "squares",
            F.expr(f"array({', '.join(squared_distances)})").cast("array<double>"),
        )
        .withColumn(
            "cluster_id", F.expr("int(array_position(squares, array_min(squares))) - 1")
        )
        .withColumn("distance", F.sqrt(F.array_min("squares")))
        .drop("squares")
    )


def _find_farthest_points(
    points: DataFrame, features: Sequence[str], centres: list[Centre], count: int
) -> list[Centre]:
    candidates = (
        with_nearest_centre(points, features, centres)
        .filter(F.col("distance") > 0)
        .select("distance", *features)
    )
    return [
        tuple(point[1:])
        for point in candidates.distinct()
        .orderBy(F.desc("distance"), *features)
        .take(count)
    ]
