from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from curbline.llm import linking
from curbline.llm.frames import steps
from tests.llm.corpus import reference_connected_components
from tests.support import assert_rows_equal, create_df


def verify_and_count_comparisons(spark, points: list[float], cells: list[range]) -> int:
    """Cluster 1-D points with a distance threshold of 1, verify against brute force and return the comparison count."""
    comparison_count = spark.sparkContext.accumulator(0)

    def compute_similarity(items, left: slice, right: slice) -> np.ndarray:
        distances = np.abs(items.to_numpy()[left, None] - items.to_numpy()[None, right])
        comparison_count.add(distances.size)
        return -distances

    metadata_columns = {
        "digest": F.col("node"),
        "first_id": F.col("node"),
        "copies": F.lit(1),
        "bytes": F.lit(8),
    }
    nodes_df = create_df(
        spark, "node bigint, item double", list(enumerate(points))
    ).withColumns(metadata_columns)
    members_df = create_df(
        spark,
        "cell bigint, node bigint",
        [(cell, node) for cell, node_ids in enumerate(cells) for node in node_ids],
    )
    edges = [
        (a, b)
        for cell in cells
        for a, b in combinations(cell, 2)
        if abs(points[a] - points[b]) <= 1
    ]
    with steps(spark, "points") as store:
        blocked_df = nodes_df.join(
            linking.assign_blocks(members_df, nodes_df, 10, store), "node"
        )
        clusters_df = linking.cluster_by_connectivity(
            blocked_df, nodes_df, compute_similarity, -1, 10, store
        )
        assert_rows_equal(
            clusters_df.select("digest", "class_id"),
            [
                row[:2]
                for row in reference_connected_components(range(len(points)), edges)
            ],
        )
    return comparison_count.value


def test_dense_cluster_uses_linear_comparisons_and_keeps_border_points(spark):
    """The first point outside the dense cluster has an edge to only one of its members."""
    points = [*np.linspace(0, 1, 600).tolist(), 2.0, 3.0, 9.0]
    assert verify_and_count_comparisons(spark, points, [range(len(points))]) < 25 * len(
        points
    )


def test_chains_and_dense_clusters_stay_connected_across_overlapping_cells(spark):
    rng = np.random.default_rng(0)
    points = rng.permutation(
        [*rng.uniform(0, 3, 80), *rng.uniform(20, 21, 40), *rng.uniform(0, 50, 80)]
    )
    verify_and_count_comparisons(
        spark, points.tolist(), [range(120), range(80, 195), range(193, 200)]
    )
