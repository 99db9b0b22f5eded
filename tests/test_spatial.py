import math
import random

import pytest

from curbline.layouts import ZONES_SCHEMA
from curbline.operators import spatial
from tests.support import INF, NAN, assert_rows_equal, create_df

POINTS_SCHEMA = "lon double, lat double"


def create_zones_df(spark, rings: dict):
    return spark.createDataFrame(
        [(zone_id, None, None, None, ring) for zone_id, ring in rings.items()],
        ZONES_SCHEMA,
    )


def polygon_contains_point(ring: list[tuple], lon: float, lat: float) -> bool:
    """Check whether the polygon contains the point by ray casting due north (even-odd rule)."""
    edges = zip(ring, ring[1:] + ring[:1])
    crossings = [
        y1 + (y2 - y1) * (lon - x1) / (x2 - x1)
        for (x1, y1), (x2, y2) in edges
        if (x1 > lon) != (x2 > lon)
    ]
    return sum(crossing > lat for crossing in crossings) % 2 == 1


@pytest.mark.parametrize("grid_size", [1, 7, 64])
def test_with_zones_assigns_lowest_containing_zone_id(spark, grid_size):
    rng = random.Random(4)

    def make_star_polygon(x: float, y: float) -> list[tuple]:
        polar_coords = [
            (2 * math.pi * i / 12, rng.uniform(0.3, 2.5)) for i in range(12)
        ]
        return [
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for angle, radius in polar_coords
        ]

    rings = {
        zone_id: make_star_polygon(rng.uniform(0, 10), rng.uniform(0, 10))
        for zone_id in range(2, 30)
    }
    rings[0] = [(1.0, 1.0), (6.0, 1.0), (6.0, 2.0), (2.0, 2.0), (2.0, 7.0), (1.0, 7.0)]
    rings[1] = [(rng.uniform(5, 10), rng.uniform(5, 10)) for _ in range(9)]
    rings[99] = [(-5e6, -1e6), (5e6, -1e6), (5.0, 4.0)]
    points = [(rng.uniform(-4, 14), rng.uniform(-4, 14)) for _ in range(3000)] + [
        (0.0, -9e5),
        (0.0, -2e6),
    ]
    invalid_points = [(None, 1.5), (NAN, 1.5), (-INF, 1.5), (1.5, -INF), (1.5, NAN)]

    result_df = spatial.with_zones(
        create_df(spark, POINTS_SCHEMA, points + invalid_points),
        create_zones_df(spark, rings),
        {"zone": ("lon", "lat")},
        grid_size,
    )

    expected = [
        (
            *point,
            min(
                (
                    zone_id
                    for zone_id in rings
                    if polygon_contains_point(rings[zone_id], *point)
                ),
                default=None,
            ),
        )
        for point in points
    ]
    assert_rows_equal(
        result_df, expected + [(*point, None) for point in invalid_points]
    )


def test_city_bounding_box_covers_all_finite_vertices(spark):
    vertices = [(i / 7, -i / 3) for i in range(60_000)]
    zones_df = create_zones_df(
        spark, {1: vertices, 2: [(INF, 5.0), (-9.0, NAN), None], 3: None}
    )
    assert spatial.city_bounding_box(zones_df) == (0.0, 59_999 / 7, -59_999 / 3, 0.0)


def test_hotspots_merge_diagonal_cells_and_require_minimum_density(spark):
    diagonal_points = [(-0.0005, 0.0015), (0.0005, 0.0005), (0.0015, 0.0015)]
    invalid_points = [(0.0, 0.0)] * 50 + [(181.0, 0.0), (NAN, 0.0), (None, None)] * 5
    points = (
        diagonal_points * 3
        + [(0.0025, 0.0015)] * 2
        + [(0.0035, 0.0015)] * 4
        + invalid_points
    )
    assert_rows_equal(
        spatial.hotspots(create_df(spark, POINTS_SCHEMA, points), one_in=5),
        [(-1, 1, 3, 9, 0.0005, 0.0035 / 3), (3, 1, 1, 4, 0.0035, 0.0015)],
    )
