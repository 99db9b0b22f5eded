"""Spatial operators for the legacy yellow-taxi layouts. Longitude and latitude are treated as planar coordinates."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.values import is_finite
from curbline.operators.graphs import connected_components
from curbline.operators.normalize import normalize
from curbline.sources.workspace import materialize

TRIP_ENDS = {
    "pulocationid": ("pickup_longitude", "pickup_latitude"),
    "dolocationid": ("dropoff_longitude", "dropoff_latitude"),
}


class BoundingBox(NamedTuple):
    """An axis-aligned bounding box. The bounds are ``None`` if it was computed from no points."""

    west: float | None
    east: float | None
    south: float | None
    north: float | None

    def contains(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)


WORLD_BOUNDS = BoundingBox(-180, 180, -90, 90)


class Grid:
    """A 1-indexed ``size`` by ``size`` grid over a bounding box. Indices 0 and ``size + 1`` hold points outside it."""

    def __init__(self, bbox: BoundingBox, size: int):
        west, east, south, north = (bound or 0.0 for bound in bbox)
        self._west, self._width = west, east - west or 1.0
        self._south = south
        self._height = north - south or 1.0
        self._size = size

    def column(self, lon: Column | str) -> Column:
        return F.width_bucket(
            lon, F.lit(self._west), F.lit(self._west + self._width), self._size
        )

    def row(self, lat: Column | str) -> Column:
        return F.width_bucket(
            lat, F.lit(self._south), F.lit(self._south + self._height), self._size
        )

    def number(self, column: Column, row: Column) -> Column:
        return row * (self._size + 2) + column

    def cell(self, lon: Column | str, lat: Column | str) -> Column:
        """Return the cell ID for a point, or null if either coordinate is null or NaN."""
        return self.number(self.column(lon), self.row(lat))

    def centre(self, column: Column, row: Column) -> tuple[Column, Column]:
        lon = self._west + (column - 0.5) * (self._width / self._size)
        return lon, self._south + (row - 0.5) * (self._height / self._size)


def city_bounding_box(zones: DataFrame, margin: float = 0.0) -> BoundingBox:
    """Return the bounding box of the finite boundary vertices, trimming a ``margin`` fraction of them on each side."""
    vertices = zones.select(F.inline("boundary")).filter(
        is_finite("lon") & is_finite("lat")
    )
    bounds = [
        F.percentile_approx(axis, quantile)
        for axis in ("lon", "lat")
        for quantile in (margin, 1 - margin)
    ]
    return BoundingBox(*vertices.agg(*bounds).first())


def pickup_points(layouts: Iterable[DataFrame]) -> DataFrame:
    """Return the pickup coordinates from any yellow-taxi layouts as ``lon`` and ``lat``."""
    return normalize(
        layouts, target="pickup_longitude double, pickup_latitude double", keep=()
    ).toDF("lon", "lat")


def with_zones(
    trips: DataFrame,
    zones: DataFrame,
    point_columns: Mapping[str, tuple[str, str]] = TRIP_ENDS,
    grid_size: int = 192,
) -> DataFrame:
    """For each point in ``point_columns``, add the lowest ``location_id`` whose polygon contains it, or null.

    Points are equi-joined to a grid index on cell ID, avoiding a cross join with the zones. Most cells lie within
    one zone and resolve directly. Border cells list their candidate zones, with only the edges that intersect
    their grid row, for an even-odd point-in-polygon test. The index is materialized first so that Spark can
    broadcast it if it is small enough, in which case the trips are not shuffled.
    """
    # The margin keeps an outlier vertex from stretching the grid until the whole city falls in one cell.
    grid = Grid(city_bounding_box(zones, margin=0.01), grid_size)
    index = materialize(_zone_index(zones, grid), "zone-index")
    for zone_column, (lon, lat) in point_columns.items():
        zone_id = F.coalesce(
            "sure_zone",
            _min_containing_zone_id(F.col("nearby_zones"), F.col(lon), F.col(lat)),
        )
        joined = trips.join(
            index, grid.cell(lon, lat) == F.col("cell"), "left"
        ).withColumn(zone_column, zone_id)
        trips = joined.drop(*index.columns)
    return trips


def _zone_index(zones: DataFrame, grid: Grid) -> DataFrame:
    """Map each ``cell`` that overlaps a zone to its zone ID (``sure_zone``) or candidate zones (``nearby_zones``)."""
    column, row = F.col("column"), F.col("row")

    def spans_column(edge: Column) -> Column:
        endpoint_columns = grid.column(edge["x1"]), grid.column(edge["x2"])
        return column.between(F.least(*endpoint_columns), F.greatest(*endpoint_columns))

    lowest_id_zone = F.col("zones")[0]
    return (
        _edges(zones)
        .withColumn("row", F.explode(F.sequence(grid.row("y1"), grid.row("y2"))))
        .groupBy("location_id", row)
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
        )
        .withColumn(
            "column", F.explode(F.sequence(grid.column("west"), grid.column("east")))
        )
        .withColumn("is_border", F.exists("edges", spans_column))
        .filter(
            F.col("is_border")
            | _contains_point(F.col("edges"), *grid.centre(column, row))
        )
        .groupBy(grid.number(column, row).alias("cell"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("location_id", "is_border", "edges"))
            ).alias("zones")
        )
        .select(
            "cell",
            F.when(~lowest_id_zone["is_border"], lowest_id_zone["location_id"]).alias(
                "sure_zone"
            ),
            F.when(lowest_id_zone["is_border"], F.col("zones")).alias("nearby_zones"),
        )
    )


def _edges(zones: DataFrame) -> DataFrame:
    """Return the edges of the zone polygons that have at least three vertices, all of them finite."""
    is_valid = (F.size("boundary") >= 3) & F.forall(
        "boundary", lambda vertex: is_finite(vertex["lon"]) & is_finite(vertex["lat"])
    )
    return (
        zones.filter(is_valid)
        .withColumn(
            "next",
            F.concat(
                F.slice("boundary", 2, F.size("boundary")), F.slice("boundary", 1, 1)
            ),
        )
        .select("location_id", F.inline(F.arrays_zip("boundary", "next")))
        .selectExpr(
            "location_id",
            "boundary.lon AS x1",
            "boundary.lat AS y1",
            "next.lon AS x2",
            "next.lat AS y2",
        )
    )


def _min_containing_zone_id(zones: Column, lon: Column, lat: Column) -> Column:
    return F.get(
        F.filter(zones, lambda zone: _contains_point(zone["edges"], lon, lat)), 0
    )["location_id"]


def _contains_point(edges: Column, lon: Column, lat: Column) -> Column:
    """Check whether a ray cast due east from the point crosses an odd number of edges (the even-odd rule)."""

    def intersects_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        return ((y1 > lat) != (y2 > lat)) & (
            lon < x1 + F.try_divide(lat - y1, y2 - y1) * (x2 - x1)
        )

    return F.aggregate(
        edges, F.lit(False), lambda inside, edge: inside != intersects_ray(edge)
    )


def hotspots(
    points: DataFrame,
    cells_per_degree: int = 1000,
    one_in: int = 5000,
    min_points: int = 2,
) -> DataFrame:
    """Find clusters of adjacent grid cells that each contain at least ``1 / one_in`` of all points.

    This threshold caps the number of dense cells at ``one_in`` regardless of input size. A cluster is identified
    by its cell with the lowest ``cell_x``, then ``cell_y``. Out-of-range coordinates and (0, 0) are excluded.
    """
    lon, lat = F.col("lon"), F.col("lat")
    valid_points = points.filter(
        WORLD_BOUNDS.contains(lon, lat) & ((lon != 0) | (lat != 0))
    )
    cells = valid_points.groupBy(
        F.floor(lon * cells_per_degree).alias("cell_x"),
        F.floor(lat * cells_per_degree).alias("cell_y"),
    ).agg(
        F.count("*").alias("points"), F.sum(lon).alias("lon"), F.sum(lat).alias("lat")
    )
    cells = materialize(cells, "cells")

    # Node IDs sort like (cell_x, cell_y). The stride exceeds the latitude range so IDs never wrap into the next column.
    stride = 200 * cells_per_degree
    dense_cells = cells.filter(
        (F.col("points") >= min_points)
        & (F.col("points") * one_in >= cells.select(F.sum("points")).scalar())
    ).withColumn("node", F.col("cell_x") * stride + F.col("cell_y"))
    self_and_forward_neighbours = F.array(
        *[F.col("node") + offset for offset in (0, 1, stride - 1, stride, stride + 1)]
    )
    edges = dense_cells.select(
        F.lit(0).alias("graph"),
        F.col("node").alias("source"),
        F.explode(self_and_forward_neighbours).alias("target"),
    ).join(dense_cells.select(F.col("node").alias("target")), "target", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.min_by("cell_x", "node").alias("cell_x"),
            F.min_by("cell_y", "node").alias("cell_y"),
            F.count("*").alias("cell_count"),
            F.sum("points").alias("pickup_count"),
            (F.sum("lon") / F.sum("points")).alias("centre_lon"),
            (F.sum("lat") / F.sum("points")).alias("centre_lat"),
        )
        .drop("component")
    )
