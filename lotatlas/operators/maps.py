"""Prepare points for map rendering: grid and marker clustering, sampling, hotspots and location outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.density import cluster_by_density
from lotatlas.algorithms.keyed import top_n_per_key, join_lookup_table
from lotatlas.algorithms.markers import cluster_markers
from lotatlas.algorithms.ordered import exact_quantiles
from lotatlas.functions import geo
from lotatlas.functions.text import is_blank
from lotatlas.workspace import stage

TILE_PX = 256
# Web map marker clustering uses a radius of 60 units on tiles that are 512 units wide.
MARKER_CLUSTER_RADIUS = 60 / 512


def mappable_points(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Return detail_id, latitude and longitude for details with valid coordinates, joined to their lot's columns."""
    points = details.filter(geo.is_valid_coordinate()).selectExpr(
        "id AS detail_id", "lot_id", "latitude", "longitude"
    )
    return points.join(lots.drop("id"), "lot_id")


def _grid_cell(zoom: int, cell_px: int) -> list[Column]:
    cells_per_axis = TILE_PX * 2**zoom / cell_px
    return [
        F.floor(geo.mercator_x("longitude") * cells_per_axis).alias("cell_x"),
        F.floor(geo.mercator_y("latitude") * cells_per_axis).alias("cell_y"),
    ]


def cluster_points(points: DataFrame, zoom: int, cell_px: int) -> DataFrame:
    """Return the count and centroid of `points` in each grid cell of `cell_px` pixels at `zoom`."""
    return points.groupBy(*_grid_cell(zoom, cell_px)).agg(
        F.count("*").alias("n"),
        F.avg("latitude").alias("lat"),
        F.avg("longitude").alias("lng"),
    )


def cluster_pyramid(
    points: DataFrame, min_zoom: int, max_zoom: int, cell_px: int
) -> DataFrame:
    """Build grid clusters with price ranges for every zoom level. Single-point clusters include their lot_id.

    Points are aggregated once, at `max_zoom`. A cell's index halves with each lower zoom level, so
    all other levels are rolled up from those cells.
    """

    def aggregate_clusters(clusters: DataFrame, *cell_keys: Column) -> DataFrame:
        return clusters.groupBy(*cell_keys).agg(
            *(F.sum(name).alias(name) for name in ("n", "latitude", "longitude")),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.min("lot_id").alias("lot_id"),
        )

    price = F.when(F.col("reserve_price") > 0, F.col("reserve_price"))
    point_clusters = points.withColumns(
        {"n": F.lit(1), "min_price": price, "max_price": price}
    )
    levels = aggregate_clusters(point_clusters, *_grid_cell(max_zoom, cell_px))
    levels = levels.withColumn(
        "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
    )
    parent_cell = (
        F.expr(f"shiftright({axis}, {max_zoom:d} - zoom)").alias(axis)
        for axis in ("cell_x", "cell_y")
    )
    return aggregate_clusters(levels, F.col("zoom"), *parent_cell).selectExpr(
        "zoom",
        "cell_x",
        "cell_y",
        "n",
        "latitude / n AS lat",
        "longitude / n AS lng",
        "min_price",
        "max_price",
        "IF(n = 1, lot_id, NULL) AS lot_id",
    )


def marker_groups(points: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Group `points` at each zoom level using web map marker clustering.

    `detail_id` identifies the cluster's seed point. For a single-point cluster, it is the marker to draw.
    """
    markers = points.select(
        F.col("detail_id").alias("marker"),
        geo.mercator_x("longitude").alias("x"),
        geo.mercator_y("latitude").alias("y"),
    )
    return cluster_markers(markers, min_zoom, max_zoom, MARKER_CLUSTER_RADIUS).select(
        "zoom",
        F.col("marker").alias("detail_id"),
        "n",
        geo.mercator_y_to_latitude("y").alias("lat"),
        geo.mercator_x_to_longitude("x").alias("lng"),
    )


def sample_points_per_cell(
    points: DataFrame, max_per_cell: int, cells_per_degree: int, seed: int
) -> DataFrame:
    """Sample up to `max_per_cell` points per grid cell, with `weight` as the number of points each represents.

    Points are selected by a seeded hash of their id, so the sample is uniform and deterministic.
    """
    binned = points.select(
        "detail_id",
        "lot_id",
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
    )
    cell_keys = ["cell_x", "cell_y"]
    sampled = top_n_per_key(
        binned,
        cell_keys,
        [F.xxhash64(F.lit(seed), "detail_id"), "detail_id"],
        max_per_cell,
    )
    weight = F.col("count") / F.least("count", F.lit(max_per_cell))
    return sampled.join(binned.groupBy(*cell_keys).count(), cell_keys).select(
        *binned.columns, weight.alias("weight")
    )


def hotspots(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Cluster points by density and return each point's `role` and `hotspot_id`."""
    clustered = cluster_by_density(
        points.select("detail_id", "latitude", "longitude"),
        "detail_id",
        radius_m,
        min_points,
    )
    return clustered.select("detail_id", "role", F.col("cluster").alias("hotspot_id"))


def median_centres(points: DataFrame, *keys: str) -> DataFrame:
    """Return each group's size `n` and exact medians `centre_lat` and `centre_lng`, which are robust to outliers."""
    unpivoted = points.selectExpr(
        *keys, "stack(2, true, latitude, false, longitude) AS (is_latitude, degrees)"
    )
    medians = exact_quantiles(
        unpivoted, [*keys, "is_latitude"], "degrees", {"median": 0.5}
    )
    return medians.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("is_latitude"), F.col("median"))).alias("centre_lat"),
        F.max(F.when(~F.col("is_latitude"), F.col("median"))).alias("centre_lng"),
    )


def distances_from_office(
    points: DataFrame, max_km: float, min_points: int
) -> DataFrame:
    """Compute each point's distance from the median centre of its office's points, flagging outliers as `misplaced`."""
    columns = ("detail_id", "lot_id", "office_id")
    points = stage(
        points.filter(~is_blank("office_id")).select(*columns, "latitude", "longitude"),
        "points",
    )
    joined = join_lookup_table(
        points,
        stage(median_centres(points, "office_id"), "centres"),
        ["office_id"],
        "inner",
    )
    distance_km = (
        geo.distance_m("latitude", "longitude", "centre_lat", "centre_lng") / 1000
    )
    is_misplaced = (F.col("n") >= min_points) & (distance_km > max_km)
    return joined.select(
        *columns, distance_km.alias("distance_km"), is_misplaced.alias("misplaced")
    )
