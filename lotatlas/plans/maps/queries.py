"""Queries on map points, which are the detail records of stored lots with valid coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.models.places import assign_zones
from lotatlas.operators import maps
from lotatlas.plans.results import publish
from lotatlas.sources.store import read_tables
from lotatlas.sources.tables import LOT_DETAILS, LOTS

MARKET_LATITUDE_RANGE = (-11, 6)
MARKET_LONGITUDE_RANGE = (95, 141)


def _read_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.mappable_points(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))


def map_clusters(
    spark: SparkSession, data_dir: str, zoom: int = 10, cell_px: int = 64
) -> DataFrame:
    """Aggregate points into grid clusters with counts at one zoom level, by default the map's initial zoom."""
    return maps.cluster_points(_read_map_points(spark, data_dir), zoom, cell_px)


def map_cluster_pyramid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_zoom: int = 5,
    max_zoom: int = 16,
    cell_px: int = 64,
) -> DataFrame:
    """Write and return grid clusters with price ranges for each zoom level, partitioned by zoom."""
    pyramid = maps.cluster_pyramid(
        _read_map_points(spark, data_dir), min_zoom, max_zoom, cell_px
    )
    return publish(pyramid, output_dir, "map_clusters", partition_by="zoom")


def browser_marker_clusters(
    spark: SparkSession, data_dir: str, min_zoom: int = 0, max_zoom: int = 16
) -> DataFrame:
    """Return the marker clusters that the map page renders at each zoom, grouped by distance rather than by grid."""
    return maps.marker_groups(_read_map_points(spark, data_dir), min_zoom, max_zoom)


def sample_map_points(
    spark: SparkSession,
    data_dir: str,
    points_per_cell: int = 10,
    cells_per_degree: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Downsample dense grid cells to weighted points for browser rendering. Sparse cells keep all their points."""
    return maps.sample_points_per_cell(
        _read_map_points(spark, data_dir), points_per_cell, cells_per_degree, seed
    )


def lot_hotspots(
    spark: SparkSession, data_dir: str, radius_m: float = 2000.0, min_points: int = 4
) -> DataFrame:
    """Find hotspots of any shape by density-based clustering and return each point's role and hotspot."""
    return maps.hotspots(_read_map_points(spark, data_dir), radius_m, min_points)


def misplaced_points(
    spark: SparkSession, data_dir: str, max_km: float = 200.0, min_points: int = 5
) -> DataFrame:
    """Return each point's distance from the other lots of its office, flagging geocoding outliers."""
    return maps.distances_from_office(
        _read_map_points(spark, data_dir), max_km, min_points
    )


def market_zones(spark: SparkSession, data_dir: str, num_zones: int = 40) -> DataFrame:
    """Cluster the points in the market's bounding box into compact zones, for use in reports and map shortcuts."""
    in_market = F.col("latitude").between(*MARKET_LATITUDE_RANGE) & F.col(
        "longitude"
    ).between(*MARKET_LONGITUDE_RANGE)
    return assign_zones(_read_map_points(spark, data_dir).filter(in_market), num_zones)
