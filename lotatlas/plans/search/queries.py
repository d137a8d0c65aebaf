"""Queries that serve the map page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotatlas.operators import search
from lotatlas.operators.search import Search
from lotatlas.plans.results import log, publish
from lotatlas.sources.snapshot import ExportLayout, open_snapshot, write_snapshot
from lotatlas.sources.store import read_table, read_tables
from lotatlas.sources.tables import LOT_DETAILS, LOTS, SEARCH_REQUESTS
from lotatlas.workspace import new_staging_path

LINK_PREFIX = "https://auctions.example/lot/detail/"
# Initial map centre as (latitude, longitude).
MAP_CENTRE = (-6.2088, 106.8456)
# Mid-priced land and shop-houses from sellers in the largest province.
FEATURED_SEARCH = Search(("tanah", "ruko"), 500_000_000, 3_000_000_000, "VALENDRA RAYA")


def search_lots(
    spark: SparkSession,
    data_dir: str,
    criteria: Search = FEATURED_SEARCH,
    limit: int | None = None,
) -> DataFrame:
    """Return the geocoded lots that match `criteria`, or only the cheapest `limit` if a limit is given."""
    points = search.search_points(*open_snapshot(spark, data_dir), criteria)
    return (points if limit is None else search.cheapest_points(points, limit)).select(
        *search.POINT_COLUMNS
    )


def search_exported_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    criteria: Search = FEATURED_SEARCH,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Export the tables using `layout` and search the export bucket by bucket, as the map would."""
    export_dir = output_dir or new_staging_path(spark, "snapshot")
    write_snapshot(*open_snapshot(spark, data_dir), export_dir, layout=layout)
    return search_lots(spark, export_dir, criteria)


def search_lots_nearby(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] = MAP_CENTRE,
    radius_m: float = 25_000.0,
) -> DataFrame:
    """Return geocoded lots within `radius_m` of `centre` (by default the initial map centre), with their distance."""
    return search.points_within_radius(
        *open_snapshot(spark, data_dir), *centre, radius_m
    )


def load_map_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the map's initial `points` and `filters` datasets from a snapshot and return the points."""
    snapshot = open_snapshot(spark, data_dir)
    filters = search.seller_facets(snapshot.details).sortWithinPartitions(
        "facet", "position"
    )
    publish(filters, output_dir and f"{output_dir}/filters", "filters")
    observation = Observation()
    points = (
        search.map_points(*snapshot)
        .select(*search.POINT_COLUMNS)
        .observe(observation, F.count("*").alias("points"))
    )
    points = publish(points, output_dir and f"{output_dir}/points", "points")
    log.info("The map has %d points.", observation.get["points"])
    return points


def seller_location_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered options for the map's province and city drop-downs."""
    return search.seller_facets(read_table(spark, data_dir, LOT_DETAILS))


def marker_labels(
    spark: SparkSession,
    data_dir: str,
    link_prefix: str = LINK_PREFIX,
    separator: str = ".",
) -> DataFrame:
    """Return the status, address, link and formatted price for each marker's pop-up."""
    return search.label_points(
        search.map_points(*open_snapshot(spark, data_dir)), link_prefix, separator
    )


def search_top_lots(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the cheapest `limit` matches and the total match count for each saved search."""
    return search.top_matches(
        *read_tables(spark, data_dir, SEARCH_REQUESTS, LOTS, LOT_DETAILS), limit
    )


def search_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's matches in total and by province, city and status, for faceted navigation."""
    return search.facet_counts(
        *read_tables(spark, data_dir, SEARCH_REQUESTS, LOTS, LOT_DETAILS)
    )
