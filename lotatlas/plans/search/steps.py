"""Individual steps of the map search, for debugging which filter excludes a lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.operators import search
from lotatlas.operators.search import Search
from lotatlas.plans.search.queries import FEATURED_SEARCH
from lotatlas.sources.snapshot import open_snapshot


def filter_geolocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail records that have both latitude and longitude."""
    geocoded = search.filter_geolocated(open_snapshot(spark, data_dir).details)
    return geocoded.select("id", "lot_id", "latitude", "longitude")


def filter_keywords(
    spark: SparkSession, data_dir: str, criteria: Search = FEATURED_SEARCH
) -> DataFrame:
    """Return the lots, geocoded or not, whose title contains any keyword in `criteria`."""
    return search.filter_keywords(
        open_snapshot(spark, data_dir).lots, criteria.keywords
    ).select("lot_id", "title")


def filter_price(
    spark: SparkSession, data_dir: str, criteria: Search = FEATURED_SEARCH
) -> DataFrame:
    """Return the lots, geocoded or not, within the price range in `criteria`."""
    lots = search.filter_price(
        open_snapshot(spark, data_dir).lots, criteria.min_price, criteria.max_price
    )
    return lots.select("lot_id", "reserve_price")


def filter_seller_location(
    spark: SparkSession, data_dir: str, criteria: Search = FEATURED_SEARCH
) -> DataFrame:
    """Return the detail records, geocoded or not, whose seller province and city match `criteria`."""
    details = search.filter_seller_location(
        open_snapshot(spark, data_dir).details, criteria.province, criteria.city
    )
    return details.select("id", "lot_id", "seller_province", "seller_city")


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every map point with its source detail record and display address."""
    return search.map_points(*open_snapshot(spark, data_dir))


def limit_points(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the cheapest `limit` points across the whole map."""
    return search.cheapest_points(map_points(spark, data_dir), limit)
