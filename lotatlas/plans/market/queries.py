"""Reports and models on the supply, prices and sales of the stored lots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotatlas.models import prices
from lotatlas.operators import market
from lotatlas.operators.analysis import typed_lots
from lotatlas.operators.search import KEYWORDS
from lotatlas.operators.sketches import price_quantiles
from lotatlas.plans.results import publish, write_report
from lotatlas.sources.store import read_table, read_tables
from lotatlas.sources.tables import LOT_DETAILS, LOTS
from lotatlas.workspace import stage


def lot_analysis_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one typed row per lot, with parsed auction timestamps, property type, area and coordinates."""
    return publish(
        typed_lots(*read_tables(spark, data_dir, LOTS, LOT_DETAILS)),
        output_dir,
        "lot_analysis",
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up supply, value and sales by seller city, by seller province and for the whole market."""
    return market.supply_rollup(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))


def top_sellers_per_office(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top sellers (banks and other organizations) per office by lot count."""
    return market.top_sellers(*read_tables(spark, data_dir, LOTS, LOT_DETAILS), limit)


def price_per_square_metre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles of the reserve price per square metre, by city and property type."""
    return market.square_metre_rates(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))


def price_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 3.5, min_lots: int = 5
) -> DataFrame:
    """Score each reserve price against its office's price distribution to detect data entry errors."""
    return market.price_z_scores(read_table(spark, data_dir, LOTS), threshold, min_lots)


def nearest_comparables(
    spark: SparkSession, data_dir: str, limit: int = 5, radius_m: float = 5000.0
) -> DataFrame:
    """Find each geocoded lot's nearest neighbors of the same property type and compare their prices."""
    return market.comparables(
        *read_tables(spark, data_dir, LOTS, LOT_DETAILS), limit, radius_m
    )


def open_auctions_per_day(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Return the count and value of open lots per office for each day of `year`."""
    return market.auction_calendar(read_table(spark, data_dir, LOTS), year)


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = KEYWORDS,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Return approximate price quantiles per search keyword and office, as bounds for the map's price filter."""
    return price_quantiles(read_table(spark, data_dir, LOTS), keywords, percentiles)


def estimate_reserve_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices of lots with details from type, size and location, to find bargains and impute missing prices."""
    features = prices.build_lot_features(
        *read_tables(spark, data_dir, LOTS, LOT_DETAILS)
    )
    estimates = stage(prices.estimate_prices(features), "estimates")
    write_report("Estimated prices", prices.price_errors(estimates))
    return estimates


def predict_auction_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lot's sale probability with a model trained on completed auctions."""
    predictions = prices.predict_sales(
        prices.build_lot_features(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))
    )
    write_report("Predicted sales", prices.sale_quality(predictions))
    return predictions
