"""Queries on catalog history, based on the catalog feed and archived detail documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotatlas.operators import history, sketches
from lotatlas.plans.results import publish
from lotatlas.sources.responses import decode_valid_documents
from lotatlas.sources.store import read_bodies, read_table, read_tables
from lotatlas.sources.tables import CATALOG_FEED, DETAIL_RESPONSES, LOTS

FIRST_WEEK_START = date(2026, 4, 6)


def lot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the price and status history that upserts overwrite, as SCD Type 2 periods per id."""
    return publish(
        history.validity_periods(read_table(spark, data_dir, CATALOG_FEED)),
        output_dir,
        "lot_history",
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return auction status transition counts and the typical time spent in the previous status."""
    return history.transition_counts(read_table(spark, data_dir, CATALOG_FEED))


def weekly_catalog_stock(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_WEEK_START,
    num_weeks: int = 13,
) -> DataFrame:
    """Return the lot count and value per office and status as of the start of each week."""
    return history.weekly_stock(
        *read_tables(spark, data_dir, LOTS, CATALOG_FEED), start_date, num_weeks
    )


def vanished_lots(spark: SparkSession, data_dir: str, min_days: int = 21) -> DataFrame:
    """Return open lots not seen for `min_days`. These stale rows remain because the store never deletes."""
    return history.find_stale_open_lots(
        *read_tables(spark, data_dir, LOTS, CATALOG_FEED), min_days
    )


def catalog_detail_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each detail document's price and status with the catalog as of its fetch time."""
    documents = decode_valid_documents(read_bodies(spark, data_dir, DETAIL_RESPONSES))
    return history.compare_with_catalog(
        documents, read_table(spark, data_dir, CATALOG_FEED)
    )


def trending_lots(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top `limit` lots per office by page view growth between fetches."""
    return history.top_lots_by_view_growth(
        decode_valid_documents(read_bodies(spark, data_dir, DETAIL_RESPONSES)), limit
    )


def office_trailing_prices(
    spark: SparkSession, data_dir: str, window_hours: int = 168
) -> DataFrame:
    """Compare each observed price with its office's mean price over the trailing `window_hours`."""
    return history.with_trailing_mean_price(
        read_table(spark, data_dir, CATALOG_FEED), window_hours
    )


def approx_distinct_lots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return approximate distinct lot counts per office and week, and overall.

    Writes one sketch per office and week to `output_dir`. All aggregation levels are computed by merging these
    sketches, and later rollups can do the same without rescanning the feed.
    """
    sketch_df = publish(
        sketches.lot_sketches(read_table(spark, data_dir, CATALOG_FEED)),
        output_dir,
        "lot_sketches",
    )
    return sketches.distinct_lot_estimates(sketch_df)
