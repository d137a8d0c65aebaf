"""Individual steps of the catalog merge, for debugging where a record is dropped or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.algorithms.keyed import upsert, drop_duplicates_by_key
from lotatlas.functions.money import amount
from lotatlas.operators import catalog, lots, provinces
from lotatlas.plans.catalog.ingest import read_runs
from lotatlas.sources.responses import decode_province_lists
from lotatlas.sources.store import read_table, read_tables
from lotatlas.sources.tables import (
    CATALOG_FEED,
    CATALOG_RESPONSES,
    CATALOG_RUNS,
    LOTS,
    PROVINCE_RESPONSES,
)
from lotatlas.workspace import stage


def scan_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all valid province responses, with their source response and run."""
    responses = drop_duplicates_by_key(
        read_table(spark, data_dir, PROVINCE_RESPONSES), "response_id"
    )
    return provinces.province_entries(
        decode_province_lists(responses), "response_id", "run_id"
    )


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog responses whose requested categories match those of their run."""
    matching_responses = catalog.filter_categories(
        *read_tables(spark, data_dir, CATALOG_RESPONSES, CATALOG_RUNS)
    )
    return matching_responses.select(
        "response_id", "run_id", "province_id", "page"
    ).distinct()


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages of each landed scan, up to and including the page that ends pagination."""
    pages = catalog.get_latest_pages(
        *read_tables(spark, data_dir, CATALOG_RESPONSES, CATALOG_RUNS)
    )
    included_pages = catalog.with_cutoff(
        stage(pages.drop("records", "ids"), "pages")
    ).filter("reads")
    return included_pages.select("scan.*", "page", "response_id")


def union_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages read by valid runs, with each province's occurrence count and last position in the run's input."""
    _, pages = read_runs(read_table(spark, data_dir, CATALOG_RUNS), data_dir)
    return pages.select("scan.*", "input_position", "times", "page", "response_id")


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reserve price and deposit strings of each feed record alongside the parsed amounts."""
    raw_amounts = (
        read_table(spark, data_dir, CATALOG_FEED)
        .select("record_id", "reserve_text", "deposit_text")
        .distinct()
    )
    return raw_amounts.withColumns(
        {"reserve_price": amount("reserve_text"), "deposit": amount("deposit_text")}
    )


def normalize_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed record to the `lots` schema, with its record_id appended."""
    records = drop_duplicates_by_key(
        read_table(spark, data_dir, CATALOG_FEED), "record_id"
    )
    return lots.normalize_lots(records, "seen_at", "record_id")


def upsert_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the feed into `lots`. Nothing is written."""
    existing, feed = read_tables(spark, data_dir, LOTS, CATALOG_FEED)
    return upsert(
        existing,
        lots.normalize_lots(lots.get_last_arrived_records(feed), "seen_at"),
        LOTS.key,
    )
