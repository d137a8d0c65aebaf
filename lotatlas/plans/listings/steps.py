"""Individual steps of listing extraction, for debugging how a detail page is parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.functions.money import without_currency
from lotatlas.operators import listings
from lotatlas.plans.listings.queries import extract_listing_attributes
from lotatlas.sources.pages import DEFAULT_LAYOUT, SiteLayout, extract_detail_page_texts
from lotatlas.sources.store import read_bodies, read_table
from lotatlas.sources.tables import CRAWL_PAGES


def _read_page_texts(
    spark: SparkSession, data_dir: str, layout: SiteLayout
) -> DataFrame:
    return extract_detail_page_texts(read_bodies(spark, data_dir, CRAWL_PAGES), layout)


def key_by_url(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the listing id from the URL of each fetched detail page, or null if the URL has none."""
    pages = read_table(spark, data_dir, CRAWL_PAGES).filter(F.col("kind") == "detail")
    return (
        pages.select("page_id", "url")
        .distinct()
        .withColumn("id", listings.listing_id(layout))
    )


def extract_fields(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the title, price texts and table rows that the selectors match on each loaded detail page."""
    title = listings.page_title().alias("title")
    return (
        _read_page_texts(spark, data_dir, layout)
        .select("page_id", "url", title, "price_texts", "table_rows")
        .distinct()
    )


def pivot_attributes(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one listing row per valid detail page, before pages of the same listing are merged."""
    pages = listings.parse_listings(_read_page_texts(spark, data_dir, layout), layout)
    return (
        pages.filter(F.col("reason").isNull()).drop("reason", "row_position").distinct()
    )


def clean_currency(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each price text on the detail pages, both raw and with the currency stripped."""
    pages = (
        _read_page_texts(spark, data_dir, layout)
        .select("page_id", "price_texts")
        .distinct()
    )
    texts = pages.select("page_id", F.posexplode("price_texts").alias("index", "text"))
    numbered = texts.selectExpr("page_id", "index + 1 AS position", "text")
    return numbered.withColumn("money_text", without_currency("text"))


def clean_dates(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each deposit deadline on the detail pages with its parsed date."""
    deadlines = extract_listing_attributes(spark, data_dir, layout).filter(
        F.col("field") == "collateral_deadline"
    )
    return deadlines.select("page_id", "position", "value", "parsed_date")


def clean_datetimes(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each bidding deadline on the detail pages with its parsed local timestamp."""
    deadlines = extract_listing_attributes(spark, data_dir, layout).filter(
        F.col("field") == "auction_deadline"
    )
    return deadlines.select("page_id", "position", "value", "parsed_time")
