"""Jobs and queries on crawled pages. Parsing is configured by `layout`, so a site redesign needs no code change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.models.links import link_listings, link_quality
from lotatlas.operators import crawl, listings
from lotatlas.plans.results import publish, write_report
from lotatlas.sources.pages import (
    DEFAULT_LAYOUT,
    SiteLayout,
    extract_detail_page_texts,
    extract_list_page_hrefs,
)
from lotatlas.sources.store import Store, read_bodies, read_table, read_tables
from lotatlas.sources.tables import (
    CRAWL_PAGES,
    LISTINGS,
    LOT_DETAILS,
    LOTS,
    REJECTED_PAGES,
)
from lotatlas.workspace import stage


def _read_page_texts(
    spark: SparkSession, data_dir: str, layout: SiteLayout
) -> DataFrame:
    return extract_detail_page_texts(read_bodies(spark, data_dir, CRAWL_PAGES), layout)


def ingest_listings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Upsert the listings parsed from all detail pages into `listings` and return that table.

    Each column takes its value from the latest page that has one. Pages that fail to parse are written to
    `rejected_pages` in the same commit.
    """
    store = Store.for_job(spark, data_dir, store_dir)
    store.start_empty(LISTINGS)
    texts = _read_page_texts(spark, data_dir, layout)
    pages = stage(listings.parse_listings(texts, layout), "pages")
    latest_values = listings.get_latest_values(listings.get_candidate_values(pages))
    store.replace(REJECTED_PAGES, listings.rejected_pages(pages))
    store.merge(LISTINGS, listings.merge_listings(store.read(LISTINGS), latest_values))
    store.commit("listings")
    return store.read(LISTINGS)


def listing_rejects(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return rejected detail pages with their rejection reasons. A spike indicates that the site has changed."""
    texts = _read_page_texts(spark, data_dir, layout)
    return listings.rejected_pages(listings.parse_listings(texts, layout))


def extract_listing_texts(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the raw title, price texts and table cells of all detail pages, before cleaning or validation."""
    return listings.text_rows(_read_page_texts(spark, data_dir, layout))


def extract_listing_attributes(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract label-value pairs from all detail pages as rows, with amounts, dates and times normalized."""
    return listings.attribute_rows(_read_page_texts(spark, data_dir, layout), layout)


def listing_price_changes(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the recrawled pages on which a listing's price changed."""
    return listings.price_changes(
        _read_page_texts(spark, data_dir, layout),
        read_table(spark, data_dir, LISTINGS),
        layout,
    )


def extract_index_links(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the product links and next-page link of each list page as absolute URLs."""
    return crawl.page_links(
        extract_list_page_hrefs(read_bodies(spark, data_dir, CRAWL_PAGES), layout)
    )


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write and return the crawl frontier: internal links that have not been fetched yet."""
    pages = read_table(spark, data_dir, CRAWL_PAGES)
    frontier = crawl.link_frontier(
        extract_index_links(spark, data_dir, layout), pages, layout.domain
    )
    return publish(frontier, output_dir, "crawl_frontier")


def crawl_reach(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the link depth of each fetched URL from a seed page. Unreachable URLs have no depth."""
    pages = read_table(spark, data_dir, CRAWL_PAGES)
    return crawl.page_depths(extract_index_links(spark, data_dir, layout), pages)


def reconcile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings to lots on lot code and report price mismatches and records missing from either source."""
    return listings.reconcile(
        *read_tables(spark, data_dir, LISTINGS, LOTS, LOT_DETAILS)
    )


def link_listings_to_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to a lot by record linkage on title, prices, dates and office instead of lot code."""
    links = stage(
        link_listings(*read_tables(spark, data_dir, LISTINGS, LOTS, LOT_DETAILS)),
        "links",
    )
    write_report("Linked listings", link_quality(links))
    return links
