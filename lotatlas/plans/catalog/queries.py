"""Queries on provinces, catalog pages and the catalog feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.algorithms.keyed import upsert, drop_duplicates_by_key
from lotatlas.operators import catalog, provinces
from lotatlas.operators.lots import (
    key_violations,
    get_last_arrived_records,
    lot_id_conflicts,
    stale_records,
)
from lotatlas.operators.quality import audit_amounts
from lotatlas.plans.catalog.ingest import read_runs
from lotatlas.sources.responses import catalog_pages, explode_page_records
from lotatlas.sources.store import Store, read_bodies, read_table, read_tables
from lotatlas.sources.tables import (
    CATALOG_FEED,
    CATALOG_RESPONSES,
    CATALOG_RUNS,
    LOTS,
    PROVINCE_RESPONSES,
)
from lotatlas.workspace import stage


def list_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provinces that a catalog run can filter on, from the latest valid response."""
    return provinces.get_latest_provinces(
        read_bodies(spark, data_dir, PROVINCE_RESPONSES)
    )


def resolve_province_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's province names to ids, or report the failure: unknown, ambiguous or no province list."""
    runs, responses = read_tables(spark, data_dir, CATALOG_RUNS, PROVINCE_RESPONSES)
    return provinces.resolve_provinces(runs, responses).drop("started_at", "candidates")


def decode_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all valid catalog pages, with their source response and position."""
    pages = drop_duplicates_by_key(
        catalog_pages(read_bodies(spark, data_dir, CATALOG_RESPONSES)), "response_id"
    )
    records = explode_page_records(pages, "response_id", "run_id", "page")
    return records.select(
        "response_id", "position", *records.drop("response_id", "position").columns
    )


def catalog_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each paginated scan stops, and whether its distinct lot count matches its declared total."""
    pages = catalog.get_latest_pages(
        *read_tables(spark, data_dir, CATALOG_RESPONSES, CATALOG_RUNS)
    )
    return catalog.audit_scans(stage(pages.drop("records"), "pages"))


def catalog_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each catalog run would save, or the first error that invalidates it. Nothing is merged."""
    return catalog.run_reports(
        *read_runs(read_table(spark, data_dir, CATALOG_RUNS), data_dir)
    )


def lot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot_ids that would map to multiple ids after merging the feed. Any row should block publishing."""
    lots, feed = read_tables(spark, data_dir, LOTS, CATALOG_FEED)
    merged = upsert(
        lots.select("id", "lot_id"),
        get_last_arrived_records(feed).select("id", "lot_id"),
        LOTS.key,
    )
    return lot_id_conflicts(lots, stage(merged, "keys"))


def feed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-merge uniqueness check on the feed. Return each duplicate key and how many of its rows are incoming.

    Unlike `lot_key_conflicts`, this collects no lists, and it checks only incoming keys on an already validated store.
    """
    store = Store(spark, data_dir)
    incoming = stage(
        get_last_arrived_records(store.read(CATALOG_FEED)).select("id", "lot_id"),
        "keys",
    )
    return key_violations(store.read(LOTS), incoming, store.is_sound(LOTS))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that would overwrite a newer version of their lot, since merges use arrival order."""
    return stale_records(*read_tables(spark, data_dir, LOTS, CATALOG_FEED))


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the feed's amount strings per office, showing how many are silently parsed as 0."""
    return audit_amounts(read_table(spark, data_dir, CATALOG_FEED))
