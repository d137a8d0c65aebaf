"""Data quality and health reports for the store and its response archives."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.operators import quality, retries
from lotatlas.plans.results import publish, write_report
from lotatlas.sources import payloads, tables
from lotatlas.sources.responses import (
    bad_responses,
    catalog_pages,
    detail_documents,
    ignored_keys,
    decode_province_lists,
)
from lotatlas.sources.snapshot import open_snapshot
from lotatlas.sources.store import Store, read_bodies, read_tables
from lotatlas.sources.tables import LOT_DETAILS, LOTS
from lotatlas.workspace import stage

_ARCHIVES = {
    "province": (tables.PROVINCE_RESPONSES, payloads.PROVINCE_LIST_SCHEMA),
    "catalog": (tables.CATALOG_RESPONSES, payloads.CATALOG_PAGE_SCHEMA),
    "detail": (tables.DETAIL_RESPONSES, payloads.DETAIL_RESPONSE_SCHEMA),
    "geocode": (tables.GEOCODE_RESPONSES, payloads.GEOCODE_RESPONSE_SCHEMA),
}
_FETCH_SOURCES = {
    "catalog": tables.CATALOG_RESPONSES,
    "detail": tables.DETAIL_RESPONSES,
    "geocode": tables.GEOCODE_RESPONSES,
    "crawl": tables.CRAWL_PAGES,
}


def _inspect_archives(
    spark: SparkSession, data_dir: str, check_fn: Callable[[DataFrame, dict], DataFrame]
) -> DataFrame:
    """Apply `check_fn` to each archive and its payload schema, and union the results with the archive name as `source`."""
    findings = (
        check_fn(read_bodies(spark, data_dir, table), schema).select(
            F.lit(name).alias("source"), "*"
        )
        for name, (table, schema) in _ARCHIVES.items()
    )
    return reduce(DataFrame.union, findings)


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's row counts and the number of lots per status, in descending order of count."""
    lots, details = open_snapshot(spark, data_dir)
    row_counts = quality.row_counts(lots=lots, lot_details=details).selectExpr(
        "'rows' AS metric", "*"
    )
    return row_counts.union(quality.status_breakdown(lots).selectExpr("'status'", "*"))


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity violations that affect the map: broken references, duplicates, invalid coordinates and prices."""
    return quality.integrity_findings(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))


def office_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per office, how many lots appear on the map and at which stage the rest are dropped."""
    return quality.map_coverage(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))


def quarantine_bad_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine failed or invalid responses from all four archives, including bodies, and return them with the reason."""
    quarantine = publish(
        _inspect_archives(spark, data_dir, bad_responses), output_dir, "quarantine"
    )
    write_report(
        "Quarantined",
        quarantine.groupBy("source", "reason").count().orderBy("source", "reason"),
    )
    return quarantine.select("source", "response_id", "fetched_at", "reason", "problem")


def unknown_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys that decoding silently drops. A new key indicates schema drift in an API."""
    return _inspect_archives(spark, data_dir, ignored_keys)


def fetch_retry_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the retry policy to every failed request and write the retryable ones to the fetcher's retry queue."""
    request_log = retries.request_log(
        decode_province_lists(read_bodies(spark, data_dir, tables.PROVINCE_RESPONSES)),
        catalog_pages(read_bodies(spark, data_dir, tables.CATALOG_RESPONSES)),
        detail_documents(read_bodies(spark, data_dir, tables.DETAIL_RESPONSES)),
    )
    failed_requests = stage(retries.find_failed_requests(request_log), "verdicts")
    publish(
        failed_requests.filter("verdict = 'retry'").sortWithinPartitions("retry_at"),
        output_dir,
        "retry_queue",
    )
    return failed_requests.select(
        "source", *failed_requests.drop("source", "categories").columns
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges in which most fetches from a source failed and the data needs a backfill."""
    store = Store(spark, data_dir)
    return quality.detect_outages(
        quality.fetch_log(
            **{name: store.read(table) for name, table in _FETCH_SOURCES.items()}
        )
    )
