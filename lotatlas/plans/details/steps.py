"""Individual steps of detail ingestion, for debugging how a document is processed. No tables are modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import drop_duplicates_by_key
from lotatlas.functions.geo import is_located
from lotatlas.functions.text import is_blank
from lotatlas.operators import details
from lotatlas.operators.geocoding import add_charges, get_monthly_usage
from lotatlas.plans.details.ingest import (
    END_OF_QUARTER,
    DetailRun,
    geocode_worklist,
    load_worklist_documents,
)
from lotatlas.sources.payloads import ORGANIZER_COLUMNS, SELLER_COLUMNS
from lotatlas.sources.responses import detail_documents
from lotatlas.sources.store import Store, read_bodies, read_table
from lotatlas.sources.tables import DETAIL_RESPONSES, GEOCODE_LEDGER
from lotatlas.workspace import stage


def _read_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = details.flatten_details(
        detail_documents(read_bodies(spark, data_dir, DETAIL_RESPONSES))
    )
    return drop_duplicates_by_key(
        documents.filter(F.col("error").isNull()), "response_id"
    )


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot code, view count, seller and organizer of each valid document, as they would be stored."""
    party_cols = [*SELLER_COLUMNS.values(), *ORGANIZER_COLUMNS.values()]
    return _read_valid_documents(spark, data_dir).select(
        "response_id", "id", "lot_id", "lot_code", "view_count", *party_cols
    )


def encode_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets of each valid document, serialized to JSON as they would be stored."""
    return _read_valid_documents(spark, data_dir).select(
        "response_id", "id", "assets_json"
    )


def geocode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address of each valid document and whether it is eligible for geocoding."""
    return _read_valid_documents(spark, data_dir).select(
        "response_id", "id", "address", (~is_blank("address")).alias("eligible")
    )


def lookup_details(
    spark: SparkSession, data_dir: str, run: DetailRun = END_OF_QUARTER
) -> DataFrame:
    """Return the latest document id, or the lookup error, for each lot on the worklist."""
    documents = load_worklist_documents(Store(spark, data_dir), data_dir, run)
    error = F.when(F.col("response_id").isNull(), "missing").otherwise(F.col("error"))
    return documents.select(
        "requested_lot_id", "response_id", "id", error.alias("error")
    )


def enrich_coordinates(
    spark: SparkSession, data_dir: str, run: DetailRun = END_OF_QUARTER
) -> DataFrame:
    """Return the geocoded coordinates of each lot on the worklist, ignoring the monthly budget."""
    attempts = geocode_worklist(Store(spark, data_dir), data_dir, run)
    return attempts.select("requested_lot_id", "id", "address", "latitude", "longitude")


def apply_budget(
    spark: SparkSession, data_dir: str, run: DetailRun = END_OF_QUARTER
) -> DataFrame:
    """Return the geocoded coordinates of each lot on the worklist after applying the monthly budget."""
    attempts = geocode_worklist(Store(spark, data_dir), data_dir, run)
    attempts = stage(
        attempts.select("age", "requested_lot_id", "id", "latitude", "longitude"),
        "attempts",
    )
    monthly_usage = get_monthly_usage(
        read_table(spark, data_dir, GEOCODE_LEDGER), run.month
    )
    return details.apply_budget(attempts, run.remaining(monthly_usage)).drop("age")


def run_summary(
    spark: SparkSession, data_dir: str, run: DetailRun = END_OF_QUARTER
) -> DataFrame:
    """Return the counts of saved, failed and geocoded lots that a run would report."""
    return details.run_summary(apply_budget(spark, data_dir, run))


def usage_ledger(
    spark: SparkSession, data_dir: str, run: DetailRun = END_OF_QUARTER
) -> DataFrame:
    """Return the geocoding usage ledger as it would be after a run."""
    geocoded = apply_budget(spark, data_dir, run).filter(is_located())
    charges = geocoded.select(
        F.lit(run.month).alias("usage_month"), F.lit(1).alias("used")
    )
    return add_charges(read_table(spark, data_dir, GEOCODE_LEDGER), charges)
