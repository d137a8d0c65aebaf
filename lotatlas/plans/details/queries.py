"""Read-only queries that preview the inputs and outcomes of a detail run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import drop_duplicates_by_key
from lotatlas.functions.text import is_blank
from lotatlas.operators import details
from lotatlas.operators.geocoding import get_monthly_usage
from lotatlas.plans.details.ingest import END_OF_QUARTER, DetailRun, geocode_worklist
from lotatlas.sources.responses import detail_documents
from lotatlas.sources.store import Store, read_bodies, read_tables
from lotatlas.sources.tables import (
    CATALOG_FEED,
    DETAIL_RESPONSES,
    GEOCODE_LEDGER,
    LOT_DETAILS,
    LOTS,
)
from lotatlas.workspace import stage


def pending_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch worklist of lots with no stored detail, numbered newest first."""
    lots, stored_details = read_tables(spark, data_dir, LOTS, LOT_DETAILS)
    return details.with_worklist_positions(
        details.filter_pending(details.full_worklist(lots), stored_details)
    )


def refresh_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch worklist of all lots, numbered newest first, with each lot's latest detail ingestion time."""
    lots, stored_details = read_tables(spark, data_dir, LOTS, LOT_DETAILS)
    last_ingested = stored_details.groupBy("lot_id").agg(
        F.max("ingested_at").alias("detail_ingested_at")
    )
    return details.with_worklist_positions(details.full_worklist(lots)).join(
        last_ingested, "lot_id", "left"
    )


def outdated_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch worklist of lots whose stored detail may be stale, as an alternative to a full refresh."""
    return details.outdated_lots(
        *read_tables(spark, data_dir, CATALOG_FEED, LOTS, LOT_DETAILS)
    )


def decode_detail_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each detail response into its error or its main columns, including the address to geocode."""
    documents = details.flatten_details(
        detail_documents(read_bodies(spark, data_dir, DETAIL_RESPONSES))
    )
    return drop_duplicates_by_key(documents, "response_id").select(
        *("response_id", "requested_lot_id", "error", "id", "lot_id", "lot_code"),
        *(
            "seller_org",
            "seller_province",
            "organizer_office",
            "view_count",
            "assets_json",
            "address",
        ),
        F.when(F.col("error").isNull(), ~is_blank("address")).alias("eligible"),
    )


def detail_worklist_outcomes(
    spark: SparkSession, data_dir: str, run: DetailRun = END_OF_QUARTER
) -> DataFrame:
    """Preview the outcome for each lot on a detail run's worklist, including where the budget would run out."""
    store = Store(spark, data_dir)
    used = get_monthly_usage(store.read(GEOCODE_LEDGER), run.month)
    return details.explain_outcomes(
        geocode_worklist(store, data_dir, run), used, run.remaining(used)
    )


def detail_run_summary(
    spark: SparkSession, data_dir: str, run: DetailRun = END_OF_QUARTER
) -> DataFrame:
    """Preview the metrics of an incremental run and a full refresh, including the stored coordinates each would clear."""
    store = Store(spark, data_dir)
    stored_details = store.read(LOT_DETAILS)
    used = get_monthly_usage(store.read(GEOCODE_LEDGER), run.month)
    attempts = geocode_worklist(store, data_dir, replace(run, refresh_all=True))
    attempts = stage(
        attempts.select("requested_lot_id", "age", "id", "latitude", "longitude"),
        "attempts",
    )

    def preview_run(mode: str, worklist: DataFrame) -> DataFrame:
        outcomes = details.apply_budget(worklist, run.remaining(used))
        store_changes = details.summarise_store_changes(
            details.get_details_to_save(outcomes, run.run_at), stored_details
        )
        metrics = details.run_summary(outcomes).withColumn(
            "used_after", F.col("geocoded") + used
        )
        combined = metrics.unionByName(store_changes, allowMissingColumns=True)
        return combined.agg(
            F.lit(mode).alias("mode"),
            *(F.max(name).alias(name) for name in combined.columns),
        )

    return preview_run(
        "pending", details.filter_pending(attempts, stored_details)
    ).union(preview_run("all", attempts))
