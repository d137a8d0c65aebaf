"""Store-wide jobs: full ingestion, exports, bucketing and schema upgrades."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotatlas.functions.geo import is_located
from lotatlas.functions.text import null_to_empty
from lotatlas.operators.details import full_worklist, filter_pending
from lotatlas.operators.quality import row_counts
from lotatlas.operators.search import map_points, match_counts, point_changes
from lotatlas.plans.catalog.ingest import merge_runs
from lotatlas.plans.details.ingest import END_OF_QUARTER, DetailRun, run_details
from lotatlas.plans.results import log, build_metrics_df
from lotatlas.sources.buckets import choose_bucket_count
from lotatlas.sources.publication import Publication
from lotatlas.sources.snapshot import ExportLayout, open_snapshot, write_snapshot
from lotatlas.sources.store import Store, read_table
from lotatlas.sources.tables import (
    CATALOG_LOTS,
    GEOCODE_LEDGER,
    LOT_DETAILS,
    LOTS,
    SEARCH_REQUESTS,
    Table,
)
from lotatlas.workspace import new_staging_path

STORE_TABLES = (LOTS, LOT_DETAILS, GEOCODE_LEDGER)
POINT_CHANGES = Table(
    "point_changes",
    ("id", "detail_id"),
    "id string, detail_id string, change string, changed_columns string, lot_id string, title string, "
    "reserve_price bigint, status string, address string, lat double, lng double",
)
# Checkpoint key that holds the timestamp of a run that has been committed but not yet exported.
_PENDING_EXPORT_KEY = "unexported"


def export_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Publish lots and details as the map's snapshot, then read it back and return per-table statistics.

    The ledger is never exported. The details table is exported only if it is not empty.
    """
    export_dir = output_dir or new_staging_path(spark, "snapshot")
    written_tables = write_snapshot(
        *open_snapshot(spark, data_dir), export_dir, LOTS, layout
    ).tables
    log.info("Exported %s to %s", " and ".join(written_tables), export_dir)
    lot_stats, detail_stats = (
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.file_name in written_tables).alias("written"),
            F.count("*").alias("row_count"),
            F.count_distinct("lot_id").alias("lot_ids"),
            F.max("ingested_at").alias("newest"),
        )
        for table, df in zip((LOTS, LOT_DETAILS), open_snapshot(spark, export_dir))
    )
    return lot_stats.union(detail_stats)


def publish_map_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Publish `catalog_lots.parquet` and `lot_details.parquet` for the map, and count each saved search in them."""
    export_dir = output_dir or new_staging_path(spark, "map")
    written_tables = write_snapshot(
        *open_snapshot(spark, data_dir), export_dir, CATALOG_LOTS, layout
    ).tables
    log.info("Published %s in %s", " and ".join(written_tables), export_dir)
    return match_counts(
        read_table(spark, data_dir, SEARCH_REQUESTS), *open_snapshot(spark, export_dir)
    )


def publish_map_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    run: DetailRun = END_OF_QUARTER,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Fully refresh the store, republish the map snapshot, and return the points added, removed or changed.

    If nothing is published yet, the current store is published first as the baseline. The refresh commit records the
    baseline edition, so a restart incurs no new geocoding charges, finishes publishing and diffs against the same
    baseline. The changes are saved in the store's `point_changes` table.
    """
    store = Store.for_job(spark, data_dir, store_dir)
    run = replace(run, refresh_all=True)
    publication = Publication(spark, output_dir or f"{store.folder}/map")
    job_key = f"map/{run.name}"

    def publish_snapshot() -> str:
        return write_snapshot(
            store.read(LOTS),
            store.read(LOT_DETAILS),
            publication.folder,
            CATALOG_LOTS,
            layout,
        ).name

    if store.mark(job_key) is None:
        store.start_empty(*STORE_TABLES)
        current = publication.recover()
        checkpoint = {
            "earlier": current.name if current else publish_snapshot(),
            "catalog": merge_runs(store, data_dir),
        }
        store.note(f"map/{_PENDING_EXPORT_KEY}", run.run_at.isoformat())
        store.commit(
            job_key, checkpoint | {"details": run_details(store, data_dir, run)}
        )
    checkpoint = store.mark(job_key)
    if "later" not in checkpoint:
        edition_names = (checkpoint["earlier"], publish_snapshot())
        observation = Observation()
        snapshots = (
            open_snapshot(spark, publication.named(name).place)
            for name in edition_names
        )
        changes = point_changes(
            *(map_points(*snapshot, "id") for snapshot in snapshots)
        )
        change_counts = (
            F.count_if(F.col("change") == kind).alias(kind)
            for kind in ("added", "removed", "changed")
        )
        store.replace(POINT_CHANGES, changes.observe(observation, *change_counts))
        store.note(f"map/{_PENDING_EXPORT_KEY}", None)
        store.commit(
            job_key, checkpoint | {"later": edition_names[1], "points": observation.get}
        )
        log.info(
            "Published %s with these changes of points: %s",
            publication.folder,
            observation.get,
        )
    return store.read(POINT_CHANGES)


def bucket_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the lots and details tables identically by lot_id and return row counts. Later jobs keep the bucketing.

    Map points and pending lots can then be computed without shuffling either table. Their counts are returned along
    with the table row counts. Rerun this job once the store has grown to several times its size.
    """
    store = Store.for_job(spark, data_dir, store_dir)
    store.start_empty(LOTS, LOT_DETAILS)
    buckets = buckets or choose_bucket_count(store.read(LOTS), store.read(LOT_DETAILS))
    store.use_buckets(buckets)
    lots = store.replace(LOTS, store.read(LOTS), is_sound=store.is_sound(LOTS))
    details = store.replace(LOT_DETAILS, store.read(LOT_DETAILS))
    store.commit("buckets", buckets)
    log.info("%s has %d buckets.", store.folder, buckets)
    points = map_points(lots, details)
    pending = filter_pending(full_worklist(lots), details)
    return row_counts(
        lots=lots, lot_details=details, points=points, pending=pending
    ).drop("position")


def resolve_resumed_run(store: Store, run: DetailRun, job: str) -> DetailRun:
    """Return the interrupted run if `job` ('full' or 'map') stopped between commit and export, otherwise `run`."""
    pending_run_at = store.mark(f"{job}/{_PENDING_EXPORT_KEY}")
    pending_run = pending_run_at and replace(
        run, run_at=datetime.fromisoformat(pending_run_at)
    )
    return (
        pending_run if pending_run and store.mark(f"{job}/{pending_run.name}") else run
    )


def ingest_full(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    run: DetailRun = END_OF_QUARTER,
    catalog_runs: DataFrame | None = None,
) -> DataFrame:
    """Ingest the catalog and details, export a snapshot, and return the snapshot's statistics.

    Lots, details and the ledger are committed atomically. A restart before the commit reruns from the previous
    state, and a restart after it only repeats the export, so no geocoder hit is charged twice.
    """
    store = Store.for_job(spark, data_dir, store_dir)
    job_key = f"full/{run.name}"
    if store.mark(job_key) is None:
        store.start_empty(*STORE_TABLES)
        catalog_metrics = merge_runs(store, data_dir, catalog_runs)
        store.note(f"full/{_PENDING_EXPORT_KEY}", run.run_at.isoformat())
        store.commit(
            job_key,
            {"catalog": catalog_metrics, "details": run_details(store, data_dir, run)},
        )
    export_dir = output_dir or f"{store.folder}/snapshot"
    write_snapshot(store.read(LOTS), store.read(LOT_DETAILS), export_dir)
    store.commit(f"full/{_PENDING_EXPORT_KEY}", None)

    lots, details = open_snapshot(spark, export_dir)
    table_counts = row_counts(
        lots=lots, lot_details=details, located=details.filter(is_located())
    )
    status_counts = lots.groupBy(null_to_empty("status").alias("label")).count()
    run_stats = store.mark(job_key)["details"]
    metrics = [
        {"metric": "details", "label": name, "n": run_stats[name]}
        for name in ("saved", "failed", "geocoded")
    ]
    metrics.append(
        {"metric": "ledger", "label": run.month, "n": run_stats["used_after"]}
    )
    return (
        table_counts.selectExpr("'rows' AS metric", "label", "n")
        .union(status_counts.selectExpr("'status'", "label", "count"))
        .union(
            build_metrics_df(spark, metrics, "metric string, label string, n bigint")
        )
    )


def upgrade_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Migrate a store written by an older release to the current schemas and return its `lot_details` table.

    Missing tables are created empty. Existing files are not rewritten: they are read with the declared schema, so
    files that predate the coordinate columns return nulls for them. The upgrade is idempotent.
    """
    store = Store(spark, store_dir)
    missing_tables = [table for table in STORE_TABLES if not store.has(table)]
    for table in missing_tables:
        store.replace(table, table.empty(spark))
    if missing_tables:
        store.commit("upgrade", [table.name for table in missing_tables])
    return store.read(LOT_DETAILS)
