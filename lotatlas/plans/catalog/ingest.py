"""Jobs that write `lots` from the landed pages of catalog runs and from the catalog feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotatlas.functions.dates import timestamp_ntz_literal
from lotatlas.operators import catalog
from lotatlas.operators.lots import (
    key_violations,
    get_last_arrived_records,
    lot_changes,
    normalize_lots,
)
from lotatlas.operators.provinces import resolve_provinces
from lotatlas.plans.results import log
from lotatlas.sources.store import Store, read_table, read_tables
from lotatlas.sources.tables import (
    CATALOG_FEED,
    CATALOG_RESPONSES,
    CATALOG_RUNS,
    LOTS,
    PROVINCE_RESPONSES,
    Table,
)
from lotatlas.workspace import stage

RUN_REPORTS = Table(
    "catalog_run_reports", ("run_id",), "run_id bigint, records bigint, fault string"
)
LOT_CHANGES = Table(
    "lot_changes",
    ("id",),
    "id string, change string, changed_columns string, old_price bigint, new_price bigint, records bigint",
)
KEY_VIOLATIONS = Table(
    "key_violations",
    ("key", "value"),
    "key string, value string, holders bigint, incoming bigint, stored_id string, incoming_id string",
)
KEY_CONFLICT_MESSAGE = "two ids would share a lot_id"


def single_run(
    spark: SparkSession,
    run_id: int,
    started_at: datetime,
    categories: Sequence[str] = catalog.DEFAULT_CATEGORIES,
    provinces: Sequence[str] = (),
    max_pages: int = 0,
) -> DataFrame:
    """Build a single catalog_runs row from the run options. Defaults to all provinces and all pages."""
    options = {
        "run_id": run_id,
        "categories": list(categories),
        "provinces": list(provinces),
        "max_pages": max_pages,
    }
    literals = {name: F.lit(value) for name, value in options.items()}
    return CATALOG_RUNS.conform(
        spark.range(1).withColumns(
            {**literals, "started_at": timestamp_ntz_literal(started_at)}
        )
    )


def read_runs(
    runs: DataFrame, data_dir: str, with_records: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the scans planned for `runs` and the pages read by the scans of valid runs."""
    province_responses, catalog_responses = read_tables(
        runs.sparkSession, data_dir, PROVINCE_RESPONSES, CATALOG_RESPONSES
    )
    pages = catalog.get_latest_pages(catalog_responses, runs)
    pages = stage(pages if with_records else pages.drop("records"), "pages")
    scans = stage(
        catalog.plan_scans(runs, resolve_provinces(runs, province_responses), pages),
        "scans",
    )
    return scans, catalog.union_provinces(pages, catalog.filter_valid_scans(scans))


def merge_if_unique(store: Store, incoming: DataFrame) -> bool:
    """Upsert `incoming` into `lots` without committing, unless it would duplicate an id or a lot_id.

    Returns whether the merge ran. The uniqueness check runs before the rewrite and writes its results to
    `key_violations`. The store marks the table as validated, so the next check only needs to cover its incoming keys.
    """
    store.start_empty(LOTS)
    incoming = stage(LOTS.conform(incoming), "incoming-lots")
    observation = Observation()
    violations = key_violations(store.read(LOTS), incoming, store.is_sound(LOTS))
    store.replace(
        KEY_VIOLATIONS,
        violations.observe(observation, F.count("*").alias("violations")),
    )
    if observation.get["violations"]:
        return False
    store.merge_staged(LOTS, incoming, is_sound=True)
    return True


def merge_runs(store: Store, data_dir: str, runs: DataFrame | None = None) -> dict:
    """Write the lots of all valid `runs` and one report per run to `store` without committing. Return summary metrics.

    An unresolved province or a missing, failed or invalid page invalidates its entire run. If the remaining
    records would give two ids the same lot_id, no run is merged.
    """
    runs = read_table(store.spark, data_dir, CATALOG_RUNS) if runs is None else runs
    scans, pages = read_runs(runs, data_dir, with_records=True)
    reports = catalog.run_reports(scans, pages)

    is_merged = merge_if_unique(store, catalog.get_latest_lots(pages))
    if not is_merged:
        log.error(
            "No catalog run was merged: %s. The table %s names them.",
            KEY_CONFLICT_MESSAGE,
            KEY_VIOLATIONS.name,
        )
        reports = reports.withColumns(
            {
                "records": F.lit(0),
                "fault": F.coalesce("fault", F.lit(KEY_CONFLICT_MESSAGE)),
            }
        )
    observation = Observation()
    metric_exprs = map(
        F.expr,
        (
            "count(*) AS runs",
            "count(fault) AS void_runs",
            "coalesce(sum(records), 0) AS records",
        ),
    )
    store.replace(RUN_REPORTS, reports.observe(observation, *metric_exprs))
    summary = {**observation.get, "merged": is_merged}
    log.info("Catalog: %s. The table %s has a row per run.", summary, RUN_REPORTS.name)
    return summary


def ingest_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Atomically merge the landed pages of catalog runs into `lots` and return that table.

    `runs` defaults to all of catalog_runs. The job is idempotent.
    """
    store = Store.for_job(spark, data_dir, store_dir)
    store.commit("catalog", merge_runs(store, data_dir, runs))
    return store.read(LOTS)


def merge_catalog_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the catalog feed into `lots` and return whether each id was inserted, updated or unchanged."""
    store = Store.for_job(spark, data_dir, store_dir)
    store.start_empty(LOTS)
    existing = store.read(LOTS)
    feed = read_table(spark, data_dir, CATALOG_FEED)
    upserted = store.merge(
        LOTS, normalize_lots(get_last_arrived_records(feed), ingested_at="seen_at")
    )
    changes = store.replace(LOT_CHANGES, lot_changes(existing, upserted, feed))
    store.commit("feed")
    return changes
