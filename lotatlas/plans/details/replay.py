"""Backfill past weekly detail runs by replaying them in order from archived responses.

The runs cannot execute in parallel, because each run's worklist and budget depend on what earlier runs
saved. Everything else is precomputed once: decoding, determining which responses are visible in each week, and
pruning the lots and details that no run can affect. Each week then processes the small remainder and writes the
tables as the original run would have.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import get_latest_per_key, join_lookup_table
from lotatlas.functions.dates import seconds_between, timestamp_ntz_literal
from lotatlas.functions.geo import is_located
from lotatlas.functions.text import is_blank
from lotatlas.operators.details import flatten_details, full_worklist, filter_pending
from lotatlas.operators.geocoding import MONTHLY_BUDGET, get_monthly_usage
from lotatlas.plans.details.ingest import DetailRun, charge_budget
from lotatlas.plans.results import build_metrics_df
from lotatlas.sources.responses import (
    RECENCY_COLUMNS,
    detail_documents,
    geocode_answers,
)
from lotatlas.sources.store import Store, read_bodies
from lotatlas.sources.tables import (
    DETAIL_RESPONSES,
    GEOCODE_LEDGER,
    GEOCODE_RESPONSES,
    LOT_DETAILS,
    LOTS,
)
from lotatlas.workspace import stage

FIRST_RUN = datetime(2026, 4, 6)
_WEEK = timedelta(weeks=1)
_RUN_METRICS_SCHEMA = (
    "run_at timestamp_ntz, pending bigint, saved bigint, failed bigint, geocoded bigint, used_after bigint, "
    "details_after bigint"
)


def _with_validity_ranges(
    responses: DataFrame, key: str, runs: list[DetailRun]
) -> DataFrame:
    """Keep the latest response per `key` as of each run, with its inclusive run index range [`since`, `until`]."""
    elapsed_seconds = seconds_between(
        timestamp_ntz_literal(runs[0].run_at), "fetched_at"
    )
    since = F.greatest(
        F.floor(elapsed_seconds / int(_WEEK.total_seconds())) + 1, F.lit(0)
    ).cast("int")
    latest_per_run = get_latest_per_key(
        responses.withColumn("since", since).filter(F.col("since") < len(runs)),
        [key, "since"],
        RECENCY_COLUMNS,
    )
    # Each key has at most one row per run at this point, so the window partitions are small.
    return latest_per_run.withColumn(
        "until",
        F.lead("since", 1, len(runs)).over(Window.partitionBy(key).orderBy("since"))
        - 1,
    )


def _get_pending_candidates(
    lots: DataFrame, stored_details: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the worklist of lots that have no detail, or only details that a document could reassign to another lot."""
    lot_id_bounds = documents.groupBy("id").agg(
        F.min("lot_id").alias("least"), F.max("lot_id").alias("greatest")
    )
    stable_details = stored_details.join(lot_id_bounds, "id", "left").filter(
        "least IS NULL OR least = lot_id AND greatest = lot_id"
    )
    return filter_pending(full_worklist(lots), stable_details)


def _build_candidate_lookups(
    store: Store, data_dir: str, runs: list[DetailRun]
) -> DataFrame:
    """Precompute each potentially pending lot's document per range of runs, with its geocode history in `places`."""
    detail_responses, geocode_responses = (
        read_bodies(store.spark, data_dir, table)
        for table in (DETAIL_RESPONSES, GEOCODE_RESPONSES)
    )
    documents = stage(flatten_details(detail_documents(detail_responses)), "documents")
    worklist = _get_pending_candidates(
        store.read(LOTS), store.read(LOT_DETAILS), documents
    )
    # The worklist row without a document is a placeholder for the weeks before a lot's first response.
    candidates = join_lookup_table(
        documents, worklist, ["requested_lot_id"], "inner"
    ).unionByName(worklist, allowMissingColumns=True)

    geocodes = _with_validity_ranges(
        geocode_answers(geocode_responses), "address", runs
    ).filter(is_located() & ~is_blank("address"))
    geocode_struct = F.struct("since", "until", "latitude", "longitude")
    geocode_history = geocodes.groupBy("address").agg(
        F.collect_list(geocode_struct).alias("places")
    )
    return stage(
        join_lookup_table(
            _with_validity_ranges(candidates, "requested_lot_id", runs),
            geocode_history,
            ["address"],
        ),
        "prospects",
    )


def _build_run_worklist(
    candidates: DataFrame, tracked_keys: DataFrame, run_index: int
) -> DataFrame:
    """Build the geocoded worklist for the run at `run_index`, excluding lots that have a detail in `tracked_keys`."""
    current = candidates.filter(f"{run_index:d} BETWEEN since AND until")
    geocode = F.get(
        F.expr(
            f"filter(places, place -> {run_index:d} BETWEEN place.since AND place.until)"
        ),
        0,
    )
    enriched = filter_pending(current, tracked_keys).withColumns(
        {name: geocode[name] for name in ("latitude", "longitude")}
    )
    return enriched.drop("places")


def _replay_runs(store: Store, data_dir: str, runs: list[DetailRun]) -> None:
    candidates = _build_candidate_lookups(store, data_dir, runs)
    stored_keys = store.read(LOT_DETAILS).select("id", "lot_id")
    matched_by_lot_id = stored_keys.join(
        candidates.selectExpr("requested_lot_id AS lot_id"), "lot_id", "left_semi"
    )
    matched_by_id = stored_keys.join(
        candidates.select("id").distinct(), "id", "left_semi"
    )
    tracked_keys = stage(
        matched_by_id.unionByName(matched_by_lot_id).distinct(), "keys"
    )
    detail_count = stored_keys.count()
    unaffected_count = detail_count - tracked_keys.count()
    usage_by_month = {
        month: get_monthly_usage(store.read(GEOCODE_LEDGER), month)
        for month in {run.month for run in runs}
    }

    for run_index, run in enumerate(runs):
        updates, metrics = charge_budget(
            store,
            _build_run_worklist(candidates, tracked_keys, run_index),
            run,
            usage_by_month[run.month],
        )
        usage_by_month[run.month] = metrics["used_after"]
        if metrics["saved"]:
            new_keys = store.merge(LOT_DETAILS, updates).select(
                "id", "lot_id", F.lit(True).alias("is_new")
            )
            merged_keys = get_latest_per_key(
                tracked_keys.unionByName(new_keys, allowMissingColumns=True),
                ["id"],
                ["is_new"],
            )
            tracked_keys = stage(merged_keys.drop("is_new"), "keys")
            detail_count = unaffected_count + tracked_keys.count()
        metrics |= {
            "run_at": run.run_at.isoformat(),
            "pending": metrics["worklist"],
            "details_after": detail_count,
        }
        store.commit(f"replay/{run.name}", metrics)


def replay_weekly_detail_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
    weeks: int = 13,
    budget: int = MONTHLY_BUDGET,
) -> DataFrame:
    """Replay one detail run per week for `weeks` weeks and return the metrics of each run.

    A run sees only the responses fetched before it, plus the details and ledger written by the previous run.
    Each run is committed separately, so a restart resumes from the first uncommitted run.
    """
    store = Store.for_job(spark, data_dir, store_dir)
    store.start_empty(LOTS, LOT_DETAILS, GEOCODE_LEDGER)
    runs = [DetailRun(first_run + week * _WEEK, budget) for week in range(weeks)]
    uncommitted_runs = [run for run in runs if store.mark(f"replay/{run.name}") is None]
    if uncommitted_runs:
        _replay_runs(store, data_dir, uncommitted_runs)
    return build_metrics_df(
        spark, [store.mark(f"replay/{run.name}") for run in runs], _RUN_METRICS_SCHEMA
    )
