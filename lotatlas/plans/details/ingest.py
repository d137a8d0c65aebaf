"""Jobs that write `lot_details` and record usage in the geocoding ledger.

Ledger updates are not idempotent. Each run is therefore identified by its timestamp and commits a completion marker
together with both tables; a restart that finds the marker is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotatlas.algorithms.bloom import maybe_wanted
from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.operators import details
from lotatlas.operators.geocoding import (
    MONTHLY_BUDGET,
    get_latest_geocodes,
    add_charges,
    get_monthly_usage,
)
from lotatlas.plans.results import log, build_metrics_df
from lotatlas.sources.responses import detail_documents, geocode_answers
from lotatlas.sources.store import Store, read_bodies, read_table
from lotatlas.sources.tables import (
    DETAIL_RESPONSES,
    GEOCODE_LEDGER,
    GEOCODE_RESPONSES,
    LOT_DETAILS,
    LOTS,
)
from lotatlas.workspace import stage

# Spark broadcasts worklists of up to roughly this many lots, so their join needs no Bloom pre-filter.
_FEW_LOTS = 100_000


@dataclass(frozen=True)
class DetailRun:
    """Configuration for a detail run.

    `run_at` (UTC) timestamps the rows, selects the billing month and identifies the run. A `budget` of None is
    unlimited. `refresh_all` rewrites every lot's document, which clears the coordinates of lots processed after
    the budget is exhausted. If `geocode` is False, all coordinates are null.
    """

    run_at: datetime
    budget: int | None = MONTHLY_BUDGET
    refresh_all: bool = False
    geocode: bool = True

    @property
    def month(self) -> str:
        """The ledger month that this run is billed to."""
        return f"{self.run_at:%Y-%m}"

    @property
    def name(self) -> str:
        """The key of this run's completion marker in the store."""
        return f"details/{'all' if self.refresh_all else 'pending'}/{self.run_at.isoformat()}"

    def remaining(self, used: int) -> int | None:
        """Return the geocoding budget left after `used` hits, or None if it is unlimited."""
        return None if self.budget is None else max(self.budget - used, 0)


# The final run of Q2 2026. Scheduled jobs pass a run with their own timestamp.
END_OF_QUARTER = DetailRun(datetime(2026, 6, 30, 23))


def load_worklist_documents(store: Store, data_dir: str, run: DetailRun) -> DataFrame:
    """Return the worklist of `run` with each lot's latest decoded response. Lots with no response are marked failed."""
    worklist = details.full_worklist(store.read(LOTS))
    if run.refresh_all:
        documents = detail_documents(
            read_bodies(store.spark, data_dir, DETAIL_RESPONSES)
        )
        error = F.when(F.col("response_id").isNull(), "failed").otherwise(
            F.col("error")
        )
        return details.lookup_details(worklist, documents).withColumn("error", error)
    # Decode only the responses of pending lots (usually few). If there are many, a Bloom filter limits the shuffle.
    observation = Observation()
    worklist = details.filter_pending(worklist, store.read(LOT_DETAILS)).observe(
        observation, F.count("*").alias("lots")
    )
    worklist = stage(worklist, "worklist")
    responses = read_table(store.spark, data_dir, DETAIL_RESPONSES)
    if observation.get["lots"] > _FEW_LOTS:
        responses = maybe_wanted(
            responses, worklist, "requested_lot_id", observation.get["lots"]
        )
    responses = join_lookup_table(
        responses, worklist, ["requested_lot_id"], "left_semi"
    )
    return detail_documents(details.lookup_details(worklist, responses))


def geocode_worklist(store: Store, data_dir: str, run: DetailRun) -> DataFrame:
    """Flatten the output of `load_worklist_documents` to the storage schema and add coordinates, ignoring the budget.

    Incremental runs use a Bloom filter on the documents' addresses to select which geocoder responses to decode.
    """
    documents = details.flatten_details(load_worklist_documents(store, data_dir, run))
    if not (run.geocode and Store(store.spark, data_dir).has(GEOCODE_RESPONSES)):
        log.warning("Without geocoder answers, no document gets coordinates.")
        responses = GEOCODE_RESPONSES.empty(store.spark)
    elif run.refresh_all:
        responses = read_bodies(store.spark, data_dir, GEOCODE_RESPONSES)
    else:
        observation = Observation()
        all_responses = read_table(store.spark, data_dir, GEOCODE_RESPONSES)
        documents = stage(
            documents.observe(
                observation, F.approx_count_distinct("address").alias("keys")
            ),
            "documents",
        )
        responses = maybe_wanted(
            all_responses, documents, "address", observation.get["keys"]
        )
    return details.enrich_coordinates(
        documents, get_latest_geocodes(geocode_answers(responses))
    )


def charge_budget(
    store: Store, attempts: DataFrame, run: DetailRun, used: int
) -> tuple[DataFrame, dict]:
    """Cap the geocoding hits in `attempts` at the budget left after `used`, and add them to the ledger.

    Returns the `lot_details` rows to save and the run metrics, which are collected while the attempts are staged.
    """
    observation = Observation()
    outcomes = stage(attempts.observe(observation, *details.run_metrics()), "attempts")
    metrics = dict(observation.get)
    remaining = run.remaining(used)
    if remaining is not None and metrics["geocoded"] > remaining:
        outcomes, metrics["geocoded"] = (
            details.apply_budget(outcomes, remaining),
            remaining,
        )
    if metrics["geocoded"]:
        charge = {"usage_month": run.month, "used": metrics["geocoded"]}
        charges = build_metrics_df(store.spark, [charge], GEOCODE_LEDGER.schema)
        store.replace(GEOCODE_LEDGER, add_charges(store.read(GEOCODE_LEDGER), charges))
    metrics["used_after"] = used + metrics["geocoded"]
    log.info("Detail run at %s: %s", run.run_at, metrics)
    return details.get_details_to_save(outcomes, run.run_at), metrics


def run_details(store: Store, data_dir: str, run: DetailRun) -> dict:
    """Write the merged details and the updated ledger to `store` without committing. Return the run metrics."""
    store.start_empty(LOTS, LOT_DETAILS, GEOCODE_LEDGER)
    used = get_monthly_usage(store.read(GEOCODE_LEDGER), run.month)
    updates, metrics = charge_budget(
        store, geocode_worklist(store, data_dir, run), run, used
    )
    store.merge(LOT_DETAILS, updates)
    return metrics


def ingest_details(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: DetailRun = END_OF_QUARTER,
) -> DataFrame:
    """Ingest the documents of lots with no stored detail, newest first, and return `lot_details`.

    Documents are geocoded until the monthly budget is exhausted. An invalid document fails only its own lot,
    which stays pending.
    """
    store = Store.for_job(spark, data_dir, store_dir)
    if store.mark(run.name) is None:
        store.commit(run.name, run_details(store, data_dir, run))
    else:
        log.info(
            "The detail run at %s is already complete: %s",
            run.run_at,
            store.mark(run.name),
        )
    return store.read(LOT_DETAILS)


def refresh_all_details(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: DetailRun = END_OF_QUARTER,
) -> DataFrame:
    """Re-ingest the latest document of every lot, also overwriting its coordinates, and return `lot_details`."""
    return ingest_details(spark, data_dir, store_dir, replace(run, refresh_all=True))
