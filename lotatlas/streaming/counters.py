"""Streaming aggregations. Addition is not idempotent, so Spark state is used to deduplicate the input rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.functions.dates import format_year_month
from lotatlas.functions.geo import is_located
from lotatlas.functions.money import market_value
from lotatlas.functions.text import null_to_empty
from lotatlas.operators.geocoding import MONTHLY_BUDGET, add_charges
from lotatlas.operators.lots import normalize_lots
from lotatlas.operators.quality import fetch_log
from lotatlas.sources.responses import geocode_answers, is_failed_fetch
from lotatlas.sources.store import Store
from lotatlas.sources.tables import (
    CATALOG_FEED,
    CATALOG_RESPONSES,
    DETAIL_RESPONSES,
    GEOCODE_LEDGER,
    GEOCODE_RESPONSES,
    LOTS,
    Table,
)
from lotatlas.streaming.outputs import read_batches, read_latest_rows
from lotatlas.streaming.runner import StreamJob
from lotatlas.streaming.state import track_member_changes

GEOCODE_CHARGES = Table("geocode_charges", GEOCODE_LEDGER.key, GEOCODE_LEDGER.schema)
INITIAL_STATES = Table(
    "initial_states",
    ("id",),
    "id string, office_id string, status string, reserve_price bigint",
)
STATUS_COUNTS = Table(
    "status_counts",
    ("office_id", "status"),
    "office_id string, status string, lots bigint, total_reserve decimal(38,0)",
)
INITIAL_KEYS = Table("initial_keys", ("id",), "id string, lot_id string")
LOT_ID_HOLDERS = Table(
    "lot_id_holders", ("lot_id",), "lot_id string, holders bigint, sighted bigint"
)
FETCH_HEALTH = Table(
    "fetch_health",
    ("source", "window_start"),
    "source string, window_start timestamp_ntz, responses bigint, failed bigint, throttled bigint, failure_rate double",
)
_HTTP_TOO_MANY_REQUESTS = 429


def stream_geocode_ledger(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    budget: int = MONTHLY_BUDGET,
    **pacing,
) -> DataFrame:
    """Count each geocoder hit exactly once, and return the added, used and remaining quota for each month."""
    job = StreamJob("ledger", spark, data_dir, store_dir, **pacing)
    job.store.start_empty(GEOCODE_LEDGER)
    hits_df = geocode_answers(job.read_bodies(GEOCODE_RESPONSES)).filter(is_located())
    unique_hits_df = hits_df.select(
        "response_id", format_year_month("fetched_at").alias("usage_month")
    ).dropDuplicates(["response_id"])

    def update_ledger(batch_df: DataFrame) -> None:
        charges_df = job.write(
            GEOCODE_CHARGES,
            batch_df.groupBy("usage_month").agg(F.count("*").alias("used")),
        )
        job.store.replace(
            GEOCODE_LEDGER, add_charges(job.store.read(GEOCODE_LEDGER), charges_df)
        )

    job.run(unique_hits_df, "append", update_ledger)
    added_df = (
        read_batches(job.store, GEOCODE_CHARGES)
        .groupBy("usage_month")
        .agg(F.sum("used").alias("added"))
    )
    monthly_usage_df = (
        job.store.read(GEOCODE_LEDGER)
        .join(added_df, "usage_month", "left")
        .fillna(0, "added")
    )
    remaining = F.greatest(budget - F.col("used"), F.lit(0))
    return monthly_usage_df.select(
        "usage_month", "added", "used", remaining.alias("remaining")
    )


def _build_lot_deltas(
    job: StreamJob, initial: Table, **state_cols: Column
) -> DataFrame:
    """Emit deltas for lots whose `state_cols` changed: the old values with `sign` -1 and the new values with `sign` 1.

    `state_cols` may reference the `initial` columns of the stored lots and feed records, as well as `record_id`, which
    is null for stored lots. A signed streaming sum over these deltas equals the sum over the current lots.
    """
    job.store.start_empty(LOTS)
    (stored_df,) = job.open({initial: job.store.read(LOTS)})
    feed_df = normalize_lots(job.read(CATALOG_FEED), "seen_at", "record_id").select(
        *initial.columns, "record_id"
    )
    versions_df = stored_df.unionByName(feed_df, allowMissingColumns=True).select(
        F.col("id").alias("member"),
        F.array_compact(F.array("record_id")).alias("version"),
        F.struct(*(column.alias(name) for name, column in state_cols.items())).alias(
            "value"
        ),
        F.lit(False).alias("is_shared"),
    )
    changes_df = track_member_changes(versions_df, ["member"]).filter(
        "NOT value <=> previous"
    )
    deltas_df = changes_df.selectExpr(
        "stack(2, 1, value, -1, previous) AS (sign, state)"
    )
    return deltas_df.dropna(subset="state").select("sign", "state.*")


def read_live_status_counts(store: Store) -> DataFrame:
    """Return lot counts per office and status as of the last committed batch."""
    return read_latest_rows(store, STATUS_COUNTS).filter("lots > 0")


def stream_status_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Maintain the count and total value of lots per office and status, starting from the stored lots.

    One stateful operator tracks each lot's group, and a second tracks the group totals. Each batch writes only the
    groups affected by changed lots. A group that becomes empty is written with a count of 0.
    """
    job = StreamJob("status_counts", spark, data_dir, store_dir, **pacing)
    group_cols = {name: null_to_empty(name) for name in STATUS_COUNTS.key}
    deltas_df = _build_lot_deltas(
        job, INITIAL_STATES, **group_cols, reserve_price=F.col("reserve_price")
    )
    signed_value = market_value("reserve_price") * F.col("sign")
    totals_df = deltas_df.groupBy(*group_cols).agg(
        F.sum("sign").alias("lots"), F.sum(signed_value).alias("total_reserve")
    )
    job.run(totals_df, "update", partial(job.write, STATUS_COUNTS))
    return read_live_status_counts(job.store)


def read_live_key_conflicts(store: Store) -> DataFrame:
    """Return the lot_ids shared by multiple ids as of the last committed batch."""
    return read_latest_rows(store, LOT_ID_HOLDERS).filter("holders > 1")


def stream_key_conflicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Track lot_ids shared by multiple ids as feed records arrive, starting from the stored lots.

    `holders` counts the ids that share a lot_id, and `sighted` counts those that appeared in the feed. A conflict
    clears once at most one id remains, so two lots that swap lot_ids leave no conflict. Each batch checks only its
    own keys, and the state per lot_id is two counters regardless of how many ids share it.
    """
    job = StreamJob("key_conflicts", spark, data_dir, store_dir, **pacing)
    deltas_df = _build_lot_deltas(
        job,
        INITIAL_KEYS,
        lot_id=F.col("lot_id"),
        sighted=F.col("record_id").isNotNull().cast("int"),
    )
    totals_df = deltas_df.groupBy("lot_id").agg(
        F.sum("sign").alias("holders"), F.expr("sum(sign * sighted) AS sighted")
    )
    job.run(totals_df, "update", partial(job.write, LOT_ID_HOLDERS))
    return read_live_key_conflicts(job.store)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Maintain failure and throttling counts per service over one-hour windows that slide every 15 minutes."""
    job = StreamJob("fetch_health", spark, data_dir, store_dir, **pacing)
    fetches_df = fetch_log(
        catalog=job.read(CATALOG_RESPONSES),
        detail=job.read(DETAIL_RESPONSES),
        geocode=job.read(GEOCODE_RESPONSES),
    )
    window_stats_df = (
        fetches_df.dropDuplicates(["source", "fetch_id"])
        .groupBy("source", F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_failed_fetch()).alias("failed"),
            F.count_if(F.col("http_status") == _HTTP_TOO_MANY_REQUESTS).alias(
                "throttled"
            ),
        )
        .selectExpr(
            "*", "window.start AS window_start", "failed / responses AS failure_rate"
        )
    )
    job.run(window_stats_df, "update", partial(job.write, FETCH_HEALTH))
    return read_latest_rows(job.store, FETCH_HEALTH)
