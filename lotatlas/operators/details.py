"""Steps of a detail run: select the lots to fetch, flatten their responses and geocode them within the budget.

A worklist has the columns `requested_lot_id` and `listed_at` (the lot's ingested_at). They are renamed
because a document is stored under its own lot_id, which may differ from the requested one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import (
    top_n_per_key,
    get_latest_per_key,
    join_lookup_table,
)
from lotatlas.functions.assets import encode_assets
from lotatlas.functions.dates import descending_time_key, timestamp_ntz_literal
from lotatlas.functions.geo import is_located
from lotatlas.functions.text import is_blank, null_to_empty
from lotatlas.sources.payloads import ORGANIZER_COLUMNS, SELLER_COLUMNS
from lotatlas.sources.responses import DOCUMENT_PATHS, RECENCY_COLUMNS
from lotatlas.sources.tables import LOT_DETAILS
from lotatlas.workspace import stage

_WORKLIST_ORDER = ("age", "requested_lot_id")
# A top-k merges k rows from every partition in a single task, so larger budgets use row numbering instead.
_LARGEST_TOP_K = 10_000


def full_worklist(lots: DataFrame) -> DataFrame:
    """Build a worklist of all lots. Runs process it by ascending `age` and `requested_lot_id`, i.e. newest first."""
    renamed = lots.selectExpr("lot_id AS requested_lot_id", "ingested_at AS listed_at")
    return renamed.withColumn("age", descending_time_key("listed_at"))


def filter_pending(worklist: DataFrame, details: DataFrame) -> DataFrame:
    """Keep the worklist rows whose lot has no detail yet. Details stored without coordinates are not retried."""
    existing_ids = details.select(F.col("lot_id").alias("requested_lot_id")).distinct()
    return worklist.join(existing_ids, "requested_lot_id", "left_anti")


def outdated_lots(feed: DataFrame, lots: DataFrame, details: DataFrame) -> DataFrame:
    """Return the lots whose highest version first appeared in `feed` or `lots` after their latest detail was stored.

    Rows are numbered by that time, `changed_at`, so the lot that has been outdated longest comes first.
    """
    versions = feed.dropna(subset="lot_version").select(
        "lot_id", "lot_version", F.col("seen_at").alias("changed_at")
    )
    versions = versions.union(lots.select("lot_id", "lot_version", "ingested_at"))
    latest_changes = top_n_per_key(
        versions, ["lot_id"], [F.desc("lot_version"), "changed_at"], 1
    ).drop("position")
    last_ingested = details.groupBy("lot_id").agg(
        F.max("ingested_at").alias("detail_ingested_at")
    )
    outdated = stage(
        latest_changes.join(last_ingested, "lot_id").filter(
            "changed_at > detail_ingested_at"
        ),
        "outdated",
    )
    return ordered.scan(
        outdated, [], ["changed_at", "lot_id"], {"position": ordered.position()}
    )


def with_worklist_positions(worklist: DataFrame) -> DataFrame:
    """Convert a worklist to the fetcher's input schema: lot_id, ingested_at and a 1-based `position`."""
    numbered = ordered.scan(
        stage(worklist, "worklist"),
        [],
        _WORKLIST_ORDER,
        {"position": ordered.position()},
    )
    return numbered.selectExpr(
        "requested_lot_id AS lot_id", "listed_at AS ingested_at", "position"
    )


def lookup_details(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join `worklist` to the latest response for each lot. `responses` may be raw or decoded."""
    return worklist.join(
        get_latest_per_key(responses, ["requested_lot_id"], RECENCY_COLUMNS),
        "requested_lot_id",
        "left",
    )


def flatten_details(documents: DataFrame) -> DataFrame:
    """Normalize the columns of `detail_documents` for storage and add the `address` to geocode.

    The address is the first asset's, even if empty, and falls back to the document's location when null. Fields
    that duplicate the catalog are dropped. All derived columns are null for rows with an `error`.
    """
    normalized_cols = {
        **{
            name: null_to_empty(name)
            for name in (
                "lot_code",
                *SELLER_COLUMNS.values(),
                *ORGANIZER_COLUMNS.values(),
            )
        },
        "view_count": F.coalesce("view_count", F.lit(0)),
        "assets_json": encode_assets("assets", "has_content"),
        "address": F.coalesce(F.get("assets", 0)["alamat"], "location_name"),
    }
    is_valid = F.col("error").isNull()
    flattened = documents.withColumns(
        {name: F.when(is_valid, value) for name, value in normalized_cols.items()}
    )
    return flattened.drop(
        *(name for name in DOCUMENT_PATHS if name not in LOT_DETAILS.columns)
    )


def enrich_coordinates(documents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Add coordinates from `geocodes` to flattened `documents` by exact address match. Unmatched rows get nulls."""
    hits = geocodes.filter(is_located() & ~is_blank("address")).select(
        "address", "latitude", "longitude"
    )
    return join_lookup_table(documents, hits, ["address"])


def apply_budget(attempts: DataFrame, remaining_budget: int | None) -> DataFrame:
    """Keep the coordinates of only the first `remaining_budget` hits in an enriched worklist. None means no limit.

    Misses are free, and a repeated address is charged each time. Only the sort key of the last charged hit is
    computed, so the worklist itself is neither sorted nor shuffled.
    """
    if remaining_budget is None:
        return attempts
    hits = attempts.filter(is_located()).select(*_WORKLIST_ORDER)
    if remaining_budget <= _LARGEST_TOP_K:
        charged_hits = hits.orderBy(*_WORKLIST_ORDER).limit(remaining_budget)
    else:
        charged_hits = ordered.scan(
            hits, [], _WORKLIST_ORDER, {"hit": ordered.position()}
        ).filter(F.col("hit") <= remaining_budget)
    sort_key = F.struct(*_WORKLIST_ORDER)
    is_within_budget = sort_key <= charged_hits.agg(F.max(sort_key)).scalar()
    return attempts.withColumns(
        {
            name: F.when(is_within_budget, F.col(name))
            for name in ("latitude", "longitude")
        }
    )


def _is_saved() -> Column:
    return F.col("id").isNotNull()


def get_details_to_save(outcomes: DataFrame, run_at: datetime) -> DataFrame:
    """Return the rows to write to `lot_details`, deduplicated by id to the last document in worklist order."""
    deduplicated = top_n_per_key(
        outcomes.filter(_is_saved()),
        ["id"],
        [F.desc(name) for name in _WORKLIST_ORDER],
        1,
    )
    return LOT_DETAILS.conform(
        deduplicated.withColumn("ingested_at", timestamp_ntz_literal(run_at))
    )


def run_metrics() -> list[Column]:
    """Return aggregate expressions over outcomes: the `worklist` size and `saved`, `failed` and `geocoded` counts."""
    return [
        F.count("*").alias("worklist"),
        F.count_if(_is_saved()).alias("saved"),
        F.count_if(~_is_saved()).alias("failed"),
        F.count_if(is_located()).alias("geocoded"),
    ]


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Aggregate `run_metrics` into one row. Jobs that write the outcomes use observed metrics instead."""
    return outcomes.agg(*run_metrics())


def summarise_store_changes(updates: DataFrame, details: DataFrame) -> DataFrame:
    """Count, in one row, the ids that upserting `updates` into `details` would insert or clear the coordinates of."""
    existing = details.select("id", is_located().alias("was_located"))
    return updates.join(existing, "id", "left").agg(
        F.count_if(F.col("was_located").isNull()).alias("inserted"),
        F.count_if(F.col("was_located") & ~is_located()).alias("erased"),
    )


def explain_outcomes(
    attempts: DataFrame, used_budget: int, remaining_budget: int | None
) -> DataFrame:
    """Return the position of each enriched worklist row, the budget used before it and its outcome."""
    projected = attempts.select(
        *_WORKLIST_ORDER, "response_id", "error", "address", is_located().alias("hit")
    )
    measures = {
        "position": ordered.position(),
        "earlier_hits": ordered.sum_preceding(F.col("hit").cast("int")),
    }
    scanned = ordered.scan(stage(projected, "attempts"), [], _WORKLIST_ORDER, measures)
    used_before = F.least("earlier_hits", F.lit(remaining_budget)) + used_budget
    outcome = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(is_blank("address"), "no_address")
        .when(F.col("earlier_hits") >= F.lit(remaining_budget), "over_budget")
        .when(F.col("hit"), "geocoded")
        .otherwise("miss")
    )
    return scanned.select(
        F.col("requested_lot_id").alias("lot_id"),
        "position",
        "address",
        used_before.alias("used_before"),
        outcome.alias("outcome"),
    )
