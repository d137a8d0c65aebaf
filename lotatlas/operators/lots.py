"""Normalize and deduplicate catalog records for the `lots` table, and report merge changes and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import (
    key_conflicts,
    select_join_keys,
    get_latest_per_key,
    upsert,
)
from lotatlas.functions.columns import ColumnOrName
from lotatlas.functions.money import amount
from lotatlas.functions.text import null_to_empty
from lotatlas.sources.tables import LOTS

_TEXT_COLUMNS = [name for name, dtype in LOTS.types.items() if dtype == "string"]
_COMPARED_COLUMNS = [name for name in LOTS.columns if name not in ("id", "ingested_at")]


def normalize_lots(
    records: DataFrame, ingested_at: str, *extra_columns: str
) -> DataFrame:
    """Convert catalog records to the `lots` schema: parse amounts, fill null text with '' and null versions with 0."""
    normalized_columns = {
        **{name: null_to_empty(name) for name in _TEXT_COLUMNS if name != "id"},
        "reserve_price": amount("reserve_text"),
        "deposit": amount("deposit_text"),
        "lot_version": F.coalesce("lot_version", F.lit(0)),
        "ingested_at": F.col(ingested_at),
    }
    return records.withColumns(normalized_columns).select(*LOTS.columns, *extra_columns)


def get_last_arrived_records(feed: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the last record to arrive. Merges use arrival order, not version or timestamp."""
    return get_latest_per_key(feed, ["id"], ["record_id"])


def get_latest_details(details: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `columns` from the latest ingested detail per lot_id. The columns are projected before the shuffle."""
    projected = details.select("lot_id", "ingested_at", "id", *columns)
    return get_latest_per_key(projected, ["lot_id"], ["ingested_at", "id"]).drop(
        "ingested_at", "id"
    )


def lot_changes(stored: DataFrame, merged: DataFrame, feed: DataFrame) -> DataFrame:
    """Diff `merged` against `stored` for each id in `feed`, and count that id's distinct feed records."""
    record_counts = feed.groupBy("id").agg(
        F.count_distinct("record_id").alias("records")
    )
    old = stored.fillna("", _TEXT_COLUMNS).select(
        "id", F.struct(*_COMPARED_COLUMNS).alias("old")
    )
    changed = F.concat_ws(
        ",",
        *(
            F.when(F.col(name) != F.col(f"old.{name}"), name)
            for name in _COMPARED_COLUMNS
        ),
    )
    compared = (
        merged.join(record_counts, "id")
        .join(old, "id", "left")
        .withColumn("changed_columns", changed)
    )
    change_type = F.when(F.col("old").isNull(), "insert").when(
        F.col("changed_columns") != "", "update"
    )
    return compared.select(
        "id",
        change_type.otherwise("unchanged").alias("change"),
        "changed_columns",
        F.col("old.reserve_price").alias("old_price"),
        F.col("reserve_price").alias("new_price"),
        "records",
    )


def lot_id_conflicts(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Return duplicate lot_ids in `merged`, with the conflicting row ids and the id that has the lot_id in `stored`."""
    id_list = F.array_join(F.sort_array(F.collect_list("id")), ",")
    conflicting_rows = key_conflicts(merged, "lot_id", "id")
    conflicts = conflicting_rows.groupBy("lot_id").agg(
        F.count("*").alias("n"), id_list.alias("ids")
    )
    stored_ids = stored.groupBy("lot_id").agg(F.min("id").alias("stored_id"))
    return conflicts.join(stored_ids, "lot_id", "left")


def key_violations(
    stored: DataFrame, incoming: DataFrame, stored_is_sound: bool = False
) -> DataFrame:
    """Return the id and lot_id values that would violate uniqueness if `incoming` were upserted into `stored`.

    Each violation has the `key` column name, the duplicate `value`, the row count (`holders`), the `incoming` row
    count, and the minimum `stored_id` and `incoming_id`. Only key columns are read, and nothing needs to be written
    first. Set `stored_is_sound` if the stored keys are known to be unique: any violation must then involve an
    incoming row, so only incoming lot_ids are checked.
    """
    new = incoming.selectExpr("id", "lot_id", "true AS is_new")
    old = stored.selectExpr("id", "lot_id", "false AS is_new")
    if stored_is_sound:
        old = old.join(select_join_keys(new, ["lot_id"]), "lot_id", "left_semi")
    keys = upsert(old, new, LOTS.key).selectExpr(
        "id", "is_new", "stack(2, 'id', id, 'lot_id', lot_id) AS (key, value)"
    )
    key_counts = keys.groupBy("key", "value").agg(
        F.count("*").alias("holders"),
        F.count_if("is_new").alias("incoming"),
        F.min(F.when(~F.col("is_new"), F.col("id"))).alias("stored_id"),
        F.min(F.when(F.col("is_new"), F.col("id"))).alias("incoming_id"),
    )
    return key_counts.filter("holders > 1")


def stale_records(lots: DataFrame, feed: DataFrame) -> DataFrame:
    """Return records with a lower version than previously seen for their id, flagging those the merge would keep."""
    columns = ("id", "record_id", "lot_version")
    versions = feed.select(*columns).unionByName(
        lots.select("id", "lot_version"), allowMissingColumns=True
    )
    measures = {
        "highest_before": ordered.max_preceding("lot_version"),
        "next_record": ordered.following("record_id"),
    }
    history = ordered.scan(versions, ["id"], ["record_id"], measures, distinct=True)
    return history.filter("lot_version < highest_before").select(
        "record_id",
        "id",
        "lot_version",
        "highest_before",
        F.col("next_record").isNull().alias("survives"),
    )
