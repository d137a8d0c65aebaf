"""Helpers to normalize and deduplicate input documents, and to join per-document results back to them."""

from __future__ import annotations

import json
from collections.abc import Sequence
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.algorithms.bloom import maybe_wanted, filter_definite_non_matches
from lotatlas.algorithms.keyed import disable_broadcast
from lotatlas.functions.columns import ColumnOrName
from lotatlas.llm.salting import is_broadcastable
from lotatlas.workspace import spread

# Maximum in-memory size of broadcast results. Broadcasting them avoids shuffling the document text.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 48
# DataFrames returned by `deduplicate_by_key`, whose `doc_id` values are known to be unique.
_with_unique_ids: WeakSet[DataFrame] = WeakSet()


def _greatest_per_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    duplicate_keys = rows.select(key).groupBy(key).count().filter("count > 1")
    if duplicate_keys.isEmpty():
        return rows
    bloom_args = (
        rows.select(key, content, F.struct("*").alias("row")),
        duplicate_keys,
        key,
        duplicate_keys.count(),
    )
    max_row = F.max_by("row", F.struct(content, F.to_json("row"))).alias("row")
    deduplicated = maybe_wanted(*bloom_args).groupBy(key).agg(max_row)
    return (
        filter_definite_non_matches(*bloom_args)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null `key`, keeping the row with the greatest `content`.

    All keys are shuffled, but full rows only if they pass a Bloom filter of the duplicate keys. Results deduplicated
    by `doc_id` are not checked again, so a function that uses the same documents twice should deduplicate them first.
    """
    if key == "doc_id" and rows in _with_unique_ids:
        return rows
    deduplicated = _greatest_per_key(rows.filter(F.col(key).isNotNull()), key, content)
    if key == "doc_id":
        _with_unique_ids.add(deduplicated)
    return deduplicated


def select_doc_columns(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` (including `doc_id` and `text`), deduplicate, and ensure enough partitions for all cores."""
    selected = docs.select(*columns)
    return spread(
        selected if docs in _with_unique_ids else deduplicate_by_key(selected)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return the non-null `doc_id` and `text` of each document, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return select_doc_columns(
        docs, F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal `rows`. Unlike `createDataFrame`, this starts no Python workers."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    records_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), f"array<struct<{schema}>>"))
    )


def total(rows: DataFrame, value: Column) -> int:
    """Return the sum of `value`, or 0 if there are no rows."""
    return rows.agg(F.sum(value)).first()[0] or 0


def join_with_auto_broadcast(
    rows: DataFrame,
    results: DataFrame,
    how: str = "left",
    key: str = "doc_id",
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Join wide `rows` to staged `results`, broadcasting `results` only if its measured size is small enough.

    `extra_bytes` is the per-row size of any strings and arrays in `results`. These can compress so well that file
    size is not a reliable estimate of memory use.
    """
    can_broadcast = is_broadcastable(results) and (
        extra_bytes is None
        or total(results, _ROW_BYTES + extra_bytes) <= BROADCAST_BYTES
    )
    return rows.join(
        F.broadcast(results) if can_broadcast else disable_broadcast(results), key, how
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `doc_id` is not in `rejected`, preserving their original columns."""
    packed = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    return join_with_auto_broadcast(
        packed, rejected.select("doc_id"), "left_anti"
    ).select("row.*")
