"""Extract the province list and resolve the user-supplied province filters of catalog runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import get_latest_per_key
from lotatlas.functions.text import trimmed
from lotatlas.sources.responses import RECENCY_COLUMNS, decode_province_lists

# An input that contains a hyphen and exceeds this many bytes is treated as a province id.
MAX_NAME_BYTES = 30


def province_entries(province_lists: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `decode_province_lists` output into one row per province, in list order, with `extra_columns` first."""
    return province_lists.select(
        *extra_columns, F.posexplode("provinces").alias("index", "entry")
    ).selectExpr(
        *extra_columns,
        "index + 1 AS position",
        "entry.id AS province_id",
        "entry.nama AS name",
        "coalesce(entry.code, '') AS code",
        "entry.fullCode AS full_code",
    )


def get_latest_provinces(responses: DataFrame) -> DataFrame:
    """Return the entries of the latest valid province response."""
    valid_responses = decode_province_lists(responses).filter(F.col("error").isNull())
    return province_entries(
        valid_responses.orderBy(*map(F.desc, RECENCY_COLUMNS)).limit(1)
    )


def resolve_provinces(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each run's province inputs to province ids using that run's latest province response.

    An input resolves if it is a case-insensitive substring of exactly one name. An exact match has no priority, so
    'Ondira' is ambiguous if 'Kepulauan Ondira' also exists; `candidates` then lists both.
    """
    latest = get_latest_per_key(
        decode_province_lists(responses.filter(F.col("run_id").isNotNull())),
        ["run_id"],
        RECENCY_COLUMNS,
    )
    joined = runs.select(
        "run_id", "started_at", F.col("provinces").alias("inputs")
    ).join(latest, "run_id", "left")
    inputs = joined.select(
        "run_id",
        "started_at",
        "provinces",
        F.posexplode("inputs").alias("index", "input"),
    )

    input_text = trimmed("input")
    is_id = (
        F.col("provinces").isNotNull()
        & input_text.contains("-")
        & (F.octet_length(input_text) > MAX_NAME_BYTES)
    )
    name_matches = F.filter(
        "provinces", lambda entry: F.upper(entry["nama"]).contains(F.upper(input_text))
    )
    matched = inputs.withColumn("found", F.when(is_id, None).otherwise(name_matches))
    match_count = F.array_size("found")
    outcome = (
        F.when(F.col("provinces").isNull(), "no_list")
        .when(is_id, "passthrough")
        .when(match_count == 0, "unmatched")
        .when(match_count == 1, "resolved")
        .otherwise("ambiguous")
    )
    return matched.select(
        "run_id",
        "started_at",
        (F.col("index") + 1).alias("position"),
        "input",
        outcome.alias("outcome"),
        F.when(is_id, input_text)
        .when(match_count == 1, F.get("found", 0)["id"])
        .alias("province_id"),
        match_count.cast("bigint").alias("matches"),
        F.array_join("found.nama", ", ").alias("candidates"),
    )
