"""Process geocoder responses, track the monthly budget and backfill missing coordinates within it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import get_latest_per_key, join_lookup_table
from lotatlas.functions.assets import first_address
from lotatlas.functions.dates import format_year_month
from lotatlas.functions.geo import distance_m, is_located, is_valid_coordinate
from lotatlas.functions.text import is_blank, simplified
from lotatlas.sources.responses import RECENCY_COLUMNS
from lotatlas.workspace import stage

# Maximum number of billable geocoder hits per month.
MONTHLY_BUDGET = 1000


def _coordinates() -> Column:
    return F.struct("latitude", "longitude")


def get_latest_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return the latest geocoder response for each address. A later miss supersedes an earlier hit."""
    return get_latest_per_key(geocodes, ["address"], RECENCY_COLUMNS)


def lookup_table(geocodes: DataFrame) -> DataFrame:
    """Return the latest outcome, coordinates and fetch time for each address, with its number of `responses`."""
    columns = ("outcome", "latitude", "longitude", "fetched_at")
    deduplicated = geocodes.select("address", "response_id", *columns).distinct()
    latest = F.max_by(F.struct(*columns), F.struct(*RECENCY_COLUMNS)).alias("newest")
    per_address = deduplicated.groupBy("address").agg(
        latest, F.count("*").alias("responses")
    )
    return per_address.select("address", "newest.*", "responses")


def get_monthly_usage(ledger: DataFrame, month: str) -> int:
    """Return the number of hits charged to `month` (yyyy-MM) so far."""
    return (
        ledger.filter(F.col("usage_month") == month).agg(F.sum("used")).first()[0] or 0
    )


def add_charges(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """Add `charges` to the monthly totals in `ledger`. Both have the same schema, and new months start at 0."""
    return (
        ledger.unionByName(charges)
        .groupBy("usage_month")
        .agg(F.sum("used").alias("used"))
    )


def count_repeated_hits(geocodes: DataFrame) -> DataFrame:
    """Count the hits per month and how many were `repeats` for an address that already had a hit."""
    hits = geocodes.filter(is_located()).select(
        "address", "response_id", format_year_month("fetched_at").alias("usage_month")
    )
    monthly_hits = (
        hits.distinct()
        .groupBy("address", "usage_month")
        .agg(F.count("*").alias("hits"))
    )
    # At this point there is one row per address and month.
    is_first_month = F.col("usage_month") == F.min("usage_month").over(
        Window.partitionBy("address")
    )
    by_month = monthly_hits.withColumn(
        "repeats", F.col("hits") - is_first_month.cast("int")
    ).groupBy("usage_month")
    totals = by_month.agg(
        F.sum("hits").alias("hits"), F.sum("repeats").alias("repeats")
    )
    return totals.withColumn("repeat_share", F.col("repeats") / F.col("hits"))


def _details_missing_coordinates(
    details: DataFrame, lots: DataFrame, how: str
) -> DataFrame:
    """Return id, lot_id and the map display address of details that have an address but lack a coordinate."""
    unlocated = details.filter(~is_located()).select(
        "id", "lot_id", first_address().alias("address")
    )
    joined = join_lookup_table(
        unlocated, lots.select("lot_id", "location_name"), ["lot_id"], how
    )
    with_address = joined.select(
        "id", "lot_id", F.coalesce("address", "location_name").alias("address")
    )
    return with_address.filter(~is_blank("address"))


def reusable_coordinates(
    details: DataFrame, lots: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return (id, `found` coordinates, source) for details without coordinates whose address ever had a hit.

    The source is 'exact', or 'simplified' if the address only matches after normalization.
    """
    hits = geocodes.filter(is_located()).select(
        "address", *RECENCY_COLUMNS, _coordinates().alias("exact")
    )
    hits = stage(get_latest_geocodes(hits), "hits")
    normalized_hits = hits.withColumn("simple", simplified("address")).filter(
        "simple <> ''"
    )
    normalized_hits = get_latest_per_key(
        normalized_hits, ["simple"], RECENCY_COLUMNS
    ).select("simple", F.col("exact").alias("simplified"))

    joined = join_lookup_table(
        _details_missing_coordinates(details, lots, "left"),
        hits.select("address", "exact"),
        ["address"],
    )
    joined = join_lookup_table(
        joined.withColumn("simple", simplified("address")), normalized_hits, ["simple"]
    )
    source = F.when(F.col("exact").isNotNull(), "exact").otherwise("simplified")
    matches = joined.select(
        "id", F.coalesce("exact", "simplified").alias("found"), source.alias("source")
    )
    return matches.filter(F.col("found").isNotNull())


def backfilled(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Backfill `details` with the `matches` from `reusable_coordinates` and add each row's coordinate `source`."""
    return details.join(matches, "id", "left").withColumns(
        {
            "source": F.coalesce(
                "source", F.when(is_located(), "stored").otherwise("none")
            ),
            "latitude": F.coalesce("found.latitude", "latitude"),
            "longitude": F.coalesce("found.longitude", "longitude"),
        }
    )


def request_queue(
    details: DataFrame, lots: DataFrame, geocodes: DataFrame, batch_size: int
) -> DataFrame:
    """Queue the addresses that never had a hit in monthly batches, prioritizing those that cover the most lots."""
    lot_counts = (
        _details_missing_coordinates(details, lots, "inner")
        .groupBy("address")
        .agg(F.count_distinct("lot_id").alias("lots"))
    )
    attempts = geocodes.select(
        "address", "response_id", is_located().alias("hit")
    ).distinct()
    attempt_counts = attempts.groupBy("address").agg(
        F.count("*").alias("attempts"), F.count_if("hit").alias("hits")
    )
    unresolved = (
        lot_counts.join(attempt_counts, "address", "left")
        .fillna(0, ["attempts", "hits"])
        .filter("hits = 0")
    )
    unresolved = stage(
        unresolved.withColumn("fewer_lots", -F.col("lots")), "unanswered"
    )
    queue = ordered.scan(
        unresolved,
        [],
        ["fewer_lots", "attempts", "address"],
        {"position": ordered.position()},
    )
    batch = F.ceil(F.col("position") / batch_size)
    return queue.select("address", "lots", "attempts", "position", batch.alias("batch"))


def position_jumps(geocodes: DataFrame, min_distance_m: float) -> DataFrame:
    """Return the hits that are more than `min_distance_m` from the previous hit for the same address."""
    hits = stage(
        geocodes.filter(is_valid_coordinate()).select(
            "address", *RECENCY_COLUMNS, "latitude", "longitude"
        ),
        "hits",
    )
    previous_hit = ordered.previous(F.struct("response_id", "latitude", "longitude"))
    with_previous = ordered.scan(
        hits, ["address"], RECENCY_COLUMNS, {"earlier": previous_hit}, distinct=True
    )
    return with_previous.select(
        "response_id",
        "address",
        F.col("earlier.response_id").alias("previous_response_id"),
        distance_m(
            "earlier.latitude", "earlier.longitude", "latitude", "longitude"
        ).alias("moved_m"),
    ).filter(F.col("moved_m") > min_distance_m)
