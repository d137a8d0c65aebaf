"""Parse free-text asset addresses, aggregate them by place and match near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import (
    top_n_per_key,
    get_latest_per_key,
    join_lookup_table,
    disable_broadcast,
)
from lotatlas.algorithms.similarity import find_most_similar_texts
from lotatlas.functions.addresses import parse_address, normalize_address
from lotatlas.functions.assets import first_address
from lotatlas.functions.geo import is_located
from lotatlas.functions.text import is_blank, simplified
from lotatlas.operators.properties import explode_assets
from lotatlas.workspace import stage

_PLACE_COLUMNS = ["village", "district", "city"]
# Arabic and Roman numerals distinguish neighbouring places, so a difference in them is never treated as a typo.
_NUMERAL = r"[0-9]+|\b[IVXL]+\b"
# A spelling must be at least this many times as frequent as another to replace it.
_MIN_MAJORITY_RATIO = 3


def _most_common_parts(
    places: DataFrame, key_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """Return the most frequent combination of `value_cols` in `places` for each combination of `key_cols`."""
    counts = (
        places.dropna(subset=[*key_cols, *value_cols])
        .groupBy(*key_cols, *value_cols)
        .agg(F.sum("count").alias("votes"))
    )
    most_common = top_n_per_key(counts, key_cols, [F.desc("votes"), *value_cols], 1)
    return most_common.select(
        *key_cols, *(F.col(name).alias(f"usual_{name}") for name in value_cols)
    )


def _find_misspellings(places: DataFrame) -> DataFrame:
    """Find places that match a much more frequent place with one letter deleted, with the correction in `meant`.

    The single-character deletions of each spelling serve as join keys, which avoids pairwise comparison.
    """
    counts = (
        places.dropna(subset=_PLACE_COLUMNS)
        .groupBy(*_PLACE_COLUMNS)
        .agg(F.sum("count").alias("votes"))
    )
    counts = counts.withColumn("spelling", F.concat_ws(",", *_PLACE_COLUMNS))
    deletions = F.expr(
        "explode(transform(sequence(1, length(spelling)), n -> overlay(spelling, '', n, 1)))"
    )
    candidates = counts.select(
        deletions.alias("spelling"), F.struct("votes", *_PLACE_COLUMNS).alias("meant")
    )
    matches = counts.join(
        disable_broadcast(get_latest_per_key(candidates, ["spelling"], ["meant"])),
        "spelling",
    )
    correction = F.concat_ws(",", *(f"meant.{name}" for name in _PLACE_COLUMNS))
    numerals, corrected_numerals = (
        F.regexp_extract_all(spelling, F.lit(_NUMERAL), 0)
        for spelling in ("spelling", correction)
    )
    meets_min_ratio = F.col("meant.votes") >= _MIN_MAJORITY_RATIO * F.col("votes")
    return matches.filter(meets_min_ratio & (numerals == corrected_numerals)).select(
        *_PLACE_COLUMNS, "meant"
    )


def split_addresses(details: DataFrame) -> DataFrame:
    """Return one row per asset that has an address, with the address parsed into components.

    A missing city or district is imputed from other addresses in the same village, and names with a missing
    letter are corrected. The `repaired` column flags the rows that were changed.
    """
    df = (
        explode_assets(details, "alamat")
        .withColumn("address", F.col("asset.alamat"))
        .filter(~is_blank("address"))
    )
    df = df.withColumn("normal", normalize_address("address")).withColumns(
        parse_address("normal")
    )
    parsed = stage(df.drop("asset", "normal"), "addresses")

    places = stage(parsed.groupBy("city_kind", *_PLACE_COLUMNS).count(), "places")
    df = join_lookup_table(
        parsed, stage(_find_misspellings(places), "misspelt"), _PLACE_COLUMNS
    )
    df = join_lookup_table(
        df,
        _most_common_parts(places, ["village", "district"], ["city_kind", "city"]),
        ["village", "district"],
    )
    df = join_lookup_table(
        df,
        _most_common_parts(places, ["village", "city"], ["district"]),
        ["village", "city"],
    )
    corrected_cols = {
        "village": F.coalesce("meant.village", "village"),
        "district": F.coalesce("meant.district", "district", "usual_district"),
        "city_kind": F.coalesce("city_kind", "usual_city_kind"),
        "city": F.coalesce("meant.city", "city", "usual_city"),
    }
    is_repaired = F.array(*corrected_cols) != F.array(*corrected_cols.values())
    return df.withColumns({**corrected_cols, "repaired": is_repaired}).select(
        *parsed.columns, "repaired"
    )


def place_counts(addresses: DataFrame) -> DataFrame:
    """Count the distinct lots in the output of `split_addresses` at city, district and village level."""
    unpivot_expr = (
        "stack(3, 'city', NULL, NULL, true, 'district', district, NULL, district IS NOT NULL, "
        "'village', district, village, village IS NOT NULL) AS (level, district, village, is_named)"
    )
    unpivoted = addresses.filter(F.col("city").isNotNull()).selectExpr(
        "lot_id", "city_kind", "city", unpivot_expr
    )
    by_place = unpivoted.filter("is_named").groupBy(
        "level", "city_kind", "city", "district", "village"
    )
    return by_place.agg(F.count_distinct("lot_id").alias("lots"))


def similar_addresses(
    details: DataFrame, threshold: float, exact: bool = False
) -> DataFrame:
    """Fuzzy-match addresses without coordinates to geocoded addresses, returning each match and its coordinates."""
    coordinates = F.when(is_located(), F.struct("latitude", "longitude")).alias("place")
    df = details.select(
        first_address().alias("address"),
        is_located().alias("known"),
        coordinates,
        "ingested_at",
        "id",
    )
    addresses = get_latest_per_key(df, ["address"], ["known", "ingested_at", "id"])
    addresses = stage(addresses.withColumn("text", simplified("address")), "addresses")
    unlocated = addresses.filter("NOT known").select("text", "address")
    located = addresses.filter("known")
    lookup = get_latest_per_key(located, ["text"], ["ingested_at", "id"])
    lookup = lookup.selectExpr(
        "text AS known_text", "address AS known_address", "place"
    )
    matches = join_lookup_table(
        find_most_similar_texts(unlocated, located, threshold, exact),
        lookup,
        ["known_text"],
        "inner",
    )
    return join_lookup_table(unlocated, matches, ["text"], "inner").select(
        "address", "known_address", "similarity", "place.*"
    )
