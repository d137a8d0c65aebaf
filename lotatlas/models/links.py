"""Record linkage between crawled listings and catalog lots: by lot code where available, otherwise by a model."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import (
    top_n_per_key,
    join_lookup_table,
    disable_broadcast,
)
from lotatlas.functions.dates import parse_leading_date
from lotatlas.functions.money import listed_price
from lotatlas.functions.text import canonicalize, empty_to_null, simplified
from lotatlas.models.regression import fit_linear
from lotatlas.workspace import stage

_COMPARED_FIELDS = ("title", "price", "deposit", "deposit_day", "closes_at", "office")
# A single matching field, such as a round price, can be a coincidence. Two may be enough to identify a lot.
_MIN_MATCHING_FIELDS = 2
_MIN_SCORE = 0.5


def _lot_fields(lots_df: DataFrame) -> DataFrame:
    end_minute = F.regexp_extract(
        "ends_at", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}", 0
    )
    return lots_df.select(
        "lot_id",
        empty_to_null(simplified("title")).alias("title"),
        F.when(F.col("reserve_price") > 0, F.col("reserve_price")).alias("price"),
        F.when(F.col("deposit") > 0, F.col("deposit")).alias("deposit"),
        parse_leading_date("deposit_deadline").alias("deposit_day"),
        end_minute.try_cast("timestamp_ntz").alias("closes_at"),
        empty_to_null(canonicalize("office_name")).alias("office"),
    )


def _listing_fields(listings_df: DataFrame) -> DataFrame:
    return listings_df.select(
        F.col("id").alias("listing_id"),
        empty_to_null(canonicalize("auction_code")).alias("code"),
        empty_to_null(simplified("title")).alias("title"),
        listed_price("price").alias("price"),
        listed_price("collateral").alias("deposit"),
        F.col("collateral_deadline").alias("deposit_day"),
        F.col("auction_deadline").alias("closes_at"),
        empty_to_null(canonicalize("auction_by")).alias("office"),
    )


def _lots_by_code(lots_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return the codes that map to exactly one lot, with that lot's ID as `true_lot_id`."""
    codes_df = details_df.select("lot_id", canonicalize("lot_code").alias("code")).join(
        lots_df, "lot_id", "left_semi"
    )
    id_range_df = codes_df.groupBy("code").agg(
        F.min("lot_id").alias("true_lot_id"), F.max("lot_id").alias("last")
    )
    return id_range_df.filter("true_lot_id = last").drop("last")


def _with_blocking_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Return `id_col` with one blocking key per combination of at least `_MIN_MATCHING_FIELDS` non-null fields."""
    sizes = range(_MIN_MATCHING_FIELDS, len(_COMPARED_FIELDS) + 1)
    subsets = [
        subset for size in sizes for subset in combinations(_COMPARED_FIELDS, size)
    ]
    key_exprs = (
        f"IF({' OR '.join(f'{name} IS NULL' for name in subset)}, NULL, xxhash64({index}, {', '.join(subset)}))"
        for index, subset in enumerate(subsets)
    )
    return df.selectExpr(
        id_col, f"explode(array({', '.join(key_exprs)})) AS block"
    ).dropna(subset="block")


def _candidates(listings_df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Generate candidate pairs (listing_id, lot, rivals), picking one lot for each blocking key a listing matches.

    `lot` is the hashed lot ID, and `rivals` counts the other lots in the smallest block that produced the pair.
    Keeping one representative per block avoids expanding blocks into all pairs. No match is lost: a lot that
    matches on more fields than the rest of its block also has a more specific block, and one that does not is
    indistinguishable from the others.
    """
    blocks_df = _with_blocking_keys(
        lots_df.withColumn("lot", F.xxhash64("lot_id")), "lot"
    )
    blocks_df = blocks_df.groupBy("block").agg(
        F.min("lot").alias("lot"), (F.count("*") - 1).alias("rivals")
    )
    matched_df = join_lookup_table(
        _with_blocking_keys(listings_df, "listing_id"),
        disable_broadcast(blocks_df),
        ["block"],
        "inner",
    )
    return matched_df.groupBy("listing_id", "lot").agg(F.min("rivals").alias("rivals"))


def _evidence() -> list[Column]:
    """Return a match and a mismatch indicator for each field. Both are null if either value is missing."""
    return [
        feature for name in _COMPARED_FIELDS for feature in (F.col(name), ~F.col(name))
    ]


def link_listings(
    listings_df: DataFrame, lots_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Link each listing to its most probable lot and return the match `score`, provided it exceeds `_MIN_SCORE`.

    Listings whose code identifies a lot are used to train a logistic regression on per-field matches. Those whose
    code starts with a digit are held out. Codes, IDs and URLs are never used as features.
    """
    labeled_df = join_lookup_table(
        _listing_fields(listings_df), _lots_by_code(lots_df, details_df), ["code"]
    )
    labeled_df = stage(
        labeled_df.withColumn(
            "held_out", F.coalesce(F.col("code").rlike("^[0-9]"), F.lit(False))
        ),
        "listings",
    )
    lots_df = stage(_lot_fields(lots_df), "lots")
    pairs_df = (
        _candidates(labeled_df, lots_df)
        .join(lots_df.withColumn("lot", F.xxhash64("lot_id")).alias("b"), "lot")
        .join(labeled_df.alias("a"), "listing_id")
        .selectExpr(
            "listing_id",
            "lot_id",
            "rivals",
            "IF(held_out, NULL, lot_id = true_lot_id) AS is_match",
            *(f"a.{name} = b.{name} AS {name}" for name in _COMPARED_FIELDS),
        )
    )
    pairs_df = stage(pairs_df, "pairs")
    # There are at most 2 * 3**6 distinct examples, so pre-aggregating them makes solver iterations cheap.
    train_df = (
        pairs_df.filter("is_match IS NOT NULL AND rivals = 0")
        .groupBy("is_match", *_COMPARED_FIELDS)
        .count()
    )
    probability = fit_linear(
        stage(train_df, "examples"),
        _evidence(),
        F.col("is_match"),
        binary=True,
        copies="count",
    )
    match_count = F.size(
        F.filter(F.array(*_COMPARED_FIELDS), lambda is_equal: is_equal)
    )
    scored_df = pairs_df.withColumns(
        {
            "linked_lot_id": F.col("lot_id"),
            "chance": probability,
            "agreements": match_count,
        }
    )
    best_df = top_n_per_key(
        scored_df,
        ["listing_id"],
        [F.desc("chance"), F.desc("agreements"), "rivals", "lot_id"],
        1,
    )
    links_df = best_df.withColumn("score", F.expr("chance / (rivals + 1)")).filter(
        F.col("score") > _MIN_SCORE
    )
    result_df = labeled_df.join(links_df, "listing_id", "left")
    return result_df.select(
        "listing_id", "held_out", "true_lot_id", "linked_lot_id", "score"
    )


def link_quality(links_df: DataFrame) -> DataFrame:
    """Count the correctly linked, incorrectly linked and unlinked held-out listings that have a ground-truth lot."""
    return links_df.filter("held_out AND true_lot_id IS NOT NULL").selectExpr(
        "count(*) AS held_out_listings",
        "count_if(linked_lot_id = true_lot_id) AS right_links",
        "count_if(linked_lot_id <> true_lot_id) AS wrong_links",
        "count_if(linked_lot_id IS NULL) AS unlinked",
    )
