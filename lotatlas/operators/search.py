"""Map search operators for a single search or a batch of saved searches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import (
    top_n_per_key,
    join_lookup_table,
    disable_broadcast,
)
from lotatlas.functions.assets import first_address
from lotatlas.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    is_located,
    is_valid_coordinate,
)
from lotatlas.functions.money import rupiah_label
from lotatlas.functions.text import contains_any, empty_to_null
from lotatlas.workspace import get_shuffle_partitions, stage

POINT_COLUMNS = ("lot_id", "title", "reserve_price", "status", "address", "lat", "lng")
# Keyword filters available on the map: land, house and shop-house.
KEYWORDS = ("tanah", "rumah", "ruko")
_PRICE_ORDER = ("reserve_price", "lot_id", "detail_id")
_AREA_COLUMNS = ["province", "city"]
_MAX_UNROLLED_KEYWORDS = 16
_BROADCAST_SEARCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Search:
    """Filters for a single search. None and empty values disable a filter; a price bound of 0 still applies."""

    keywords: Sequence[str] = ()
    min_price: int | None = None
    max_price: int | None = None
    province: str | None = None
    city: str | None = None


def filter_geolocated(details: DataFrame) -> DataFrame:
    """Return the details that have both a latitude and a longitude."""
    return details.filter(is_located())


def filter_keywords(lots: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Filter lot titles by case-insensitive substring match on any of `keywords`. Return all lots if none are given."""
    return lots.filter(contains_any("title", keywords)) if keywords else lots


def filter_price(
    lots: DataFrame, min_price: int | None, max_price: int | None
) -> DataFrame:
    """Filter lots by reserve price. Both bounds are optional and inclusive."""
    if min_price is not None:
        lots = lots.filter(F.col("reserve_price") >= min_price)
    return (
        lots if max_price is None else lots.filter(F.col("reserve_price") <= max_price)
    )


def filter_seller_location(
    details: DataFrame, province: str | None, city: str | None
) -> DataFrame:
    """Filter details by exact match on the seller's province and city. Both are optional."""
    if province:
        details = details.filter(F.col("seller_province") == province)
    return details.filter(F.col("seller_city") == city) if city else details


def map_points(lots: DataFrame, details: DataFrame, *of_lot: str) -> DataFrame:
    """Return one map point per geolocated detail, keyed by `detail_id`. A lot with two details yields two points.

    The address comes from the first asset and falls back to the lot's location. `of_lot` lists extra lot columns
    to append.
    """
    geolocated = filter_geolocated(details).select(
        "lot_id",
        F.col("id").alias("detail_id"),
        first_address().alias("address"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
    )
    joined = geolocated.join(lots, "lot_id").withColumn(
        "address", F.coalesce("address", "location_name")
    )
    return joined.select("detail_id", *POINT_COLUMNS, *of_lot)


def point_changes(old_points: DataFrame, new_points: DataFrame) -> DataFrame:
    """Diff two snapshots of `map_points` and return the 'added', 'removed' and 'changed' points.

    Both inputs must include the lot's `id`. Each row holds the new values (the old ones for a removed point) and
    lists its `changed_columns`.
    """
    old, new = (
        points.select("id", "detail_id", F.struct(*POINT_COLUMNS).alias(name))
        for points, name in ((old_points, "old"), (new_points, "new"))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = (
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in POINT_COLUMNS
    )
    diff = old.join(new, ["id", "detail_id"], "full").select(
        "id",
        "detail_id",
        change_type.alias("change"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns))
        .otherwise("")
        .alias("changed_columns"),
        *(F.coalesce("new", "old")[name].alias(name) for name in POINT_COLUMNS),
    )
    return diff.filter("change <> 'changed' OR changed_columns <> ''")


def search_points(lots: DataFrame, details: DataFrame, criteria: Search) -> DataFrame:
    """Return the `map_points` that match `criteria`. Both inputs are filtered at the scan, before the join."""
    lots = filter_price(
        filter_keywords(lots, criteria.keywords), criteria.min_price, criteria.max_price
    )
    return map_points(
        lots, filter_seller_location(details, criteria.province, criteria.city)
    )


def points_within_radius(
    lots: DataFrame, details: DataFrame, lat: float, lng: float, radius_m: float
) -> DataFrame:
    """Return the `map_points` within `radius_m` of (`lat`, `lng`), with their `distance_m`.

    A latitude range filter is pushed down to the Parquet scan; the exact distance check runs on the remaining rows.
    """
    lat_delta = math.degrees(radius_m / EARTH_RADIUS_M) + 1e-9
    candidates = details.filter(
        is_valid_coordinate()
        & F.col("latitude").between(lat - lat_delta, lat + lat_delta)
    )
    in_radius = candidates.filter(
        distance_m(F.lit(lat), F.lit(lng), "latitude", "longitude") <= radius_m
    )
    return map_points(lots, in_radius).withColumn(
        "distance_m", distance_m(F.lit(lat), F.lit(lng), "lat", "lng")
    )


def cheapest_points(points: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` cheapest points, for clients that cannot render the full result."""
    return points.orderBy(*_PRICE_ORDER).limit(limit)


def label_points(
    points: DataFrame, link_prefix: str, separator: str = "."
) -> DataFrame:
    """Build the pop-up labels and link for each point."""
    return points.select(
        "detail_id",
        "lot_id",
        "title",
        F.coalesce(empty_to_null("status"), F.lit("UNKNOWN")).alias("status_label"),
        F.coalesce(empty_to_null("address"), F.lit("No Address")).alias(
            "address_label"
        ),
        F.concat(F.lit(link_prefix), "lot_id").alias("link"),
        rupiah_label("reserve_price", separator).alias("price_label"),
    )


def seller_facets(details: DataFrame) -> DataFrame:
    """Return the distinct seller provinces and cities, numbered in sort order within each `facet`."""
    unpivoted = details.selectExpr(
        "stack(2, 'province', seller_province, 'city', seller_city) AS (facet, value)"
    )
    facet_values = stage(unpivoted.filter("value <> ''").distinct(), "facets")
    return ordered.scan(
        facet_values, ["facet"], ["value"], {"position": ordered.position()}
    )


def _explode_area_keys(listings: DataFrame) -> DataFrame:
    """Explode each listing into every (`province`, `city`) join key that can match it, with '' as the wildcard.

    This yields at most four rows per listing and turns search matching into an equi-join.
    """
    for name in _AREA_COLUMNS:
        area = F.col(f"seller_{name}")
        listings = listings.withColumn(
            name,
            F.explode(
                F.when(area != "", F.array(area, F.lit(""))).otherwise(F.lit([""]))
            ),
        )
    return listings


def searched_areas(details: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the distinct (lot_id, `province`, `city`) keys that `searches` can match, at most one per lot and search."""
    area_keys = searches.fillna("", _AREA_COLUMNS).select(*_AREA_COLUMNS).distinct()
    return (
        _explode_area_keys(filter_geolocated(details))
        .join(area_keys, _AREA_COLUMNS, "left_semi")
        .select("lot_id", *_AREA_COLUMNS)
        .distinct()
    )


def _has_keyword(max_keywords: int) -> Column:
    """Check whether `lowered` contains any of `keywords`. Short lists are unrolled so that the join can use codegen."""
    if max_keywords > _MAX_UNROLLED_KEYWORDS:
        return F.exists("keywords", lambda keyword: F.contains("lowered", keyword))
    return reduce(
        or_,
        (F.contains("lowered", F.get("keywords", i)) for i in range(max_keywords)),
        F.lit(False),
    )


def match_searches(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Match listings to searches on title, price, province and city. Return one row per listing and `search_id`.

    Every listing also appears under the wildcard area, which skews the join key. The searches are therefore
    broadcast or, if they are too large, the join is salted and the searches are replicated for each salt value.
    """
    keywords = F.transform(
        F.array_compact("keywords"), lambda keyword: F.lower(keyword)
    )
    criteria = searches.fillna("", _AREA_COLUMNS).withColumn(
        "keywords", F.when(F.size(keywords) > 0, keywords)
    )
    size_aggs = F.max(F.array_size("keywords")), F.sum(
        F.octet_length(F.to_json(F.struct("*")))
    )
    max_keywords, total_bytes = (size or 0 for size in searches.agg(*size_aggs).first())
    price = F.col("reserve_price")
    matches_price = price.between(
        F.coalesce("min_price", price), F.coalesce("max_price", price)
    )
    matches_keywords = F.col("keywords").isNull() | _has_keyword(max_keywords)
    lowercased = listings.withColumn("lowered", F.lower("title"))
    if total_bytes <= _BROADCAST_SEARCH_BYTES:
        joined = lowercased.join(F.broadcast(criteria), _AREA_COLUMNS)
    else:
        num_salts = get_shuffle_partitions(listings.sparkSession)
        replicated = criteria.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        salted = lowercased.withColumn(
            "share", F.pmod(F.hash("lot_id"), F.lit(num_salts))
        )
        joined = salted.join(disable_broadcast(replicated), [*_AREA_COLUMNS, "share"])
    return joined.filter(matches_price & matches_keywords).select(
        "search_id", *listings.columns
    )


def _searchable_points(lots: DataFrame, details: DataFrame) -> DataFrame:
    geolocated = filter_geolocated(details).selectExpr(
        "lot_id", "id AS detail_id", "seller_province", "seller_city"
    )
    return geolocated.join(
        lots.select("lot_id", "title", "reserve_price", "status"), "lot_id"
    )


def match_counts(searches: DataFrame, lots: DataFrame, details: DataFrame) -> DataFrame:
    """Count the matching `points` for each saved search."""
    matches = match_searches(
        _explode_area_keys(_searchable_points(lots, details)), searches
    )
    counts = matches.groupBy("search_id").agg(F.count("*").alias("points"))
    return (
        searches.select("search_id")
        .join(counts, "search_id", "left")
        .fillna(0, "points")
    )


def top_matches(
    searches: DataFrame, lots: DataFrame, details: DataFrame, limit: int
) -> DataFrame:
    """Return the `limit` cheapest points per saved search, with the total number of `matches` before the limit."""
    points = stage(_searchable_points(lots, details), "points")
    matches = match_searches(_explode_area_keys(points), searches).select(
        "search_id", *_PRICE_ORDER
    )
    counts = matches.groupBy("search_id").agg(F.count("*").alias("matches"))
    cheapest = top_n_per_key(matches, ["search_id"], _PRICE_ORDER, limit).join(
        counts, "search_id"
    )
    return cheapest.select(
        "search_id", "position", "lot_id", "detail_id", "reserve_price", "matches"
    )


def facet_counts(searches: DataFrame, lots: DataFrame, details: DataFrame) -> DataFrame:
    """Count points and distinct lots per saved search, in total and by seller province, seller city and status.

    A lot with one geolocated detail matches a search at most once, so nearly all matches are counted by map-side
    aggregation. Only lots with multiple details keep their id for the distinct count.
    """
    multi_detail_lots = (
        filter_geolocated(details).groupBy("lot_id").count().filter("count > 1")
    )
    points = join_lookup_table(
        _searchable_points(lots, details),
        multi_detail_lots.selectExpr("lot_id", "lot_id AS shared_lot"),
        ["lot_id"],
    )
    matches = match_searches(_explode_area_keys(points), searches)
    partial_counts = matches.groupBy(
        "search_id", "seller_province", "seller_city", "status", "shared_lot"
    ).count()
    stack_expr = "stack(4, 'total', '', 'province', seller_province, 'city', seller_city, 'status', status)"
    facet_rows = partial_counts.selectExpr(
        "search_id", f"{stack_expr} AS (facet, value)", "shared_lot", "count"
    ).fillna("", ["value"])
    zero_totals = searches.selectExpr(
        "search_id", "'total' AS facet", "'' AS value", "0 AS count"
    )
    group_keys = ("search_id", "facet", "value")
    facet_rows = facet_rows.unionByName(zero_totals, allowMissingColumns=True)
    lot_counts = facet_rows.groupBy(*group_keys, "shared_lot").agg(
        F.sum("count").alias("points")
    )
    distinct_lots = F.when(F.col("shared_lot").isNull(), F.col("points")).otherwise(1)
    return lot_counts.groupBy(*group_keys).agg(
        F.sum("points").alias("points"), F.sum(distinct_lots).alias("lots")
    )
