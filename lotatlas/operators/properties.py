"""Asset and address extraction from lot details, and entity resolution for properties and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.graphs import connected_components
from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.functions.assets import area_m2, asset_type, assets, deed_key
from lotatlas.functions.columns import evaluate_once
from lotatlas.functions.dates import parse_leading_date
from lotatlas.functions.text import empty_to_null, to_upper_alphanumeric
from lotatlas.operators.lots import get_latest_details
from lotatlas.workspace import stage

# Stored asset fields that are passed through unchanged, mapped to their output column names.
_ASSET_COLUMNS = {
    "id": "asset_id",
    "nama": "name",
    "buktiKepemilikan": "deed_type",
    "buktiKepemilikanNo": "deed_number",
    "alamat": "address",
    "nopol": "plate",
}
_DEED_KEYS = ("buktiKepemilikan", "buktiKepemilikanNo")
_COUNTRY_CODE = "62"
_MIN_PHONE_DIGITS = 8


def explode_assets(details: DataFrame, *fields: str) -> DataFrame:
    """Return one row per asset with detail_id, 1-based position, lot_id and an `asset` struct of only `fields`."""
    exploded = details.select(
        "id", "lot_id", F.posexplode(assets(*fields)).alias("index", "asset")
    )
    return exploded.selectExpr(
        "id AS detail_id", "index + 1 AS position", "lot_id", "asset"
    )


def asset_table(details: DataFrame) -> DataFrame:
    """Flatten each detail's assets into typed columns, with one row per asset."""
    asset = F.col("asset")
    columns = {name: asset[key] for key, name in _ASSET_COLUMNS.items()}
    exploded = explode_assets(details, *_ASSET_COLUMNS, "jenisObjek", "luas")
    return exploded.withColumns(
        {**columns, "asset_type": asset_type(asset), "area_m2": area_m2(asset)}
    ).drop("asset")


def property_groups(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Assign each lot to a group: the connected component of lots linked transitively by shared deeds."""
    lot_ids = lots.select("lot_id")
    exploded = explode_assets(details, *_DEED_KEYS)
    deeds = exploded.select(
        "lot_id", evaluate_once(deed_key(F.col("asset"))).alias("deed")
    ).dropna()
    deeds = stage(deeds.join(lot_ids, "lot_id", "left_semi"), "deeds")
    # Linking each lot to its deed's minimum lot_id gives the same components as generating all pairs.
    per_deed = deeds.groupBy("deed").agg(
        F.min("lot_id").alias("dst"), F.max("lot_id").alias("last")
    )
    edges = join_lookup_table(
        deeds, per_deed.filter("dst <> last"), ["deed"], "inner"
    ).withColumnRenamed("lot_id", "src")
    members = connected_components(edges.filter("src <> dst")).withColumnRenamed(
        "node", "lot_id"
    )
    groups = members.groupBy("component").agg(
        F.min("lot_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = lot_ids.join(
        join_lookup_table(members, groups, ["component"], "inner"), "lot_id", "left"
    )
    return grouped.selectExpr(
        "lot_id", "coalesce(group_id, lot_id) AS group_id", "group_size"
    ).fillna(1, "group_size")


def find_relistings(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Pair each lot that has a date and price with the previous lot that offered exactly the same `deeds`.

    Lots whose deeds only partially overlap are not compared, because their prices cover different assets.
    """
    deed_keys = F.transform(assets(*_DEED_KEYS), deed_key)
    deeds = F.array_join(F.sort_array(F.array_distinct(deed_keys)), ",").alias("deeds")
    offers = lots.join(get_latest_details(details, deeds), "lot_id")
    offers = offers.select(
        "deeds",
        "lot_id",
        parse_leading_date("starts_at").alias("day"),
        "reserve_price",
        "status",
    )
    offers = stage(
        offers.filter("deeds <> '' AND day IS NOT NULL AND reserve_price > 0"), "offers"
    )
    previous = ordered.previous(F.struct("lot_id", "day", "reserve_price", "status"))
    history = ordered.scan(
        offers,
        ["deeds"],
        ["day", "lot_id"],
        {"offer": ordered.position(), "earlier": previous},
    )
    return history.filter("offer > 1").selectExpr(
        "deeds",
        "lot_id",
        "offer",
        "earlier.lot_id AS earlier_lot_id",
        "earlier.status AS earlier_status",
        "CAST(datediff(day, earlier.day) AS bigint) AS days_between",
        "reserve_price",
        "1 - reserve_price / earlier.reserve_price AS discount",
    )


def _phone_key() -> Column:
    digits = F.regexp_replace(
        F.regexp_replace("seller_phone", "[^0-9]+", ""), f"^{_COUNTRY_CODE}", "0"
    )
    return F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits)


def _name_key() -> Column:
    """Build a name@organisation match key, dropping titles after a comma. The '@' avoids collisions with phone keys."""
    person = to_upper_alphanumeric(F.substring_index("seller_name", ",", 1))
    return F.concat(
        empty_to_null(person),
        F.lit("@"),
        empty_to_null(to_upper_alphanumeric("seller_org")),
    )


def resolve_seller_entities(details: DataFrame) -> DataFrame:
    """Assign each detail to a seller entity (`desk_id`) by transitively linking shared phone numbers and names.

    The graph's nodes are distinct phone numbers and names, so a bank with a third of all lots adds only as
    many edges as it has contacts.
    """
    contacts = details.select(
        "id", "lot_id", _phone_key().alias("phone"), _name_key().alias("name")
    )
    contacts = stage(contacts, "contacts")
    components = connected_components(
        contacts.selectExpr("phone AS src", "name AS dst").dropna().distinct()
    )
    keyed = contacts.select(
        "id",
        "lot_id",
        F.coalesce("phone", "name", F.concat(F.lit("#"), "id")).alias("node"),
    )
    members = join_lookup_table(keyed, components, ["node"]).select(
        "id", "lot_id", F.coalesce("component", "node").alias("desk")
    )
    entities = members.groupBy("desk").agg(
        F.min("id").alias("desk_id"), F.count_distinct("lot_id").alias("desk_lots")
    )
    resolved = join_lookup_table(members, stage(entities, "desks"), ["desk"], "inner")
    return resolved.select(F.col("id").alias("detail_id"), "desk_id", "desk_lots")
