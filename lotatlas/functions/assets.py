"""Column expressions for lot assets, which `lot_details` stores as JSON strings with the API's Indonesian keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName, as_column
from lotatlas.functions.json_text import to_compact_json, parse_json_value
from lotatlas.functions.text import null_to_empty

_AREA_PATTERN = r"\A([0-9]+(?:[.,][0-9]+)?)(?: m2)?\z"
_TYPE_KEYS = ("jenisBarang", "jenisObjek")


def encode_assets(asset_list: ColumnOrName, has_content: ColumnOrName) -> Column:
    """Serialize a document's assets to JSON: '[]' if it has no content, 'null' if the content has no asset list."""
    return F.when(
        as_column(has_content), F.coalesce(to_compact_json(asset_list), F.lit("null"))
    ).otherwise("[]")


def assets(*keys: str, assets_json: ColumnOrName = "assets_json") -> Column:
    """Parse the assets into an array of structs with only `keys`, or null if the input is not a JSON array.

    Elements or fields that do not match the schema become nulls. Only arrays with such a mismatch are parsed twice.
    """
    fields_ddl = ",".join(
        f"{key}:{'struct<nama:string>' if key in _TYPE_KEYS else 'string'}"
        for key in keys
    )

    def extract_field(asset: Column, key: str) -> Column:
        if key in _TYPE_KEYS:
            return F.struct(
                F.try_variant_get(asset, f"$.{key}.nama", "string").alias("nama")
            ).alias(key)
        return F.try_variant_get(asset, f"$.{key}", "string").alias(key)

    elements = parse_json_value(assets_json, "array<variant>")
    fallback = F.transform(
        elements, lambda asset: F.struct(*(extract_field(asset, key) for key in keys))
    )
    return F.coalesce(
        parse_json_value(assets_json, f"array<struct<{fields_ddl}>>"), fallback
    )


def first_address(assets_json: ColumnOrName = "assets_json") -> Column:
    """Return the raw address of the first asset, without falling back to later assets."""
    return F.get(assets("alamat", assets_json=assets_json), 0)["alamat"]


def first_asset_type(assets_json: ColumnOrName = "assets_json") -> Column:
    """Return the property type of the first asset, such as Tanah (land), Rumah (house) or Ruko (shop-house)."""
    return asset_type(F.get(assets("jenisObjek", assets_json=assets_json), 0))


def asset_type(asset: Column) -> Column:
    """Return the property type of an asset."""
    return asset["jenisObjek"]["nama"]


def area_m2(asset: Column) -> Column:
    """Parse an asset's area, such as '120' or '96,5 m2'. Return null unless it is a positive number."""
    area_text = F.regexp_extract(asset["luas"], _AREA_PATTERN, 1)
    return F.nullif(
        F.replace(area_text, F.lit(","), F.lit(".")).try_cast("double"), F.lit(0.0)
    )


def total_area_m2(asset_list: ColumnOrName) -> Column:
    """Return the total area of the assets, or null if the list is empty or any asset has no area."""
    return F.nullif(
        F.aggregate(
            asset_list, F.lit(0.0), lambda total, asset: total + area_m2(asset)
        ),
        F.lit(0.0),
    )


def deed_key(asset: Column) -> Column:
    """Build a deed key that ignores case and punctuation. Return null for placeholders such as '-' or '000'."""
    deed_type, deed_number = (
        F.regexp_replace(F.upper(null_to_empty(asset[key])), "[^A-Z0-9]+", "")
        for key in ("buktiKepemilikan", "buktiKepemilikanNo")
    )
    return F.when(
        asset["buktiKepemilikanNo"].rlike("[1-9]"),
        F.concat_ws("/", deed_type, deed_number),
    )
