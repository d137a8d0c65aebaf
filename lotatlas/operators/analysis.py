"""Convert stored lots to a typed schema for analytical queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.functions.assets import asset_type, assets, total_area_m2
from lotatlas.functions.dates import parse_utc_timestamp
from lotatlas.functions.geo import is_valid_coordinate
from lotatlas.functions.text import canonicalize, empty_to_null, trimmed
from lotatlas.operators.lots import get_latest_details

_TIME_COLUMNS = {
    "deposit_deadline": "deposit_due",
    "starts_at": "starts",
    "ends_at": "ends",
}


def typed_lots(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Return each lot with UTC timestamps and its latest detail's assets and coordinates. Invalid values become null."""
    latest_details = get_latest_details(
        details.withColumn("listed", assets("luas", "jenisObjek")),
        F.col("id").alias("detail_id"),
        F.coalesce(F.array_size("listed"), F.lit(0)).cast("bigint").alias("assets"),
        asset_type(F.get("listed", 0)).alias("asset_type"),
        total_area_m2("listed").alias("area_m2"),
        F.when(is_valid_coordinate(), F.col("latitude")).alias("lat"),
        F.when(is_valid_coordinate(), F.col("longitude")).alias("lng"),
    )
    typed = lots.select(
        "id",
        "lot_id",
        "office_id",
        empty_to_null(canonicalize("status")).alias("status"),
        F.when(F.col("reserve_price") > 0, F.col("reserve_price")).alias(
            "reserve_price"
        ),
        *(
            parse_utc_timestamp(trimmed(source)).alias(target)
            for source, target in _TIME_COLUMNS.items()
        ),
    )
    return typed.join(latest_details, "lot_id", "left").select(
        *typed.columns, *latest_details.drop("lot_id").columns
    )
