"""Supply, price and seller analytics for the stored lots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import top_n_per_key, join_lookup_table
from lotatlas.algorithms.nearest import find_nearest_neighbours
from lotatlas.algorithms.ordered import exact_quantiles
from lotatlas.functions.assets import (
    asset_type,
    assets,
    first_asset_type,
    total_area_m2,
)
from lotatlas.functions.dates import parse_leading_date
from lotatlas.functions.geo import is_valid_coordinate
from lotatlas.functions.money import market_value
from lotatlas.functions.text import canonicalize, null_to_empty, empty_to_null, words
from lotatlas.operators.lots import get_latest_details
from lotatlas.workspace import stage

SOLD, UNSOLD = "TERJUAL", "TIDAK LAKU"
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_NORMAL_QUARTILE = 0.6745


def _filter_priced(lots: DataFrame) -> DataFrame:
    return lots.filter(F.col("reserve_price") > 0)


def supply_rollup(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Roll up lot counts, seller counts, reserve value and sales by seller city, seller province and overall."""
    sellers = get_latest_details(
        details, "seller_province", "seller_city", "seller_org"
    )
    status = canonicalize("status")
    per_seller = (
        lots.join(sellers, "lot_id", "left")
        .groupBy(
            null_to_empty(canonicalize("seller_province")).alias("province"),
            null_to_empty(canonicalize("seller_city")).alias("city"),
            empty_to_null(canonicalize("seller_org")).alias("seller"),
        )
        .agg(
            F.count("*").alias("lots"),
            F.sum(market_value("reserve_price")).alias("total_reserve"),
            F.count_if(status == SOLD).alias("sold"),
            F.count_if(status.isin(SOLD, UNSOLD)).alias("finished"),
        )
    )
    level = (
        F.when(F.grouping("province") == 1, "all")
        .when(F.grouping("city") == 1, "province")
        .otherwise("city")
    )
    totals = per_seller.rollup("province", "city").agg(
        level.alias("level"),
        F.sum("lots").alias("lots"),
        F.count_distinct("seller").alias("sellers"),
        F.sum("total_reserve").alias("total_reserve"),
        F.sum("sold").alias("sold"),
        F.try_divide(F.sum("sold"), F.sum("finished")).alias("sale_rate"),
    )
    return totals.select(
        "level",
        "province",
        "city",
        "lots",
        "sellers",
        "total_reserve",
        "sold",
        "sale_rate",
    )


def top_sellers(lots: DataFrame, details: DataFrame, limit: int) -> DataFrame:
    """Return each office's top `limit` organisations by lot count, with their share of its lots that have a seller."""
    sellers = get_latest_details(
        details, words(F.upper("seller_org")).alias("seller")
    ).filter("seller <> ''")
    supply = (
        lots.join(sellers, "lot_id")
        .groupBy(null_to_empty("office_id").alias("office_id"), "seller")
        .agg(
            F.count("*").alias("lots"),
            F.sum(market_value("reserve_price")).alias("total_reserve"),
        )
    )
    supply = stage(supply, "supply")
    office_totals = supply.groupBy("office_id").agg(F.sum("lots").alias("office_lots"))
    ranked = top_n_per_key(
        supply, ["office_id"], [F.desc("lots"), "seller"], limit
    ).join(office_totals, "office_id")
    return ranked.selectExpr(
        "office_id",
        "position",
        "seller",
        "lots",
        "lots / office_lots AS share",
        "total_reserve",
    )


def square_metre_rates(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Compute exact quartiles of price per square metre by city and property type, for lots with a known area."""
    with_assets = details.withColumn("assets", assets("luas", "jenisObjek"))
    type_col = null_to_empty(asset_type(F.get("assets", 0))).alias("asset_type")
    areas = get_latest_details(
        with_assets, type_col, total_area_m2("assets").alias("area")
    ).filter(F.col("area").isNotNull())
    city = null_to_empty(canonicalize("location_name"))
    rate = F.col("reserve_price") / F.col("area")
    rates = (
        _filter_priced(lots)
        .join(areas, "lot_id")
        .select(city.alias("city"), "asset_type", rate.alias("rate"))
    )
    quartiles = exact_quantiles(
        stage(rates, "rates"), ["city", "asset_type"], "rate", _QUARTILES
    )
    return quartiles.withColumnRenamed("n", "lots")


def price_z_scores(lots: DataFrame, threshold: float, min_lots: int) -> DataFrame:
    """Compute the modified z-score of each log price within its office (Iglewicz and Hoaglin, 1993).

    Using medians prevents the mistyped prices being detected from inflating the estimated spread.
    """
    keys = ["office_id"]
    prices = _filter_priced(lots).select(
        "lot_id", null_to_empty("office_id").alias("office_id"), "reserve_price"
    )
    prices = prices.withColumn("x", F.log("reserve_price"))
    medians = stage(exact_quantiles(prices, keys, "x", {"middle": 0.5}), "medians")
    deviations = join_lookup_table(prices, medians, keys, "inner").withColumn(
        "deviation", F.abs(F.col("x") - F.col("middle"))
    )
    office_mad = stage(
        exact_quantiles(deviations, keys, "deviation", {"spread": 0.5}).drop("n"),
        "spreads",
    )
    score = F.when(
        F.col("n") >= min_lots,
        F.try_divide((F.col("x") - F.col("middle")) * _NORMAL_QUARTILE, "spread"),
    )
    return join_lookup_table(deviations, office_mad, keys, "inner").select(
        "lot_id",
        "office_id",
        "reserve_price",
        F.exp("middle").alias("typical_price"),
        score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("outlier"),
    )


def comparables(
    lots: DataFrame, details: DataFrame, limit: int, radius_m: float
) -> DataFrame:
    """Find each priced, geolocated lot's `limit` nearest neighbours of the same property type within `radius_m`."""
    locations = get_latest_details(
        details, first_asset_type().alias("asset_type"), "latitude", "longitude"
    )
    locations = locations.filter(
        is_valid_coordinate() & F.col("asset_type").isNotNull()
    )
    points = locations.join(
        _filter_priced(lots).select("lot_id", "reserve_price"), "lot_id"
    )
    return find_nearest_neighbours(
        points, "lot_id", "asset_type", limit, radius_m
    ).selectExpr(
        "lot_id",
        "position",
        "other.lot_id AS other_lot_id",
        "distance_m",
        "reserve_price / other.reserve_price AS price_ratio",
    )


def auction_calendar(lots: DataFrame, year: int) -> DataFrame:
    """Count open, opening and closing lots per office and day of `year`, and sum the reserve value of open lots.

    Each date range produces a start event and an end event instead of one row per day. The running sum
    over these events covers at most 366 rows per office.
    """
    year_start = F.lit(date(year, 1, 1))
    year_end = F.lit(date(year, 12, 31))
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    dated = lots.withColumns(
        {
            "first_day": parse_leading_date("starts_at"),
            "last_day": parse_leading_date("ends_at"),
        }
    )
    intervals = (
        dated.groupBy(
            null_to_empty("office_id").alias("office_id"), "first_day", "last_day"
        )
        .agg(
            F.count("*").alias("lots"),
            F.sum(market_value("reserve_price")).alias("value"),
        )
        .filter(
            (first_day <= last_day) & (first_day <= year_end) & (last_day >= year_start)
        )
        .withColumns(
            {
                "from_day": F.greatest(first_day, year_start),
                "to_day": F.least(last_day, year_end),
            }
        )
    )
    events = intervals.selectExpr(
        "*", "stack(2, from_day, true, to_day, false) AS (day, enters)"
    )

    def sum_if(column: str, condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col(column)).otherwise(0))

    daily = events.groupBy("office_id", "day").agg(
        sum_if("lots", "enters AND day = first_day").alias("opening"),
        sum_if("lots", "NOT enters AND day = last_day").alias("closing"),
        *(sum_if(name, "enters").alias(f"{name}_in") for name in ("lots", "value")),
        *(
            sum_if(name, "NOT enters").alias(f"{name}_out")
            for name in ("lots", "value")
        ),
    )
    window = Window.partitionBy("office_id").orderBy("day")
    running_sums = {
        name: F.sum(F.col(f"{name}_in") - F.col(f"{name}_out")).over(window)
        for name in ("lots", "value")
    }
    fill_until = F.coalesce(F.date_sub(F.lead("day").over(window), 1), "day")
    filled = daily.withColumns({**running_sums, "until": fill_until})
    filled = filled.withColumn("auction_day", F.explode(F.sequence("day", "until")))

    def zero_unless_event_day(column: str) -> Column:
        return F.when(F.col("auction_day") == F.col("day"), F.col(column)).otherwise(0)

    return filled.select(
        "office_id",
        "auction_day",
        (F.col("lots") + zero_unless_event_day("lots_out")).alias("open_lots"),
        zero_unless_event_day("opening").alias("opening"),
        zero_unless_event_day("closing").alias("closing"),
        (F.col("value") + zero_unless_event_day("value_out")).alias("open_reserve"),
    ).filter("open_lots > 0")
