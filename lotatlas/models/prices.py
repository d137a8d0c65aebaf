"""Estimate a lot's reserve price from its property type, size and location, and predict its probability of sale."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.functions.assets import area_m2, asset_type, assets
from lotatlas.functions.text import canonicalize, null_to_empty
from lotatlas.models.regression import (
    clip,
    exact_sum,
    fit_linear,
    is_held_out,
    smoothed_mean,
)
from lotatlas.operators.lots import get_latest_details
from lotatlas.operators.market import SOLD, UNSOLD
from lotatlas.workspace import stage

# Areas above 100 square kilometres are assumed to be data entry errors and are treated as missing.
MAX_PLAUSIBLE_AREA_M2 = 1e8
# Caps one price's log-scale influence on its location effect. Mistyped prices are off by a factor of 1000.
_MAX_RESIDUAL = 2.0
# Number of lots at which a group's own mean carries the same weight as its prior.
_PRICE_PRIOR_STRENGTH = 1
_SALE_PRIOR_STRENGTH = 20
_SALE_FOLDS = 10
_SALE_GROUPS = ("office_id", "asset_type", "bid_method")
_ROC_STEPS = 1000


def build_lot_features(
    lots_df: DataFrame,
    details_df: DataFrame,
    max_area_m2: float = MAX_PLAUSIBLE_AREA_M2,
) -> DataFrame:
    """Build and stage one row of features per lot for both models, using the lot and its latest detail."""

    def extract_asset_features(asset: Column) -> Column:
        area = F.when(area_m2(asset) <= max_area_m2, area_m2(asset))
        return F.struct(asset_type(asset).alias("kind"), area.alias("area"))

    asset_features = F.transform(
        assets("luas", "jenisObjek"), extract_asset_features
    ).alias("parts")
    features_df = lots_df.join(
        get_latest_details(details_df, asset_features, "view_count"), "lot_id", "left"
    ).select(
        "lot_id",
        is_held_out().alias("held_out"),
        "reserve_price",
        "deposit",
        null_to_empty("office_id").alias("office_id"),
        null_to_empty(canonicalize("location_name")).alias("city"),
        canonicalize("status").alias("status"),
        canonicalize("bid_method").alias("bid_method"),
        "view_count",
        "parts",
        F.get("parts", 0)["kind"].alias("asset_type"),
        F.log(F.get("parts", 0)["area"]).alias("log_area"),
    )
    return stage(features_df, "features")


def _estimate_log_asset_values(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Estimate the log of each lot's total asset value (`worth`), using rates from single-asset training lots.

    An asset is valued at its area times its type's geometric mean price per square metre or, if the area is missing,
    at its type's geometric mean price. Types with no single-asset training lots fall back to the global means.
    """
    log_price = F.log("reserve_price")
    price_per_m2 = F.exp(
        exact_sum(log_price - F.col("log_area"))
        / F.greatest(F.count("log_area"), F.lit(1))
    ).alias("rate")
    mean_price = F.exp(F.try_divide(exact_sum(log_price), F.count("*"))).alias("price")
    single_asset_df = train_df.filter("size(parts) = 1")
    global_means = single_asset_df.agg(price_per_m2, mean_price).first()
    type_means_df = stage(
        single_asset_df.groupBy(F.col("asset_type").alias("kind")).agg(
            price_per_m2, mean_price
        ),
        "rates",
    )

    area = F.col("area")
    asset_value = F.coalesce(
        area * F.col("rate"),
        "price",
        area * F.lit(global_means.rate),
        F.lit(global_means.price),
    )
    assets_df = join_lookup_table(
        df.select("lot_id", F.inline("parts")), type_means_df, ["kind"]
    )
    # Sum in ascending order so that the floating-point result is deterministic.
    total_value = F.aggregate(
        F.sort_array(F.collect_list(asset_value)), F.lit(0.0), lambda acc, x: acc + x
    )
    return assets_df.groupBy("lot_id").agg(F.log(total_value).alias("worth"))


def estimate_prices(features_df: DataFrame) -> DataFrame:
    """Return a reserve price `estimate` for each lot from `build_lot_features` that has a detail.

    Log price is modelled as linear in log asset value. Residuals are averaged per office and then per city within
    each office, so a city with few lots shrinks towards its office's effect and an unseen city adds no adjustment.
    """
    is_training = ~F.col("held_out") & (F.col("reserve_price") > 0)
    df = features_df.filter(F.col("view_count").isNotNull())
    df = stage(
        df.join(
            _estimate_log_asset_values(df, df.filter(is_training)), "lot_id", "left"
        ),
        "worths",
    )
    log_price = F.log("reserve_price")
    features = [F.col("worth"), F.col("worth").isNull(), F.log(F.size("parts"))]
    base_prediction = fit_linear(df.filter(is_training), features, log_price)

    residual = clip(log_price - base_prediction, -_MAX_RESIDUAL, _MAX_RESIDUAL)
    city_residuals = df.filter(is_training).groupBy("office_id", "city")
    city_residuals = stage(
        city_residuals.agg(exact_sum(residual).alias("total"), F.count("*").alias("n")),
        "cities",
    )
    office_effect = smoothed_mean(
        exact_sum(F.col("total")), F.sum("n"), 0.0, _PRICE_PRIOR_STRENGTH
    )
    office_effects_df = city_residuals.groupBy("office_id").agg(
        office_effect.alias("level")
    )
    joined_df = join_lookup_table(
        join_lookup_table(df, office_effects_df, ["office_id"]),
        city_residuals,
        ["office_id", "city"],
    )
    location_effect = smoothed_mean(
        F.col("total"),
        F.col("n"),
        F.coalesce("level", F.lit(0.0)),
        _PRICE_PRIOR_STRENGTH,
    )
    estimate = F.exp(clip(F.col("log_estimate"), 0, math.log(2**63))).alias("estimate")
    return joined_df.withColumn(
        "log_estimate", base_prediction + location_effect
    ).select("lot_id", "held_out", "reserve_price", estimate)


def price_errors(estimates_df: DataFrame) -> DataFrame:
    """Return the median |ln(estimate / price)| on held-out lots, for the model and for a training-median baseline."""
    priced_df = estimates_df.filter("reserve_price > 0")
    train_median = (
        priced_df.filter("NOT held_out")
        .agg(F.approx_percentile("reserve_price", 0.5))
        .scalar()
    )
    return (
        priced_df.filter("held_out")
        .withColumn("median", train_median)
        .selectExpr(
            "count(*) AS held_out_lots",
            "approx_percentile(abs(ln(estimate / reserve_price)), 0.5) AS model_error",
            "approx_percentile(abs(ln(median / reserve_price)), 0.5) AS baseline_error",
        )
    )


def _with_out_of_fold_sale_rate(
    df: DataFrame, train_df: DataFrame, column: str
) -> DataFrame:
    """Target-encode `column` as `<column>_sold`: the smoothed sale rate per value in the other folds of `train_df`."""
    value = null_to_empty(column).alias("value")
    fold = F.explode(F.lit(list(range(_SALE_FOLDS)))).alias("fold")
    fold_counts = train_df.groupBy(value, F.col("fold").alias("own_fold"))
    fold_counts = fold_counts.agg(F.sum("known").alias("sold"), F.count("*").alias("n"))
    out_of_fold = (
        fold_counts.select("*", fold)
        .filter("fold <> own_fold")
        .groupBy("value", "fold")
    )
    rates_df = out_of_fold.agg(
        smoothed_mean(F.sum("sold"), F.sum("n"), 0.5, _SALE_PRIOR_STRENGTH).alias(
            f"{column}_sold"
        )
    )
    joined_df = join_lookup_table(
        df.select("*", value), stage(rates_df, "shares-sold"), ["value", "fold"]
    )
    return joined_df.drop("value").fillna(0.5, f"{column}_sold")


def predict_sales(features_df: DataFrame) -> DataFrame:
    """Predict the sale `probability` of each lot from `build_lot_features` by logistic regression on finished auctions.

    Office, asset type and bid method are target-encoded as sale rates, which works at any cardinality. Each lot's
    own fold is excluded from its rates to prevent target leakage.
    """
    df = features_df.withColumn(
        "label", F.when(F.col("status") == SOLD, 1).when(F.col("status") == UNSOLD, 0)
    )
    df = df.withColumn("known", F.when(~F.col("held_out"), F.col("label")))
    df = df.withColumn("fold", F.pmod(F.hash("lot_id"), F.lit(_SALE_FOLDS)))
    train_df = df.filter("known IS NOT NULL")
    for column in _SALE_GROUPS:
        df = _with_out_of_fold_sale_rate(df, train_df, column)
    df = stage(df, "sale-features")

    price = F.when(F.col("reserve_price") > 0, F.col("reserve_price"))
    numeric_features = (
        F.log(price),
        clip(F.col("deposit") / price, 0, 1),
        F.log1p("view_count"),
        F.col("log_area"),
    )
    sale_rates = (F.col(f"{column}_sold") for column in _SALE_GROUPS)
    features = [
        *sale_rates,
        *numeric_features,
        *(feature.isNull() for feature in numeric_features),
    ]
    probability = fit_linear(
        df.filter("known IS NOT NULL"), features, F.col("known"), binary=True
    )
    return df.select("lot_id", "held_out", "label", probability.alias("probability"))


def sale_quality(predictions_df: DataFrame) -> DataFrame:
    """Return the ROC AUC, observed sale rate and mean predicted probability for finished held-out lots."""
    bins_df = (
        predictions_df.filter("held_out AND label IS NOT NULL")
        .groupBy("held_out", F.floor(F.col("probability") * _ROC_STEPS).alias("step"))
        .agg(
            F.sum("label").alias("sold"),
            F.sum(1 - F.col("label")).alias("unsold"),
            F.sum("probability").alias("expected"),
        )
    )
    cumulative_unsold = F.sum("unsold").over(
        Window.partitionBy("held_out").orderBy("step")
    )
    return bins_df.withColumn(
        "outranked", cumulative_unsold - F.col("unsold") / 2
    ).selectExpr(
        "coalesce(sum(sold + unsold), 0) AS held_out_lots",
        "try_divide(sum(sold * outranked), double(sum(sold)) * sum(unsold)) AS area_under_roc",
        "sum(sold) / sum(sold + unsold) AS share_sold",
        "sum(expected) / sum(sold + unsold) AS mean_probability",
    )
