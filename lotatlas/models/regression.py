"""Shared model utilities: the held-out split, small linear models, and smoothed means for high-cardinality columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary in their last digits between runs, so round the weights for reproducibility.
_WEIGHT_DIGITS = 5
_RIDGE_PENALTY = 1e-3


def is_held_out() -> Column:
    """Return whether a lot is in the held-out set: 25% of lots, selected by the last hex digit of `lot_id`."""
    return F.substring("lot_id", -1, 1).isin("0", "1", "2", "3")


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    binary: bool = False,
    copies: str | None = None,
) -> Column:
    """Fit a ridge regression of `label` on `features` (logistic if `binary`) and return the prediction expression.

    `copies` names an optional column of frequency weights. Null features are imputed as 0, and constant features are
    dropped. If the label or all features are constant, the prediction is a constant.
    """
    feature_cols = {
        f"x{index}": F.coalesce(feature.cast("double"), F.lit(0.0))
        for index, feature in enumerate(features)
    }
    train_df = df.select(
        copies or F.lit(1), label.cast("double"), *feature_cols.values()
    ).toDF("copies", "label", *feature_cols)
    variance_checks = (
        f"min({name}) < max({name}) AS {name}" for name in ("label", *feature_cols)
    )
    stats = train_df.selectExpr(
        "coalesce(sum(copies), 0) AS rows",
        "sum(copies * label) AS total",
        *variance_checks,
    ).first()
    input_cols = [name for name in feature_cols if stats[name]]
    if not (input_cols and stats.label):
        if binary:
            return F.lit(((stats.total or 0) + 1) / (stats.rows + 2))
        return F.lit(stats.total / stats.rows if stats.rows else None).cast("double")
    family = "binomial" if binary else "gaussian"
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="copies", regParam=_RIDGE_PENALTY, maxIter=10, tol=0.01
    )
    model = estimator.fit(
        VectorAssembler(inputCols=input_cols, outputCol="features").transform(train_df)
    )
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    score = sum(
        (feature_cols[name] * weight for name, weight in zip(input_cols, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-score)) if binary else score


def exact_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(18,9)")).cast("double")


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_strength: float
) -> Column:
    """Return a group mean shrunk towards `prior` by `prior_strength` pseudo-observations. Unseen groups get `prior`."""
    return (F.coalesce(total, F.lit(0.0)) + prior * prior_strength) / (
        F.coalesce(count, F.lit(0)) + prior_strength
    )


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
