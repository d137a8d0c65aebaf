"""Approximate aggregations using bounded-size sketches that are built map-side and then merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.functions.text import contains_any, null_to_empty

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# The rank error is at most 1 / 1000 of the group size.
_RANK_ACCURACY = 1000


def lot_sketches(feed: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the lot ids seen per office and week."""
    week_start = F.trunc(F.col("seen_at").cast("date"), "week").alias("week_start")
    grouped = feed.groupBy(null_to_empty("office_id").alias("office_id"), week_start)
    # Hash the ids first, because HLL sketches ignore empty strings.
    return grouped.agg(
        F.hll_sketch_agg(F.xxhash64("lot_id"), _HLL_PRECISION).alias("sketch")
    )


def distinct_lot_estimates(sketches: DataFrame) -> DataFrame:
    """Merge `lot_sketches` to estimate distinct lots per office and week, per office, per week and overall."""
    level = F.get(
        F.lit(["office_week", "office", "week", "all"]), F.grouping_id().cast("int")
    )
    estimates = sketches.cube("office_id", "week_start").agg(
        level.alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("lots"),
    )
    return estimates.select("level", "office_id", "week_start", "lots")


def price_quantiles(
    lots: DataFrame, keywords: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate `percentiles` of positive reserve prices per office, for each keyword and for 'any'."""
    matched_keywords = F.array(
        F.lit("any"),
        *(F.when(contains_any("title", [keyword]), keyword) for keyword in keywords),
    )
    tagged = (
        lots.filter(F.col("reserve_price") > 0)
        .withColumn("keyword", F.explode(matched_keywords))
        .dropna(subset="keyword")
    )
    quantiles = F.approx_percentile(
        "reserve_price",
        [percentile / 100 for percentile in percentiles],
        _RANK_ACCURACY,
    )
    grouped = tagged.groupBy("keyword", null_to_empty("office_id").alias("office_id"))
    summary = grouped.agg(
        F.count("*").alias("lots"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("prices"),
    )
    exploded = summary.select("*", F.explode("prices").alias("percent", "price"))
    return exploded.select("keyword", "office_id", "percent", "lots", "price")


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the heavy hitters of `column`: all values in at least a `min_support` fraction of the rows.

    Values below half of that fraction are never returned, and the error in `count` is at most
    `min_support` / 4 of the `total`. The frequent-items sketch has an error bound of 3.5 / size of the total,
    so its size depends only on `min_support`.
    """
    top_k = F.expr(
        f"approx_top_k(`{column}`, {math.ceil(2 / min_support)}, {math.ceil(14 / min_support)})"
    )
    candidates = df.agg(top_k.alias("top"), F.count("*").alias("total")).select(
        F.inline("top"), "total"
    )
    return candidates.filter(
        F.col("count") >= F.col("total") * (0.75 * min_support)
    ).withColumnRenamed("item", column)
