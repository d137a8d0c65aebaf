"""64-bit SimHash fingerprints and their pigeonhole keys (Manku, Jain and Das Sarma, 2007), as DataFrame operations."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each 64-bit sum packs the counters for four bit positions into 16-bit lanes.
_LANE_MASK = 0x0001000100010001
# Maximum count per lane that leaves room for a carry bit.
_MAX_FEATURES = 0x3FFF


def fingerprints(df: DataFrame, features_col: str) -> DataFrame:
    """Replace the `features_col` array with a SimHash `fingerprint`, dropping rows where the array is empty.

    Rows must be distinct, and each array must hold distinct 64-bit hashes. A set that would overflow the counters is
    reduced to a bottom-k sample by a second hash, so similar sets yield similar samples.
    """
    sorted_by_hash = F.sort_array(
        F.transform(
            features_col, lambda value: F.struct(F.hash(value), value.alias("value"))
        )
    )
    sampled_features = F.when(
        F.size(features_col) > _MAX_FEATURES,
        F.slice(sorted_by_hash["value"], 1, _MAX_FEATURES),
    )
    group_cols = df.drop(features_col).columns
    # Exploding a plain column uses codegen, and `explode_outer` avoids an inferred filter that would evaluate it twice.
    bounded = df.withColumn(
        features_col, sampled_features.otherwise(F.col(features_col))
    )
    exploded = bounded.select(*group_cols, F.explode_outer(features_col).alias("bits"))
    lane_sums = (
        F.sum(F.shiftrightunsigned("bits", shift).bitwiseAND(_LANE_MASK)).alias(
            f"at{shift}"
        )
        for shift in range(16)
    )
    bit_counts = (
        exploded.groupBy(*group_cols)
        .agg(F.count("bits").alias("n"), *lane_sums)
        .filter("n > 0")
    )
    # Adding this bias sets a lane's carry bit if and only if more than half of the features have that bit set.
    bias = F.expr(f"({_MAX_FEATURES} - n DIV 2) * {_LANE_MASK}L")
    majority_bits = (
        F.shiftleft(
            F.shiftright(F.col(f"at{shift}") + bias, 14).bitwiseAND(_LANE_MASK), shift
        )
        for shift in range(16)
    )
    return bit_counts.select(
        *group_cols, reduce(Column.bitwiseOR, majority_bits).alias("fingerprint")
    )


def pigeonhole_masks(n_blocks: int, n_equal_blocks: int) -> list[int]:
    """Split a fingerprint into `n_blocks` blocks and return a bit mask for each combination of `n_equal_blocks`.

    Fingerprints within Hamming distance `n_blocks - n_equal_blocks` are guaranteed to match under at least one mask,
    and those slightly further apart are likely to match.
    """
    if not 0 < n_equal_blocks <= n_blocks <= 64:
        raise ValueError(
            "There must be 1 to 64 blocks, and at least one of them must be equal."
        )
    block_masks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = (
        sum(combination) for combination in combinations(block_masks, n_equal_blocks)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]
