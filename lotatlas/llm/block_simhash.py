"""SimHash fingerprints (Charikar, 2002) in which an edit affects few pigeonhole blocks. DataFrame operations only.

Each SimHash bit is a majority vote over the features' hash bits. If every feature votes on every bit, changing one word
in twenty flips a tenth of the bits across the whole fingerprint, and almost no block is unchanged. This module uses a
sparse projection instead: each feature is hashed to one of seven 32-bit blocks and votes only in that block. Sets that
differ in k features therefore differ in at most k blocks.

A fingerprint is an array with one integer per block, packing the majority bits and total weight of its features.
"""

from __future__ import annotations

from itertools import accumulate, combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 7
# A feature is encoded as the low bits of its hash, with the lowest bits replaced by its weight.
FEATURE_BITS = 63
MAX_WEIGHT = 7
_HASH_MASK = (1 << FEATURE_BITS) - 1 - MAX_WEIGHT
# One addition accumulates the weight and eight vote counts, each in its own bit lane. Four shifts cover all 32 bits.
_WEIGHT_BITS, _LANE_BITS, _SHIFTS = 9, 6, 4
_WEIGHT_MASK = (1 << _WEIGHT_BITS) - 1
_LANE_MASK = sum(1 << _WEIGHT_BITS + _LANE_BITS * lane for lane in range(8))
_MAJORITY_BIT = 1 << _LANE_BITS - 1
# Number of features per block summed by an unrolled expression, which is several times faster than `aggregate`.
_TYPICAL_FEATURE_COUNT = 10


def encode_feature(feature_hash: Column, weight: Column | int) -> Column:
    """Pack a 64-bit hash and a `weight` from 1 to MAX_WEIGHT into an encoded feature."""
    return feature_hash.bitwiseAND(_HASH_MASK).bitwiseOR(F.lit(weight).cast("bigint"))


def redealt(dealt: Column) -> Column:
    """Rehash an encoded feature to get an independent block and vote bits, preserving its weight."""
    return encode_feature(F.xxhash64(dealt), dealt.bitwiseAND(MAX_WEIGHT))


def _block(voters: str) -> Column:
    """Compute the majority bits and total weight of the feature array `voters`. The lanes support up to 63 features."""
    count = f"size({voters})"
    tail = f"slice({voters}, {_TYPICAL_FEATURE_COUNT + 1}, size({voters}))"
    # With this bias, a counter sets the top bit of its lane if and only if more than half of the features vote 1.
    bias = f"({_MAJORITY_BIT - 1} - shiftright({count}, 1))"
    majorities = []
    for shift in range(_SHIFTS):
        lane_mask = _LANE_MASK << shift
        weight_mask = 0 if shift else _WEIGHT_MASK
        mask_literal = f"{lane_mask | weight_mask & MAX_WEIGHT}L"
        unrolled_sum = " + ".join(
            f"(coalesce(get({voters}, {i}), 0L) & {mask_literal})"
            for i in range(_TYPICAL_FEATURE_COUNT)
        )
        tail_sum = f"if({count} > {_TYPICAL_FEATURE_COUNT}, aggregate({tail}, 0L, (votes, one) -> votes + (one & {mask_literal})), 0L)"
        majorities.append(
            f"(({bias} * {lane_mask}L + {unrolled_sum} + {tail_sum}) & {lane_mask * _MAJORITY_BIT | weight_mask}L)"
        )
    return F.expr(" | ".join(majorities))


def fingerprints(feature_sets: DataFrame) -> DataFrame:
    """Split each row's distinct `features` into `parts` and return a row per 0-based `part` with fingerprint `print`.

    Each block covers a hash range. Range boundaries have zero weight, so they can be sorted in with the features and
    located again without exploding the features into rows. A part should have at most about 128 features.
    """
    passthrough_cols = feature_sets.drop("features", "parts").columns
    with_width = feature_sets.withColumn(
        "width", F.expr(f"({_HASH_MASK}L DIV (parts * {NUM_BLOCKS})) & {_HASH_MASK}L")
    )
    sorted_features = F.sort_array(
        F.concat(
            "features", F.expr(f"sequence(0L, width * parts * {NUM_BLOCKS}, width)")
        )
    )
    exploded = with_width.withColumn("ordered", sorted_features).withColumn(
        "part", F.explode_outer(F.expr("sequence(0, parts - 1)"))
    )
    positions = (
        F.expr(f"int(array_position(ordered, (part * {NUM_BLOCKS} + {i}) * width))")
        for i in range(NUM_BLOCKS + 1)
    )
    boundaries = {f"edge{i}": position for i, position in enumerate(positions)}
    voters = {
        f"after_{low}": F.expr(f"slice(ordered, {low} + 1, {high} - {low} - 1)")
        for low, high in pairwise(boundaries)
    }
    with_blocks = exploded.withColumns(boundaries).withColumns(voters)
    return with_blocks.select(
        *passthrough_cols, "part", F.array(*map(_block, voters)).alias("print")
    )


def _block_weight(block: Column) -> Column:
    return block.bitwiseAND(_WEIGHT_MASK)


def build_block_combination_keys(
    fingerprints_df: DataFrame, changed_blocks: int, min_weight: int
) -> DataFrame:
    """Emit a `key` per fingerprint and block combination that omits `changed_blocks` blocks and reaches `min_weight`.

    Fingerprints of the same `part` that differ in at most `changed_blocks` blocks match on at least one combination.
    """
    block_masks = [
        sum(1 << block for block in subset)
        for subset in combinations(range(NUM_BLOCKS), NUM_BLOCKS - changed_blocks)
    ]
    blocks = [
        F.col("print")[block] * F.getbit("choice", F.lit(block))
        for block in range(NUM_BLOCKS)
    ]
    eligible = fingerprints_df.withColumn(
        "choice", F.explode(F.lit(block_masks))
    ).filter(sum(map(_block_weight, blocks)) >= min_weight)
    return eligible.select(
        *fingerprints_df.columns, F.xxhash64("part", "choice", *blocks).alias("key")
    )


def build_block_run_keys(fingerprints_df: DataFrame, min_weight: int) -> DataFrame:
    """Emit a `key` per fingerprint and start block, hashing the shortest cyclic run of blocks reaching `min_weight`."""
    rotated_cols = {
        f"ring{offset}": F.expr(f"print[(first_block + {offset}) % {NUM_BLOCKS}]")
        for offset in range(NUM_BLOCKS)
    }
    rotated = fingerprints_df.withColumn(
        "first_block", F.explode(F.lit(list(range(NUM_BLOCKS))))
    ).withColumns(rotated_cols)
    blocks = list(map(F.col, rotated_cols))
    extra_blocks = (
        F.when(cum_weight < min_weight, block)
        for cum_weight, block in zip(accumulate(map(_block_weight, blocks)), blocks[1:])
    )
    return rotated.select(
        *fingerprints_df.columns,
        F.xxhash64("part", "first_block", blocks[0], *extra_blocks).alias("key"),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints, ignoring the weight bits."""
    differences = (left[block].bitwiseXOR(right[block]) for block in range(NUM_BLOCKS))
    return sum(
        F.bit_count(F.shiftright(difference, _WEIGHT_BITS))
        for difference in differences
    )
