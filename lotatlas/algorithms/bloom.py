"""A split-block Bloom filter (Putze, Sanders and Singler, 2007), built and probed with DataFrame operations.

Each key hashes to one block of eight 64-bit words and sets one bit per word. The filter is a table with one row per
block, built by an aggregation and probed by a broadcast join. It prefilters wide or expensive rows at the scan,
before they are decoded or shuffled, and uses about three bytes per inserted key.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = 8
# Gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# Limits the broadcast to about 50 MB.
MAX_BLOCKS = 1 << 19
# At this multiple of the filter's capacity, the false positive rate reaches one third.
_MAX_OVERLOAD = 4


def _filter_by_bloom(
    rows: DataFrame, keys_df: DataFrame, key: str, expected_keys: int, passing: bool
) -> DataFrame:
    num_blocks = max(math.ceil(expected_keys / _KEYS_PER_BLOCK), 1)
    if num_blocks > _MAX_OVERLOAD * MAX_BLOCKS:
        return rows if passing else rows.limit(0)
    block = F.pmod(F.xxhash64(key), F.lit(min(num_blocks, MAX_BLOCKS)))
    masks = {
        f"_word{word}": F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`, 1), {6 * word}) & 63))"
        )
        for word in range(_WORDS)
    }
    bloom = keys_df.groupBy(block.alias("_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    might_contain = reduce(and_, bit_checks, block == F.col("_block"))
    return rows.join(
        F.broadcast(bloom), might_contain, "left_semi" if passing else "left_anti"
    )


def maybe_wanted(
    rows: DataFrame, keys_df: DataFrame, key: str, expected_keys: int
) -> DataFrame:
    """Return all `rows` whose `key` is in `keys_df`, plus a few false positives. Follow with an exact join.

    `expected_keys` is the approximate number of distinct keys. It only sizes the filter, so a bad estimate never
    causes false negatives. If it far exceeds the capacity of the largest filter, all rows are returned.
    """
    return _filter_by_bloom(rows, keys_df, key, expected_keys, passing=True)


def filter_definite_non_matches(
    rows: DataFrame, keys_df: DataFrame, key: str, expected_keys: int
) -> DataFrame:
    """Return the `rows` that `maybe_wanted` excludes. Rows with the same key are never split between the two."""
    return _filter_by_bloom(rows, keys_df, key, expected_keys, passing=False)
