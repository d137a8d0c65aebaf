"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised in NumPy across all active partitions."""

from __future__ import annotations

import numpy as np


def rank_rows(keys: np.ndarray) -> np.ndarray:
    """Return the number of lexicographically smaller rows for each row of a matrix. Equal rows get equal ranks.

    Each iteration performs a three-way partition on one key column. Only rows equal to the pivot advance to the next
    column, so a common prefix is read only once, regardless of its length.
    """
    n_rows, n_cols = keys.shape
    ranks = np.zeros(n_rows, np.int64)
    # The last row of each partition is its pivot, so shuffling the rows randomises pivot selection.
    rows = np.random.default_rng(0).permutation(n_rows)
    partition_ids = np.zeros(n_rows, np.int64)
    starts = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(rows):
        key = keys[rows, depths[partition_ids]]
        pivots = np.empty(len(starts), key.dtype)
        pivots[partition_ids] = key
        pivot = pivots[partition_ids]
        partition_ids = 3 * partition_ids + (key >= pivot) + (key > pivot)

        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        depths = (depths[:, None] + (0, 1, 0)).ravel()
        is_active = (sizes.ravel() > 1) & (depths < n_cols)

        is_pending = is_active[partition_ids]
        ranks[rows[~is_pending]] = starts[partition_ids[~is_pending]]
        rows = rows[is_pending]
        partition_ids = (np.cumsum(is_active) - 1)[partition_ids[is_pending]]
        starts = starts[is_active]
        depths = depths[is_active]
    return ranks
