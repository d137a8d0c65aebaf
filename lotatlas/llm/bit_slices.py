"""A bit-sliced index that compares a word with 64 others per machine operation. This is the work within one task.

For every position and letter, one bitset marks the words that have this letter there. Reading a word letter by letter
updates two bitsets: the words that agree with it so far, and those that have spent their one error. A word that is a
letter longer or shorter goes on at a shifted position after its error.
"""

from __future__ import annotations

import numpy as np

from lotatlas.llm.words import enumerate_groups

_ONE = np.uint64(1)
# _LOW_BITS[n] has the n lowest bits set.
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def _build_bitsets(labels: np.ndarray, kinds: int) -> np.ndarray:
    """For each of the `kinds` of labels, the set of the rows that have it, in lanes of 64 rows."""
    rows = np.arange(len(labels))
    sets = np.zeros((kinds, -(-len(labels) // 64)), np.uint64)
    np.bitwise_or.at(sets, (labels, rows // 64), _ONE << (rows % 64).astype(np.uint64))
    return sets


def find_one_edit_neighbours(
    letters: np.ndarray, is_short: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many rows of its block are exactly one edit away, and the first of them if there is any.

    `letters` has a row of code points per word, and the rows come block by block. A row that `is_short` stands for a
    word with one letter less, and ends with whatever follows that word. Two short rows are not compared.
    """
    alphabet, letters = np.unique(letters, return_inverse=True)
    lows = np.repeat(np.cumsum(block_sizes) - block_sizes, block_sizes)
    highs = lows + np.repeat(block_sizes, block_sizes)
    # Every row probes each lane that its block reaches into.
    lanes_per_row = (highs - 1) // 64 - lows // 64 + 1
    row, lane = enumerate_groups(lanes_per_row)
    lane += lows[row] // 64
    in_block = (
        _LOW_BIT_MASKS[np.minimum(highs[row] - 64 * lane, 64)]
        & ~_LOW_BIT_MASKS[np.maximum(lows[row] - 64 * lane, 0)]
    )
    long, short = _build_bitsets(is_short.astype(np.intp), 2)[:, lane]
    probe_is_short = _LOW_BIT_MASKS[64 * is_short[row]]
    as_long = long & ~probe_is_short
    shorter = short & ~probe_is_short
    longer = long & probe_is_short

    no_error = in_block & (as_long | shorter | longer)
    one_error = np.zeros_like(in_block)
    earlier_slices = earlier_cells = None
    for column in letters.T:
        slices = _build_bitsets(column, len(alphabet))
        cells = column[row] * slices.shape[1] + lane
        agrees = slices.take(cells)
        if earlier_slices is not None:
            one_error &= (
                agrees & as_long
                | earlier_slices.take(cells) & shorter
                | slices.take(earlier_cells) & longer
            )
        one_error |= no_error & ~agrees
        no_error &= agrees
        earlier_slices, earlier_cells = slices, cells

    firsts = np.cumsum(lanes_per_row) - lanes_per_row
    lowest = np.where(
        one_error,
        64 * lane + np.bitwise_count(~one_error & (one_error - _ONE)),
        len(letters),
    )
    return np.add.reduceat(
        np.bitwise_count(one_error), firsts, dtype=np.int64
    ), np.minimum.reduceat(lowest, firsts)
