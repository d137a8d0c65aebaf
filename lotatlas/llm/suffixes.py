"""Sparse suffix array for finding every repeated fixed-width window. This code runs within a single task.

Sorting one suffix per byte would shuffle hundreds of times the corpus size. Instead, each window is represented by the
suffix at its minimizer, the position with the smallest hash among its first `reach` positions. Equal windows select
the same offset, and adjacent windows usually select the same position, so one suffix represents many windows. The
suffix's prefix, its first `width - reach + 1` bytes, lies inside every window it represents. A suffix with a unique
prefix therefore has no repeated window. Suffixes that share a prefix are replaced by denser ones with a smaller reach
and longer prefixes, down to one suffix per window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from lotatlas.llm.multikey import rank_rows
from lotatlas.llm.words import GOLDEN_RATIO_64, LOW_BYTE_MASKS, sliding_uint64_view

# (doc_id, start of `text` in the document, offset of the suffix in `text`, `text` covering all of its windows).
Suffix = tuple[int, int, int, bytes]

# Long documents are scanned in segments of this many windows.
_STRETCH = 1 << 16
_DENSIFY_FACTOR = 4
_POSITION_MASK = np.uint64((1 << 24) - 1)


def _stretches(
    documents: Iterable[tuple[int, bytes]], width: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield size-bounded lists of (doc_id, start, bytes) segments that together contain every window exactly once."""
    segments, num_bytes = [], 0
    for doc_id, text in documents:
        for start in range(0, len(text) - width + 1, _STRETCH):
            segments.append((doc_id, start, text[start : start + _STRETCH + width - 1]))
            num_bytes += len(segments[-1][2])
            if num_bytes >= _STRETCH:
                yield segments
                segments, num_bytes = [], 0
    if segments:
        yield segments


def _minimizers(data: bytes, width: int, reach: int) -> np.ndarray:
    """For each window of `data`, return the leftmost position with the smallest hash among its first `reach`."""
    ngrams = (
        sliding_uint64_view(data + bytes(7))[: len(data) - width + reach]
        & LOW_BYTE_MASKS[min(8, width - reach + 1)]
    )
    min_keys = (ngrams * GOLDEN_RATIO_64) & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return (min_keys & _POSITION_MASK).view(np.int64)


def sparse_suffixes(
    documents: Iterable[tuple[int, bytes]], width: int, reach: int
) -> Iterator[Suffix]:
    """Yield suffixes that together represent every window of the (doc_id, bytes) `documents` exactly once."""
    for segments in _stretches(documents, width):
        doc_ids, doc_offsets, texts = zip(*segments)
        data = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        minimizers = _minimizers(data, width, reach)
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        split_points = np.unique(
            np.concatenate([change_points, bounds, bounds[1:] - width + 1])
        )
        segment_ids = np.searchsorted(bounds, split_points[:-1], "right") - 1
        in_bounds = split_points[:-1] + width <= bounds[segment_ids + 1]
        segment_ids, starts, ends = (
            segment_ids[in_bounds],
            split_points[:-1][in_bounds],
            split_points[1:][in_bounds] + width - 1,
        )
        yield from zip(
            np.array(doc_ids)[segment_ids].tolist(),
            (
                np.array(doc_offsets)[segment_ids] + starts - bounds[segment_ids]
            ).tolist(),
            (minimizers[starts] - starts).tolist(),
            (data[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
        )


def densify(suffixes: Iterable[Suffix], width: int, reach: int) -> Iterator[Suffix]:
    """Yield suffixes spaced `reach` bytes apart that represent the same windows as `suffixes`."""
    for doc_id, start, offset, text in suffixes:
        for position in range(offset, -1, -reach):
            first = max(position - reach + 1, 0)
            last = min(position, len(text) - width)
            if first <= last:
                yield doc_id, start + first, position - first, text[
                    first : last + width
                ]


def _sort_and_match_suffixes(
    suffixes: Sequence[Suffix], prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of suffixes that have an exact duplicate, and of distinct suffixes that share a prefix."""
    # The sort key is the suffix, the bytes before it, then its offset and length, so only exact duplicates are equal.
    num_columns = max(len(suffix[3]) for suffix in suffixes) // 8 + 2
    rotated = np.array(
        [text[offset:] + text[:offset] for _, _, offset, text in suffixes],
        f"S{8 * num_columns}",
    )
    keys = rotated.view(">u8").reshape(-1, num_columns)
    keys[:, -1] = [offset << 32 | len(text) for _, _, offset, text in suffixes]
    ranks = rank_rows(keys)

    index_by_rank = np.full(len(ranks), -1)
    index_by_rank[ranks] = np.arange(len(ranks))
    distinct_indices = index_by_rank[index_by_rank >= 0]
    prefixes = keys.view(np.uint8)[distinct_indices, :prefix_length]
    matches_next = (prefixes[:-1] == prefixes[1:]).all(axis=1)
    shares_prefix = np.append(matches_next, False) | np.append(False, matches_next)
    return (
        np.flatnonzero(np.bincount(ranks)[ranks] > 1),
        distinct_indices[shares_prefix],
    )


def repeated_ranges(
    suffixes: Sequence[Suffix], width: int, reach: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (doc_id, start, end) ranges covering exactly the windows that occur more than once in `suffixes`."""
    while suffixes:
        duplicate_indices, tied_indices = _sort_and_match_suffixes(
            suffixes, width - reach + 1
        )
        for index in duplicate_indices.tolist():
            doc_id, start, _, text = suffixes[index]
            yield doc_id, start, start + len(text)
        reach = -(-reach // _DENSIFY_FACTOR)
        suffixes = list(
            densify((suffixes[index] for index in tied_indices.tolist()), width, reach)
        )
