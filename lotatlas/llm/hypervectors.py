"""Hyperdimensional encoding of character trigrams (Joshi, Halseth and Kanerva, 2016).

This module runs locally within a task. Each character has a fixed random vector of +1 and -1, stored as bits. A trigram
is encoded by binding: its character vectors are rotated by position and multiplied, so distinct trigrams are nearly
orthogonal. A text is encoded by bundling, which sums its trigram vectors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lotatlas.llm.words import GOLDEN_RATIO_64, mix

# Each trigram is packed into one integer, using this many bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# Chunk sizes: characters per chunk when counting trigrams, and trigrams per chunk when unpacking their vectors.
_STRETCH = 1 << 20
_SLAB = 256
# A dense matrix product covers every (text, trigram) pair, so use it only for trigrams in at least this share of texts.
_COMMON_SHARE = 0.1
# Maximum number of bits that can be summed without overflowing a uint8.
_MAX_RUN_LENGTH = 255


def _extract_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the lowercased letters and marks of all `texts` as code points, with one space around each word.

    Also returns the text index of each symbol, and whether each text contains a letter.
    """
    lowered = [f"{text.lower()} " for text in texts]
    codes = np.frombuffer("".join([" ", *lowered]).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in lowered])
    lengths[0] += 1
    unique_codes = np.flatnonzero(np.bincount(codes))
    categories = np.zeros(unique_codes[-1] + 1, np.uint8)
    categories[unique_codes] = [
        ord(unicodedata.category(chr(code))[0]) for code in unique_codes
    ]
    categories = categories[codes]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    keep_mask = in_word | np.append(True, in_word[:-1])
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    has_letter = np.logical_or.reduceat(is_letter, np.cumsum(lengths) - lengths)
    return np.where(in_word, codes, _SPACE)[keep_mask], text_ids[keep_mask], has_letter


@dataclass(frozen=True)
class TrigramCounts:
    """Sparse trigram counts in COO format: text `rows[i]` contains `grams[columns[i]]` `counts[i]` times."""

    grams: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TrigramCounts:
        """Count the trigrams in `texts`, including spaces. Texts without letters produce no trigrams."""
        chunks = list(cls._stretches(*_extract_symbols(texts)))
        if len(chunks) == 1:
            return chunks[0]
        entries = zip(
            *(
                (chunk.rows, chunk.grams[chunk.columns], chunk.counts)
                for chunk in chunks
            )
        )
        return cls.summing(*map(np.concatenate, entries))

    @classmethod
    def summing(
        cls, rows: np.ndarray, grams: np.ndarray, counts: np.ndarray | None = None
    ) -> TrigramCounts:
        """Sum counts by (row, trigram). Each entry counts as 1 unless `counts` is given."""
        encoded = pa.array(grams).dictionary_encode()
        keys = rows.astype(np.int64) << 32 | encoded.indices.to_numpy()
        if counts is None:
            keys, counts = np.unique(keys, return_counts=True)
        else:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
        return cls(encoded.dictionary.to_numpy(), keys >> 32, keys & 0xFFFFFFFF, counts)

    @classmethod
    def _stretches(
        cls, symbols: np.ndarray, text_ids: np.ndarray, has_letter: np.ndarray
    ) -> Iterator[TrigramCounts]:
        for start in range(0, len(symbols), _STRETCH):
            codes = symbols[start : start + _STRETCH + 2].astype(np.int64)
            rows = text_ids[start : start + _STRETCH + 2]
            # The trailing space of one text is also the leading space of the next.
            is_valid = (rows[1:-1] == rows[2:]) & has_letter[rows[2:]]
            grams = (
                codes[:-2] << 2 * _CODE_POINT_BITS
                | codes[1:-1] << _CODE_POINT_BITS
                | codes[2:]
            )
            yield cls.summing(rows[2:][is_valid], grams[is_valid])


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom bit vector for each code point, packed 64 bits per column.

    Each vector is derived only from its code point, so it is identical across tasks.
    """
    counters = codes.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return mix(counters * GOLDEN_RATIO_64)


def bind_trigrams(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's vector, packed 8 bits per column. A set bit represents -1, so multiplication is XOR."""
    vectors = np.zeros((len(grams), dimensions // 64), np.uint64)
    for shift in range(3):
        letters, inverse = np.unique(
            grams >> shift * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1,
            return_inverse=True,
        )
        vectors ^= np.roll(letter_vectors(letters, dimensions), shift, axis=1)[inverse]
    return vectors.view(np.uint8)


def _add_common(
    sums: np.ndarray, trigrams: TrigramCounts, weights: np.ndarray, entries: np.ndarray
) -> None:
    """Add the weighted bits of `entries` to the per-text `sums`, using one matrix product per chunk of trigrams."""
    columns, inverse = np.unique(trigrams.columns[entries], return_inverse=True)
    chunk_ids, offsets = np.divmod(inverse, _SLAB)
    for chunk, indices in enumerate(
        np.split(
            np.argsort(chunk_ids, kind="stable"), np.cumsum(np.bincount(chunk_ids))
        )[:-1]
    ):
        vectors = bind_trigrams(
            trigrams.grams[columns[chunk * _SLAB : (chunk + 1) * _SLAB]], sums.shape[1]
        )
        chunk_weights = np.zeros((len(sums), len(vectors)), sums.dtype)
        chunk_weights[trigrams.rows[entries[indices]], offsets[indices]] = weights[
            entries[indices]
        ]
        sums += chunk_weights @ np.unpackbits(vectors, axis=1).astype(sums.dtype)


def _add_rare_trigrams(
    sums: np.ndarray, trigrams: TrigramCounts, weights: np.ndarray, entries: np.ndarray
) -> None:
    """Update `sums` like `_add_common`, but by counting bits over runs of trigrams with the same text and weight."""
    entries = entries[np.lexsort((weights[entries], trigrams.rows[entries]))]
    for offset in range(0, len(entries), 4 * _SLAB):
        chunk = entries[offset : offset + 4 * _SLAB]
        vectors = bind_trigrams(trigrams.grams[trigrams.columns[chunk]], sums.shape[1])
        rows = trigrams.rows[chunk]
        chunk_weights = weights[chunk].astype(sums.dtype)
        run_starts = (
            np.flatnonzero(
                (rows[1:] != rows[:-1]) | (chunk_weights[1:] != chunk_weights[:-1])
            )
            + 1
        )
        for start, end in pairwise(
            sorted(
                {
                    *run_starts.tolist(),
                    *range(0, len(chunk), _MAX_RUN_LENGTH),
                    len(chunk),
                }
            )
        ):
            sums[rows[start]] += chunk_weights[start] * np.unpackbits(
                vectors[start:end], axis=1
            ).sum(axis=0, dtype=np.uint8)


def bundle_trigrams(
    trigrams: TrigramCounts, num_texts: int, dimensions: int
) -> np.ndarray:
    """Return one vector per text: the sum of its trigram vectors, weighted by the square root of their counts.

    The square root prevents a few frequent trigrams from dominating. Weights are rounded to integers so that the sums
    do not depend on how texts and trigrams are partitioned across tasks.
    """
    weights = np.rint(4 * np.sqrt(trigrams.counts))
    total_weights = np.bincount(trigrams.rows, weights, num_texts)
    exact_dtype = np.float32 if total_weights.max() < 1 << 23 else np.float64
    is_common = (np.bincount(trigrams.columns) >= _COMMON_SHARE * num_texts)[
        trigrams.columns
    ]
    negative_weights = np.zeros((num_texts, dimensions), exact_dtype)
    _add_common(negative_weights, trigrams, weights, np.flatnonzero(is_common))
    _add_rare_trigrams(negative_weights, trigrams, weights, np.flatnonzero(~is_common))
    return total_weights[:, None] - 2 * negative_weights


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows with a norm below 1, such as zero vectors, are unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
