"""Vectorized word tokenization and hashing for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
# Byte translation tables that lowercase A-Z and map word separators to spaces.
_WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Matches a Han or kana character (scripts written without spaces) or a non-ASCII separator.
_NON_ASCII_BREAK = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
# LOW_BYTE_MASKS[n] selects the n least significant bytes of a uint64.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy view of the uint64 starting at each byte offset of `data`, except the last seven."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=1)


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with about `max_bytes` of data in `column`. Oversized values are never split."""
    for batch in batches:
        # Add a fixed per-row overhead so that the row count of each slice is bounded too.
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 256, dtype=np.int64
        )
        bounds = [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(bounds, bounds[1:])
            if end > start
        )


class Words:
    """A tokenized batch of texts: word `starts` and `lengths` in `data`, 64-bit `hashes`, and `counts` per text."""

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        padding = b" " * 7
        self.data = b" ".join([padding, *encoded, padding]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        text_ends = len(padding) + np.cumsum(
            [len(text) + 1 for text in encoded], dtype=np.int64
        )
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        self.hashes = self._hash()

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, lowercasing A-Z."""
        return cls(texts, _WHITESPACE_SPLIT_TABLE)

    @classmethod
    def of_letters(cls, texts: pa.Array, split_ideographs: bool = False) -> Words:
        """Tokenize into lowercase runs of Unicode letters and digits. The texts must be valid UTF-8."""
        pattern, replacement = (
            (_NON_ASCII_BREAK, r" \1 ")
            if split_ideographs
            else (_NON_ASCII_SEPARATOR, " ")
        )
        # The German sharp s uppercases to SS, so both must normalize to "ss".
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        return cls(
            pc.replace_substring_regex(casefolded, pattern, replacement),
            _PUNCTUATION_SPLIT_TABLE,
        )

    def _hash(self) -> np.ndarray:
        view = sliding_uint64_view(self.data)
        hashes = mix(view[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)])
        hashes += self.lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(self.lengths > 8)
        word_idx, chunk_idx = enumerate_groups((self.lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        offsets = 8 * chunk_idx + 8
        chunks = (
            view[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix(mix(chunks) + offsets.astype(np.uint64)))
        return hashes

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the vocabulary ID of every word."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        occurrence_idx = np.empty(len(encoded.dictionary), np.int64)
        occurrence_idx[vocab_ids] = np.arange(len(vocab_ids))
        return occurrence_idx, vocab_ids
