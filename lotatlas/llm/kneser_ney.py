"""Byte-level Kneser-Ney models of words, one for each of two classes, with shared backoff counts.

An n-gram is one byte of a word plus the seven preceding bytes, padded with spaces and packed into a 64-bit integer. The
highest order uses per-class counts with absolute discounting. The discounted probability mass goes to interpolated
lower orders, whose continuation counts are pooled across both classes. Byte-level models can recognise the stem of an
insult in unseen inflections and compounds.

An n-gram has per-class counts only if its frequency differs significantly between the classes. The rest, including all
rare n-grams, use pooled counts. Otherwise, sampling noise from ordinary words would mask the few discriminative ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.llm.words import (
    LOW_BYTE_MASKS,
    Words,
    blocks,
    sliding_uint64_view,
    enumerate_groups,
)

CONTEXT_BYTES = 7
DISCOUNT = 0.75
# A difference is significant if one class's rate exceeds this multiple of the other's by this many standard deviations.
_SIGNIFICANT_RATIO = 2.0
_SIGNIFICANT_DEVIATIONS = 4.0
_PACKED_SPACES = np.uint64(0x2020202020202020)
BLOCK_BYTES = 4 << 20


def extract_byte_ngrams(
    words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the words at `indices`, including trailing spaces, and each n-gram's index into `indices`."""
    word_ids, positions = enumerate_groups(words.lengths[indices] + 1)
    grams = sliding_uint64_view(words.data, ">")[
        words.starts[indices][word_ids] + positions - CONTEXT_BYTES
    ]
    word_mask = LOW_BYTE_MASKS[np.minimum(positions + 1, 8)]
    return grams & word_mask | _PACKED_SPACES & ~word_mask, word_ids


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ordinary and toxic texts containing each word, per block. Repeats within a text add no evidence."""
    for block in blocks(batches, max_bytes=BLOCK_BYTES):
        words = Words.of_letters(block["text"])
        vocab_indices, token_ids = words.vocabulary()
        pairs = np.sort(
            token_ids.astype(np.int64) * len(block)
            + np.repeat(np.arange(len(block)), words.counts)
        )
        word_ids, text_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(block)
        )
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        starts, lengths = (
            words.starts[vocab_indices].tolist(),
            words.lengths[vocab_indices].tolist(),
        )
        yield pa.record_batch(
            {
                "word": pa.array(
                    [
                        words.data[start : start + size]
                        for start, size in zip(starts, lengths)
                    ],
                    pa.binary(),
                ),
                "ordinary": np.bincount(
                    word_ids[~is_toxic], minlength=len(vocab_indices)
                ),
                "toxic": np.bincount(word_ids[is_toxic], minlength=len(vocab_indices)),
            }
        )


def _explode_word_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "word"):
        grams, word_ids = extract_byte_ngrams(
            Words.between_spaces(block["word"]), np.arange(len(block))
        )
        yield block.drop_columns("word").take(word_ids).append_column(
            "gram", pa.array(grams.view(np.int64))
        )


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Return n-gram counts (`context`, `byte`, `ordinary`, `toxic`) for `examples` (`text`, boolean `toxic`)."""
    sums = [F.sum(name).alias(name) for name in ("ordinary", "toxic")]
    words = (
        examples.mapInArrow(_count_words, "word binary, ordinary bigint, toxic bigint")
        .groupBy("word")
        .agg(*sums)
    )
    grams = (
        words.mapInArrow(
            _explode_word_ngrams, "ordinary bigint, toxic bigint, gram bigint"
        )
        .groupBy("gram")
        .agg(*sums)
    )
    return grams.selectExpr(
        "shiftrightunsigned(gram, 8) AS context",
        "gram & 255 AS byte",
        "ordinary",
        "toxic",
    )


def is_telling(total_ordinary: int, total_toxic: int) -> Column:
    """Whether an n-gram is clearly more frequent in one class than in the other, by a binomial score test."""
    pooled = F.col("ordinary") + F.col("toxic")

    def is_overrepresented(
        count_col: str, class_total: int, other_total: int
    ) -> Column:
        share = (
            _SIGNIFICANT_RATIO
            * class_total
            / (_SIGNIFICANT_RATIO * class_total + other_total)
        )
        return F.col(
            count_col
        ) - 0.5 > pooled * share + _SIGNIFICANT_DEVIATIONS * F.sqrt(
            pooled * share * (1 - share)
        )

    return is_overrepresented(
        "toxic", total_toxic, total_ordinary
    ) | is_overrepresented("ordinary", total_ordinary, total_toxic)


def _explode_context_suffixes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per lower order, with the last `length` bytes of its context as `suffix`."""
    orders = df.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(CONTEXT_BYTES - 1)))
    )
    return orders.withColumn(
        "suffix", F.expr("context & (shiftleft(1L, 8 * length) - 1)")
    )


def _interpolate(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Discount and normalise each row of `counts`, distributing the remaining mass according to `backoff`."""
    discounted = np.maximum(counts - DISCOUNT, 0)
    probabilities = discounted / np.maximum(counts.sum(axis=1, keepdims=True), DISCOUNT)
    return probabilities + (1 - probabilities.sum(axis=1, keepdims=True)) * backoff


def _pivot_by_byte(
    keys: np.ndarray, table: pa.Table, key_col: str, value_col: str
) -> np.ndarray:
    """Pivot `table` into a dense matrix with one row for each of the sorted `keys` and one column per byte value."""
    dense = np.zeros((len(keys), 256))
    dense[
        np.searchsorted(keys, table[key_col].to_numpy()), table["byte"].to_numpy()
    ] = table[value_col].to_numpy()
    return dense


def class_distributions(
    grams: DataFrame, contexts: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted `contexts` and the ordinary and toxic next-byte distributions for each.

    `contexts` must be bounded in size. `grams` must contain all n-gram counts and an `is_telling` column.
    """
    observed = grams.join(F.broadcast(contexts), "context", "left_semi").toArrow()
    preceding_byte = F.expr("shiftright(context, 8 * length) & 255")
    matched = _explode_context_suffixes(grams).join(
        F.broadcast(_explode_context_suffixes(contexts)),
        ["length", "suffix"],
        "left_semi",
    )
    continuations = (
        matched.groupBy("length", "suffix", "byte")
        .agg(F.count_distinct(preceding_byte).alias("n"))
        .toArrow()
    )

    keys = np.unique(observed["context"].to_numpy())
    backoff = np.full((len(keys), 256), 1 / 256)
    for length in range(CONTEXT_BYTES):
        suffixes, suffix_ids = np.unique(
            keys & int(LOW_BYTE_MASKS[length]), return_inverse=True
        )
        order_counts = continuations.filter(
            pa.array(continuations["length"].to_numpy() == length)
        )
        backoff = _interpolate(
            _pivot_by_byte(suffixes, order_counts, "suffix", "n")[suffix_ids], backoff
        )

    ordinary, toxic, significant = (
        _pivot_by_byte(keys, observed, "context", name)
        for name in ("ordinary", "toxic", "is_telling")
    )
    pooled = _interpolate((ordinary + toxic) * (1 - significant), backoff)

    def estimate_distribution(counts: np.ndarray) -> np.ndarray:
        class_counts = counts * significant
        class_weight = class_counts.sum(axis=1, keepdims=True) / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        )
        return (
            class_weight * _interpolate(class_counts, backoff)
            + (1 - class_weight) * pooled
        )

    return keys, estimate_distribution(ordinary), estimate_distribution(toxic)


def sparse_log_ratios(
    grams: DataFrame, contexts: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams for a bounded set of `contexts` and their toxic-to-ordinary log probability ratios.

    All bytes unseen in a context have the same ratio, since both classes back off to the same counts. This default
    is stored under byte 0, which never occurs in a word.
    """
    keys, ordinary, toxic = class_distributions(grams, contexts)
    ratios = np.log(toxic / ordinary)
    is_stored = np.abs(ratios - ratios[:, :1]) > 1e-9
    is_stored[:, 0] = True
    context, byte = np.nonzero(is_stored)
    return (keys[context] << 8 | byte).view(np.uint64), ratios[is_stored].astype(
        np.float32
    )


def mean_log_ratios(
    texts: pa.Array, model_grams: np.ndarray, log_ratios: np.ndarray
) -> np.ndarray:
    """Sum each text's n-gram log ratios and divide by its word count, given the sorted `sparse_log_ratios` output."""
    words = Words.of_letters(texts)
    vocab_indices, token_ids = words.vocabulary()
    grams, word_ids = extract_byte_ngrams(words, vocab_indices)
    default_rows = np.searchsorted(model_grams, grams & ~LOW_BYTE_MASKS[1])
    has_context = (
        model_grams.take(default_rows, mode="clip") == grams & ~LOW_BYTE_MASKS[1]
    )
    exact_rows = np.searchsorted(model_grams, grams[has_context])
    rows = np.where(
        model_grams.take(exact_rows, mode="clip") == grams[has_context],
        exact_rows,
        default_rows[has_context],
    )
    word_scores = np.bincount(
        word_ids[has_context], log_ratios[rows], len(vocab_indices)
    )
    text_scores = np.bincount(
        np.repeat(np.arange(len(texts)), words.counts),
        word_scores[token_ids],
        len(texts),
    )
    return text_scores / np.maximum(words.counts, 1)
