"""Exact edit distance threshold checks for pairs of texts, using only DataFrame operations.

Computing an edit distance takes O(length * edits) time. To avoid that cost, a linear-time greedy alignment first
accepts most similar pairs, and a prefix check rejects most unrelated ones. The remaining pairs are compared after
stripping their common prefix and suffix.

Spark's `levenshtein` takes O(n * m) time even with a threshold. Where possible, the comparison therefore uses
`java_method` to call the banded implementation in Commons Lang, which ships with every Spark distribution.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import bind_once

# If the differing span is at most this long, the exact comparison costs no more than the greedy alignment.
_SHORT_SPAN_LENGTH = 200
# Texts are compared one stride at a time. On a mismatch, the end of the stride is used as an anchor and searched for
# in the other text, initially within this radius.
_STRIDE = 32
_ANCHOR_LENGTH = 8
_SEARCH_RADIUS = 32
# Longer gaps between two anchors count as fully replaced.
_MAX_COMPARED_GAP = 200
# Unrelated texts exhaust the edit budget within this many characters per allowed edit.
_CHARACTERS_PER_EDIT = 1.6
# Java counts supplementary code points as two characters, and decodes all invalid bytes to U+FFFD.
_JAVA_UNSAFE_CHARS = r"[\x{FFFD}-\x{10FFFF}]"


def _call_string_utils(method: str, *arguments: Column) -> Column:
    return F.java_method(
        F.lit("org.apache.commons.lang3.StringUtils"), F.lit(method), *arguments
    )


def _strip_common_prefix(one: Column, other: Column) -> tuple[Column, Column]:
    return _call_string_utils("difference", other, one), _call_string_utils(
        "difference", one, other
    )


def _strip_common_affixes(one: Column, other: Column) -> tuple[Column, Column]:
    """Return both texts reversed and without their common prefix and suffix, which preserves their edit distance."""
    return _strip_common_prefix(
        *(
            _call_string_utils("reverse", suffix)
            for suffix in _strip_common_prefix(one, other)
        )
    )


def _is_within_distance(one: Column, other: Column, allowed: Column) -> Column:
    """Check whether the edit distance is at most `allowed`, which must be non-negative."""
    is_java_safe = ~one.rlike(_JAVA_UNSAFE_CHARS) & ~other.rlike(_JAVA_UNSAFE_CHARS)
    banded_distance = _call_string_utils(
        "getLevenshteinDistance", *_strip_common_affixes(one, other), allowed
    ).cast("int")
    return (
        F.when(is_java_safe, banded_distance).otherwise(
            F.call_function("levenshtein", one, other, allowed)
        )
        >= 0
    )


def _edit_distance_upper_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance by greedily aligning the texts and summing the edits in the gaps.

    Both inputs are UTF-8 bytes, which can be sliced at any offset without scanning from the start. The byte-level
    edit distance is never less than the code point edit distance.
    """

    def slice_bytes(text: Column, start: Column, length: Column | int) -> Column:
        return F.substring(text, start + 1, length)

    def decode_slice(text: Column, start: Column, length: Column | int) -> Column:
        return F.decode(slice_bytes(text, start, length), "ISO-8859-1")

    def make_state(shift: Column, unaligned: Column, edits: Column) -> Column:
        return F.struct(
            shift.alias("shift"), unaligned.alias("unaligned"), edits.alias("edits")
        )

    def add_gap_edits(
        acc: Column, gap_start: Column, gap: Column, other_gap: Column
    ) -> Column:
        max_gap = F.greatest(gap, other_gap)
        gap_distance = F.levenshtein(
            decode_slice(one, gap_start, gap),
            decode_slice(other, gap_start + acc.shift, other_gap),
        )
        return acc.edits + F.when(max_gap <= _MAX_COMPARED_GAP, gap_distance).otherwise(
            max_gap
        )

    def advance(acc: Column, end: Column) -> Column:
        start = end - _STRIDE
        gap = acc.unaligned + _STRIDE
        gap_start = end - gap

        def realign(other_gap: Column) -> Column:
            edits = add_gap_edits(acc, gap_start, gap - _ANCHOR_LENGTH, other_gap)
            realigned = make_state(
                acc.shift + other_gap + _ANCHOR_LENGTH - gap, zero, edits
            )
            return F.when(
                other_gap < 0, make_state(acc.shift, gap, acc.edits)
            ).otherwise(realigned)

        is_aligned = (acc.unaligned == 0) & (
            slice_bytes(one, start, _STRIDE)
            == slice_bytes(other, start + acc.shift, _STRIDE)
        )
        anchor_pos = F.instr(
            decode_slice(other, gap_start + acc.shift, 2 * gap + _SEARCH_RADIUS),
            decode_slice(one, end - _ANCHOR_LENGTH, _ANCHOR_LENGTH),
        )
        return F.when(is_aligned, acc).otherwise(bind_once(realign, anchor_pos - 1))

    def finish(acc: Column) -> Column:
        gap_start = size - size % _STRIDE - acc.unaligned
        return add_gap_edits(
            acc, gap_start, size - gap_start, F.length(other) - gap_start - acc.shift
        )

    zero = F.lit(0)
    stride = F.lit(_STRIDE)
    size = F.length(one)
    stride_ends = F.when(size >= stride, F.sequence(stride, size, stride)).otherwise(
        F.array()
    )
    return F.aggregate(stride_ends, make_state(zero, zero, zero), advance, finish)


def are_within(one: Column, other: Column, allowed: Column) -> Column:
    """Check whether two texts differ by at most `allowed` code point insertions, deletions and substitutions."""
    allowed = allowed.cast("int")
    max_length = F.greatest(F.length(one), F.length(other))
    # Trimming the same number of characters from the end of both texts never increases their edit distance.
    trim_length = max_length - (allowed * _CHARACTERS_PER_EDIT).cast("int")
    prefixes = (F.left(text, F.length(text) - trim_length) for text in (one, other))
    encoded = F.array(one.cast("binary"), other.cast("binary"))
    upper_bound_check = (
        bind_once(lambda texts: _edit_distance_upper_bound(texts[0], texts[1]), encoded)
        <= allowed
    )
    exact_check = _is_within_distance(one, other, allowed)
    return (
        F.when(F.abs(F.length(one) - F.length(other)) > allowed, False)
        .when(
            F.length(_strip_common_affixes(one, other)[0]) <= _SHORT_SPAN_LENGTH,
            exact_check,
        )
        .otherwise(
            upper_bound_check | (_is_within_distance(*prefixes, allowed) & exact_check)
        )
    )
