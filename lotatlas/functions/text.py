"""Unicode-aware cleaning of free text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName

# Characters with the Unicode White_Space property. Spark's built-in trim only removes the ASCII space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{Nd}]+"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(r"(?U)\S")


def canonicalize(text: ColumnOrName) -> Column:
    """Trim and uppercase `text`, giving the canonical form used to compare statuses, codes and place names."""
    return F.upper(trimmed(text))


def words(text: ColumnOrName) -> Column:
    """Return the alphanumeric tokens of `text`, joined by single spaces."""
    return F.trim(F.regexp_replace(text, _NON_ALPHANUMERIC_PATTERN, " "))


def simplified(text: ColumnOrName) -> Column:
    """Normalize `text` to lowercase words, for comparisons that ignore case and punctuation."""
    return words(F.lower(text))


def to_upper_alphanumeric(text: ColumnOrName) -> Column:
    """Uppercase `text` and remove all non-alphanumeric characters."""
    return F.regexp_replace(F.upper(text), _NON_ALPHANUMERIC_PATTERN, "")


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether `text` contains any of `keywords` as a literal substring, ignoring case."""
    lowered = F.lower(text)
    return reduce(
        or_, (lowered.contains(keyword.lower()) for keyword in keywords), F.lit(False)
    )
