"""Parsing, aggregation and formatting of rupiah amounts from the API and the site."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName, as_column
from lotatlas.functions.text import is_blank, trimmed

_STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_LISTED_PRICE_PATTERN = r"\A([0-9]{1,18})(?:,[0-9]+)?\z"


def amount(text: ColumnOrName) -> Column:
    """Parse an API amount, returning 0 unless it is optionally signed ASCII digits that fit in a bigint."""
    text = as_column(text)
    return F.coalesce(
        F.when(text.rlike(_STRICT_INTEGER_PATTERN), text.try_cast("bigint")), F.lit(0)
    )


def classify_amount_format(text: ColumnOrName) -> Column:
    """Classify the format of an API amount string, which explains any 0 returned by `amount`."""
    text = as_column(text)
    value = text.try_cast("bigint")
    sign_label = (
        F.when(value > 0, "positive")
        .when(value == 0, "zero")
        .when(value < 0, "negative")
    )
    return (
        F.when(text.rlike(_STRICT_INTEGER_PATTERN), sign_label.otherwise("overflow"))
        .when(is_blank(text), "blank")
        .when(trimmed(text).rlike(_STRICT_INTEGER_PATTERN), "padded")
        .otherwise("other")
    )


def without_currency(text: ColumnOrName) -> Column:
    """Strip the currency symbol and thousands separators from a site price: 'Rp 1.250.000,00' becomes '1250000,00'."""
    return trimmed(F.replace(F.replace(text, F.lit("Rp")), F.lit(".")))


def listed_price(text: ColumnOrName) -> Column:
    """Parse the output of `without_currency` as whole rupiah, returning null if it is not a number."""
    return F.regexp_extract(text, _LISTED_PRICE_PATTERN, 1).try_cast("bigint")


def market_value(price: ColumnOrName) -> Column:
    """Prepare a price for summing: map null and negative values to 0, and cast to decimal to avoid overflow."""
    return F.greatest(price, F.lit(0)).cast("decimal(38,0)")


def rupiah_label(price: ColumnOrName, separator: str = ".") -> Column:
    """Format a price for display on the map, such as 'Rp 1.250.000'."""
    return F.concat(
        F.lit("Rp "), F.replace(F.format_number(price, 0), F.lit(","), F.lit(separator))
    )
