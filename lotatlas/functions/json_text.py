"""Strict parsing of strings that must contain exactly one JSON value.

`from_json` alone is too permissive: it ignores anything after the first value, and coerces a top-level object to a
single-element array. Wrapping the input in an envelope, `{"frame":{OPENS:[TEXT],CLOSES:null}}`, exposes both cases.
The envelope is parsed as a map, so input that escapes it changes the map keys, which are random and cannot be forged.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName, bind_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
_OPENS = secrets.token_hex(8)
_CLOSES = secrets.token_hex(8)


def _parse_as_array(text: ColumnOrName, data_type: str) -> Column:
    """Parse `text` into a single-element array, returning null unless it is exactly one valid value."""
    envelope_json = F.concat(
        F.lit(f'{{"frame":{{"{_OPENS}":['), text, F.lit(f'],"{_CLOSES}":null}}}}')
    )
    envelope = F.from_json(
        envelope_json,
        f"frame map<string, array<{data_type}>>, mismatch string",
        _OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["mismatch"].isNull() & (
            F.map_keys(parsed["frame"]) == F.lit([_OPENS, _CLOSES])
        )
        values = parsed["frame"][_OPENS]
        return F.when(is_valid & (F.size(values) == 1), values)

    return bind_once(unwrap, envelope)


def parse_json_value(text: ColumnOrName, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one well-formed value of that type."""
    return F.get(_parse_as_array(text, data_type), 0)


def is_json(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one well-formed JSON value of any type."""
    return _parse_as_array(text, "string").isNotNull()


def _lowercase_unicode_escapes(text: Column) -> Column:
    # Mask escaped backslashes with NUL (never raw in JSON), so that every remaining backslash starts an escape.
    lowered = F.replace(text, F.lit("\\\\"), F.lit("\0"))
    for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20)):
        lowered = F.replace(lowered, F.lit(f"\\u{code:04X}"), F.lit(f"\\u{code:04x}"))
    return F.when(
        text.contains("\\u00"), F.replace(lowered, F.lit("\0"), F.lit("\\\\"))
    ).otherwise(text)


def to_compact_json(value: ColumnOrName) -> Column:
    """Serialize `value` as compact JSON, keeping null fields and using lowercase hex digits in escapes."""
    return bind_once(
        _lowercase_unicode_escapes, F.to_json(value, {"ignoreNullFields": "false"})
    )
