"""Parse free-text Indonesian addresses into components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName
from lotatlas.functions.text import empty_to_null

# Full and abbreviated prefixes for each component: jalan (street), gang (alley), kelurahan and desa (village),
# kecamatan (district), kota (city) and kabupaten (regency).
_STREET_PREFIX = r"(?:jalan|jln|jl|gang|gg)"
_VILLAGE_PREFIX = r"(?:kelurahan|kel|desa|ds)"
_DISTRICT_PREFIX = r"(?:kecamatan|kec)"
_CITY_PREFIX = r"(?:kota|kabupaten|kab)"
_PLACE_PREFIXES = (_VILLAGE_PREFIX, _DISTRICT_PREFIX, _CITY_PREFIX)
# Without a leading word boundary, "no" must be followed by a period, since names such as Sukarno also end in "no".
_HOUSE_NUMBER_PREFIX = r"(?:\bno(?:mor)?\.?|no\.) ?"
_HOUSE_NUMBER_PATTERN = rf"{_HOUSE_NUMBER_PREFIX}([0-9]+[a-z]?)\b"
# A place prefix inside a name starts a new component only if no prefix of the same type follows a later comma.
_NEXT_PART_PATTERN = "|".join(
    [
        rf"{_HOUSE_NUMBER_PREFIX}[0-9]|\brt\.? ?[0-9]",
        *(rf"\b{prefix}[. ](?!.*, ?{prefix}[. ])" for prefix in _PLACE_PREFIXES),
    ]
)
# A name ends at a comma or, if commas are omitted, at the next component.
_NAME_PATTERN = rf"[. ] ?([^,]+?) ?(?=,|\z|{_NEXT_PART_PATTERN})"
_NOT_AFTER_PREFIX = rf"(?<!\b(?:{'|'.join((_STREET_PREFIX, *_PLACE_PREFIXES))})[. ] ?)"


def normalize_address(address: ColumnOrName) -> Column:
    """Lowercase `address` and normalize its whitespace, as expected by `parse_address`."""
    return F.trim(F.regexp_replace(F.lower(address), r"(?U)\s+", " "))


def parse_address(normalized_address: ColumnOrName) -> dict[str, Column]:
    """Extract street, house_number, rt and rw (the neighbourhood), village, district, city_kind and city columns.

    Names are uppercased and stripped of their prefix. Missing components are null. Since names can contain
    prefix words (Jl. Kota Baru), the last prefix that follows a comma takes precedence over other occurrences.
    """

    def extract(pattern: str, group: int = 1) -> Column:
        return F.upper(
            empty_to_null(F.regexp_extract(normalized_address, pattern, group))
        )

    def extract_by_prefix(prefix: str, group: int = 2) -> Column:
        return extract(
            rf"\A(?:.*, ?||.*\b{_NOT_AFTER_PREFIX})({prefix}){_NAME_PATTERN}", group
        )

    city_prefix = extract_by_prefix(_CITY_PREFIX, 1)
    return {
        "street": extract(rf"\b{_STREET_PREFIX}{_NAME_PATTERN}"),
        "house_number": extract(_HOUSE_NUMBER_PATTERN),
        "rt": extract(r"\brt\.? ?([0-9]{1,3})\b").cast("int"),
        "rw": extract(r"\brw\.? ?([0-9]{1,3})\b").cast("int"),
        "village": extract_by_prefix(_VILLAGE_PREFIX),
        "district": extract_by_prefix(_DISTRICT_PREFIX),
        "city_kind": F.when(city_prefix == "KOTA", "KOTA").when(
            city_prefix.isNotNull(), "KABUPATEN"
        ),
        "city": extract_by_prefix(_CITY_PREFIX),
    }
