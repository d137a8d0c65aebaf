"""Indonesian date parsing, and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName, bind_once, as_column

# Month names used on the site. Indonesian names are matched case-sensitively, English names case-insensitively.
INDONESIAN_MONTHS = "Januari Februari Maret April Mei Juni Juli Agustus September Oktober November Desember"
ENGLISH_MONTHS = "january february march april may june july august september october november december"
# Accepted time zone suffixes. They are validated, but no offset is applied.
TIME_ZONES = "WIB|WITA|WIT|UTC|GMT"

_DATE_PREFIX_PATTERN = r"(?U)\A([0-9]{1,2})\s+([A-Za-z]+)\s+(?!0000)([0-9]{4})"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_DATETIME_PATTERN = (
    _DATE_PREFIX_PATTERN
    + r"\s+jam\s+([0-9]{1,2}):([0-9]{1,2})\s+(?:"
    + TIME_ZONES
    + r")\z"
)
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_API_TIMESTAMP_PATTERN = rf"\A20[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}(?:T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})| {_HOUR_MINUTE_PATTERN}:[0-5][0-9])\z"
# Western Indonesian Time, the default for API timestamps without an offset.
_LOCAL_OFFSET = "+07:00"
_EPOCH = datetime(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000


def _month_number(name: Column) -> Column:
    """Return the month number (1 to 12), or 0 for an unknown name."""
    return F.greatest(
        F.array_position(F.split(F.lit(INDONESIAN_MONTHS), " "), name),
        F.array_position(F.split(F.lit(ENGLISH_MONTHS), " "), F.lower(name)),
    ).cast("int")


def _extract_int(text: ColumnOrName, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _extract_timestamp(
    text: ColumnOrName, pattern: str, hour: Column, minute: Column
) -> Column:
    day = _extract_int(text, pattern, 1)
    year = _extract_int(text, pattern, 3)
    month = _month_number(F.regexp_extract(text, pattern, 2))
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def site_date(text: ColumnOrName) -> Column:
    """Parse a date such as '5 Agustus 2026', returning null if it is invalid."""
    return _extract_timestamp(text, _DATE_PATTERN, F.lit(0), F.lit(0)).cast("date")


def site_time(text: ColumnOrName) -> Column:
    """Parse a wall-clock timestamp such as '5 Agustus 2026 jam 09:30 WIB', returning null if it is invalid."""
    return _extract_timestamp(
        text,
        _DATETIME_PATTERN,
        _extract_int(text, _DATETIME_PATTERN, 4),
        _extract_int(text, _DATETIME_PATTERN, 5),
    )


def parse_leading_date(text: ColumnOrName) -> Column:
    """Parse the yyyy-MM-dd date at the start of an API string, returning null if there is none."""
    return F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an API timestamp and convert it to UTC, returning null if it is invalid or not in the years 2000-2099.

    Accepts '2026-04-14T10:00:00+07:00' (or a 'Z' suffix) and the local formats '2026-04-14 10:00:00' and '14/04/2026'.
    """

    def to_utc(timestamp_str: Column) -> Column:
        zone = F.substring(timestamp_str, 20, 6)
        offset = (
            F.when(zone == "", _LOCAL_OFFSET)
            .when(zone == "Z", "+00:00")
            .otherwise(zone)
        )
        local_time = F.substring(timestamp_str, 1, 19).try_cast("timestamp_ntz")
        return F.when(
            timestamp_str.rlike(_API_TIMESTAMP_PATTERN),
            local_time - offset.cast("interval hour to minute"),
        )

    return bind_once(
        to_utc,
        F.regexp_replace(
            text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1 00:00:00"
        ),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hours(count: float) -> Column:
    """Return an interval literal of `count` hours, to add to a timestamp or compare with a timestamp difference."""
    return F.lit(timedelta(hours=count))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    return (seconds_between(timestamp_ntz_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ. Inverse of `to_micros`."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(timedelta(microseconds=1)) * as_column(
        micros
    )


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a numeric sort key that puts the latest `timestamp` first, for sorts that must be ascending."""
    return seconds_between(timestamp, timestamp_ntz_literal(_EPOCH))


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM."""
    return F.date_format(as_column(timestamp).cast("date"), "yyyy-MM")
