"""Operators on lot sightings (catalog feed records). The streams in `streaming.watches` apply them per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.functions.dates import hours, seconds_between
from lotatlas.operators.search import match_searches


def search_matches(
    records: DataFrame, areas: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return one row per feed record and matching saved search. `areas` is the output of `searched_areas`."""
    matches = match_searches(records.join(areas, "lot_id"), searches)
    return matches.select(
        "search_id", "lot_id", "record_id", "seen_at", "reserve_price"
    )


def match_first_fetches(events: DataFrame, max_lag_hours: int) -> DataFrame:
    """Match each sighting to the first fetch of its lot at the same time or up to `max_lag_hours` later.

    Each event has a lot_id, a timestamp `at`, and either a record_id (sighting) or a response_id (fetch). A range
    join would pair every sighting of a hot lot with every fetch. Sorting each lot's events by time instead means
    that a sighting only needs to check the next fetch.
    """
    next_fetch = ordered.following(
        F.when(F.col("response_id").isNotNull(), F.struct("at", "response_id"))
    )
    # A sighting has a null response_id, so it sorts before a fetch with the same timestamp.
    with_next_fetch = ordered.scan(
        events,
        ["lot_id"],
        ["at", "response_id", "record_id"],
        {"fetch": next_fetch},
        distinct=True,
    )
    is_within_lag = F.col("fetch.at") <= F.col("at") + hours(max_lag_hours)
    fetch_columns = {
        "response_id": F.col("fetch.response_id"),
        "lag_seconds": F.floor(seconds_between("at", "fetch.at")),
    }
    matched_columns = {
        name: F.when(is_within_lag, value) for name, value in fetch_columns.items()
    }
    return with_next_fetch.filter(F.col("record_id").isNotNull()).withColumns(
        matched_columns
    )
