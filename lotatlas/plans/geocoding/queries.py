"""Jobs and queries on archived geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.models.places import estimate_positions, position_errors
from lotatlas.operators import geocoding
from lotatlas.operators.addresses import similar_addresses
from lotatlas.operators.sketches import frequent_values
from lotatlas.plans.results import publish, write_report
from lotatlas.sources.responses import geocode_answers
from lotatlas.sources.store import Store, read_bodies, read_table, read_tables
from lotatlas.sources.tables import GEOCODE_RESPONSES, LOT_DETAILS, LOTS
from lotatlas.workspace import stage


def _read_geocode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode_answers(read_bodies(spark, data_dir, GEOCODE_RESPONSES))


def geocode_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the address-to-coordinates lookup table, using only the latest result per address."""
    return publish(
        geocoding.lookup_table(_read_geocode_results(spark, data_dir)),
        output_dir,
        "geocode_lookup",
    )


def backfill_coordinates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill detail coordinates from earlier geocoder hits, using no budget, and return each row's source."""
    store = Store.for_job(spark, data_dir, store_dir)
    details = store.read(LOT_DETAILS)
    reusable = geocoding.reusable_coordinates(
        details, store.read(LOTS), _read_geocode_results(spark, data_dir)
    )
    backfilled = geocoding.backfilled(details, stage(reusable, "reusable"))
    store.merge(LOT_DETAILS, backfilled.filter("found IS NOT NULL"))
    store.commit("backfill")
    return backfilled.select("id", "lot_id", "latitude", "longitude", "source")


def geocode_request_queue(
    spark: SparkSession, data_dir: str, budget: int = geocoding.MONTHLY_BUDGET
) -> DataFrame:
    """Return the addresses that still need geocoding, in priority order and batched by the monthly `budget`."""
    details, lots = read_tables(spark, data_dir, LOT_DETAILS, LOTS)
    return geocoding.request_queue(
        details, lots, _read_geocode_results(spark, data_dir), budget
    )


def geocode_repeat_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly geocoder usage spent on addresses that had already been geocoded."""
    return geocoding.count_repeated_hits(_read_geocode_results(spark, data_dir))


def geocode_drift(
    spark: SparkSession, data_dir: str, min_distance_m: float = 100.0
) -> DataFrame:
    """Return the geocoder results that shifted an address's coordinates by more than `min_distance_m`."""
    return geocoding.position_jumps(
        _read_geocode_results(spark, data_dir), min_distance_m
    )


def match_similar_addresses(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, exact: bool = False
) -> DataFrame:
    """Suggest coordinates for addresses that lack them by fuzzy matching against geocoded addresses.

    An `exact` search always finds the best match, but its cost grows superlinearly with the size of the store.
    """
    return similar_addresses(read_table(spark, data_dir, LOT_DETAILS), threshold, exact)


def estimate_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinates for every detail record, training on the geocoded ones. The store is not modified."""
    estimates = stage(
        estimate_positions(*read_tables(spark, data_dir, LOTS, LOT_DETAILS)),
        "estimates",
    )
    write_report("Estimated coordinates", position_errors(estimates))
    return estimates.select("detail_id", "role", "estimate.*")


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Return addresses that account for at least `min_support` of all geocoder calls, the best ones to cache."""
    frequent = frequent_values(
        read_table(spark, data_dir, GEOCODE_RESPONSES), "address", min_support
    )
    return frequent.selectExpr("address", "count AS calls", "total AS total_calls")
