"""Queries on the assets, addresses and sellers in the stored lot details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.models.categories import accuracy_per_label, classify_titles
from lotatlas.operators import addresses, properties
from lotatlas.plans.results import publish, write_report
from lotatlas.sources.store import read_table, read_tables
from lotatlas.sources.tables import LOT_DETAILS, LOTS
from lotatlas.workspace import stage


def flatten_lot_assets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the asset lists of all details into a typed table with one row per asset, then write and return it."""
    return publish(
        properties.asset_table(read_table(spark, data_dir, LOT_DETAILS)),
        output_dir,
        "lot_assets",
    )


def split_property_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each asset's address into street, village, district and city, for searching by property location."""
    return addresses.split_addresses(read_table(spark, data_dir, LOT_DETAILS))


def property_place_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lot counts by property city, district and village, for cascading drop-downs."""
    return addresses.place_counts(split_property_addresses(spark, data_dir))


def relisted_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lots that share a property, either as relistings or as overlapping bundles."""
    return properties.property_groups(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))


def relisting_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price reduction and elapsed time for each relisting of a property."""
    return properties.find_relistings(*read_tables(spark, data_dir, LOTS, LOT_DETAILS))


def seller_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each detail record to a seller entity using shared phone numbers and names."""
    return properties.resolve_seller_entities(read_table(spark, data_dir, LOT_DETAILS))


def classify_lot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lot's property type from its title. For lots without details, this filters better than keywords."""
    predictions = stage(
        classify_titles(*read_tables(spark, data_dir, LOTS, LOT_DETAILS)), "categories"
    )
    write_report("Classified titles", accuracy_per_label(predictions))
    return predictions
