"""Data quality reports for the stored tables and health reports for the upstream fetchers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.functions.assets import assets
from lotatlas.functions.dates import hours
from lotatlas.functions.geo import is_located, is_valid_coordinate
from lotatlas.functions.money import classify_amount_format, market_value
from lotatlas.functions.text import is_blank, null_to_empty
from lotatlas.operators.lots import get_latest_details
from lotatlas.sources.responses import is_failed_fetch
from lotatlas.workspace import stage


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return each table's 1-based argument `position`, name (`label`) and row count (`n`)."""
    counts = (
        df.agg(
            F.lit(position).alias("position"),
            F.lit(name).alias("label"),
            F.count("*").alias("n"),
        )
        for position, (name, df) in enumerate(tables.items(), start=1)
    )
    return reduce(DataFrame.union, counts)


def status_breakdown(lots: DataFrame) -> DataFrame:
    """Count lots (`n`) per raw status (`label`), ranked by descending count starting at `position` 1."""
    counts = lots.groupBy(F.col("status").alias("label")).agg(F.count("*").alias("n"))
    counts = stage(
        counts.withColumns(
            {"fewer": -F.col("n"), "unlabelled": F.col("label").isNull()}
        ),
        "statuses",
    )
    ranked = ordered.scan(
        counts, [], ["fewer", "unlabelled", "label"], {"position": ordered.position()}
    )
    return ranked.select(F.col("position").cast("int"), "label", "n")


def audit_amounts(feed: DataFrame) -> DataFrame:
    """Count records and lots per office, money field and amount format, with the first value as an example."""
    formats = {
        f"{field}_form": classify_amount_format(f"{field}_text")
        for field in ("reserve", "deposit")
    }
    per_lot = (
        feed.withColumns({"office_id": null_to_empty("office_id"), **formats})
        .groupBy("office_id", "id", *formats)
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.min("record_id").alias("record_id"),
        )
        .selectExpr(
            "*",
            "stack(2, 'reserve', reserve_form, 'deposit', deposit_form) AS (field, form)",
        )
    )
    keys = ("office_id", "field", "form")
    audit = per_lot.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.count_distinct("id").alias("lots"),
        F.min("record_id").alias("record_id"),
    )
    # Join the example back afterwards, because aggregating strings would force a sort instead of a hash aggregate.
    first_records = feed.select("record_id", "reserve_text", "deposit_text").join(
        stage(audit, "audit"), "record_id"
    )
    example = F.when(F.col("field") == "reserve", F.col("reserve_text")).otherwise(
        F.col("deposit_text")
    )
    return first_records.select(
        *keys, "records", "lots", example.alias("example")
    ).distinct()


def _run_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    findings = F.array(
        *(F.when(condition, finding) for finding, condition in checks.items())
    )
    return df.select(F.explode(findings).alias("finding"), "id", "lot_id").filter(
        F.col("finding").isNotNull()
    )


def integrity_findings(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Check stored lots and details for problems that would make the map misleading, with one row per finding."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    price = F.col("reserve_price")
    projected = details.select(
        "id", "lot_id", latitude, longitude, F.array_size(assets("id")).alias("assets")
    )
    per_lot = get_latest_details(details, F.col("id").alias("newest_id")).join(
        lots.select("lot_id", F.lit(True).alias("has_lot")).distinct(), "lot_id", "left"
    )
    detail_checks = {
        "orphan_detail": F.col("has_lot").isNull(),
        "superseded_detail": F.col("id") != F.col("newest_id"),
        "half_coordinates": latitude.isNull() != longitude.isNull(),
        "off_globe": is_located() & ~is_valid_coordinate(),
        "zero_coordinates": (latitude == 0) & (longitude == 0),
        "no_assets": F.coalesce("assets", F.lit(0)) == 0,
    }
    lot_checks = {
        "no_price": price <= 0,
        "deposit_above_price": (price > 0) & (price < F.col("deposit")),
        "no_status": is_blank("status"),
    }
    return _run_checks(
        join_lookup_table(projected, per_lot, ["lot_id"], "inner"), detail_checks
    ).union(_run_checks(lots, lot_checks))


def map_coverage(lots: DataFrame, details: DataFrame) -> DataFrame:
    """Count each office's lots with details and with coordinates, and sum the reserve value of unlocated lots."""
    location_flags = details.groupBy("lot_id").agg(
        F.bool_or(is_located()).alias("is_located")
    )
    unlocated_price = F.when(F.col("is_located"), 0).otherwise(F.col("reserve_price"))
    return (
        lots.join(location_flags, "lot_id", "left")
        .groupBy(null_to_empty("office_id").alias("office_id"))
        .agg(
            F.count("*").alias("lots"),
            F.count("is_located").alias("detailed"),
            F.count_if("is_located").alias("located"),
            (F.count_if("is_located") / F.count("*")).alias("located_share"),
            F.sum(market_value(unlocated_price)).alias("hidden_reserve"),
        )
    )


def fetch_log(**sources: DataFrame) -> DataFrame:
    """Union batch or streaming landing tables into one log of (source, fetch_id, fetched_at, http_status)."""
    logs = (
        df.select(
            F.lit(name).alias("source"),
            F.col(df.columns[0]).alias("fetch_id"),
            "fetched_at",
            "http_status",
        )
        for name, df in sources.items()
    )
    return reduce(DataFrame.union, logs)


def detect_outages(fetches: DataFrame) -> DataFrame:
    """Find each source's outages in a `fetch_log`: consecutive clock hours in which most fetches failed."""
    hourly = (
        fetches.distinct()
        .groupBy("source", F.window("fetched_at", "1 hour").alias("hour"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(is_failed_fetch()).alias("failures"),
        )
    )
    # Each window partition has one row per outage hour, so its size depends on the time range, not the data volume.
    row_num = F.row_number().over(Window.partitionBy("source").orderBy("hour"))
    outage_hours = hourly.filter("failures * 2 > fetches").withColumn(
        "run", F.col("hour.start") - hours(1) * row_num
    )
    outages = outage_hours.groupBy("source", "run").agg(
        F.min("hour.start").alias("started_at"),
        F.max("hour.end").alias("ended_at"),
        F.sum("fetches").alias("fetches"),
        F.sum("failures").alias("failures"),
    )
    return outages.drop("run")
