"""Transform the landed pages of catalog runs into rows of `lots`.

A run has one scan per province, and a scan reads from page 1 through the first page with a stop reason. The
`scan` join key is a struct of run and province, which unlike a bare province_id also matches null provinces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import get_latest_per_key, join_lookup_table
from lotatlas.functions.text import empty_to_null
from lotatlas.operators.lots import normalize_lots
from lotatlas.sources.responses import (
    RECENCY_COLUMNS,
    catalog_pages,
    explode_page_records,
)
from lotatlas.workspace import spread

DEFAULT_CATEGORIES = ("Ruko", "Rumah", "Tanah")
_BROKEN_PAGE_REASONS = ("missing", "failed", "invalid")


def _scan_key() -> Column:
    return F.struct("run_id", "province_id").alias("scan")


def filter_categories(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the responses whose category set exactly matches their run's, and add the run's `max_pages`."""
    category_set = F.sort_array(F.array_distinct("categories"))
    run_configs = runs.select("run_id", "max_pages", category_set.alias("wanted"))
    return (
        join_lookup_table(responses, run_configs, ["run_id"], "inner")
        .filter(category_set == F.col("wanted"))
        .drop("wanted")
    )


def get_latest_pages(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest decoded response for each page of each scan, with its `stop_reason`, if any.

    Bodies are decoded before deduplication, so only the decoded columns used downstream are shuffled.
    """
    decoded = catalog_pages(spread(responses))
    pages = get_latest_per_key(
        filter_categories(decoded, runs),
        ["run_id", "province_id", "page"],
        RECENCY_COLUMNS,
    )
    stop_reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("page") >= F.coalesce("total_pages", F.lit(1)), "last_page")
        .when(F.size("ids") == 0, "empty")
        .when(F.col("max_pages").between(1, F.col("page")), "max_pages")
    )
    columns = (
        "page",
        "response_id",
        "total_items",
        "ids",
        "records",
        stop_reason.alias("stop_reason"),
    )
    return pages.select(_scan_key(), *columns)


def find_scan_stops(pages: DataFrame) -> DataFrame:
    """Return the `stop_page` and `stop_reason` of each scan in the output of `get_latest_pages`.

    Each page marks page 1 and its successor as expected, and an expected page that did not land is missing.
    This finds the first gap by aggregation instead of sorting a scan in a single task.
    """
    expected_pages = pages.selectExpr(
        "scan",
        "page",
        "stop_reason",
        "explode(array(1, page, try_add(page, 1))) AS slot",
    )
    is_landed = F.col("slot") == F.col("page")
    reason = F.when(
        F.bool_or(is_landed), F.max(F.when(is_landed, F.col("stop_reason")))
    ).otherwise("missing")
    page_reasons = (
        expected_pages.filter("slot >= 1")
        .groupBy("scan", "slot")
        .agg(reason.alias("reason"))
    )
    return (
        page_reasons.filter(F.col("reason").isNotNull())
        .groupBy("scan")
        .agg(
            F.min("slot").alias("stop_page"),
            F.min_by("reason", "slot").alias("stop_reason"),
        )
    )


def with_cutoff(pages: DataFrame) -> DataFrame:
    """Add the scan's `stop_page` and `stop_reason` to each page, and a `reads` flag for pages within the cutoff."""
    joined = join_lookup_table(
        pages.drop("stop_reason"), find_scan_stops(pages), ["scan"], "inner"
    )
    return joined.withColumn("reads", F.col("page").between(1, F.col("stop_page")))


def audit_scans(pages: DataFrame) -> DataFrame:
    """Report where each scan of `get_latest_pages` stops, with its actual and reported record counts."""
    pages = with_cutoff(pages)
    scans = pages.groupBy("scan", "stop_page", "stop_reason").agg(
        F.max(F.when(F.col("page") == 1, F.col("total_items"))).alias("announced"),
        F.count_if(F.col("page") > F.col("stop_page")).alias("surplus_pages"),
    )
    ids = pages.filter("reads").select("scan", F.explode("ids").alias("id"))
    record_counts = ids.groupBy("scan").agg(
        F.count("*").alias("records"), F.count_distinct("id").alias("distinct_ids")
    )
    audit = scans.join(record_counts, "scan", "left").fillna(
        0, ["records", "distinct_ids"]
    )
    return audit.select(
        "scan.*",
        "stop_page",
        "stop_reason",
        "records",
        "distinct_ids",
        "announced",
        "surplus_pages",
    )


def plan_scans(
    runs: DataFrame, resolved_provinces: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the scans requested by `runs`, with `started_at`, `stop_page` and any `fault` that invalidates the run.

    A run without province inputs has a single scan of all provinces. A province listed more than once is read
    once per occurrence (counted in `times`), so only its last `input_position` matters for deduplication.
    """
    outcome = F.concat_ws(" among ", "outcome", empty_to_null("candidates"))
    province_error = F.format_string(
        "province %d (%s): %s", "position", "input", outcome
    )
    province_scans = resolved_provinces.groupBy(
        _scan_key(), "run_id", "started_at"
    ).agg(
        F.max("position").alias("input_position"),
        F.count("*").alias("times"),
        F.min(F.when(F.col("province_id").isNull(), province_error)).alias("fault"),
    )
    default_cols = {
        "province_id": F.lit(None).cast("string"),
        "input_position": F.lit(1),
        "times": F.lit(1),
    }
    full_scans = runs.filter(F.size("provinces") == 0).withColumns(default_cols)
    full_scans = full_scans.select(
        _scan_key(), "run_id", "started_at", "input_position", "times"
    )
    scans = province_scans.unionByName(full_scans, allowMissingColumns=True).join(
        find_scan_stops(pages), "scan", "left"
    )
    scans = scans.fillna({"stop_page": 1, "stop_reason": "missing"})
    province_label = F.coalesce("scan.province_id", F.lit("all provinces"))
    page_error = F.format_string(
        "page %d (%s): %s", "stop_page", province_label, "stop_reason"
    )
    return scans.withColumn(
        "fault",
        F.coalesce(
            "fault",
            F.when(F.col("stop_reason").isin(*_BROKEN_PAGE_REASONS), page_error),
        ),
    )


def filter_valid_scans(scans: DataFrame) -> DataFrame:
    """Filter the output of `plan_scans` to runs in which no scan has a `fault`."""
    return scans.join(scans.filter(F.col("fault").isNotNull()), "run_id", "left_anti")


def union_provinces(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Join the output of `get_latest_pages` to `scans`, keeping page 1 through each scan's stop page."""
    joined = join_lookup_table(pages.drop("stop_reason"), scans, ["scan"], "inner")
    return joined.filter(F.col("page").between(1, F.col("stop_page")))


def get_latest_lots(read_pages: DataFrame) -> DataFrame:
    """Return the last record read for each id, regardless of its version, normalized to the `lots` schema."""
    order_cols = ("run_id", "input_position", "page", "position")
    records = explode_page_records(read_pages, *order_cols[:-1], "started_at")
    return normalize_lots(
        get_latest_per_key(records, ["id"], order_cols), ingested_at="started_at"
    )


def run_reports(scans: DataFrame, read_pages: DataFrame) -> DataFrame:
    """Report each run's number of saved `records`, including duplicates, or the `fault` that invalidated it."""
    faults = scans.select("run_id", F.lit(0).alias("records"), "fault")
    counts = read_pages.select(
        "run_id", (F.size("ids") * F.col("times")).alias("records")
    )
    combined = faults.unionByName(counts, allowMissingColumns=True)
    return combined.groupBy("run_id").agg(
        F.sum("records").alias("records"), F.min("fault").alias("fault")
    )
