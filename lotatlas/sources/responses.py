"""Decode landed API responses into typed rows.

Decoding is a narrow transformation with one output row per input row. A bad response never raises: its
`error` is set to 'failed' (no response, or HTTP 400 and above) or 'invalid' (the body does not match its
payload schema), and each job decides how to handle it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import drop_duplicates_by_key
from lotatlas.functions.json_text import is_json
from lotatlas.sources import payloads
from lotatlas.sources.tables import CATALOG_FEED

# Ordering columns for selecting the latest response when a request has several.
RECENCY_COLUMNS = ("fetched_at", "response_id")
RECORD_COLUMNS = dict(
    zip(
        (key.removesuffix("!") for key in payloads.RECORD_SCHEMA),
        CATALOG_FEED.columns[2:],
    )
)
DOCUMENT_PATHS = {
    **{name: f"data.{key}" for key, name in RECORD_COLUMNS.items()},
    "lot_code": "data.kodeLot",
    "view_count": "data.views",
    **{
        name: f"data.content.seller.{key}"
        for key, name in payloads.SELLER_COLUMNS.items()
    },
    **{
        name: f"data.content.organizer.{key}"
        for key, name in payloads.ORGANIZER_COLUMNS.items()
    },
    "has_content": "data.content?",
    "assets": "data.content.barangs",
}


def is_failed_fetch() -> Column:
    """Return a condition that is true when a fetch got no response or an HTTP error."""
    return F.coalesce(F.col("http_status") >= 400, F.lit(True))


def _decode_responses(
    responses: DataFrame, shape: dict, paths: Mapping[str, str]
) -> DataFrame:
    decoded = payloads.decode(
        responses, F.when(~is_failed_fetch(), F.col("body")), shape, paths
    )
    return decoded.withColumn(
        "error",
        F.when(is_failed_fetch(), "failed").when(F.col("fault").isNotNull(), "invalid"),
    )


def decode_province_lists(responses: DataFrame) -> DataFrame:
    """Decode province responses into a `provinces` array, setting `error` on failure."""
    return _decode_responses(
        responses, payloads.PROVINCE_LIST_SCHEMA, {"provinces": "data"}
    ).drop("body", "fault")


def catalog_pages(responses: DataFrame) -> DataFrame:
    """Decode catalog responses into `total_pages`, `total_items`, `records` and record `ids`, setting `error` on failure.

    One invalid record invalidates the whole page.
    """
    paths = {
        "total_pages": "totalPage",
        "total_items": "totalItem",
        "records": "data",
        "ids": "data.id",
    }
    return _decode_responses(responses, payloads.CATALOG_PAGE_SCHEMA, paths).drop(
        "body", "fault"
    )


def explode_page_records(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `catalog_pages` into one row per record, with `passthrough_cols`, a 1-based `position` and the feed columns."""
    exploded = pages.select(
        *passthrough_cols, F.posexplode("records").alias("index", "record")
    )
    fields = (f"record.{key} AS {name}" for key, name in RECORD_COLUMNS.items())
    return exploded.selectExpr(*passthrough_cols, "index + 1 AS position", *fields)


def detail_documents(responses: DataFrame) -> DataFrame:
    """Decode detail responses into the raw values of the `DOCUMENT_PATHS` columns, setting `error` on failure."""
    return _decode_responses(
        responses, payloads.DETAIL_RESPONSE_SCHEMA, DOCUMENT_PATHS
    ).drop("body", "fault")


def decode_valid_documents(responses: DataFrame) -> DataFrame:
    """Return the `detail_documents` rows that have no error."""
    return detail_documents(responses).filter(F.col("error").isNull()).drop("error")


def geocode_answers(responses: DataFrame) -> DataFrame:
    """Decode geocoder responses into an `outcome` ('hit', 'miss' or 'invalid') and, for hits, coordinates.

    The geocoder reports its status in the body, so the HTTP status is ignored.
    """
    paths = {"status": "status", "locations": "results.geometry.location"}
    decoded = payloads.decode(
        responses, F.col("body"), payloads.GEOCODE_RESPONSE_SCHEMA, paths
    )
    with_location = decoded.withColumn(
        "location", F.when(F.col("status") == "OK", F.get("locations", 0))
    )
    outcome = (
        F.when(F.col("location").isNotNull(), "hit")
        .when(F.col("fault").isNull(), "miss")
        .otherwise("invalid")
    )
    result_cols = {
        "outcome": outcome,
        "latitude": F.col("location.lat"),
        "longitude": F.col("location.lng"),
    }
    return with_location.withColumns(result_cols).drop(
        "body", "fault", "location", *paths
    )


def bad_responses(responses: DataFrame, shape: dict) -> DataFrame:
    """Return failed or invalid responses, deduplicated by `response_id`, with a `reason`, a `problem` and the raw body."""
    decoded = _decode_responses(responses, shape, paths={})
    rejected = decoded.filter(F.col("error").isNotNull()).select(
        "response_id", "fetched_at", "http_status", "body", "fault"
    )
    reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(is_failed_fetch(), "http_error")
        .when(is_json("body"), "schema")
        .otherwise("not_json")
    )
    problem = (
        F.when(F.col("reason") == "no_answer", "the request got no answer")
        .when(
            F.col("reason") == "http_error",
            F.format_string("the service answered HTTP %d", "http_status"),
        )
        .when(F.col("reason") == "schema", F.col("fault"))
        .when(
            F.length("body") > 0,
            F.format_string(
                "%d characters that are not one JSON value", F.length("body")
            ),
        )
        .otherwise("the body is empty")
    )
    deduplicated = drop_duplicates_by_key(rejected, "response_id")
    return (
        deduplicated.withColumn("reason", reason)
        .withColumn("problem", problem)
        .drop("fault")
    )


def ignored_keys(responses: DataFrame, shape: dict) -> DataFrame:
    """Count valid responses per key `path` not declared in the schema `shape`, with first and last seen times."""
    valid = _decode_responses(responses, shape, paths={}).filter(
        F.col("error").isNull()
    )
    undeclared_keys = valid.select(
        *RECENCY_COLUMNS,
        F.explode(payloads.find_undeclared_keys("body", shape)).alias("path"),
    ).distinct()
    return undeclared_keys.groupBy("path").agg(
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
