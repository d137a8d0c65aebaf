"""Find failed requests and determine whether the client's retry policy allows another attempt."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.sources.responses import RECENCY_COLUMNS
from lotatlas.workspace import stage

MAX_ATTEMPTS = 5
# Linear backoff: the retry delay increases by this much with each attempt.
BACKOFF_STEP = timedelta(seconds=2)


def request_log(
    provinces: DataFrame, catalog_pages: DataFrame, detail_documents: DataFrame
) -> DataFrame:
    """Union the decoded province, catalog and detail responses, with a `request` struct identifying each request."""
    result_columns = (*RECENCY_COLUMNS, "http_status", "error")
    categories = F.sort_array(F.array_distinct("categories")).alias("categories")
    log = provinces.select(*result_columns, F.lit("province").alias("source"), "run_id")
    for responses in (
        catalog_pages.select(
            *result_columns,
            F.lit("catalog").alias("source"),
            "run_id",
            "province_id",
            "page",
            categories,
        ),
        detail_documents.select(
            *result_columns, F.lit("detail").alias("source"), "requested_lot_id"
        ),
    ):
        log = log.unionByName(responses, allowMissingColumns=True)
    return log.select(
        F.struct(*log.drop(*result_columns).columns).alias("request"), *result_columns
    )


def find_failed_requests(log: DataFrame) -> DataFrame:
    """Return `request_log` requests whose latest response has an error, with `attempts`, `verdict` and `retry_at`.

    Only transient failures are retried: connection errors, throttling and server errors. `attempts` counts the
    transient failures since the last non-retryable response.
    """
    log = stage(log, "requests")
    recency_key = F.struct(*RECENCY_COLUMNS)
    is_final = F.expr("http_status <> 429 AND http_status NOT BETWEEN 500 AND 599")
    latest = log.groupBy("request").agg(
        F.max(F.struct(*RECENCY_COLUMNS, "error")).alias("last"),
        F.max(F.when(is_final, recency_key)).alias("last_final"),
    )
    responses = join_lookup_table(
        log,
        stage(latest.filter("last.error IS NOT NULL"), "unanswered"),
        ["request"],
        "inner",
    )
    is_attempt = F.col("last_final").isNull() | (recency_key > F.col("last_final"))
    per_request = responses.groupBy("request", "last")
    per_request = per_request.agg(
        F.count_distinct(F.when(is_attempt, F.col("response_id"))).alias("attempts")
    )

    attempts = F.col("attempts")
    verdict = (
        F.when(attempts >= MAX_ATTEMPTS, "exhausted")
        .when(attempts > 0, "retry")
        .when(F.col("last.error") == "failed", "refused")
        .otherwise("invalid")
    )
    retry_at = F.when(
        verdict == "retry", F.col("last.fetched_at") + attempts * F.lit(BACKOFF_STEP)
    ).alias("retry_at")
    return per_request.select(
        "last.response_id", "request.*", attempts, verdict.alias("verdict"), retry_at
    )
