"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from lotatlas import workspace
from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.plans.details.queries import decode_detail_documents
from lotatlas.plans.history.queries import trending_lots
from lotatlas.plans.listings.queries import listing_rejects
from lotatlas.plans.search.queries import search_lots
from lotatlas.registry import all_queries
from tests.support import get_executed_plan, settings


def test_search_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(search_lots(spark, sample_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*), ReadSchema", plan))
    for predicate in (
        "GreaterThanOrEqual(reserve_price",
        "EqualTo(seller_province",
        "IsNotNull(latitude",
    ):
        assert predicate in pushed_filters
    assert "seller_phone" not in plan and "office_name" not in plan


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (decode_detail_documents, "from_json("),
        (trending_lots, "from_json("),
        (listing_rejects, "MapInArrow"),
    ],
)
def test_payload_is_parsed_once(spark, sample_dir, query, parser):
    assert get_executed_plan(query(spark, sample_dir)).count(parser) == 1


@pytest.mark.parametrize(
    "name",
    [
        "search_top_lots",
        "sample_map_points",
        "vanished_lots",
        "market_rollup",
        "trending_lots",
    ],
)
def test_top_n_per_key_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(all_queries()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_catalog",
        "catalog_run_reports",
        "decode_catalog_pages",
        "detail_run_summary",
    ],
)
def test_raw_body_is_not_shuffled_by_key(
    spark, sample_dir, as_if_large, monkeypatch, name
):
    def assert_no_body_shuffle(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        assert not re.search(
            r"Exchange\nInput.*\bbody#.*\nArguments: hashpartitioning", plan
        )
        return df

    original_save = workspace.save
    monkeypatch.setattr(
        workspace,
        "save",
        lambda df, folder: original_save(assert_no_body_shuffle(df), folder),
    )
    assert_no_body_shuffle(all_queries()[name](spark, sample_dir))


def test_lookup_on_hot_key_uses_skew_join(spark):
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, small_partition_conf):
        joined_df = join_lookup_table(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
        )
