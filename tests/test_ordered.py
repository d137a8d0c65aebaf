"""Tests that range-sliced windows match native window functions and stay balanced under key skew."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from tests.support import assert_same_rows, collect_by_key, collect_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with a third of its rows on a null key, a third on a hot key, and long runs of null values."""
    return spark.range(num_rows).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 100) END AS key",
        "nullif(pmod(hash(id), 9), 0) AS time",
        "id",
        "IF(pmod(hash(id), 9) BETWEEN 3 AND 6, NULL, pmod(hash(id, 1), 1000)) AS value",
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("copies", ["1", "1 + id % 2", "IF(id = 7, 400, 1)"])
def test_scan_matches_native_window_functions(spark, by, copies):
    df = make_skewed_df(spark, 900)
    measures = {
        "position": ordered.position(),
        "sum": ordered.sum_preceding("value"),
        "min": ordered.min_preceding("value"),
        "max": ordered.max_preceding("value"),
        "previous": ordered.previous("value"),
        "following": ordered.following("value"),
        "total": ordered.group_total("value"),
    }
    window = Window.partitionBy(*by).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "position": F.row_number().over(window),
        "sum": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        "min": F.min("value").over(preceding_window),
        "max": F.max("value").over(preceding_window),
        "previous": F.last("value", True).over(preceding_window),
        "following": F.first("value", True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        "total": F.sum("value").over(Window.partitionBy(*by)),
    }
    duplicated_df = df.withColumn(
        "copy", F.expr(f"explode(sequence(1, {copies}))")
    ).drop("copy")
    actual_df = ordered.scan(
        duplicated_df, by, ["time", "id"], measures, distinct=copies != "1"
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(df.withColumns(expected)))


def test_only_skewed_groups_are_split(spark):
    df = make_skewed_df(spark, 60_000)
    sizes = collect_rows(
        ordered.RangeSlicer(df, ["key"], ["time", "id"])
        .number(df)
        .groupBy("key", "_slice")
        .count()
    )
    assert max(size["count"] for size in sizes) < 60_000 / 8
    assert {size["_slice"] for size in sizes if size["key"] not in (None, "hot")} == {0}


def test_slice_ids_follow_sort_order_with_thousands_of_slices(spark):
    df = spark.range(200_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        slicer = ordered.RangeSlicer(df, [], ["id"])
    slice_ids = slicer.number(df).toArrow()["_slice"].to_numpy()
    assert len(slicer.cuts) > 7000
    assert set(np.diff(slice_ids)) == {0, 1} and slice_ids[-1] == len(slicer.cuts) + 1


def test_detects_heavily_duplicated_rows(spark):
    df = spark.range(30_000).selectExpr("greatest(id, 10000) AS id")
    assert ordered.RangeSlicer(df, [], ["id"]).has_hot_copies
    assert not ordered.RangeSlicer(df.distinct(), [], ["id"]).has_hot_copies


def test_small_tables_are_not_sampled(spark):
    with settings(spark, {ordered.SLICE_ROWS_SETTING: "1000"}):
        assert not ordered.RangeSlicer(make_skewed_df(spark, 900), [], ["id"]).cuts


def test_exact_quantiles(spark):
    df = make_skewed_df(spark, 900).selectExpr(
        "key", "double(coalesce(value, 500)) AS value"
    )
    levels = {"least": 0.0, "low": 0.25, "middle": 0.5, "greatest": 1.0}
    actual = collect_by_key(
        ordered.exact_quantiles(df, ["key"], "value", levels), "key"
    )
    input_rows = collect_rows(df)
    assert actual.keys() == {row["key"] for row in input_rows}
    for key, quantiles in actual.items():
        values = [row["value"] for row in input_rows if row["key"] == key]
        assert quantiles["n"] == len(values)
        assert [quantiles[name] for name in levels] == pytest.approx(
            np.quantile(values, list(levels.values()))
        )
