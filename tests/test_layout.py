"""Test that exports and bucketed stores support shuffle-free joins and that searches benefit from data skipping."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lotatlas.operators.details import full_worklist, filter_pending
from lotatlas.operators.search import filter_price, filter_seller_location, map_points
from lotatlas.plans.catalog.ingest import ingest_catalog
from lotatlas.plans.details.ingest import ingest_details
from lotatlas.plans.details.queries import pending_lots
from lotatlas.plans.search.queries import search_lots
from lotatlas.plans.store.ingest import bucket_store, export_snapshot
from lotatlas.sources import buckets
from lotatlas.sources.snapshot import ExportLayout, open_snapshot, write_snapshot
from lotatlas.sources.store import Store
from lotatlas.sources.tables import LOTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_stored_rows,
)


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def many_files(spark, large_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("export") / "the map's 100% files")
    export_snapshot(
        spark, large_dir, export_dir, ExportLayout(buckets=4, file_bytes=8 << 10)
    )
    return export_dir


def test_search_on_export_does_not_shuffle(spark, large_dir, many_files, as_if_large):
    result_df = search_lots(spark, many_files)
    plan = get_executed_plan(result_df)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_matches_sql(result_df, large_dir, "search_lots")
    assert not spark.catalog.listTables()


def test_province_and_price_filters_skip_most_exported_rows(spark, many_files):
    lots_df, details_df = open_snapshot(spark, many_files)
    province_counts_df = (
        details_df.filter("seller_province <> ''").groupBy("seller_province").count()
    )
    province = province_counts_df.orderBy("count").take(20)[-1].seller_province
    assert min(len(lots_df.inputFiles()), len(details_df.inputFiles())) >= 32
    assert (
        0
        < count_scanned_rows(filter_seller_location(details_df, province, None))
        < 0.2 * details_df.count()
    )
    assert (
        0
        < count_scanned_rows(filter_price(lots_df, 500_000_000, 520_000_000))
        < 0.25 * lots_df.count()
    )


def test_subsequent_jobs_preserve_store_bucketing(
    spark, sample_dir, tmp_path, as_if_large
):
    store_dir = str(tmp_path)
    bucket_store(spark, sample_dir, store_dir, buckets=8)
    assert_matches_sql(pending_lots(spark, store_dir), sample_dir, "pending_lots")
    assert_matches_sql(
        ingest_details(spark, sample_dir, store_dir), sample_dir, "ingest_details"
    )
    assert_matches_sql(
        ingest_catalog(spark, sample_dir, store_dir), sample_dir, "ingest_catalog"
    )
    lots_df, details_df = open_snapshot(spark, store_dir)
    unbucketed_lots_df, unbucketed_details_df = (
        spark.read.parquet(*df.inputFiles()) for df in (lots_df, details_df)
    )
    for query in (
        map_points,
        lambda lots, details: filter_pending(full_worklist(lots), details),
    ):
        assert "Exchange" not in get_executed_plan(query(lots_df, details_df))
        assert_same_rows(
            collect_rows(query(lots_df, details_df)),
            collect_rows(query(unbucketed_lots_df, unbucketed_details_df)),
        )


def test_small_merge_shuffles_only_incoming_rows_and_bounds_file_count(
    spark, sample_dir, tmp_path, monkeypatch
):
    bucket_store(spark, sample_dir, str(tmp_path), buckets=4)
    store = Store(spark, tmp_path)
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def spy_save_as_table(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df.drop("lot_id")))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    for title in ("Ruko", "Rumah", "Tanah"):
        store.merge(LOTS, store.read(LOTS).limit(9).withColumn("title", F.lit(title)))
        plan_above_bucketed_scan = plans[-1][: plans[-1].index("Bucketed: true")]
        assert "Exchange" not in plan_above_bucketed_scan
        assert len(store.read(LOTS).inputFiles()) <= 2 * 4
    assert store.read(LOTS).count() == len(read_stored_rows(sample_dir, "lots"))


def test_skewed_table_is_written_unbucketed_with_hot_key_split_across_files(
    spark, sample_dir, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1000)
    lots_df, details_df = open_snapshot(spark, sample_dir)
    skewed_df = details_df.withColumn(
        "lot_id",
        F.when(F.hash("id") % 3 == 0, lots_df.first().lot_id).otherwise(
            F.col("lot_id")
        ),
    )
    snapshot = write_snapshot(
        lots_df,
        skewed_df,
        str(tmp_path / "map"),
        layout=ExportLayout(buckets=16, file_bytes=2 << 10),
    )
    assert [table["buckets"] for table in snapshot.tables.values()] == [16, None]
    files = Path(snapshot.place).glob("lot_details.parquet/part-*")
    assert (
        max(pq.read_metadata(path).num_rows for path in files) < details_df.count() / 10
    )
    assert_same_rows(
        collect_rows(map_points(*open_snapshot(spark, snapshot.place))),
        collect_rows(map_points(lots_df, skewed_df)),
    )


def test_bucket_count_scales_with_table_size(spark, large_dir, monkeypatch):
    snapshot = open_snapshot(spark, large_dir)
    assert buckets.choose_bucket_count(*snapshot) == 2
    monkeypatch.setattr(
        buckets,
        "BUCKET_BYTES",
        Path(large_dir, "lot_details.parquet").stat().st_size // 100,
    )
    assert buckets.choose_bucket_count(*snapshot) == 128
