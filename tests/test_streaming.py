"""Test that streaming queries match the batch results regardless of micro-batch boundaries and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lotatlas.registry import all_queries
from lotatlas.sources.store import Store
from lotatlas.sources.tables import LOTS, REJECTED_PAGES
from lotatlas.streaming import points, runner
from lotatlas.streaming import state as keyed_state
from lotatlas.streaming.counters import (
    LOT_ID_HOLDERS,
    STATUS_COUNTS,
    stream_key_conflicts,
    stream_status_counts,
)
from lotatlas.streaming.outputs import read_batches, get_last_batch_id
from lotatlas.streaming.points import (
    PAIRED_DETAILS,
    read_live_points,
    stream_map_points,
)
from lotatlas.streaming.upserts import (
    BAD_DOCUMENTS,
    read_current_rows,
    stream_lot_upserts,
)
from lotatlas.streaming.watches import (
    DETAIL_LAGS,
    SEARCH_ALERTS,
    stream_detail_lag,
    stream_lot_presence,
    stream_price_cuts,
    stream_search_alerts,
)
from lotatlas.workspace import stage
from tests import plain, rows
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_file,
    collect_rows,
    run_reference_sql,
    stopping,
    write_tables,
)

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
INGESTED_TABLES = (
    "catalog_feed",
    "catalog_responses",
    "detail_responses",
    "geocode_responses",
    "crawl_pages",
)


@contextmanager
def unreadable(*folders):
    """Zero out the Parquet files in `folders` so that reads fail, then restore those that still exist on exit."""
    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in Path(folder).rglob("part-*.parquet")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        if path.exists():
            path.write_bytes(content)


def get_latest_batch_rows(spark, store_dir, table):
    store = Store(spark, store_dir)
    return read_batches(store, table, since=get_last_batch_id(store, table)).collect()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_matches_batch_result_despite_restarts_and_late_files(spark, tmp_path, name):
    data_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    tables = generate_edge_case_tables(seed=2)
    static_tables = ("geocode_responses",) if name == "stream_detail_upserts" else ()
    streamed_tables = {
        table: tables.pop(table)
        for table in INGESTED_TABLES
        if table not in static_tables
    }
    for table, records in tables.items():
        append_file(data_dir, table, records)

    def append_chunk(chunk_index):
        for table, records in streamed_tables.items():
            append_file(data_dir, table, records[chunk_index::3])

    # The first commit initializes the job. Batch 0 is then replayed after it commits, and batch 1 fails once before it commits.
    for chunk_index, failure_point in enumerate(
        ({"after_commit": 2}, {"before_commit": 1})
    ):
        append_chunk(chunk_index)
        with stopping(**failure_point), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            STREAMING_QUERIES[name](spark, data_dir, store_dir, files_per_batch=1)
    append_chunk(2)
    with unreadable(f"{store_dir}/batches"):
        result_df = STREAMING_QUERIES[name](
            spark, data_dir, store_dir, files_per_batch=1, batches_per_merge=100
        )

    assert len(list(tmp_path.glob("store/_commits/*.json"))) == 4
    if name.endswith("_upserts"):
        assert_same_rows(
            collect_rows(STREAMING_QUERIES[name](spark, data_dir, store_dir)),
            collect_rows(result_df),
        )
    if name == "stream_listing_upserts":
        assert_same_rows(collect_rows(result_df), plain.merged_listings(data_dir))
        assert_same_rows(
            collect_rows(Store(spark, store_dir).read(REJECTED_PAGES)),
            plain.rejects(data_dir),
        )
        assert read_batches(Store(spark, store_dir), REJECTED_PAGES).count() == len(
            plain.rejects(data_dir)
        )
    else:
        assert_matches_sql(result_df, data_dir, name)
    if name == "stream_detail_upserts":
        errors = run_reference_sql(data_dir, "decoded_documents")["error"].drop_null()
        assert Store(spark, store_dir).read(BAD_DOCUMENTS).count() == len(errors)


def test_continuous_stream_picks_up_new_files(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    append_file(data_dir, "catalog_feed", [rows.feed_record(1, "a")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_lot_upserts, spark, data_dir, store_dir, every="100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_file(data_dir, "catalog_feed", [rows.feed_record(2, "b")])
            while query.isActive and Store(spark, store_dir).mark("streams/lots") < 1:
                time.sleep(0.1)
        finally:
            query.stop()
    assert sorted(row.lot_id for row in future.result().collect()) == ["a", "b"]


def test_chained_continuous_queries_emit_points_and_stop_together(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    detail_response = rows.detail_response(1, rows.document("a", "Jl. Satu"))
    data_dir = write_tables(
        tmp_path / "data", lots=[rows.lot("a")], detail_responses=[detail_response]
    )

    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            get_last_batch_id(Store(spark, store_dir), PAIRED_DETAILS) < batch_id
            and not future.done()
        ):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_map_points, spark, data_dir, store_dir, every="100 milliseconds"
        )
        try:
            await_batch(0)
            assert read_live_points(Store(spark, store_dir)).isEmpty()
            append_file(
                data_dir,
                "geocode_responses",
                [rows.geocode_response(1, "Jl. Satu", (1, 2))],
            )
            await_batch(1)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert [(row.lot_id, row.lat) for row in future.result().collect()] == [("a", 1)]
    assert not spark.streams.active


def test_upsert_writes_only_newer_records_and_respects_merge_interval(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", lots=[rows.lot("old")])
    store_dir = str(tmp_path / "store")

    def upsert_and_get_title_initials(*records):
        append_file(data_dir, "catalog_feed", list(records))
        stream_lot_upserts(spark, data_dir, store_dir, batches_per_merge=2)
        dfs = read_current_rows(Store(spark, store_dir), LOTS), Store(
            spark, store_dir
        ).read(LOTS)
        return [
            "".join(row.title[0] for row in df.orderBy("id").collect()) for df in dfs
        ]

    first_record = rows.feed_record(5, "a", title="A")
    assert upsert_and_get_title_initials(first_record) == ["AT", "T"]
    assert upsert_and_get_title_initials(
        first_record,
        rows.feed_record(4, "a", title="late"),
        rows.feed_record(6, "b", title="B"),
    ) == ["ABT", "ABT"]
    assert [row.title for row in get_latest_batch_rows(spark, store_dir, LOTS)] == ["B"]
    assert upsert_and_get_title_initials(rows.feed_record(7, "old", title="O")) == [
        "ABO",
        "ABT",
    ]


def test_search_alert_is_emitted_once_unless_earlier_record_arrives(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    detail = rows.detail("d", "a", latitude=1.0, longitude=2.0)
    data_dir = write_tables(
        tmp_path / "data", lot_details=[detail], search_requests=[{"search_id": 1}]
    )
    for record_id in (5, 6, 5, 4):
        append_file(data_dir, "catalog_feed", [rows.feed_record(record_id, "a")])
        stream_search_alerts(spark, data_dir, store_dir)
    alerts_df = read_batches(Store(spark, store_dir), SEARCH_ALERTS).select(
        "batch", "record_id"
    )
    assert sorted(alerts_df.collect()) == [(0, 5), (3, 4)]


def test_status_change_updates_only_affected_groups_without_table_scans(
    spark, tmp_path
):
    lots = [
        rows.lot(lot_id, office_id=lot_id, status="TAYANG", reserve_price=5)
        for lot_id in "abc"
    ]
    data_dir = write_tables(tmp_path / "data", lots=lots)
    store_dir = str(tmp_path / "store")
    stream_status_counts(spark, data_dir, store_dir)
    sold_record = rows.feed_record(
        1, "a", office_id="a", status="TERJUAL", reserve_text="7"
    )
    unchanged_record = rows.feed_record(
        2, "b", office_id="b", status="TAYANG", reserve_text="5"
    )
    with unreadable(data_dir, store_dir):
        append_file(data_dir, "catalog_feed", [sold_record, unchanged_record])
        counts_df = stream_status_counts(spark, data_dir, store_dir)
    assert sorted(counts_df.collect()) == [
        ("a", "TERJUAL", 1, 7),
        ("b", "TAYANG", 1, 5),
        ("c", "TAYANG", 1, 5),
    ]
    assert sorted(get_latest_batch_rows(spark, store_dir, STATUS_COUNTS)) == [
        ("a", "TAYANG", 0, 0, 1),
        ("a", "TERJUAL", 1, 7, 1),
    ]


def test_key_conflict_is_retracted_when_key_swap_completes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", lots=list(map(rows.lot, "abc")))
    store_dir = str(tmp_path / "store")
    append_file(data_dir, "catalog_feed", [rows.feed_record(2, "a", lot_id="b")])
    assert stream_key_conflicts(spark, data_dir, store_dir).collect() == [("b", 2, 1)]
    with unreadable(data_dir, store_dir):
        append_file(
            data_dir,
            "catalog_feed",
            [
                rows.feed_record(3, "b", lot_id="a"),
                rows.feed_record(1, "a", lot_id="c"),
            ],
        )
        conflicts_df = stream_key_conflicts(spark, data_dir, store_dir)
    assert conflicts_df.isEmpty()
    assert sorted(get_latest_batch_rows(spark, store_dir, LOT_ID_HOLDERS)) == [
        ("a", 1, 1, 1),
        ("b", 1, 1, 1),
    ]


def test_late_arriving_lower_price_retracts_price_cut_alert(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    append_file(
        data_dir,
        "catalog_feed",
        [
            rows.feed_record(1, "a", 1, reserve_text="100"),
            rows.feed_record(2, "a", 2, reserve_text="80"),
        ],
    )
    assert [
        (row.record_id, row.cut_share)
        for row in stream_price_cuts(spark, data_dir, store_dir).collect()
    ] == [(2, 0.2)]
    append_file(
        data_dir, "catalog_feed", [rows.feed_record(3, "a", 0, reserve_text="70")]
    )
    assert stream_price_cuts(spark, data_dir, store_dir).isEmpty()


def test_late_event_merges_two_sessions(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    append_file(
        data_dir,
        "catalog_feed",
        [rows.feed_record(1, "a", 0), rows.feed_record(2, "a", 336, status="BATAL")],
    )
    assert stream_lot_presence(spark, data_dir, store_dir).count() == 2
    append_file(
        data_dir,
        "catalog_feed",
        [rows.feed_record(3, "a", 168), rows.feed_record(1, "a", 0)],
    )
    append_file(data_dir, "catalog_feed", [])
    sessions = stream_lot_presence(
        spark, data_dir, store_dir, files_per_batch=1
    ).collect()
    assert [tuple(session) for session in sessions] == [
        ("a", rows.at(0), rows.at(336), 3, "BATAL")
    ]


def test_lot_presence_shuffles_no_derived_columns_and_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    shuffled_columns = []

    def fold_by_key_spy(events_df, *args):
        shuffled_columns.extend(events_df.columns)
        return keyed_state.fold_by_key(events_df, *args)

    monkeypatch.setattr("lotatlas.streaming.watches.fold_by_key", fold_by_key_spy)
    data_dir = str(tmp_path / "data")
    duplicate = rows.feed_record(1, "a", 0)
    null_key_records = [
        rows.feed_record(record_id, "b", record_id, status="BATAL") | {"lot_id": None}
        for record_id in (3, 4)
    ]
    null_time_record = rows.feed_record(5, "c", 0, status=None) | {"seen_at": None}
    append_file(
        data_dir,
        "catalog_feed",
        [
            duplicate,
            duplicate,
            rows.feed_record(2, "a", 0, status=None),
            *null_key_records,
            null_time_record,
        ],
    )
    assert Counter(
        map(
            tuple,
            stream_lot_presence(spark, data_dir, str(tmp_path / "store")).collect(),
        )
    ) == {
        ("a", rows.at(0), rows.at(0), 2, None): 1,
        (None, rows.at(3), rows.at(4), 2, "BATAL"): 1,
        ("c", None, None, 1, None): 1,
    }
    assert shuffled_columns == ["lot_id", "last_seen", "last_status", "last_record"]


def test_newer_geocode_responses_insert_update_and_delete_points(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    streamed_lot_ids = ("set", "moved", "cleared")
    data_dir = write_tables(
        tmp_path / "data",
        lots=[rows.lot(lot_id) for lot_id in (*streamed_lot_ids, "stored", "renamed")],
        lot_details=[
            rows.detail(f"d-{lot_id}", lot_id, latitude=9.0, longitude=9.0)
            for lot_id in ("stored", "renamed")
        ],
        detail_responses=[
            rows.detail_response(len(lot_id), rows.document(lot_id, lot_id))
            for lot_id in streamed_lot_ids
        ],
        geocode_responses=[
            rows.geocode_response(1, "moved", (1, 1)),
            rows.geocode_response(2, "cleared", (2, 2)),
        ],
    )

    def run_and_get_latitudes():
        return {
            row.lot_id: row.lat
            for row in stream_map_points(spark, data_dir, store_dir).collect()
        }

    assert run_and_get_latitudes() == {
        "moved": 1,
        "cleared": 2,
        "stored": 9,
        "renamed": 9,
    }
    responses = [(3, "set", (3, 3)), (4, "moved", (4, 4)), (5, "cleared")]
    append_file(
        data_dir,
        "geocode_responses",
        [rows.geocode_response(*response) for response in responses],
    )
    append_file(
        data_dir, "catalog_feed", [rows.feed_record(1, "renamed", lot_id="another")]
    )
    assert run_and_get_latitudes() == {"set": 3, "moved": 4, "stored": 9}


def test_detail_lag_updates_only_affected_lot_without_rereading_history(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    append_file(data_dir, "detail_responses", [])
    for day in range(20):
        append_file(
            data_dir,
            "catalog_feed",
            [
                rows.feed_record(100 * day + lot, str(lot), 24 * day)
                for lot in range(50)
            ],
        )
    stream_detail_lag(spark, data_dir, store_dir, files_per_batch=1)
    with unreadable(data_dir, f"{store_dir}/batches"):
        append_file(
            data_dir,
            "detail_responses",
            [rows.response(1, None, 24 * 5, requested_lot_id="7")],
        )
        stream_detail_lag(spark, data_dir, store_dir)
    written_rows = sorted(
        (row.batch, row.record_id, row.lag_seconds)
        for row in get_latest_batch_rows(spark, store_dir, DETAIL_LAGS)
    )
    assert written_rows == [(20, 307, 48 * 3600), (20, 407, 24 * 3600), (20, 507, 0)]


def test_skewed_address_is_sharded_and_updates_rewrite_only_affected_points(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(points, "ADDRESS_SHARDS", 16)
    store_dir = str(tmp_path / "store")
    addresses = {str(lot): "Kota" if lot % 3 else f"Jl. {lot}" for lot in range(300)}
    data_dir = write_tables(
        tmp_path / "data",
        lots=[rows.lot(lot_id) for lot_id in addresses],
        detail_responses=[
            rows.detail_response(int(lot_id), rows.document(lot_id, address))
            for lot_id, address in addresses.items()
        ],
        geocode_responses=[rows.geocode_response(1, "Kota", (1, 1))],
    )
    assert stream_map_points(spark, data_dir, store_dir).count() == 200
    state_df = spark.read.format("statestore").load(
        f"{store_dir}/_streams/map_points-places/progress"
    )
    assert state_df.filter("key.key LIKE '%Kota%'").count() == 16
    with unreadable(data_dir, store_dir):
        append_file(
            data_dir, "geocode_responses", [rows.geocode_response(2, "Jl. 6", (2, 2))]
        )
        append_file(data_dir, "catalog_feed", [rows.feed_record(1, "7", title="Ruko")])
        points_df = stream_map_points(spark, data_dir, store_dir)
    written_rows = sorted(
        (row.lot_id, row.title, row.lat)
        for row in get_latest_batch_rows(spark, store_dir, PAIRED_DETAILS)
    )
    assert (written_rows, points_df.count()) == (
        [("6", "Tanah", 2), ("7", "Ruko", 1)],
        201,
    )


def test_grouped_keys_share_state_rows_and_update_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_state, "KEY_GROUPS", 4, raising=False)
    store_dir = str(tmp_path / "store")
    lot_ids = list(map(str, range(100)))
    data_dir = write_tables(
        tmp_path / "data",
        lots=list(map(rows.lot, lot_ids)),
        detail_responses=[
            rows.detail_response(int(lot_id), rows.document(lot_id, f"Jl. {lot_id}"))
            for lot_id in lot_ids
        ],
        geocode_responses=[
            rows.geocode_response(int(lot_id), f"Jl. {lot_id}", (int(lot_id), 1))
            for lot_id in lot_ids
        ],
    )

    def run_and_get_updated_points():
        assert_matches_sql(
            stream_map_points(spark, data_dir, store_dir), data_dir, "stream_map_points"
        )
        return sorted(
            (row.lot_id, row.lat)
            for row in get_latest_batch_rows(spark, store_dir, PAIRED_DETAILS)
        )

    assert len(run_and_get_updated_points()) == 100
    for checkpoint in ("map_points-winners/progress", "map_points"):
        assert (
            spark.read.format("statestore")
            .load(f"{store_dir}/_streams/{checkpoint}")
            .count()
            == 4
        )
    append_file(
        data_dir,
        "detail_responses",
        [rows.detail_response(100, rows.document("7", "Jl. 8"))],
    )
    assert run_and_get_updated_points() == [("7", 8)]
    responses = [(100, "Jl. 7", (-7, 1)), (101, "Jl. 9", (-9, 1)), (8, "Jl. 8", (8, 1))]
    append_file(
        data_dir,
        "geocode_responses",
        [rows.geocode_response(*response) for response in responses],
    )
    assert run_and_get_updated_points() == [("9", -9)]


def test_small_batch_prunes_static_table_scan(spark, monkeypatch):
    static_df = stage(
        spark.range(500_000).selectExpr("id * 7919 % 500000 AS id").orderBy("id"),
        "sorted",
    )
    filtered_df = runner.filter_by_batch_keys(static_df, spark.range(7, 10), "id")
    assert sorted(row.id for row in filtered_df.collect()) == [7, 8, 9]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
    monkeypatch.setattr(runner, "_FILTER_KEYS", 2)
    assert runner.filter_by_batch_keys(static_df, spark.range(7, 10), "id").count() == 3
