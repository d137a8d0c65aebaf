"""Tests for the report queries, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from lotatlas.registry import all_queries
from tests import rows
from tests.support import read_stored_rows, write_tables


def result(spark, folder, name, columns, **tables):
    df = all_queries()[name](spark, write_tables(folder, **tables)).select(
        *columns.split()
    )
    return sorted(map(tuple, df.collect()))


def test_lot_seen_again_at_stored_version_is_not_outdated(spark, tmp_path):
    versions = {"same": 1, "stale": 0, "changed": 2}
    assert result(
        spark,
        tmp_path,
        "outdated_details",
        "lot_id lot_version changed_at",
        lots=[rows.lot(name) for name in versions],
        lot_details=[
            rows.detail(name, name, ingested_at=rows.at(1)) for name in versions
        ],
        catalog_feed=[
            rows.feed_record(version, name, 2, lot_version=version)
            for name, version in versions.items()
        ],
    ) == [("changed", 2, rows.at(2))]


def test_trailing_week_includes_lower_bound_and_excludes_current_record(
    spark, tmp_path
):
    prices = [(1, 0, "100"), (2, 1, "300"), (3, 168, "400"), (4, 169, "700")]
    feed = [
        rows.feed_record(record_id, "a", hours, reserve_text=text, office_id="o")
        for record_id, hours, text in prices
    ]
    actual = result(
        spark,
        tmp_path,
        "office_trailing_prices",
        "record_id peers peer_mean ratio",
        catalog_feed=feed * 2,
    )
    assert actual == [
        (1, 0, None, None),
        (2, 1, 100, 3),
        (3, 2, 200, 2),
        (4, 2, 350, 2),
    ]


def test_only_last_stale_record_survives(spark, tmp_path):
    feed = [
        rows.feed_record(record_id, "a", lot_version=version)
        for record_id, version in enumerate([2, 5, 4])
    ]
    tables = {"lots": [rows.lot("a", lot_version=3)], "catalog_feed": feed}
    actual = result(
        spark,
        tmp_path,
        "stale_overwrites",
        "record_id highest_before survives",
        **tables,
    )
    assert actual == [(0, 3, False), (2, 5, True)]


def test_history_opens_new_period_for_reverted_state_and_orders_late_records(
    spark, tmp_path
):
    prices = [(1, 0, "100"), (2, 1, "100"), (3, 3, "100"), (4, 2, "90")]
    feed = [
        rows.feed_record(record_id, "a", hours, reserve_text=text)
        for record_id, hours, text in prices
    ]
    actual = result(
        spark,
        tmp_path,
        "lot_history",
        "period reserve_price valid_to sightings",
        catalog_feed=feed * 2,
    )
    assert actual == [
        (1, 100, rows.at(2), 2),
        (2, 90, rows.at(3), 1),
        (3, 100, None, 1),
    ]


def test_status_duration_starts_at_first_occurrence_of_normalized_status(
    spark, tmp_path
):
    events = [
        ("a", 0, "tayang "),
        ("a", 4, "TAYANG"),
        ("a", 6, ""),
        ("a", 10, "BATAL"),
        ("b", 0, "TAYANG"),
    ]
    events += [("b", 5, "Batal"), ("b", 6, "TAYANG")]
    feed = [
        rows.feed_record(i, lot_id, hours, status=status)
        for i, (lot_id, hours, status) in enumerate(events)
    ]
    actual = result(
        spark,
        tmp_path,
        "status_transitions",
        "from_status transitions median_hours",
        catalog_feed=feed,
    )
    assert actual == [("BATAL", 1, 1), ("TAYANG", 2, 7.5)]


def test_record_at_monday_midnight_counts_from_next_week(spark, tmp_path):
    tables = {
        "lots": [rows.lot("a")],
        "catalog_feed": [rows.feed_record(1, "a", 120, reserve_text="7")],
    }
    tables["catalog_feed"].append(rows.feed_record(2, "b", 119, reserve_text="-5"))
    actual = result(
        spark, tmp_path, "weekly_catalog_stock", "as_of lots total_reserve", **tables
    )
    assert actual == [
        (date(2026, 4, 6) + timedelta(weeks=week), 2, 7 if week else 1000)
        for week in range(13)
    ]


def test_outlier_detection_requires_at_least_five_prices(spark, tmp_path):
    prices_by_office = {"large": [1, 2, 4, 8, 4096, 0], "small": [1, 1, 2, 4096]}
    lots = [
        rows.lot(f"{office}{index}", office_id=office, reserve_price=price)
        for office, prices in prices_by_office.items()
        for index, price in enumerate(prices)
    ]
    actual = result(
        spark, tmp_path, "price_outliers", "lot_id score outlier", lots=lots
    )
    assert [score for _, score, _ in actual[:5]] == pytest.approx(
        [0.6745 * num_mads for num_mads in (-2, -1, 0, 1, 10)]
    )
    assert [lot_id for lot_id, _, is_outlier in actual if is_outlier] == ["large4"]
    assert [score for _, score, _ in actual[5:]] == [None] * 4


def test_open_lot_is_reported_missing_after_exactly_three_weeks(spark, tmp_path):
    events = [
        ("gone", 0, " tayang"),
        ("recent", 1, "TAYANG"),
        ("sold", 0, "TERJUAL"),
        ("newest", 21 * 24, "TAYANG"),
    ]
    feed = [
        rows.feed_record(i, lot_id, hours, status=status)
        for i, (lot_id, hours, status) in enumerate(events)
    ]
    assert result(
        spark, tmp_path, "vanished_lots", "lot_id days_unseen", catalog_feed=feed
    ) == [("gone", 21)]


def test_retry_queue_applies_retry_policy(spark, tmp_path):
    histories = {
        "again": [500, 404, None, 429],
        "tired": [503] * 5,
        "gone": [500, 404],
        "garbled": [200],
    }
    outcomes = [
        (lot_id, status)
        for lot_id, statuses in histories.items()
        for status in statuses
    ]
    responses = [
        rows.response(index, "<html>", requested_lot_id=lot_id, http_status=status)
        for index, (lot_id, status) in enumerate([("fine", 500), *outcomes])
    ]
    data_dir = write_tables(
        tmp_path,
        detail_responses=[
            *responses * 2,
            rows.detail_response(99, rows.document("fine")),
        ],
    )
    queue_df = all_queries()["fetch_retry_queue"](
        spark, data_dir, f"{data_dir}/queue.parquet"
    )
    assert sorted(
        map(
            tuple,
            queue_df.select(
                "requested_lot_id", "attempts", "verdict", "retry_at"
            ).collect(),
        )
    ) == [
        ("again", 2, "retry", rows.at() + timedelta(seconds=4)),
        ("garbled", 0, "invalid", None),
        ("gone", 0, "refused", None),
        ("tired", 5, "exhausted", None),
    ]
    assert [row["requested_lot_id"] for row in read_stored_rows(data_dir, "queue")] == [
        "again"
    ]


def test_auction_times_are_converted_to_utc(spark, tmp_path):
    expected_times = {
        " 2026-04-14T10:00:00+07:00 ": datetime(2026, 4, 14, 3),
        "2026-04-14T10:00:00-00:30": datetime(2026, 4, 14, 10, 30),
        "2026-09-06T00:30:00Z": datetime(2026, 9, 6, 0, 30),
        "2026-04-14 10:00:00": datetime(2026, 4, 14, 3),
        "01/01/2000": datetime(1999, 12, 31, 17),
        **dict.fromkeys(
            [
                "2026-04-14T10:00:00",
                "30/02/2026",
                "2026-04-14 10:00:60",
                "01/01/2100",
                "soon",
                "",
                None,
            ]
        ),
    }
    lots = [
        rows.lot(f"{index:02}", starts_at=text)
        for index, text in enumerate(expected_times)
    ]
    actual = result(spark, tmp_path, "lot_analysis_table", "lot_id starts", lots=lots)
    assert [start_time for _, start_time in actual] == list(expected_times.values())
