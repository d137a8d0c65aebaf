"""Test the jobs that write to the store: business rules on small inputs, crash recovery and idempotency."""

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotatlas.plans.catalog.ingest import (
    KEY_CONFLICT_MESSAGE,
    RUN_REPORTS,
    ingest_catalog,
    merge_catalog_changes,
)
from lotatlas.plans.catalog.queries import catalog_run_reports
from lotatlas.plans.details.ingest import (
    END_OF_QUARTER,
    ingest_details,
    refresh_all_details,
)
from lotatlas.plans.details.queries import detail_worklist_outcomes
from lotatlas.plans.details.replay import replay_weekly_detail_runs
from lotatlas.plans.geocoding.queries import backfill_coordinates
from lotatlas.plans.store.ingest import (
    export_snapshot,
    ingest_full,
    publish_map_files,
    upgrade_store,
)
from lotatlas.sources.snapshot import open_snapshot
from lotatlas.sources.store import Store
from lotatlas.sources.tables import GEOCODE_LEDGER, LOT_DETAILS, LOTS
from tests import plain, rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    append_file,
    collect_rows,
    stopping,
    read_stored_rows,
    write_tables,
)


def read_ledger(spark, store_dir):
    return {
        row.usage_month: row.used
        for row in Store(spark, store_dir).read(GEOCODE_LEDGER).collect()
    }


def collect_geocoded_lot_ids(details_df):
    return sorted(
        row.lot_id for row in details_df.filter("latitude IS NOT NULL").collect()
    )


@pytest.fixture
def tight_budget(tmp_path):
    """Write a dataset with budget left for two geocode hits. Worklist order: hit, miss, no address, hit, hit, miss."""
    addresses = dict(zip("abcdef", ["hit", "miss", " ", "hit", "hit", "miss"]))
    return write_tables(
        tmp_path / "data",
        lots=[rows.lot(lot_id) for lot_id in "abcdefg"],
        detail_responses=[
            rows.detail_response(ord(lot_id), rows.document(lot_id, address))
            for lot_id, address in addresses.items()
        ],
        geocode_responses=[
            rows.geocode_response(1, "hit", (1, 2)),
            rows.geocode_response(2, " ", (3, 4)),
        ],
        geocode_ledger=[{"usage_month": "2026-06", "used": 998}],
    )


def test_failed_runs_are_discarded_and_last_read_record_wins(spark, tmp_path):
    pages = [
        rows.catalog_page(
            1, 1, 1, [rows.record("a", version=5), rows.record("b")], total_pages=5
        ),
        rows.catalog_page(2, 1, 2, [rows.record("a", version=2)], total_pages=2),
        rows.catalog_page(3, 1, 3, [rows.record("surplus")]),
        rows.catalog_page(4, 2, 1, [rows.record("before a gap")], total_pages=3),
        rows.catalog_page(5, 2, 3, [rows.record("after a gap")], total_pages=3),
        rows.catalog_page(6, 3, 1, [rows.record("ambiguous")], province_id="p-RIAU"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        catalog_runs=[
            rows.catalog_run(1),
            rows.catalog_run(2),
            rows.catalog_run(3, ["riau"]),
        ],
        province_responses=[rows.province_response(1, 3, ["RIAU", "KEPULAUAN RIAU"])],
        catalog_responses=pages,
    )
    lots_by_id = collect_by_key(
        ingest_catalog(spark, data_dir, tmp_path / "store"), "lot_id"
    )
    assert {lot_id: row["lot_version"] for lot_id, row in lots_by_id.items()} == {
        "a": 2,
        "b": 0,
    }
    assert sorted(
        map(tuple, Store(spark, tmp_path / "store").read(RUN_REPORTS).collect())
    ) == [
        (1, 3, None),
        (2, 0, "page 2 (all provinces): missing"),
        (3, 0, "province 1 (riau): ambiguous among RIAU, KEPULAUAN RIAU"),
    ]
    assert (
        collect_by_key(ingest_catalog(spark, data_dir, tmp_path / "store"), "lot_id")
        == lots_by_id
    )


def test_duplicate_lot_id_aborts_entire_merge(spark, tmp_path):
    page = rows.catalog_page(
        1, 1, 1, [rows.record("b"), rows.record("a", id="another")]
    )
    data_dir = write_tables(
        tmp_path / "data",
        lots=[rows.lot("a")],
        catalog_runs=[rows.catalog_run(1)],
        catalog_responses=[page],
    )
    assert collect_rows(
        ingest_catalog(spark, data_dir, tmp_path / "store")
    ) == read_stored_rows(data_dir, "lots")
    assert (
        Store(spark, tmp_path / "store").read(RUN_REPORTS).first().fault
        == KEY_CONFLICT_MESSAGE
    )


def test_run_reports_match_reference(spark, awkward_dir):
    reports_df = catalog_run_reports(spark, awkward_dir).selectExpr(
        "run_id", "records", "fault IS NOT NULL AS void"
    )
    assert_matches_sql(reports_df, awkward_dir, "saved_per_run")


def test_merging_catalog_changes_is_idempotent(spark, awkward_dir, tmp_path):
    merge_catalog_changes(spark, awkward_dir, tmp_path)
    assert {
        row.change
        for row in merge_catalog_changes(spark, awkward_dir, tmp_path).collect()
    } == {"unchanged"}
    assert_matches_sql(Store(spark, tmp_path).read(LOTS), awkward_dir, "upsert_lots")


def test_only_geocode_hits_consume_budget(spark, tight_budget):
    outcomes = (
        detail_worklist_outcomes(spark, tight_budget).orderBy("position").collect()
    )
    expected = [
        "geocoded",
        "miss",
        "no_address",
        "geocoded",
        "over_budget",
        "over_budget",
        "missing",
    ]
    assert [row.outcome for row in outcomes] == expected
    assert [row.used_before for row in outcomes] == [
        998,
        999,
        999,
        999,
        1000,
        1000,
        1000,
    ]


def test_budget_above_top_k_limit_geocodes_same_lots(spark, tight_budget, monkeypatch):
    monkeypatch.setattr("lotatlas.operators.details._LARGEST_TOP_K", 1)
    assert collect_geocoded_lot_ids(ingest_details(spark, tight_budget)) == ["a", "d"]


def test_backfill_updates_only_coordinates(spark, awkward_dir, tmp_path):
    backfilled_by_id = collect_by_key(
        backfill_coordinates(spark, awkward_dir, tmp_path).drop("source"), "id"
    )
    expected = [
        row | backfilled_by_id[row["id"]]
        for row in read_stored_rows(awkward_dir, "lot_details")
    ]
    assert_same_rows(collect_rows(Store(spark, tmp_path).read(LOT_DETAILS)), expected)
    assert_same_rows(
        collect_rows(Store(spark, tmp_path).read(GEOCODE_LEDGER)),
        read_stored_rows(awkward_dir, "geocode_ledger"),
    )


def test_interrupted_run_commits_nothing_and_rerun_does_not_double_charge(
    spark, tight_budget, tmp_path
):
    store_dir = tmp_path / "store"
    run_config = replace(END_OF_QUARTER, budget=2000)
    with stopping(before_commit=1), pytest.raises(Stopped):
        refresh_all_details(spark, tight_budget, store_dir, run_config)
    assert Store(spark, store_dir, seed=tight_budget).read(LOT_DETAILS).isEmpty()
    for _ in range(2):
        assert collect_geocoded_lot_ids(
            refresh_all_details(spark, tight_budget, store_dir, run_config)
        ) == ["a", "d", "e"]
        assert read_ledger(spark, store_dir) == {"2026-06": 1001}


def test_refresh_clears_coordinates_until_monthly_budget_resets(
    spark, tight_budget, tmp_path
):
    store_dir = tmp_path / "store"
    assert collect_geocoded_lot_ids(ingest_details(spark, tight_budget, store_dir)) == [
        "a",
        "d",
    ]
    assert (
        collect_geocoded_lot_ids(refresh_all_details(spark, tight_budget, store_dir))
        == []
    )
    july_run = replace(END_OF_QUARTER, run_at=datetime(2026, 7, 1))
    assert collect_geocoded_lot_ids(
        refresh_all_details(spark, tight_budget, store_dir, july_run)
    ) == ["a", "d", "e"]
    assert read_ledger(spark, store_dir) == {"2026-06": 1000, "2026-07": 3}


@pytest.mark.parametrize(
    ("options", "located"),
    [({"geocode": False}, []), ({"budget": None}, ["a", "d", "e"])],
)
def test_ingest_details_with_geocoding_disabled_or_unlimited_budget(
    spark, tight_budget, options, located
):
    details_df = ingest_details(
        spark, tight_budget, run=replace(END_OF_QUARTER, **options)
    )
    assert (details_df.count(), collect_geocoded_lot_ids(details_df)) == (6, located)


def test_geocode_responses_table_is_optional(spark, tmp_path):
    append_file(tmp_path, "lots", [rows.lot("a")])
    append_file(
        tmp_path,
        "detail_responses",
        [rows.detail_response(1, rows.document("a", "Jl. Satu"))],
    )
    assert [
        (row.id, row.latitude) for row in ingest_details(spark, str(tmp_path)).collect()
    ] == [("d-a", None)]


def test_weekly_replay_matches_reference(spark, sample_dir):
    assert_same_rows(
        collect_rows(replay_weekly_detail_runs(spark, sample_dir)),
        plain.simulate_weekly_runs(sample_dir)[0],
    )


def test_interrupted_replay_resumes_from_unfinished_run(spark, awkward_dir, tmp_path):
    expected_metrics, expected_details, expected_ledger = plain.simulate_weekly_runs(
        awkward_dir
    )
    with stopping(before_commit=7), pytest.raises(Stopped):
        replay_weekly_detail_runs(spark, awkward_dir, tmp_path)
    assert_same_rows(
        collect_rows(replay_weekly_detail_runs(spark, awkward_dir, tmp_path)),
        expected_metrics,
    )
    assert_same_rows(
        collect_rows(Store(spark, tmp_path).read(LOT_DETAILS)), expected_details
    )
    assert_same_rows(
        collect_rows(Store(spark, tmp_path).read(GEOCODE_LEDGER)), expected_ledger
    )
    assert len(list(tmp_path.glob("_commits/*.json"))) == 13


def test_full_ingest_bootstraps_empty_store_and_recovers_from_interruptions(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    store_dir = tmp_path / "store"
    append_file(data_dir, "catalog_runs", [rows.catalog_run(1)])
    append_file(data_dir, "province_responses", [])
    append_file(
        data_dir,
        "catalog_responses",
        [
            rows.catalog_page(
                1, 1, 1, [rows.record("a"), rows.record("b", status="BATAL")]
            )
        ],
    )
    append_file(
        data_dir,
        "detail_responses",
        [rows.detail_response(1, rows.document("a", "hit"))],
    )
    append_file(
        data_dir, "geocode_responses", [rows.geocode_response(1, "hit", (1, 2))]
    )
    for commit_number in (1, 2):
        with stopping(before_commit=commit_number), pytest.raises(Stopped):
            ingest_full(spark, data_dir, store_dir)
    assert {
        (row.metric, row.label): row.n
        for row in ingest_full(spark, data_dir, store_dir).collect()
    } == {
        **{("rows", "lots"): 2, ("rows", "lot_details"): 1, ("rows", "located"): 1},
        **{("status", ""): 1, ("status", "BATAL"): 1, ("ledger", "2026-06"): 1},
        **{
            ("details", "saved"): 1,
            ("details", "failed"): 1,
            ("details", "geocoded"): 1,
        },
    }


def test_export_replaces_previous_snapshot_atomically(spark, awkward_dir, tmp_path):
    snapshot_dir = str(tmp_path / "snapshot")
    lots_only_dir = write_tables(tmp_path / "data", lots=[rows.lot("a")])
    export_snapshot(spark, awkward_dir, snapshot_dir)
    with stopping(before_commit=1), pytest.raises(Stopped):
        export_snapshot(spark, lots_only_dir, snapshot_dir)
    for table_name, exported_df in zip(
        ("lots", "lot_details"), open_snapshot(spark, snapshot_dir)
    ):
        assert_same_rows(
            collect_rows(exported_df), read_stored_rows(awkward_dir, table_name)
        )
    export_snapshot(spark, lots_only_dir, snapshot_dir)
    assert [df.count() for df in open_snapshot(spark, snapshot_dir)] == [1, 0]
    assert not Store(spark, snapshot_dir).has(GEOCODE_LEDGER)


def test_published_map_files_are_plain_parquet_at_fixed_paths(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "map"
    publish_map_files(spark, awkward_dir, str(output_dir))
    assert_same_rows(
        read_stored_rows(output_dir, "catalog_lots"),
        read_stored_rows(awkward_dir, "lots"),
    )
    assert_same_rows(
        read_stored_rows(output_dir, "lot_details"),
        read_stored_rows(awkward_dir, "lot_details"),
    )
    data_dir = write_tables(tmp_path / "data", lots=[rows.lot("a")])
    publish_map_files(spark, data_dir, str(output_dir))
    assert [path.name for path in output_dir.iterdir()] == ["catalog_lots.parquet"]
    assert read_stored_rows(output_dir, "catalog_lots") == read_stored_rows(
        data_dir, "lots"
    )
    with pytest.raises(FileExistsError, match="something other than an export"):
        publish_map_files(spark, awkward_dir, data_dir)


def test_upgrade_store_adds_missing_columns_and_tables(spark, tmp_path):
    append_file(
        tmp_path, "lot_details", [rows.detail("new", "a", latitude=1.0, longitude=2.0)]
    )
    pq.write_table(
        pa.Table.from_pylist([rows.detail("old", "b")]),
        tmp_path / "lot_details.parquet" / "old.parquet",
    )
    for _ in range(2):
        assert {
            row.id: row.latitude
            for row in upgrade_store(spark, str(tmp_path)).collect()
        } == {"new": 1.0, "old": None}
    assert len(list(tmp_path.glob("_commits/*.json"))) == 1
    for table in (LOTS, GEOCODE_LEDGER):
        (data_file,) = tmp_path.glob(f"{table.name}/*/*.parquet")
        assert pq.read_schema(data_file).names == table.columns
        assert Store(spark, tmp_path).read(table).isEmpty()
