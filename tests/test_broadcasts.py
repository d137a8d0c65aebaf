"""Test that an archive whose on-disk size exceeds the broadcast threshold is not broadcast after decoding."""

import pytest

from lotatlas.algorithms.keyed import exclude_incoming_keys
from lotatlas.operators.lots import key_violations
from lotatlas.plans.details.ingest import refresh_all_details
from lotatlas.plans.store.ingest import publish_map_changes
from lotatlas.sources.responses import catalog_pages, detail_documents, geocode_answers
from lotatlas.sources.store import read_table
from lotatlas.sources.tables import (
    CATALOG_RESPONSES,
    DETAIL_RESPONSES,
    GEOCODE_RESPONSES,
    LOTS,
)
from lotatlas.workspace import stage, stored_bytes
from tests import rows
from tests.support import settings, write_tables


@pytest.fixture
def archives(tmp_path):
    lot_ids = list(map(str, range(1000)))
    return write_tables(
        tmp_path / "data",
        lots=list(map(rows.lot, lot_ids)),
        detail_responses=[
            rows.detail_response(int(key), rows.document(key, f"Jl. {key}"))
            for key in lot_ids
        ],
        geocode_responses=[
            rows.geocode_response(int(key), f"Jl. {key}", (1, 2)) for key in lot_ids
        ],
    )


@pytest.fixture
def staged_plans(spark, archives, monkeypatch):
    """Capture the physical plans of the DataFrames a detail run stages, with both archives too large to broadcast."""
    plans = {}

    def stage_spy(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, label)

    monkeypatch.setattr("lotatlas.plans.details.ingest.stage", stage_spy)
    min_size = min(
        stored_bytes(read_table(spark, archives, table))
        for table in (DETAIL_RESPONSES, GEOCODE_RESPONSES)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(min_size // 4)}):
        yield plans


def test_full_refresh_does_not_broadcast_archives(spark, archives, staged_plans):
    assert refresh_all_details(spark, archives).filter("latitude = 1").count() == 1000
    assert "Broadcast" not in staged_plans["attempts"]


def test_republish_does_not_broadcast_archives(spark, archives, staged_plans):
    assert (
        publish_map_changes(spark, archives).filter("change = 'added'").count() == 1000
    )
    assert "Broadcast" not in staged_plans["attempts"]


@pytest.mark.parametrize("fits", [True, False])
def test_merge_broadcasts_keys_only_if_file_size_is_within_threshold(
    spark, archives, fits
):
    stored, incoming = (read_table(spark, archives, LOTS) for _ in range(2))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                stored_bytes(incoming) // (1 if fits else 2)
            )
        },
    ):
        for df in (
            exclude_incoming_keys(stored, incoming, LOTS.key),
            key_violations(stored, incoming, stored_is_sound=True),
        ):
            assert (
                "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
            ) == fits
            assert df.isEmpty()


@pytest.mark.parametrize(
    ("table", "decoded", "column"),
    [
        (DETAIL_RESPONSES, detail_documents, "lot_id"),
        (GEOCODE_RESPONSES, geocode_answers, "latitude"),
        (CATALOG_RESPONSES, catalog_pages, "records"),
    ],
)
def test_filter_on_decoded_column_parses_json_once(
    spark, archives, table, decoded, column
):
    filtered_df = decoded(read_table(spark, archives, table)).dropna(subset=column)
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
        == 1
    )
