"""Test that small incremental runs decode few responses, validate few keys and collect metrics during the write."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotatlas.algorithms import bloom
from lotatlas.operators.details import run_summary
from lotatlas.operators.lots import key_violations
from lotatlas.plans.catalog import ingest as catalog_ingest
from lotatlas.plans.catalog.ingest import (
    KEY_VIOLATIONS,
    ingest_catalog,
    merge_catalog_changes,
)
from lotatlas.plans.details import ingest as details_ingest
from lotatlas.plans.details.ingest import (
    END_OF_QUARTER,
    geocode_worklist,
    charge_budget,
    ingest_details,
)
from lotatlas.sources.store import Store
from lotatlas.sources.tables import LOTS
from lotatlas.workspace import stage
from tests import rows
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    append_file,
    write_tables,
)


@pytest.mark.parametrize(
    ("estimate", "most_others"), [(5000, 500), (1250, 45_000), (0, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, estimate, most_others
):
    df = spark.range(105_000).selectExpr("id", "concat('Jl. ', id) AS address")
    candidates_df = bloom.maybe_wanted(
        df, df.filter("id < 5000").select("address"), "address", estimate
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 5000), F.count_if(F.col("id") >= 5000)
    ).first()
    assert true_positives == 5000 and false_positives <= most_others


def test_bloom_filter_is_size_bounded_and_does_not_shuffle_input(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 10)
    df, keys_df = spark.range(1000), spark.range(500)
    assert (
        "Exchange"
        not in get_executed_plan(bloom.maybe_wanted(df, keys_df, "id", 500)).split(
            "Range (0, 1000"
        )[0]
    )
    assert bloom.maybe_wanted(df, keys_df, "id", 2000) is df
    assert bloom.maybe_wanted(df, keys_df.limit(0), "id", 0).isEmpty()


@pytest.mark.parametrize("estimate", [100, 0, 10**9])
def test_bloom_filter_candidates_and_non_matches_cover_each_row_once(spark, estimate):
    args = spark.range(3000), spark.range(100), "id", estimate
    splits = bloom.maybe_wanted(*args), bloom.filter_definite_non_matches(*args)
    candidate_ids, non_match_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + non_match_ids) == list(range(3000)) and set(
        range(100)
    ) <= set(candidate_ids)


def test_small_worklist_decodes_few_geocode_responses(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        lots=[rows.lot(lot_id) for lot_id in "123"],
        detail_responses=[
            rows.detail_response(int(lot_id), rows.document(lot_id, f"Jl. {lot_id}"))
            for lot_id in "123"
        ],
        geocode_responses=[
            rows.geocode_response(call_id, f"Jl. {call_id % 2500}", (call_id, 0))
            for call_id in range(5000)
        ],
    )
    decoded_counts = []
    original_decode = details_ingest.geocode_answers
    monkeypatch.setattr(
        details_ingest,
        "geocode_answers",
        lambda df: decoded_counts.append(df.count()) or original_decode(df),
    )
    assert sorted(
        row.latitude for row in ingest_details(spark, data_dir).collect()
    ) == [2501, 2502, 2503]
    assert 6 <= sum(decoded_counts) <= 12


def test_large_worklist_with_prefiltered_responses_matches_reference(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(details_ingest, "_FEW_LOTS", 0)
    assert_matches_sql(
        ingest_details(spark, awkward_dir), awkward_dir, "ingest_details"
    )


def test_run_metrics_do_not_trigger_an_extra_job(spark, sample_dir, tmp_path):
    store = Store(spark, tmp_path, sample_dir)
    sc = spark.sparkContext
    attempts_df = stage(
        geocode_worklist(store, sample_dir, END_OF_QUARTER).filter("latitude IS NULL"),
        "attempts",
    )
    sc.setLocalProperty("spark.jobGroup.id", "tallies")
    _, metrics = charge_budget(store, attempts_df, END_OF_QUARTER, used=7)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        metrics == run_summary(attempts_df).first().asDict() | {"used_after": 7}
        and metrics["saved"] > 0
    )
    assert len(sc.statusTracker().getJobIdsForGroup("tallies")) == 1


def test_checking_only_incoming_keys_finds_every_violation(spark):
    rng = random.Random(0)
    stored = {f"c{number}": f"l{number}" for number in range(200)}
    incoming = {
        f"c{rng.randrange(2, 260)}": f"l{rng.randrange(2, 260)}" for _ in range(120)
    }
    incoming |= {"c0": "l1", "c1": "l0"}
    expected = {
        lot_id: count
        for lot_id, count in Counter((stored | incoming).values()).items()
        if count > 1
    }
    dfs = [
        spark.createDataFrame(pa.table({"id": [*id_map], "lot_id": [*id_map.values()]}))
        for id_map in (stored, incoming)
    ]
    for is_validated in (False, True):
        assert (
            dict(
                key_violations(*dfs, is_validated).select("value", "holders").collect()
            )
            == expected
        )
    assert len(expected) > 20 and "l0" not in expected


def test_validated_store_checks_only_incoming_keys_before_rewrite(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", lots=[rows.lot("a"), rows.lot("b")])
    store_dir = tmp_path / "store"
    validated_flags = []

    def spy_key_violations(stored, incoming, stored_is_sound):
        validated_flags.append(stored_is_sound)
        return key_violations(stored, incoming, stored_is_sound)

    monkeypatch.setattr(catalog_ingest, "key_violations", spy_key_violations)
    ingest_catalog(spark, data_dir, store_dir)
    append_file(data_dir, "catalog_runs", [rows.catalog_run(1)])
    append_file(
        data_dir,
        "catalog_responses",
        [rows.catalog_page(1, 1, 1, [rows.record("a", id="rival"), rows.record("c")])],
    )
    assert ingest_catalog(spark, data_dir, store_dir).count() == 2
    assert validated_flags == [False, True] and len(list(store_dir.glob("lots/*"))) == 1
    assert Store(spark, store_dir).read(KEY_VIOLATIONS).collect() == [
        ("lot_id", "a", 2, 1, "c-a", "rival")
    ]
    assert Store(spark, store_dir).is_sound(LOTS)
    merge_catalog_changes(spark, data_dir, store_dir)
    assert not Store(spark, store_dir).is_sound(LOTS)
