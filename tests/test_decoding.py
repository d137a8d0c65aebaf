"""Tests for strict response decoding. The malformed bodies are synthetic."""

import json

import pytest

from lotatlas.plans.catalog.queries import decode_catalog_pages
from lotatlas.plans.details.queries import decode_detail_documents
from lotatlas.plans.geocoding.queries import geocode_lookup
from lotatlas.plans.store.queries import quarantine_bad_responses
from tests import rows
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    collect_rows,
    read_stored_rows,
    write_tables,
)

INVALID_OVERRIDES = [
    {"id": None},
    {"nilaiLimit": 12},
    {"status": True},
    {"status": ["TAYANG"]},
    {"version": "1"},
    {"version": 1.0},
    {"version": -1},
    {"views": 2**32},
    {"content": ""},
    {"content": []},
    {"content": {"barangs": {"id": "a"}}},
    {"content": {"barangs": [None]}},
    {"content": {"barangs": [{"id": "a"}, {"nama": "no id"}]}},
    {"content": {"barangs": [{"id": "a", "luas": 120}]}},
    {"content": {"barangs": [{"id": "a", "jenisObjek": {"id": "k"}}]}},
    {"content": {"seller": {"nomorTelepon": 5550100}}},
    {"content": {"attachments": {}}},
]
VALID_OVERRIDES = [
    {"version": 2**32 - 1, "views": 0, "status": None},
    {"unknown": {"id": 1}, "ID": 2, "mismatch": 3, "closed": False},
    {
        "content": {
            "barangs": None,
            "seller": {},
            "attachments": [None, 1, "x", [], {"id": 5}],
        }
    },
]


def decoded(spark, folder, documents):
    responses = [
        rows.detail_response(response_id, data)
        for response_id, data in enumerate(documents)
    ]
    by_id = collect_by_key(
        decode_detail_documents(
            spark, write_tables(folder, detail_responses=responses)
        ),
        "response_id",
    )
    return [by_id[response_id] for response_id in range(len(documents))]


def test_schema_violation_at_any_depth_invalidates_only_its_document(spark, tmp_path):
    results = decoded(
        spark,
        tmp_path,
        [
            rows.document("a") | override
            for override in INVALID_OVERRIDES + VALID_OVERRIDES
        ],
    )
    assert [row["error"] for row in results] == ["invalid"] * len(INVALID_OVERRIDES) + [
        None
    ] * len(VALID_OVERRIDES)
    assert {row["assets_json"] for row in results[: len(INVALID_OVERRIDES)]} == {None}


def test_extracts_assets_and_address(spark, tmp_path):
    contents = [
        None,
        {},
        {"barangs": []},
        *(
            {"barangs": [rows.asset(first_address), rows.asset("second")]}
            for first_address in (None, "\t")
        ),
    ]
    results = decoded(
        spark,
        tmp_path,
        [
            rows.document("a", content=content, namaLokasi="Kota")
            for content in contents
        ],
    )
    assert [row["assets_json"] for row in results[:3]] == ["[]", "null", "[]"]
    assert [len(asset) for asset in json.loads(results[3]["assets_json"])] == [13, 13]
    assert [(row["address"], row["eligible"]) for row in results] == [
        ("Kota", True)
    ] * 4 + [("\t", False)]


def test_invalid_record_invalidates_entire_page(spark, tmp_path):
    escaped_body = json.dumps(
        rows.envelope([rows.record("c", namaLot="m² 🏠")]), indent=2
    ).replace('"lotId"', '"lot\\u0049d"')
    pages = [
        rows.catalog_page(1, 1, 1, [rows.record("a"), rows.record("b", nilaiLimit=12)]),
        rows.catalog_page(2, 1, 2, [], body=escaped_body),
    ]
    (row,) = collect_rows(
        decode_catalog_pages(spark, write_tables(tmp_path, catalog_responses=pages))
    )
    assert (row["lot_id"], row["title"], row["status"]) == ("c", "m² 🏠", None)


def test_geocoder_outcomes(spark, tmp_path):
    responses = [
        rows.geocode_response(1, "two results", (1, 2.5), (3, 4))
        | {"http_status": 500},
        rows.geocode_response(2, "no result"),
        rows.geocode_response(3, "refused", (1, 2), status="OVER_QUERY_LIMIT"),
        rows.geocode_response(4, "bad second result", (1, 2), ("3", 4)),
        rows.geocode_response(6, "older hit", (1, 2)),
        rows.geocode_response(5, "older hit", hours=1),
    ]
    lookup = collect_by_key(
        geocode_lookup(spark, write_tables(tmp_path, geocode_responses=responses)),
        "address",
    )
    assert {
        address: (row["outcome"], row["longitude"]) for address, row in lookup.items()
    } == {
        "two results": ("hit", 2.5),
        "no result": ("miss", None),
        "refused": ("miss", None),
        "bad second result": ("invalid", None),
        "older hit": ("miss", None),
    }


def test_quarantine_reports_json_path_of_invalid_field(spark, tmp_path):
    overrides = [
        {"nilaiLimit": 12},
        {"views": -1},
        {"content": {"barangs": [{"id": "a"}, {}]}},
    ]
    responses = [
        rows.detail_response(i, rows.document("a") | override)
        for i, override in enumerate(overrides)
    ]
    quarantine_df = quarantine_bad_responses(
        spark, write_tables(tmp_path, detail_responses=responses)
    )
    assert [row.problem for row in quarantine_df.orderBy("response_id").collect()] == [
        "$.data.nilaiLimit is not a string",
        "$.data.views is out of range",
        "$.data.content.barangs[].id is missing",
    ]


@pytest.mark.parametrize("fixture", ["sample_dir", "awkward_dir"])
def test_quarantine_records_reasons_and_preserves_raw_bodies(
    spark, request, fixture, tmp_path
):
    folder = request.getfixturevalue(fixture)
    output = str(tmp_path / "quarantine")
    assert_matches_sql(
        quarantine_bad_responses(spark, folder, output).drop("problem"),
        folder,
        "quarantine_reasons",
    )
    bodies = {
        row["response_id"]: row["body"]
        for row in read_stored_rows(folder, "detail_responses")
    }
    quarantined = collect_rows(spark.read.parquet(output).filter("source = 'detail'"))
    assert quarantined and all(
        row["problem"] and row["body"] == bodies[row["response_id"]]
        for row in quarantined
    )
