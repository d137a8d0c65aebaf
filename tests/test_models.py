"""Tests for the ML queries: holdout quality, data leakage and edge-case inputs."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotatlas.models.categories import accuracy_per_label
from lotatlas.models.prices import sale_quality
from lotatlas.plans.geocoding.queries import estimate_missing_coordinates
from lotatlas.plans.listings.queries import link_listings_to_lots
from lotatlas.plans.market.queries import estimate_reserve_price, predict_auction_sale
from lotatlas.plans.properties.queries import classify_lot_category
from lotatlas.plans.results import write_report
from tests import rows
from tests.support import collect_by_key, collect_rows, read_stored_rows, write_tables


def test_price_estimates_beat_median_baseline(spark, large_dir):
    priced = [
        row
        for row in collect_rows(estimate_reserve_price(spark, large_dir))
        if row["reserve_price"] > 0
    ]
    median = statistics.median(
        row["reserve_price"] for row in priced if not row["held_out"]
    )
    holdout = [row for row in priced if row["held_out"]]
    error = statistics.median(
        abs(math.log(row["estimate"] / row["reserve_price"])) for row in holdout
    )
    assert error <= 0.4 * statistics.median(
        abs(math.log(median / row["reserve_price"])) for row in holdout
    )


def test_sale_probabilities_meet_auc_and_calibration_thresholds(spark, large_dir):
    predictions = predict_auction_sale(spark, large_dir)
    holdout = [
        row
        for row in collect_rows(predictions)
        if row["held_out"] and row["label"] is not None
    ]
    sold, unsold = (
        np.array([row["probability"] for row in holdout if row["label"] == label])
        for label in (1, 0)
    )
    auc = (sold[:, None] > unsold).mean() + (sold[:, None] == unsold).mean() / 2
    assert auc >= 0.65
    assert np.mean([*sold, *unsold]) == pytest.approx(
        len(sold) / len(holdout), abs=0.04
    )
    assert sale_quality(predictions).first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_category_classifier_beats_majority_class_baseline(spark, large_dir):
    labelled = [
        row
        for row in collect_rows(classify_lot_category(spark, large_dir))
        if row["label"] is not None
    ]
    ((majority_label, _),) = Counter(
        row["label"] for row in labelled if not row["held_out"]
    ).most_common(1)
    holdout = [row for row in labelled if row["held_out"]]
    assert (
        sum(row["category"] != row["label"] for row in holdout)
        <= sum(row["label"] != majority_label for row in holdout) / 6
    )


def test_coordinate_estimates_beat_office_median_baseline(spark, large_dir):
    estimates = collect_by_key(
        estimate_missing_coordinates(spark, large_dir), "detail_id"
    )
    details = read_stored_rows(large_dir, "lot_details")
    coords_by_office = defaultdict(list)
    for row in details:
        if estimates[row["id"]]["role"] == "training":
            coords_by_office[row["organizer_office"] or ""].append(
                (row["latitude"], row["longitude"])
            )
    office_medians = {
        office: np.median(coords, axis=0) for office, coords in coords_by_office.items()
    }
    errors = [
        [
            math.dist((row["latitude"], row["longitude"]), prediction)
            for prediction in (
                (estimates[row["id"]]["est_lat"], estimates[row["id"]]["est_lng"]),
                office_medians[row["organizer_office"] or ""],
            )
        ]
        for row in details
        if estimates[row["id"]]["role"] == "held_out"
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert model_error <= 0.25 * baseline_error


def test_most_listings_link_to_correct_lot(spark, large_dir):
    links = collect_rows(link_listings_to_lots(spark, large_dir))
    holdout = [row for row in links if row["held_out"] and row["true_lot_id"]]
    assert len(holdout) >= 100
    assert (
        np.mean([row["linked_lot_id"] == row["true_lot_id"] for row in holdout]) >= 0.93
    )
    assert (
        np.mean(
            [row["linked_lot_id"] not in (None, row["true_lot_id"]) for row in holdout]
        )
        <= 0.02
    )
    assert all(
        (row["score"] is None) == (row["linked_lot_id"] is None) for row in links
    )


def override_holdout_rows(table_rows, **overrides):
    return [
        row | overrides if row["lot_id"][-1] in "0123" else row for row in table_rows
    ]


@pytest.mark.parametrize(
    ("query", "key", "answer", "table", "values"),
    [
        (
            estimate_reserve_price,
            "lot_id",
            "estimate",
            "lots",
            {"reserve_price": 5, "deposit": 1},
        ),
        (predict_auction_sale, "lot_id", "probability", "lots", {"status": "TERJUAL"}),
        (
            classify_lot_category,
            "lot_id",
            "category",
            "lot_details",
            {"assets_json": '[{"jenisObjek":{"nama":"Kapal"}}]'},
        ),
        (
            estimate_missing_coordinates,
            "detail_id",
            "est_lat",
            "lot_details",
            {"latitude": 50.0, "longitude": 8.0},
        ),
    ],
)
def test_predictions_ignore_holdout_labels_and_order(
    spark, sample_dir, tmp_path, query, key, answer, table, values
):
    tables = {
        name: read_stored_rows(sample_dir, name)[::-1]
        for name in ("lots", "lot_details")
    }
    modified_dir = write_tables(
        tmp_path, **tables | {table: override_holdout_rows(tables[table], **values)}
    )
    original, modified = (
        {row[key]: row[answer] for row in collect_rows(query(spark, folder))}
        for folder in (sample_dir, modified_dir)
    )
    assert original == modified


def test_holdout_auction_codes_do_not_leak_into_links(spark, sample_dir, tmp_path):
    tables = {
        name: read_stored_rows(sample_dir, name)
        for name in ("lots", "lot_details", "listings")
    }
    original = collect_by_key(link_listings_to_lots(spark, sample_dir), "listing_id")
    tables["listings"] = [
        row | {"auction_code": "0"} if original[row["id"]]["held_out"] else row
        for row in tables["listings"]
    ]
    modified = collect_by_key(
        link_listings_to_lots(spark, write_tables(tmp_path, **tables)), "listing_id"
    )
    assert any(row["held_out"] and row["linked_lot_id"] for row in original.values())
    assert all(
        modified[listing_id]["linked_lot_id"] == row["linked_lot_id"]
        for listing_id, row in original.items()
    )


@pytest.mark.parametrize(
    ("query", "table", "is_sound"),
    [
        (predict_auction_sale, "lots", lambda row: 0 <= row["probability"] <= 1),
        (
            classify_lot_category,
            "lots",
            lambda row: row["category"] in ("Tanah", "Rumah"),
        ),
        (
            estimate_missing_coordinates,
            "lot_details",
            lambda row: abs(row["est_lat"]) <= 90 and abs(row["est_lng"]) <= 180,
        ),
        (
            link_listings_to_lots,
            "listings",
            lambda row: row["score"] is None or 0 <= row["score"] <= 1,
        ),
    ],
)
def test_every_edge_case_row_gets_valid_prediction(
    spark, awkward_dir, query, table, is_sound
):
    predictions = collect_rows(query(spark, awkward_dir))
    assert len(predictions) == len(read_stored_rows(awkward_dir, table))
    assert all(map(is_sound, predictions))


def test_edge_case_lots_get_finite_price_estimates(spark, awkward_dir):
    lot_ids, ids_with_details = (
        {row["lot_id"] for row in read_stored_rows(awkward_dir, name)}
        for name in ("lots", "lot_details")
    )
    estimates = collect_by_key(estimate_reserve_price(spark, awkward_dir), "lot_id")
    assert estimates.keys() == lot_ids & ids_with_details
    assert all(0 < row["estimate"] < math.inf for row in estimates.values())


@pytest.mark.parametrize(
    ("names", "price", "category"),
    [(["lot-0"], None, None), (["lot-0", "lot-a"], 1000, "Ruko")],
)
def test_models_handle_zero_or_one_training_lot(
    spark, tmp_path, names, price, category
):
    details = [
        rows.detail(name, name, [rows.asset(kind="Ruko")], latitude=1.0, longitude=2.0)
        for name in names
    ]
    data_dir = write_tables(
        tmp_path,
        lots=[rows.lot(name, status="TERJUAL") for name in names],
        lot_details=details,
    )
    assert collect_rows(estimate_reserve_price(spark, data_dir))[0][
        "estimate"
    ] == pytest.approx(price)
    assert (
        collect_rows(classify_lot_category(spark, data_dir))[0]["category"] == category
    )
    assert collect_rows(estimate_missing_coordinates(spark, data_dir))[0][
        "est_lat"
    ] == (price and 1.0)
    assert 0 < collect_rows(predict_auction_sale(spark, data_dir))[0]["probability"] < 1


def make_category_name(index):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{index:03}")


def test_classifier_handles_high_cardinality_labels(spark, tmp_path):
    labels = {
        f"{index}-{suffix}": make_category_name(index)
        for index in range(200)
        for suffix in "0ab"
    }
    lots = [
        rows.lot(lot_id, title=f"Dijual {label} murah")
        for lot_id, label in labels.items()
    ]
    details = [
        rows.detail(lot_id, lot_id, [rows.asset(kind=label)])
        for lot_id, label in labels.items()
    ]
    predictions = classify_lot_category(
        spark, write_tables(tmp_path, lots=lots, lot_details=details)
    )
    assert {
        row["lot_id"]: row["category"] for row in collect_rows(predictions)
    } == labels
    assert write_report("Accuracy", accuracy_per_label(predictions)).count() == 200


def test_price_model_handles_high_cardinality_asset_types(spark, tmp_path):
    lots, details = [], []
    for index in range(60):
        for suffix, area in zip("0abc", (70, 50, 100, 200)):
            lot_id = f"{index}-{suffix}"
            assets = [rows.asset(kind=make_category_name(index), luas=str(area))]
            lots.append(rows.lot(lot_id, reserve_price=area * 1000 * (index + 1) ** 2))
            details.append(rows.detail(lot_id, lot_id, assets))
    for row in collect_rows(
        estimate_reserve_price(
            spark, write_tables(tmp_path, lots=lots, lot_details=details)
        )
    ):
        assert row["estimate"] == pytest.approx(row["reserve_price"], rel=0.02)


def test_linking_breaks_ties_by_office_and_matches_on_two_fields(spark, tmp_path):
    offices = {"north": "Utara", "south": "Selatan"}
    lots = [rows.lot(lot_id, office_name=office) for lot_id, office in offices.items()]
    lots += [
        rows.lot(code, title=f"Rumah {code}", reserve_price=ord(code)) for code in "ABC"
    ]
    shared_fields = {"title": "Tanah", "price": "1000", "collateral": "100"}
    listings = [
        shared_fields | {"id": lot_id, "auction_by": office}
        for lot_id, office in offices.items()
    ]
    for code in "ABC":
        listings.append(
            {
                "id": code,
                "title": f"Rumah {code}",
                "price": str(ord(code)),
                "auction_code": code,
            }
        )
    details = [rows.detail(code, code, lot_code=code) for code in "AB"]
    links = link_listings_to_lots(
        spark, write_tables(tmp_path, lots=lots, lot_details=details, listings=listings)
    )
    assert all(row["linked_lot_id"] == row["listing_id"] for row in collect_rows(links))
