"""Test that approximate queries stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from lotatlas.algorithms import similarity
from lotatlas.plans.geocoding.queries import (
    approx_frequent_addresses,
    match_similar_addresses,
)
from lotatlas.plans.history.queries import approx_distinct_lots
from lotatlas.plans.market.queries import approx_price_quantiles
from tests import rows
from tests.plain import get_first_asset, jaccard, trigrams
from tests.support import collect_by_key, collect_rows, read_stored_rows, write_tables


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_lots_within_error_bound(spark, folder):
    lots_by_group = defaultdict(set)
    for row in read_stored_rows(folder, "catalog_feed"):
        office = row["office_id"] or ""
        week = row["seen_at"].date() - timedelta(days=row["seen_at"].weekday())
        for group in (
            ("office_week", office, week),
            ("office", office, None),
            ("week", None, week),
            ("all", None, None),
        ):
            lots_by_group[group].add(row["lot_id"])
    estimates = {
        tuple(row[:3]): row.lots
        for row in approx_distinct_lots(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {group: len(lots) for group, lots in lots_by_group.items()}, rel=0.03, abs=1
    )


def test_approx_price_quantiles_within_rank_error_bound(spark, folder):
    prices_by_group = defaultdict(list)
    for row in read_stored_rows(folder, "lots"):
        for keyword in ("any", "tanah", "rumah", "ruko"):
            if row["reserve_price"] > 0 and (
                keyword == "any" or keyword in row["title"].lower()
            ):
                prices_by_group[keyword, row["office_id"] or ""].append(
                    row["reserve_price"]
                )
    estimates = approx_price_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, percent)
        for group in prices_by_group
        for percent in (5, 25, 50, 75, 95)
    )
    for row in estimates:
        prices, tolerance = (
            prices_by_group[row.keyword, row.office_id],
            0.01 * row.lots + 1,
        )
        assert row.lots == len(prices) and row.price in prices
        min_rank = sum(price < row.price for price in prices) + 1
        max_rank = sum(price <= row.price for price in prices)
        assert (
            min_rank - tolerance <= row.lots * row.percent / 100 <= max_rank + tolerance
        )


def test_approx_frequent_addresses_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    addresses = [f"rare {i}" for i in range(90_000)] + [
        f"seen {n}" for n in range(30, 145) for _ in range(n)
    ]
    random.Random(0).shuffle(addresses)
    responses = [
        rows.response(response_id, None, address=address)
        for response_id, address in enumerate(addresses)
    ]
    estimates = collect_by_key(
        approx_frequent_addresses(
            spark, write_tables(tmp_path, geocode_responses=responses)
        ),
        "address",
    )
    exact_counts = Counter(addresses)
    total = len(addresses)
    assert {
        address for address, calls in exact_counts.items() if calls >= 0.001 * total
    } <= estimates.keys()
    for address, row in estimates.items():
        assert exact_counts[address] >= 0.0005 * total
        assert (row["calls"], row["total_calls"]) == (
            pytest.approx(exact_counts[address], abs=0.0005 * total),
            total,
        )


def assert_close_to_best(matches, queries, candidates):
    """Check `matches`, a mapping of query text to (candidate text, similarity), against a brute-force search."""
    candidates = {text: trigrams(text) for text in candidates}
    for text, (candidate, score) in matches.items():
        assert (
            text in queries
            and score >= 0.7
            and score == pytest.approx(jaccard(trigrams(text), candidates[candidate]))
        )
    best = {
        text: max(jaccard(grams, other) for other in candidates.values())
        for text in queries
        if (grams := trigrams(text))
    }
    matchable = [text for text in best if best[text] >= 0.8]
    assert len(matchable) >= 20
    assert sum(
        text in matches and matches[text][1] >= best[text] - 0.05 for text in matchable
    ) >= 0.95 * len(matchable)


def test_similar_address_matches_are_close_to_brute_force(spark, large_dir):
    details = sorted(
        read_stored_rows(large_dir, "lot_details"),
        key=lambda row: (row["ingested_at"], row["id"]),
    )
    locations = [
        (get_first_asset(row).get("alamat") or "", (row["latitude"], row["longitude"]))
        for row in details
    ]
    geocoded = {
        address: coordinates
        for address, coordinates in locations
        if None not in coordinates
    }
    matches = collect_rows(match_similar_addresses(spark, large_dir))
    matches_by_address = {
        row["address"]: (row["known_address"], row["similarity"]) for row in matches
    }
    assert len(matches_by_address) == len(matches)
    assert all(
        geocoded[row["known_address"]] == (row["latitude"], row["longitude"])
        for row in matches
    )
    assert_close_to_best(
        matches_by_address,
        {address for address, _ in locations} - geocoded.keys(),
        geocoded,
    )


@pytest.mark.parametrize(("street_count", "houses"), [(200, 15), (1, 3000)])
def test_splitting_oversized_buckets_preserves_recall(
    spark, monkeypatch, street_count, houses
):
    """All addresses share the same village suffix. Each query is a candidate with two letters deleted."""
    monkeypatch.setattr(similarity, "_BUCKET_SIZE", 16)
    rng = random.Random(0)

    def add_typos(text):
        deleted_indices = rng.sample(
            [index for index, char in enumerate(text) if char.isalpha()], 2
        )
        return " ".join(
            "".join(
                char for index, char in enumerate(text) if index not in deleted_indices
            ).split()
        )

    streets = ["".join(rng.choices("abdeikmnorstu", k=8)) for _ in range(street_count)]
    candidates = [
        f"jl {street} no {house_number} rt 0{house_number % 7} kel sukamaju kec cibiru kota bandara"
        for street in streets
        for house_number in range(houses)
    ]
    queries = [add_typos(text) for text in rng.sample(candidates, 200)]
    dfs = (
        spark.createDataFrame(pa.table({"text": texts}))
        for texts in (queries, candidates)
    )
    matches = {
        row.text: (row.known_text, row.similarity)
        for row in similarity.find_most_similar_texts(*dfs, 0.7).collect()
    }
    assert_close_to_best(matches, set(queries), candidates)


def test_finds_matches_across_shards(spark, monkeypatch):
    """Buckets are never split by additional hashes here, and each has roughly one shard per text."""
    monkeypatch.setattr(similarity, "_BUCKET_SIZE", 1)
    monkeypatch.setattr(
        similarity,
        "_min_hashes",
        lambda trigrams: np.zeros((len(trigrams), 384), np.uint32),
    )
    monkeypatch.setattr(similarity, "_DEPTHS", (24,))
    candidates = [
        "".join(random.Random(seed).choices("abdeikmnorstu", k=40))
        for seed in range(400)
    ]
    dfs = (
        spark.createDataFrame(pa.table({"text": texts}))
        for texts in ([text[1:] for text in candidates[:5]], candidates)
    )
    assert {
        row.known_text
        for row in similarity.find_most_similar_texts(*dfs, 0.7).collect()
    } == set(candidates[:5])


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_exact_search_matches_brute_force(spark, as_if_large, monkeypatch, threshold):
    """A small alphabet produces frequent ties, scores exactly at the threshold and widely shared trigrams."""
    monkeypatch.setattr(similarity, "_BUCKET_SIZE", 8)
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(900)]
    queries = [*texts[:400], "uvwxy"]
    candidates = [*texts[380:], "uvwxyz"]
    expected = {}
    for text in queries:
        neg_score, best_match = min(
            (-jaccard(trigrams(text), trigrams(other)), other) for other in candidates
        )
        if -neg_score >= threshold:
            expected[text] = (best_match, -neg_score)
    dfs = (
        spark.createDataFrame(pa.table({"text": [*side, None]}))
        for side in (queries, candidates)
    )
    actual = similarity.find_most_similar_texts(*dfs, threshold, exact=True).collect()
    assert {row.text: (row.known_text, row.similarity) for row in actual} == expected
    assert len(actual) == len(expected) and expected["uvwxy"] == ("uvwxyz", 0.75)


def test_approx_search_has_high_recall_against_exact_search(spark, large_dir):
    approx, exact = (
        collect_by_key(
            match_similar_addresses(spark, large_dir, exact=is_exact), "address"
        )
        for is_exact in (False, True)
    )
    assert all(
        row["similarity"] <= exact[address]["similarity"]
        for address, row in approx.items()
    )
    assert len(approx) >= 0.9 * len(exact) > 0
