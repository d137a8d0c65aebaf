"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotatlas.llm import jaccard_join, linking, shingles
from lotatlas.workspace import stage
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    collect_by_doc_id,
    generate_text,
    words,
)
from tests.support import collect_rows


def shingles_of(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def apply_random_edits(base_words, seed, num_edits):
    rng = random.Random(seed)
    tokens = list(base_words)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["x", "y", f"z{seed}"])
    return " ".join(tokens)


def make_mixed_corpus():
    chain_words = words("chain", 200)
    threshold_words = words("tie", 44)
    texts = [
        *(
            generate_text("alone", 50),
            None,
            "",
            " \n",
            "one two",
            "ONE\ttwo",
            "one two three",
            "É",
            "é",
            "la " * 9,
            "la " * 5,
        ),
        *(
            " ".join(threshold_words),
            " ".join(threshold_words[:34]),
            " ".join(threshold_words[11:]),
        ),
        *(
            " ".join(chain_words[start : start + 74])
            for start in random.Random(0).sample(range(0, 120, 10), 12)
        ),
        *(
            apply_random_edits(words(cluster, 60 + 30 * cluster), seed, seed % 7)
            for cluster in range(3)
            for seed in range(25)
        ),
        *(generate_text("long", 30_000), generate_text("long", 25_000)),
    ]
    return dict(zip(random.Random(1).sample(range(-50, 10**6), len(texts)), texts))


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\0", max_size=70), min_size=1, max_size=4))
def test_shingle_hashing_preserves_set_and_union_sizes(texts):
    hashes, text_indices = shingles.shingle_sets(pa.array(texts), 5)
    assert np.bincount(text_indices, minlength=len(texts)).tolist() == [
        len(shingles_of(text)) for text in texts
    ]
    assert len(set(hashes)) == len(frozenset().union(*map(shingles_of, texts)))


def test_prefix_extends_only_over_low_cost_shingles():
    assert (
        jaccard_join.choose_prefix_extension(np.array([1] * 30 + [10_000] * 70), 26)
        == 4
    )
    assert jaccard_join.choose_prefix_extension(np.array([0] * 26 + [5] * 74), 26) == 0


def test_similar_groups_match_brute_force(spark, salted, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 4000)
    texts = make_mixed_corpus()
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        list(texts),
        lambda left, right: is_similar(shingle_sets[left], shingle_sets[right]),
    )
    actual = collect_by_doc_id(jaccard_join.similar_groups(documents(spark, texts)))
    assert {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    }


def test_similar_pairs_match_brute_force(spark):
    texts = make_mixed_corpus()
    class_ids = {
        shingles_of(texts[doc_id]): doc_id for doc_id in sorted(texts, reverse=True)
    }
    edges_df, members_df = jaccard_join.similar_pairs(documents(spark, texts))
    assert sorted(
        (sorted((row["src"], row["dst"])), row["similarity"])
        for row in collect_rows(edges_df)
    ) == sorted(
        (
            sorted((class_ids[left], class_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(class_ids, 2)
        if is_similar(left, right)
    )
    for doc_id, row in collect_by_doc_id(members_df).items():
        assert row["class_id"] == (
            class_ids[shingles_of(texts[doc_id])] if row["n_shingles"] else doc_id
        )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []

    def stage_spy(df, label):
        staged_df = stage(df, label)
        candidate_counts.append(staged_df.count() if label == "candidates" else 0)
        return staged_df

    monkeypatch.setattr(jaccard_join, "stage", stage_spy)
    texts = {
        seed: apply_random_edits(words("family", 150), seed, 2) for seed in range(400)
    }
    assert [
        row.doc_id
        for row in jaccard_join.drop_near_duplicates(documents(spark, texts)).collect()
    ] == [0]
    assert sum(candidate_counts) < 10 * len(texts)


def test_texts_just_below_threshold_do_not_inflate_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_pairs_across = linking.pairs_across

    def pairs_across_spy(*args):
        pairs_df = original_pairs_across(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(linking, "pairs_across", pairs_across_spy)
    base = words("family", 150)
    # When 21 of its 146 shingles are unique, a text shares 125 with any other, and a match requires 126.
    texts = {
        seed: " ".join(base[:-num_unique] + words(seed, num_unique))
        for seed, num_unique in enumerate([1] * 100 + [21] * 100)
    }
    actual = collect_by_doc_id(jaccard_join.similar_groups(documents(spark, texts)))
    assert [actual[seed]["component_id"] for seed in texts] == [0] * 100 + list(
        range(100, 200)
    )
    assert pair_counts[0] < len(texts)


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(10**6), 200)
    edges_df = spark.createDataFrame(
        pa.table({"src": [*chain[:-1], -1], "dst": [*chain[1:], -2]})
    )
    component_ids = {
        row["node"]: row["component"]
        for row in collect_rows(linking.components(stage(edges_df, "edges")))
    }
    assert len({component_ids[node] for node in chain}) == 1
    assert component_ids[-1] == component_ids[-2] != component_ids[chain[0]]
