"""Test latent retrieval against a dense SVD and brute-force verification of all document-item pairs."""

import math
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotatlas.llm import decontamination
from lotatlas.llm.decontamination import (
    LeakSearchConfig,
    weighted_lcs,
    drop_contaminated,
    find_leaks,
)
from lotatlas.llm.latent import TfIdf, right_singular_vectors
from tests.llm.corpora import documents, generate_zipf_words, collect_by_doc_id, words
from tests.support import collect_rows


def make_benchmark_df(spark, rows):
    schema = pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def around(seed, inserted_words, before=150):
    return " ".join(
        [
            *generate_zipf_words(f"before {seed}", before),
            *inserted_words,
            *generate_zipf_words(f"after {seed}", 100),
        ]
    )


def reworded(item, seed):
    """Return the item with about a fifth of its words replaced or dropped and some filler words inserted."""
    rng = random.Random(seed)
    choices = ([[word]] * 7 + [[], ["other"], [word, "indeed"]] for word in item)
    return [word for options in choices for word in rng.choice(options)]


def collect_leak_pairs(leaks_df):
    return {(row["doc_id"], row["item_id"]) for row in collect_rows(leaks_df)}


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=9)] * 2)
def test_weighted_lcs_matches_recursive_reference(item, text):
    weights = np.array([1.0, 2.0, 3.5, 8.0])

    @cache
    def reference_lcs(i, j):
        if i == len(item) or j == len(text):
            return 0
        return max(
            reference_lcs(i + 1, j),
            reference_lcs(i, j + 1),
            reference_lcs(i + 1, j + 1) + weights[item[i]] * (item[i] == text[j]),
        )

    assert weighted_lcs(np.array(item), np.array(text), weights) == reference_lcs(0, 0)


def test_randomised_svd_approximates_exact_svd():
    sequence = np.random.default_rng(0).zipf(1.3, 6000) % 120
    starts = np.arange(0, 5960, 20)
    matrix = TfIdf.of(sequence, starts, starts + 40, np.log1p(np.arange(120.0)))
    dense = np.zeros((matrix.count, 120))
    dense[matrix.rows, matrix.terms] = matrix.values
    identity = np.eye(120, dtype=np.float32)
    assert matrix.gram_times(identity) == pytest.approx(dense.T @ dense, abs=1e-3)
    basis = right_singular_vectors(
        matrix.gram_times, lambda x: x, 120, rank=10, passes=3
    )
    assert np.linalg.norm(dense @ basis) >= 0.99 * np.linalg.norm(
        np.linalg.svd(dense)[1][:10]
    )


def test_recall_against_exhaustive_search(spark):
    items = [generate_zipf_words(f"item {i}", 15 + i % 45) for i in range(90)]
    texts = {i: around(i, [], 30) for i in range(100, 140)}
    texts |= {i: around(i, reworded(items[i], i), i) for i in range(60)}
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    exhaustive = collect_leak_pairs(
        find_leaks(docs, benchmark, LeakSearchConfig(rank=2, min_cosine=-2))
    )
    retrieved = collect_leak_pairs(
        find_leaks(docs, benchmark, LeakSearchConfig(rank=64))
    )
    assert retrieved <= exhaustive <= {(i, i) for i in range(60)}
    assert len(retrieved) >= 0.97 * len(exhaustive) >= 52


@pytest.mark.parametrize("search", [LeakSearchConfig(), LeakSearchConfig(min_cosine=2)])
def test_long_verbatim_match_is_flagged_regardless_of_coverage_and_cosine(
    spark, search
):
    short_item = words("short", 59)
    long_item = words("long", 200)
    contaminated = {
        (offset, 2): around(offset, long_item[offset : offset + 13], before=offset)
        for offset in range(len(long_item) - 12)
    }
    contaminated |= {
        (300, 1): around(300, short_item[:30]),
        (301, 2): around(301, long_item[80:115]),
        (302, 1): " ".join(short_item[5:18]),
    }
    clean = {
        400: around(400, long_item[50:62]),
        401: around(401, [*long_item[50:57], "other", *long_item[57:64]]),
    }
    clean |= {
        doc_id: " ".join([*long_item[57:64], "other", *long_item[50:57]])
        for doc_id in range(410, 430)
    }
    docs = documents(
        spark, clean | {doc_id: text for (doc_id, _), text in contaminated.items()}
    )
    benchmark = make_benchmark_df(
        spark, [(1, " ".join(short_item)), (2, " ".join(long_item))]
    )
    assert (
        collect_leak_pairs(find_leaks(docs, benchmark, search)) == contaminated.keys()
    )


def test_handles_answers_long_items_and_edge_case_rows_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 400)
    question = words("q", 20)
    answer = ["forty", "two"]
    story = words("story", 300)
    popular = words("popular", 25)
    items = [
        *[(1, " ".join(question), " ".join(answer))] * 2,
        *((2, " ".join(story)), (3, "长江是亚洲最长的河流吗"), (4, " ".join(popular))),
        *((5, None), (6, ""), (7, "too short"), (None, around("unnamed", []))),
    ]
    clean = dict(
        enumerate(
            [
                around(1, question[:10]),
                None,
                "",
                "too short",
                around("unnamed", []),
                around(6, answer),
            ]
        )
    )
    contaminated = {
        (10, 1): around(10, [*question[:10], *answer]),
        (11, 1): around(11, [f"{word.upper()}!" for word in question], before=80_000),
        (12, 2): around(12, story[100:200]),
        (13, 3): "请问长江是亚洲最长的河流吗？是的。",
        **{(doc_id, 4): " ".join(popular) for doc_id in range(20, 500)},
    }
    docs = documents(
        spark, clean | {doc_id: text for (doc_id, _), text in contaminated.items()}
    )
    assert (
        collect_leak_pairs(find_leaks(docs, make_benchmark_df(spark, items)))
        == contaminated.keys()
    )
    assert len(
        collect_by_doc_id(drop_contaminated(docs, make_benchmark_df(spark, [])))
    ) == len(clean) + len(contaminated)


def test_short_item_requires_full_match_and_rare_words(spark):
    rare = words("rare", 5)
    common = [
        word for word, _ in Counter(generate_zipf_words("all", 5000)).most_common(4)
    ]
    insertions = [rare, rare[:4], [*rare[:2], "other", *rare[2:]], common]
    docs = documents(
        spark,
        {
            doc_id: around(doc_id, insertions[doc_id] if doc_id < 4 else [])
            for doc_id in range(40)
        },
    )
    assert collect_leak_pairs(
        find_leaks(
            docs, make_benchmark_df(spark, [(1, " ".join(rare)), (2, " ".join(common))])
        )
    ) == {(0, 1)}
    assert find_leaks(
        documents(spark, {}), make_benchmark_df(spark, [(1, " ".join(rare))])
    ).isEmpty()


def test_leaks_match_brute_force_regardless_of_block_size(spark, monkeypatch):
    items = [generate_zipf_words(f"item {i}", 12) for i in range(40)]
    texts = {
        seed: [
            *generate_zipf_words(seed, 20),
            *reworded(items[seed % 40], seed)[seed // 40 :],
        ]
        for seed in range(200)
    }
    doc_frequencies = Counter(word for text in texts.values() for word in set(text))

    def idf(word):
        return math.log((len(texts) + 2) / (doc_frequencies[word] + 1))

    def is_leak(item, text):
        scores = [0] * (len(text) + 1)
        for word in item:
            candidates = (
                max(scores[i + 1], scores[i] + idf(word) * (word == text_word))
                for i, text_word in enumerate(text)
            )
            scores = list(accumulate(candidates, max, initial=0))
        has_answer = f" {' '.join(item[-4:])} " in f" {' '.join(text)} "
        return scores[-1] >= (0.45 if has_answer else 0.6) * sum(map(idf, item))

    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in enumerate(items)
        if is_leak(item, text)
    }
    docs = documents(spark, {doc_id: " ".join(text) for doc_id, text in texts.items()})
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    actual = collect_leak_pairs(find_leaks(docs, benchmark))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 100

    staged_labels = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df, label: staged_labels.append(label) or original_stage(df, label),
    )
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 200)
    assert collect_leak_pairs(find_leaks(docs, benchmark)) == actual
    assert (staged_labels.count("term-sequences"), staged_labels.count("matches")) == (
        1,
        4,
    )
