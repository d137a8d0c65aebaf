"""Tests for the bit-sliced index against an all-pairs word comparison. The misspellings are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lotatlas.llm import spelling_variants
from lotatlas.llm.bit_slices import find_one_edit_neighbours
from lotatlas.llm.spelling_variants import group_variants, word_occurrences
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_by_key, collect_rows, settings


def is_one_edit_apart(word_a, word_b):
    if len(word_a) == len(word_b):
        return sum(left != right for left, right in zip(word_a, word_b)) == 1
    shorter, longer = sorted((word_a, word_b), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_groups(counts, min_ratio=10):
    rows = {}
    for word, n in counts.items():
        neighbours = sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        form = (
            neighbours[0][1]
            if neighbours and -neighbours[0][0] >= min_ratio * n
            else None
        )
        rows[word] = {
            "word": word,
            "form": form,
            "n": n,
            "n_near": len(neighbours),
            "form_n": counts.get(form),
        }
    for word, row in rows.items():
        while rows[word]["form"]:
            word = rows[word]["form"]
        row["root"] = word
    return list(rows.values())


def make_occurrences_df(spark, counts):
    words = pa.array(list(Counter(counts).elements()), pa.string())
    return spark.createDataFrame(
        pa.table({"word": words, "n": words, "block": words})
    ).repartition(3)


def test_index_finds_words_at_edit_distance_one():
    rng = random.Random(0)
    all_words = [
        "".join(letters)
        for length in (4, 5)
        for letters in product("abc", repeat=length)
    ]
    groups = [rng.sample(all_words, size) for size in (1, 2, 61, 64, 65, 3, 300)]
    words = [word for group in groups for word in group]
    letters = np.array([list(word.ljust(5).encode()) for word in words])
    counts, first_indices = find_one_edit_neighbours(
        letters,
        np.array([len(word) == 4 for word in words]),
        np.array(list(map(len, groups))),
    )
    expected = [
        [
            other
            for other in group
            if is_one_edit_apart(word, other) and 5 in (len(word), len(other))
        ]
        for group in groups
        for word in group
    ]
    assert counts.tolist() == list(map(len, expected))
    assert [words[i] for i in first_indices[counts > 0]] == [
        neighbours[0] for neighbours in expected if neighbours
    ]


def test_dense_vocabulary_with_ties_and_chains_matches_reference(spark):
    rng = random.Random(1)
    all_words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aé😀", repeat=length)
    ]
    counts = {
        word: rng.choice([1, 1, 2, 3, 8, 20, 70]) for word in rng.sample(all_words, 500)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = group_variants(
            make_occurrences_df(spark, counts), min_length=1, min_count=1, min_ratio=2
        )
    assert_same_rows(collect_rows(result_df), reference_groups(counts, min_ratio=2))


def test_splits_oversized_block_without_losing_neighbours(spark, salted, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 12)
    suffixes = [
        "".join(letters)
        for length in (3, 4)
        for letters in product("abc", repeat=length)
    ]
    counts = {
        f"same{suffix}": 2 + 30 * (i % 11 == 0) for i, suffix in enumerate(suffixes)
    }
    entries = []
    assign_blocks = spelling_variants._in_small_blocks

    def record_blocks(vocabulary):
        blocks_df = assign_blocks(vocabulary)
        entries.extend(collect_rows(blocks_df))
        return blocks_df

    monkeypatch.setattr(spelling_variants, "_in_small_blocks", record_blocks)
    assert_same_rows(
        collect_rows(group_variants(make_occurrences_df(spark, counts))),
        reference_groups(counts),
    )
    assert max(Counter(entry["block"] for entry in entries).values()) <= 12


def test_resolves_variant_chains_to_root_and_handles_edge_cases(spark):
    chain = ["necessary", "necesary", "necesery", "nesesery", "neseseri"]
    long_word = "ab" * 5000
    texts = {i: f"{word}, " * (20_000 // 10**i) for i, word in enumerate(chain)}
    texts |= {
        10: None,
        11: "",
        12: "short short NECESSARY9necessary onlyonce",
        13: "Éclairer éclairer " * 2,
    }
    texts |= {
        14: f"{long_word} " * 20 + f"{long_word[:7001]}{long_word[7002:]} " * 2,
        15: "almosten " * 19 + "almostem " * 2,
    }
    actual = collect_by_key(
        group_variants(word_occurrences(documents(spark, texts))), "word"
    )
    assert [actual[word]["form"] for word in chain] == [None, *chain[:-1]]
    assert {actual[word]["root"] for word in chain} == {chain[0]}
    assert (
        actual["necessary"]["n"],
        actual[long_word[:7001] + long_word[7002:]]["form"],
    ) == (20_002, long_word)
    assert [
        (actual[word]["n_near"], actual[word]["form"])
        for word in ("Éclairer", "almostem")
    ] == [(1, None)] * 2
    assert len(actual) == 11


def test_returns_empty_result_without_words_and_validates_min_ratio(spark):
    result_df = group_variants(
        make_occurrences_df(spark, {None: 2, "": 2}), min_length=0
    )
    assert (result_df.columns, result_df.count()) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        0,
    )
    assert word_occurrences(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(result_df, min_ratio=1)
