"""Tests for suffix-array substring deduplication against a brute-force sliding-window count."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotatlas.llm import substring_dedup
from lotatlas.llm.multikey import rank_rows
from lotatlas.llm.queries import repeated_passages
from lotatlas.llm.suffixes import repeated_ranges, sparse_suffixes
from tests.llm.corpora import documents, collect_by_doc_id, generate_text
from tests.support import read_stored_rows


def covered_bytes(texts, width):
    windows = {
        doc_id: [text[i : i + width] for i in range(len(text) - width + 1)]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    covered = {doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()}
    for doc_id, doc_windows in windows.items():
        for i, window in enumerate(doc_windows):
            covered[doc_id][i : i + width] |= counts[window] > 1
    return covered


def expected_rows(texts, width):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = {}
    for doc_id, covered in covered_bytes(encoded, width).items():
        runs = (
            list(offsets)
            for is_covered, offsets in groupby(range(len(covered)), covered.__getitem__)
            if is_covered
        )
        expected[doc_id] = {
            "n_bytes": len(covered),
            "spans": [
                {"start": offsets[0], "end": offsets[-1] + 1} for offsets in runs
            ],
            "kept": np.frombuffer(encoded[doc_id], np.uint8)[~covered].tobytes(),
        }
    return expected


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 3), min_size=1, max_size=40))
def test_rank_rows_matches_lexicographic_order(rows):
    assert rank_rows(np.array(rows)).tolist() == [
        sum(other < row for other in rows) for row in rows
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\0", max_size=60), max_size=5),
    st.integers(1, 14),
    st.integers(1, 14),
)
def test_sparse_suffixes_find_all_repeated_windows(texts, width, reach):
    encoded = {doc_id: text.encode() for doc_id, text in enumerate(texts)}
    reach = min(reach, width)
    actual = {doc_id: np.zeros(len(text), bool) for doc_id, text in encoded.items()}
    for doc_id, start, end in repeated_ranges(
        list(sparse_suffixes(encoded.items(), width, reach)), width, reach
    ):
        actual[doc_id][start:end] = True
    np.testing.assert_equal(actual, covered_bytes(encoded, width))


def test_dedup_handles_threshold_boundaries_and_edge_cases(spark):
    passage = generate_text("passage", 200)
    texts = [
        generate_text("alone", 300),
        *(
            f"{delimiter}{generate_text(size, 100)[:size]}{delimiter}"
            for size in (399, 400, 401, 700)
            for delimiter in "<>"
        ),
        *(
            None,
            "",
            "short",
            "short",
            "a" * 400,
            "b" * 401,
            "xy " * 900,
            "é" * 150 + "ê",
            "é" * 300 + "ë",
        ),
        f"{passage} within one document {passage}",
        f"{generate_text('long', 9320)}{passage[:600]}{generate_text('longer', 12_000)}",
    ]
    texts = dict(enumerate(texts))
    assert collect_by_doc_id(
        substring_dedup.remove_repeated_substrings(documents(spark, texts))
    ) == expected_rows(texts, 400)


@pytest.mark.parametrize(("held", "max_ranges"), [(48_000, 8192), (25, 4)])
def test_hot_passages_are_compared_across_buckets(spark, monkeypatch, held, max_ranges):
    monkeypatch.setattr(substring_dedup, "BUCKET_SUFFIXES", 20)
    monkeypatch.setattr(substring_dedup, "HELD_SUFFIXES", held)
    monkeypatch.setattr(substring_dedup, "MAX_RANGES", max_ranges)
    passes, original_run = [], substring_dedup._run
    monkeypatch.setattr(
        substring_dedup,
        "_run",
        lambda sort, *args: passes.append(sort.reach) or original_run(sort, *args),
    )
    # The hot passage is below the length threshold, so it is only removed from documents that also share an adjacent word.
    hot_passage = generate_text("hot", 20)[:57]
    texts = [
        f"{generate_text(i % 97, 2)}{hot_passage}{generate_text(-i % 113, 2)}"
        for i in range(130)
    ]
    texts = dict(enumerate([*texts, *[generate_text("copy", 12)] * 100]))
    assert collect_by_doc_id(
        substring_dedup.remove_repeated_substrings(documents(spark, texts), 60)
    ) == expected_rows(texts, 60)
    assert len(passes) == 2


def test_repeated_passages_returns_cleaned_text_and_digest(spark, sample_dir):
    expected = expected_rows(
        {
            row["doc_id"]: row["text"]
            for row in read_stored_rows(sample_dir, "documents")
        },
        400,
    )
    for doc_id, row in collect_by_doc_id(repeated_passages(spark, sample_dir)).items():
        cleaned_bytes = expected[doc_id]["kept"]
        spans = expected[doc_id]["spans"]
        assert (row["text"], row["spans"]) == (
            cleaned_bytes.decode(errors="replace"),
            spans,
        )
        assert (row["kept_sha256"], row["n_spans"]) == (
            sha256(cleaned_bytes).hexdigest(),
            len(spans),
        )
