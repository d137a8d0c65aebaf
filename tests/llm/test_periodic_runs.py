"""Tests for periodic run detection (dictionary of basic factors) against a brute-force reference."""

import random
import re
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotatlas.llm.basic_factors import find_runs
from lotatlas.llm.periodic_runs import collapse_runs, longest_run
from tests.llm.corpora import documents, collect_by_doc_id, generate_text
from tests.support import get_executed_plan


def reference_runs(sequence):
    """Return (start, length, period) for each maximal run at least twice as long as its smallest period."""
    min_periods = {}
    for period in range(1, len(sequence) // 2 + 1):
        positions = range(len(sequence) - period)
        for is_match, group in groupby(
            positions, lambda i: sequence[i] == sequence[i + period]
        ):
            group = list(group)
            if is_match and len(group) >= period:
                min_periods.setdefault((group[0], len(group) + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def assert_runs_are_found(sequences):
    tokens = np.unique(
        [token for sequence in sequences for token in sequence], return_inverse=True
    )[1]
    counts = np.array([len(sequence) for sequence in sequences])
    expected = [
        (offset + start, offset + start + length, period)
        for sequence, offset in zip(sequences, np.cumsum(counts) - counts)
        for start, length, period in reference_runs(sequence)
    ]
    assert list(zip(*find_runs(tokens, counts))) == expected


def expected_row(text, min_words=12, min_repeats=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [
        run
        for run in reference_runs(words)
        if run[1] >= max(min_words, min_repeats * run[2])
    ]
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return {
        "n_words": len(words),
        "n_dropped": len(dropped_positions),
        "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
        "text": " ".join(
            word for i, word in enumerate(words) if i not in dropped_positions
        ),
    }


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_finds_runs_in_all_short_binary_sequences():
    assert_runs_are_found(
        [bits for length in range(13) for bits in product((0, 1), repeat=length)]
    )


NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=3),
    lambda children: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:200],
        st.lists(children),
        st.integers(1, 9),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=300)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=3))
def test_finds_nested_runs(sequences):
    assert_runs_are_found(sequences)


def test_finds_runs_in_run_dense_and_interrupted_sequences():
    rng = random.Random(0)
    units = ("ab", "aab")
    interrupted = [
        "".join(unit * rng.randint(1, 25) + unit[: rng.randrange(4)] for _ in range(6))
        for unit in units
    ]
    thue_morse = [str(i.bit_count() % 2) for i in range(300)]
    assert_runs_are_found(
        [
            fibonacci_word(400),
            thue_morse,
            "ab" * 40 + "a" + "ab" * 70,
            "a" * 99,
            "a" * 64,
            *interrupted,
        ]
    )


@pytest.mark.parametrize("bounds", [{}, {"min_words": 2, "min_repeats": 2.5}])
def test_collapse_runs_handles_threshold_boundaries_and_edge_cases(spark, bounds):
    # The repetitive texts are synthetic test data.
    texts = [
        *(
            None,
            "",
            " \t\n",
            "one",
            "la " * 11,
            "la " * 12,
            "la " * 12,
            "La la " * 6,
            "é é 中 😀\r\n" * 5,
        ),
        *(
            f"before {generate_text(size, size)} {generate_text(size, size)} after"
            for size in (5, 6, 7, 8, 31, 32, 33)
        ),
        f"{generate_text('almost', 20)} {generate_text('almost', 19)}",
        ("no " * 13 + "yes ") * 3,
        " ".join(fibonacci_word(200)),
    ]
    texts = dict(enumerate(texts))
    expected = {doc_id: expected_row(text, **bounds) for doc_id, text in texts.items()}
    assert (
        collect_by_doc_id(collapse_runs(documents(spark, texts), **bounds)) == expected
    )


def test_collapse_runs_handles_very_long_texts(spark):
    chapter = " ".join(map(str, range(70_001)))
    actual = collect_by_doc_id(
        collapse_runs(
            documents(
                spark, {1: f"title {chapter} {chapter} 0 1 end", 2: "ha " * 500_000}
            )
        )
    )
    assert actual[1]["runs"] == [{"start": 1, "length": 140_004, "period": 70_001}]
    assert (actual[1]["text"], actual[2]["text"], actual[2]["n_dropped"]) == (
        f"title {chapter} end",
        "ha",
        499_999,
    )


def test_longest_run_breaks_ties_by_earliest_start(spark):
    collapsed_df = collapse_runs(
        documents(spark, {1: "a " * 12 + "b c " * 7 + "d " * 14, 2: "none"})
    )
    assert collect_by_doc_id(
        collapsed_df.select("doc_id", longest_run(F.col("runs")).alias("run"))
    ) == {
        1: {"run": {"start": 12, "length": 14, "period": 2}},
        2: {"run": None},
    }


def test_collapse_runs_avoids_shuffle_handles_empty_input_and_validates_min_repeats(
    spark,
):
    docs = spark.range(3).selectExpr("id AS doc_id", "repeat('la ', 20) AS text")
    assert "Exchange" not in get_executed_plan(collapse_runs(docs))
    assert collapse_runs(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="at least twice"):
        collapse_runs(docs, min_repeats=1.5)
