"""Tests for the correctness and cost of deduplicating documents by id."""

import pyarrow as pa
import pytest

from lotatlas.algorithms import bloom
from lotatlas.llm import corpus
from lotatlas.llm.exact_dedup import drop_exact_duplicates
from tests.llm.corpora import documents, collect_by_doc_id


@pytest.fixture
def repeating(spark):
    """Build 2,000 documents, the first three with duplicate ids. Extra column names collide with the Bloom filter's."""
    ids = [*range(2000), 0, 1, 2, None]
    texts = ["b"] * 2000 + ["a", "c", None, "d"]
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, "_block": ids, "row": texts})
    )


@pytest.mark.parametrize(
    "blocks", [bloom.MAX_BLOCKS, 0], ids=["few repeats", "too many for a filter"]
)
def test_keeps_max_text_per_id(repeating, monkeypatch, blocks):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
    texts = dict.fromkeys(range(2000), "b") | {1: "c"}
    expected = {
        doc_id: {"text": text, "_block": doc_id, "row": text}
        for doc_id, text in texts.items()
    }
    assert collect_by_doc_id(corpus.deduplicate_by_key(repeating)) == expected


def test_groups_only_rows_with_duplicate_ids(repeating, monkeypatch):
    candidate_dfs = []

    def spy_bloom_filter(*args):
        candidate_dfs.append(bloom.maybe_wanted(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(corpus, "maybe_wanted", spy_bloom_filter)
    corpus.deduplicate_by_key(repeating)
    assert [df.count() for df in candidate_dfs] == [6]


def test_drop_exact_duplicates_deduplicates_ids_once(spark, monkeypatch):
    calls, original_fn = [], corpus._greatest_per_key
    monkeypatch.setattr(
        corpus, "_greatest_per_key", lambda *args: calls.append(1) or original_fn(*args)
    )
    deduplicated_df = drop_exact_duplicates(documents(spark, {1: "a", 2: "a", 3: "b"}))
    assert collect_by_doc_id(deduplicated_df).keys() == {1, 3} and len(calls) == 1
