"""Tests for source mixing: hand-computed source targets and systematic sampling properties."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotatlas.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import documents, collect_by_doc_id


def make_corpus(sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    blank_texts = [None, "", " "]
    texts = {
        doc_id: "\t word\xa0s" * size or blank_texts[doc_id % 3]
        for doc_id, (_, size) in enumerate(rows)
    }
    return texts, {doc_id: source for doc_id, (source, _) in enumerate(rows)}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, salted):
    varied_sizes = random.Random(0).sample(range(1, 101), 100)
    texts, sources = make_corpus(
        {
            "": [0, 0, 0],
            "B": [100] * 10,
            "a": [5] * 10,
            "é": [40] * 100,
            None: [0, *varied_sizes],
        }
    )
    config = MixConfig((3, 1, 2), volume=1.5, max_epochs=2)
    plan = collect_by_doc_id(plan_mix(documents(spark, texts, sources), config))
    # The weights are 3, 1, 2, 3, 1 and the mix has 15,150 words. Each non-null source reaches its cap in turn.
    targets = {"": 0, "B": 2000, "a": 100, "é": 8000, None: 5050}
    assert plan.keys() == texts.keys()
    for source, target in targets.items():
        source_rows = [row for row in plan.values() if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row["taken"] for row in source_rows) == target


def test_sampling_is_uniform_close_to_target_and_deterministic(spark, as_if_large):
    rng = random.Random(1)
    texts, sources = make_corpus(
        {
            name: [rng.randint(1, 60) for _ in range(200)]
            for name in ("up", "down", "unwanted")
        }
    )
    config = MixConfig({"up": 4, "down": 1}, volume=0.6, max_epochs=2)
    docs = documents(spark, texts, sources)
    plan = collect_by_doc_id(plan_mix(docs, config))
    for source, expected_copies in {
        "up": {1, 2},
        "down": {0, 1},
        "unwanted": {0},
    }.items():
        source_rows = [row for row in plan.values() if row["source"] == source]
        target = source_rows[0]["target"]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} == expected_copies
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) < 60

    mixed_df = mix_sources(docs.repartition(2), config)
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert Counter((row.doc_id, row.copy) for row in mixed_df.collect()) == Counter(
        (doc_id, copy + 1)
        for doc_id, row in plan.items()
        for copy in range(row["copies"])
    )


def test_copies_match_reference_including_very_long_text(spark, as_if_large):
    rng = random.Random(2)
    sizes = {name: [rng.randint(0, 50) for _ in range(80)] for name in "ab"} | {
        "c": [60_000, 1, 1]
    }
    texts, sources = make_corpus(sizes)
    weights = {"a": 3, "b": 1, "c": 70}
    config = MixConfig(weights, volume=1, max_epochs=2)
    docs = documents(spark, texts, sources).withColumn("copy", F.lit("extra"))
    hash_cols = (F.xxhash64(name, F.lit(config.seed)) for name in ("doc_id", "source"))
    draws = {
        doc_id: (doc_hash, offset % 2**32 / 2**32)
        for doc_id, doc_hash, offset in docs.select("doc_id", *hash_cols).collect()
    }
    doc_sizes = [size for source_sizes in sizes.values() for size in source_sizes]
    expected = []
    for source, source_sizes in sizes.items():
        rate = (
            sum(doc_sizes) * weights[source] / sum(weights.values()) / sum(source_sizes)
        )
        doc_ids = [
            doc_id
            for doc_id in texts
            if sources[doc_id] == source and doc_sizes[doc_id]
        ]
        for rank, doc_id in enumerate(
            sorted(doc_ids, key=lambda doc_id: (doc_sizes[doc_id], draws[doc_id]))
        ):
            start = draws[doc_id][1] + rank * rate
            expected += [
                (doc_id, copy + 1)
                for copy in range(math.floor(start + rate) - math.floor(start))
            ]
    assert sorted(
        mix_sources(docs, config).select("doc_id", "copy").collect()
    ) == sorted(expected)
