"""Tests for the class-conditional toxicity models: valid distributions, held-out accuracy and edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lotatlas.llm import kneser_ney, toxicity
from lotatlas.llm.queries import read_table, toxicity_scores
from lotatlas.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.corpora import documents, generate_zipf_words, collect_by_doc_id
from tests.support import get_executed_plan


def make_text_with_insults(seed, insults):
    """Return non-toxic words shuffled together with the given made-up insults."""
    words = [*generate_zipf_words(seed, 60), *insults]
    return " ".join(random.Random(seed).sample(words, len(words)))


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


@pytest.fixture(scope="module")
def model(spark):
    insults = {
        seed: ["wyxhead", f"quöx{'abcdefg'[seed % 7]}"] * (seed % 5 == 0)
        for seed in range(300)
    }
    texts = {
        seed: make_text_with_insults(seed, doc_insults)
        for seed, doc_insults in insults.items()
    } | {300: None, 301: ""}
    labels = [(seed, int(bool(doc_insults))) for seed, doc_insults in insults.items()]
    labels += [(0, 0), (1, None), (None, 1), (300, 0), (999, 1)]
    return ToxicityModel.fit(documents(spark, texts), make_labels_df(spark, labels))


def test_class_distributions_are_normalised_and_strictly_positive(model):
    contexts, clean_probs, toxic_probs = kneser_ney.class_distributions(
        model.grams, model.contexts
    )
    for distribution in (clean_probs, toxic_probs):
        assert distribution.sum(axis=1) == pytest.approx(np.ones(len(contexts)))
        assert distribution.min() > 0
    word_start = contexts.tolist().index(int.from_bytes(b" " * 7))
    assert toxic_probs[word_start, ord("w")] > 100 * clean_probs[word_start, ord("w")]


def test_scoring_handles_unseen_inflections_and_edge_cases(spark, model, monkeypatch):
    clean = {
        1: make_text_with_insults("a", []),
        2: None,
        3: "",
        4: "?!",
        5: " ".join(generate_zipf_words("long", 100_000)),
        6: "z" * 50_000,
    }
    docs = documents(
        spark, clean | {7: make_text_with_insults("b", ["WYXHEADS!", "“Quöxzz”"])}
    )
    scores = collect_by_doc_id(model.score(docs))
    assert {
        doc_id: row["predicted"] for doc_id, row in scores.items()
    } == dict.fromkeys(clean, 0) | {7: 1}
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert collect_by_doc_id(drop_toxic(docs, model)).keys() == clean.keys()

    monkeypatch.setattr(toxicity, "CONTEXTS_PER_PASS", model.contexts.count() / 2)
    for doc_id, row in collect_by_doc_id(model.score(docs)).items():
        assert row == pytest.approx(scores[doc_id])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_scores_with_empty_or_single_class_labels(spark, labels, score):
    docs = documents(spark, {1: "one", 2: "two"})
    scores_df = ToxicityModel.fit(docs, make_labels_df(spark, labels)).score(docs)
    assert [row.score for row in scores_df.collect()] == pytest.approx([score] * 2)


def build_reference_scorer(examples):
    """Fit dict-based n-gram models on (text, is_toxic) `examples` and return a per-word log-likelihood ratio scorer."""

    def extract_ngrams(word):
        padded = f"{' ' * 7}{word} ".encode()
        return [(padded[i : i + 7], padded[i + 7]) for i in range(len(padded) - 7)]

    counts = defaultdict(lambda: (Counter(), Counter()))
    preceding_bytes = defaultdict(lambda: defaultdict(set))
    for text, is_toxic in examples:
        for context, byte in (
            ngram for word in set(text.split()) for ngram in extract_ngrams(word)
        ):
            counts[context][is_toxic][byte] += 1
            for start in range(1, 8):
                preceding_bytes[context[start:]][byte].add(context[start - 1])
    totals = [
        sum(class_counts[label].total() for class_counts in counts.values())
        for label in (0, 1)
    ]

    def is_discriminative(class_counts, byte):
        pooled = class_counts[0][byte] + class_counts[1][byte]
        null_probs = [
            2 * totals[label] / (2 * totals[label] + totals[1 - label])
            for label in (0, 1)
        ]
        return any(
            byte_counts[byte] - 0.5 > pooled * p + 4 * math.sqrt(pooled * p * (1 - p))
            for byte_counts, p in zip(class_counts, null_probs)
        )

    def discounted_probability(byte_counts, byte, backoff):
        return (
            (max(byte_counts[byte] - 0.75, 0) + 0.75 * len(byte_counts) * backoff)
            / byte_counts.total()
            if byte_counts
            else backoff
        )

    def class_probability(label, context, byte):
        backoff, class_counts = 1 / 256, counts[context]
        for start in range(7, 0, -1):
            continuations = Counter(
                {
                    key: len(predecessors)
                    for key, predecessors in preceding_bytes[context[start:]].items()
                }
            )
            backoff = discounted_probability(continuations, byte, backoff)
        discriminative = Counter(
            {
                key: n
                for key, n in class_counts[label].items()
                if is_discriminative(class_counts, key)
            }
        )
        pooled = Counter(
            {
                key: n
                for key, n in (class_counts[0] + class_counts[1]).items()
                if not is_discriminative(class_counts, key)
            }
        )
        weight = discriminative.total() / max(class_counts[label].total(), 1)
        return weight * discounted_probability(discriminative, byte, backoff) + (
            1 - weight
        ) * discounted_probability(pooled, byte, backoff)

    def compute_log_ratio(text):
        ngrams = [ngram for word in text.split() for ngram in extract_ngrams(word)]
        return sum(
            math.log(class_probability(1, *ngram) / class_probability(0, *ngram))
            for ngram in ngrams
        ) / len(text.split())

    return compute_log_ratio


def test_log_ratio_matches_reference_scorer(spark, monkeypatch):
    insults = [
        ["wyxhead", f"quöx{'abc'[seed % 3]}"] * (seed % 4 == 0) for seed in range(200)
    ]
    examples = [
        (make_text_with_insults(seed, doc_insults), bool(doc_insults))
        for seed, doc_insults in enumerate(insults)
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(examples)],
    )
    fitted_model = ToxicityModel.fit(
        documents(spark, {doc_id: text for doc_id, (text, _) in enumerate(examples)}),
        labels_df,
    )
    texts = dict(
        enumerate(
            make_text_with_insults(f"new {doc_insults}", doc_insults)
            for doc_insults in ([], ["wyxhead"], ["wyxq", "quöxz", "wy", "q7"])
        )
    )
    monkeypatch.setattr(
        toxicity, "_CONTEXTS_PER_STEP", fitted_model.contexts.count() // 2
    )
    scores_df = fitted_model.score(documents(spark, texts))
    reference_scorer = build_reference_scorer(examples)
    actual = {
        doc_id: row["log_ratio"] for doc_id, row in collect_by_doc_id(scores_df).items()
    }
    assert actual == pytest.approx(
        {doc_id: reference_scorer(text) for doc_id, text in texts.items()}, abs=1e-6
    )
    assert get_executed_plan(scores_df).count("MapInArrow") == 1
    assert fitted_model.score(documents(spark, {})).isEmpty()


def test_held_out_accuracy(spark, large_dir):
    held_out_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    toxic, predicted, score = np.array(
        held_out_df.select("toxic", "predicted", "score").collect()
    ).T
    assert predicted[toxic == 1].mean() >= 0.85
    assert predicted[toxic == 0].mean() <= 0.01
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() >= 0.96
