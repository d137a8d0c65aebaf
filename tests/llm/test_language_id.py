"""Test hypervectors against a per-letter bind-and-bundle reference, and language ID on held-out documents."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotatlas.llm import hypervectors, language_id
from lotatlas.llm.hypervectors import (
    TrigramCounts,
    bundle_trigrams,
    letter_vectors,
    normalize_rows,
)
from lotatlas.llm.language_id import UNDETERMINED_LANGUAGE, LanguageModel
from lotatlas.llm.queries import document_languages
from tests.llm.corpora import documents, collect_by_doc_id
from tests.support import read_stored_rows

DIMENSIONS = 1024
SAMPLES = {
    "de": "Der Hund läuft durch den Garten und die Kinder spielen mit ihm, weil das Wetter schön ist.",
    "en": "The dog runs through the garden and the children play with it, because the weather is fine.",
    "hi": "कुत्ता बगीचे में दौड़ता है और बच्चे उसके साथ खेलते हैं।",
    "ru": "Собака бежит по саду, и дети играют с ней, потому что погода хорошая.",
    "zh": "狗在花园里跑，孩子们和它一起玩，因为天气很好。",
}


def reference_trigrams(text):
    cleaned = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text.lower()
    )
    padded = f" {' '.join(cleaned.split())} " if any(map(str.isalpha, text)) else ""
    return Counter(padded[i : i + 3] for i in range(len(padded) - 2))


def reference_vector(trigrams):
    def bipolar_vector(letter, rotations):
        bits = np.unpackbits(
            letter_vectors(np.array([ord(letter)]), DIMENSIONS).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    terms = (
        round(4 * math.sqrt(n))
        * bipolar_vector(a, 2)
        * bipolar_vector(b, 1)
        * bipolar_vector(c, 0)
        for (a, b, c), n in trigrams.items()
    )
    return sum(terms, np.zeros(DIMENSIONS))


def make_labelled_df(spark, texts, languages):
    return documents(spark, texts, languages).withColumn("lang", F.col("source"))


@pytest.fixture(scope="module")
def model(spark):
    texts = dict(
        enumerate([*SAMPLES.values(), "and the rest", "unlabelled words", None, "1234"])
    )
    return LanguageModel.fit(
        make_labelled_df(
            spark, texts, dict(enumerate([*SAMPLES, "en", None, "xx", "yy"]))
        ),
        DIMENSIONS,
    )


@settings(deadline=None)
@given(st.lists(st.text("abİß中𝐀́  \n.7\0", max_size=12), min_size=1, max_size=5))
def test_bundle_trigrams_matches_reference(texts):
    expected = [reference_vector(reference_trigrams(text)) for text in texts]
    np.testing.assert_array_equal(
        bundle_trigrams(TrigramCounts.of(texts), len(texts), DIMENSIONS), expected
    )


def test_vectors_are_independent_of_chunk_sizes(monkeypatch):
    monkeypatch.setattr(hypervectors, "_STRETCH", 17)
    monkeypatch.setattr(hypervectors, "_SLAB", 5)
    texts = [text * 3 for text in SAMPLES.values()]
    expected = [reference_vector(reference_trigrams(text)) for text in texts]
    np.testing.assert_array_equal(
        bundle_trigrams(TrigramCounts.of(texts), len(texts), DIMENSIONS), expected
    )


@pytest.mark.parametrize("share", [0, 0.1, 2])
def test_vectors_are_independent_of_common_trigram_threshold(monkeypatch, share):
    monkeypatch.setattr(hypervectors, "_COMMON_SHARE", share)
    # Synthetic text with enough equal-weight trigrams to overflow a one-byte counter.
    high_cardinality_text = "".join(map(chr, range(0x4E00, 0x4E00 + 1500)))
    texts = [
        *SAMPLES.values(),
        high_cardinality_text,
        "",
        "12",
        "ab " * 900,
        *["the dog"] * 12,
    ]
    expected = [reference_vector(reference_trigrams(text)) for text in texts]
    np.testing.assert_array_equal(
        bundle_trigrams(TrigramCounts.of(texts), len(texts), DIMENSIONS), expected
    )


def test_only_common_trigrams_use_matrix_multiplication(monkeypatch):
    common_columns = set()
    monkeypatch.setattr(
        hypervectors,
        "_add_common",
        lambda _, trigrams, __, selection: common_columns.update(
            trigrams.columns[selection]
        ),
    )
    texts = [f"dog {chr(0x4E00 + i)}" for i in range(50)]
    bundle_trigrams(TrigramCounts.of(texts), len(texts), DIMENSIONS)
    assert len(common_columns) == len(reference_trigrams("dog"))


def test_vectors_are_sensitive_to_letter_order():
    forwards, backwards = normalize_rows(
        bundle_trigrams(TrigramCounts.of(["abcdef", "fedcba"]), 2, 4096)
    )
    assert abs(forwards @ backwards) < 0.06


def test_scores_are_cosine_similarities_to_language_prototypes(spark, model):
    counts = {language: reference_trigrams(text) for language, text in SAMPLES.items()}
    counts["en"] += reference_trigrams("and the rest")
    prototypes = normalize_rows(
        np.array([reference_vector(trigrams) for trigrams in counts.values()])
    )
    texts = [
        "Die Kinder laufen.",
        "THE CHILDREN RUN",
        "बच्चे खेलते",
        "Дети бегут по саду",
        "天气很好",
    ]
    predictions = collect_by_doc_id(
        model.identify(documents(spark, dict(enumerate(texts))))
    )
    assert (
        model.languages
        == tuple(SAMPLES)
        == tuple(predictions[doc_id]["lang_pred"] for doc_id in range(5))
    )
    for doc_id, text in enumerate(texts):
        *_, second_score, top_score = np.sort(
            prototypes
            @ normalize_rows(reference_vector(reference_trigrams(text))[None])[0]
        ).clip(0)
        assert (
            predictions[doc_id]["score"],
            predictions[doc_id]["margin"],
        ) == pytest.approx((top_score, top_score - second_score))


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = f"{SAMPLES['en']} " * 500 + f"{SAMPLES['ru']} " * 20_000
    predictions = collect_by_doc_id(
        model.identify(
            documents(
                spark, dict(enumerate([None, "", " 12.5 ", "́😀", "q", long_text]))
            )
        )
    )
    assert [predictions[doc_id] for doc_id in range(4)] == [
        {"lang_pred": UNDETERMINED_LANGUAGE, "score": 0, "margin": 0}
    ] * 4
    assert (
        predictions[4]["lang_pred"] in SAMPLES and predictions[5]["lang_pred"] == "ru"
    )


def test_handles_ties_empty_input_and_too_many_languages(spark, monkeypatch):
    duplicates_df = make_labelled_df(
        spark, {1: "same text", 2: "same text"}, {1: "b", 2: "a"}
    )
    tied_model = LanguageModel.fit(duplicates_df, DIMENSIONS)
    assert collect_by_doc_id(tied_model.identify(duplicates_df))[1] == {
        "lang_pred": "a",
        "score": 1,
        "margin": 0,
    }
    assert tied_model.identify(documents(spark, {})).isEmpty()
    empty_model = LanguageModel.fit(documents(spark, {}))
    assert collect_by_doc_id(empty_model.identify(duplicates_df))[1] == {
        "lang_pred": UNDETERMINED_LANGUAGE,
        "score": 0,
        "margin": 0,
    }
    monkeypatch.setattr(language_id, "MAX_MODEL_SIZE", DIMENSIONS)
    with pytest.raises(ValueError, match="at most 1 languages"):
        LanguageModel.fit(duplicates_df, DIMENSIONS)


def test_held_out_accuracy_in_every_language(spark, large_dir):
    predictions = collect_by_doc_id(document_languages(spark, large_dir))
    total = Counter()
    correct = Counter()
    for row in read_stored_rows(large_dir, "documents"):
        if predictions[row["doc_id"]]["held_out"]:
            total[row["lang"]] += 1
            correct[row["lang"]] += (
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
            )
    assert len(total) == 4 and all(
        correct[language] >= 0.9 * total[language] for language in total
    ), (correct, total)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
