"""Language identification by cosine similarity between a document's hypervector and one prototype per language.

Spark counts trigrams per language across all labelled documents. Each task bundles its partition of the counts, and the
partial vectors are summed into prototypes. The model is one vector per language, regardless of corpus or alphabet size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.llm.corpus import deduplicate_by_key, select_texts
from lotatlas.llm.hypervectors import TrigramCounts, bundle_trigrams, normalize_rows
from lotatlas.llm.words import blocks
from lotatlas.workspace import scratch, spread, stage

# ISO 639 code for an undetermined language.
UNDETERMINED_LANGUAGE = "und"
# Maximum number of values across all prototypes, which are collected to the driver and sent to every executor.
MAX_MODEL_SIZE = 1 << 23

Batches = Iterator[pa.RecordBatch]


def _count_trigrams(batches: Batches) -> Batches:
    for block in blocks(batches):
        trigrams = TrigramCounts.of(block["text"].to_pylist())
        languages = block["lang"].dictionary_encode()
        sums = TrigramCounts.summing(
            languages.indices.to_numpy()[trigrams.rows],
            trigrams.grams[trigrams.columns],
            trigrams.counts,
        )
        columns = (
            languages.dictionary.take(sums.rows),
            sums.grams[sums.columns],
            sums.counts,
        )
        yield pa.record_batch(list(columns), ["lang", "gram", "n"])


def _bundle_counts(dimensions: int, batches: Batches) -> Batches:
    sums: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        languages = batch["lang"].dictionary_encode()
        counts = TrigramCounts.summing(
            languages.indices.to_numpy(),
            batch["gram"].to_numpy(),
            batch["n"].to_numpy(),
        )
        labels = languages.dictionary.to_pylist()
        for label, vector in zip(
            labels, bundle_trigrams(counts, len(labels), dimensions).astype(np.int64)
        ):
            sums[label] = sums.get(label, 0) + vector
    for label, vector in sums.items():
        yield pa.record_batch(
            {
                "lang": [label] * dimensions,
                "dimension": np.arange(dimensions),
                "value": vector,
            }
        )


def _predict_languages(
    languages: tuple[str, ...], prototypes: np.ndarray, batches: Batches
) -> Batches:
    labels = pa.array([*languages, UNDETERMINED_LANGUAGE])
    for block in blocks(batches):
        vectors = bundle_trigrams(
            TrigramCounts.of(block["text"].to_pylist()), len(block), prototypes.shape[1]
        )
        # The last column is the undetermined label, selected only if the vector is zero or there are no prototypes.
        undetermined = np.where(vectors.any(axis=1), -np.inf, np.inf)
        cosines = normalize_rows(vectors) @ prototypes.T
        label_ids = np.column_stack([cosines.round(12), undetermined]).argmax(axis=1)
        second_score, top_score = np.sort(np.pad(cosines.clip(0, 1), ((0, 0), (0, 2))))[
            :, -2:
        ].T
        columns = (
            block["doc_id"],
            labels.take(label_ids),
            top_score.round(9),
            (top_score - second_score).round(9),
        )
        yield pa.record_batch(list(columns), ["doc_id", "lang_pred", "score", "margin"])


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with `languages` sorted by code point and one unit-norm row of `prototypes` for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 4096) -> LanguageModel:
        """Fit the model on the full `text` of every document that has a `lang` and at least one letter.

        Cosine similarities have random noise of about 1 / sqrt(`dimensions`), so closely related languages need more
        dimensions. See `lotatlas.llm` for how invalid or duplicate rows are handled.
        """
        if dimensions < 192 or dimensions % 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and at least 192."
            )
        labelled = docs.selectExpr(
            "doc_id", "make_valid_utf8(text) AS text", "string(lang) AS lang"
        ).dropna()
        partial_counts = spread(deduplicate_by_key(labelled)).mapInArrow(
            _count_trigrams, "lang string, gram bigint, n bigint"
        )
        with scratch(docs.sparkSession):
            counts = stage(
                partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
                "trigram-counts",
            )
            max_languages = MAX_MODEL_SIZE // dimensions
            languages = sorted(
                row.lang
                for row in counts.select("lang").distinct().take(max_languages + 1)
            )
            if len(languages) > max_languages:
                raise ValueError(
                    f"{dimensions} dimensions leave room for at most {max_languages} languages."
                )
            partial_sums = counts.mapInArrow(
                partial(_bundle_counts, dimensions),
                "lang string, dimension long, value long",
            )
            sums = (
                partial_sums.groupBy("lang", "dimension")
                .agg(F.sum("value").cast("double").alias("value"))
                .toArrow()
            )
        values = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])[
            "value"
        ].to_numpy()
        return cls(
            tuple(languages), normalize_rows(values.reshape(len(languages), dimensions))
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language independently, from its full text.

        Returns `lang_pred`, its cosine similarity as `score`, and the `margin` over the second-best language. Negative
        similarities are clipped to 0, and ties resolve to the first language. Texts that are null or have no letters
        get `UNDETERMINED_LANGUAGE` with a score of 0, as do all texts if the model is empty. See `lotatlas.llm` for how
        invalid or duplicate rows are handled.
        """
        texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
        predict = partial(_predict_languages, self.languages, self.prototypes)
        return texts.mapInArrow(
            predict, "doc_id bigint, lang_pred string, score double, margin double"
        )
