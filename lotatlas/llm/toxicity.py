"""Toxicity scoring with class-conditional language models.

A text's evidence is its per-word log-likelihood ratio between the toxic and non-toxic models (see `kneser_ney`).
Platt scaling, fitted on the labelled texts, converts the evidence to a probability. The n-gram counts cover all
labelled texts and remain in a DataFrame. Only contexts where the models differ are sent to the executors, as a
size-bounded sparse lookup table, because the other contexts cancel out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.llm import kneser_ney
from lotatlas.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    select_texts,
    without,
)
from lotatlas.llm.words import blocks
from lotatlas.workspace import stage

THRESHOLD = 0.3
# Limit each pass over the texts to about 100 MB of log ratios. The number of passes does not affect the scores.
CONTEXTS_PER_PASS = 4_000_000
_GRAMS_PER_PASS = 8_000_000
# Number of contexts whose distributions are computed at once, using only the counts.
_CONTEXTS_PER_STEP = 16_384
# Scaling is linear up to about this magnitude and logarithmic beyond it, so outliers cannot distort the calibration.
_EVIDENCE_SCALE = 0.05


def _scale_evidence(evidence_col: str) -> Column:
    return F.asinh(F.col(evidence_col) / _EVIDENCE_SCALE)


def _valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _compute_evidence(
    grams: np.ndarray, log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, max_bytes=kneser_ney.BLOCK_BYTES):
        evidence = kneser_ney.mean_log_ratios(block["text"], grams, log_ratios)
        yield block.drop_columns("text").append_column("log_ratio", pa.array(evidence))


def _fit_platt_scaling(
    bin_values: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram with Platt's label smoothing and return the slope and intercept."""
    counts = ordinary + toxic
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + ordinary / (
        ordinary.sum() + 2
    )
    design = np.column_stack([bin_values, np.ones(len(bin_values))])

    def log_loss(weights: np.ndarray) -> float:
        return counts @ np.logaddexp(0, design @ weights) - targets @ (design @ weights)

    weights = np.zeros(2)
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (counts * probabilities * (1 - probabilities)) @ design
        newton_step = (
            np.linalg.pinv(hessian) @ design.T @ (targets - counts * probabilities)
        )
        weights = min(
            (weights + newton_step / 2**halvings for halvings in range(20)),
            key=log_loss,
        )
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram counts for both classes, the `contexts` where they differ, and the Platt scaling parameters."""

    grams: DataFrame
    contexts: DataFrame
    slope: float = 0.0
    intercept: float = -math.inf

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the documents that have a row in `labels` (`doc_id`, `toxic` 0 or 1).

        Null labels are ignored, and a document with conflicting labels counts as toxic. With no labels, every score
        is 0. With labels from only one class, every text gets the same score, close to that class's label.
        """
        doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
        doc_labels = stage(
            doc_labels.agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")),
            "labels",
        )
        examples = join_with_auto_broadcast(
            _valid_utf8_texts(docs), doc_labels, "inner"
        )
        grams = stage(kneser_ney.count_ngrams(examples), "grams")
        class_totals = grams.agg(F.sum("ordinary"), F.sum("toxic")).first()
        grams = grams.withColumn(
            "is_telling",
            kneser_ney.is_telling(*class_totals) if all(class_totals) else F.lit(False),
        )
        model = cls(
            grams,
            stage(grams.filter("is_telling").select("context").distinct(), "contexts"),
        )

        # Scaled evidence is at most a few dozen in magnitude, so the histogram has at most a few thousand bins.
        bins = model._evidence(examples).groupBy(
            F.round(_scale_evidence("log_ratio"), 2)
        )
        histogram = sorted(
            bins.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).collect()
        )
        if not histogram:
            return model
        slope, intercept = _fit_platt_scaling(*np.array(histogram, float).T)
        return replace(model, slope=slope, intercept=intercept)

    def _tables(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield one lookup table per pass, as sorted n-grams and their log ratios."""
        num_contexts, buffered = self.contexts.count(), []
        num_steps = math.ceil(num_contexts / min(_CONTEXTS_PER_STEP, CONTEXTS_PER_PASS))
        for step in range(num_steps):
            step_contexts = self.contexts.filter(
                F.pmod(F.xxhash64("context"), F.lit(num_steps)) == step
            )
            buffered.append(kneser_ney.sparse_log_ratios(self.grams, step_contexts))
            num_grams = sum(len(grams) for grams, _ in buffered)
            is_full = (
                num_grams >= _GRAMS_PER_PASS
                or len(buffered) * num_contexts >= num_steps * CONTEXTS_PER_PASS
            )
            if num_grams and (is_full or step == num_steps - 1):
                grams, log_ratios = map(np.concatenate, zip(*buffered))
                order, buffered = np.argsort(grams), []
                yield grams[order], log_ratios[order]

    def _evidence(self, texts: DataFrame) -> DataFrame:
        """Return `texts` with the `text` column replaced by its `log_ratio`."""
        metadata = texts.drop("text")
        zero_evidence = metadata.withColumn("log_ratio", F.lit(0.0))
        pass_results = [
            texts.mapInArrow(partial(_compute_evidence, *table), zero_evidence.schema)
            for table in self._tables()
        ]
        if len(pass_results) < 2:
            return pass_results[0] if pass_results else zero_evidence
        return (
            reduce(DataFrame.union, pass_results)
            .groupBy(*metadata.columns)
            .agg(F.sum("log_ratio").alias("log_ratio"))
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each document's probability `score`, `predicted` (1 if `score >= threshold`) and evidence `log_ratio`.

        Only the text is used. A text with no words has evidence 0. See `lotatlas.llm` for how irregular rows are handled.
        """
        score = 1 / (
            1 + F.exp(-(self.slope * _scale_evidence("log_ratio") + self.intercept))
        )
        predicted = (score >= threshold).cast("int").alias("predicted")
        return self._evidence(_valid_utf8_texts(docs)).select(
            "doc_id", score.alias("score"), predicted, "log_ratio"
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`."""
    docs = deduplicate_by_key(docs)
    return without(
        docs, stage(model.score(docs, threshold).filter("predicted = 1"), "toxic")
    )
