"""Sparse TF-IDF matrices and their distributed randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.llm.words import enumerate_groups

_OVERSAMPLING = 16
# Partial sums are shuffled in strips of this many terms, then aggregated in two stages via this many groups.
_STRIP_TERMS = 256
_NUM_SUM_GROUPS = 16
# Number of dense matrix rows to gather at once, small enough to stay in the CPU cache.
_GATHER_BATCH_ROWS = 384


def _grouped_sums(
    groups: np.ndarray,
    num_groups: int,
    indices: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
) -> np.ndarray:
    """Sum `weights * dense[indices]` for each of `num_groups` groups. Entries must be sorted by `groups`.

    Groups of similar size are padded to the same width so that one batched matrix product can sum them all.
    """
    sums = np.zeros((num_groups, dense.shape[1]), np.float32)
    sizes = np.bincount(groups, minlength=num_groups)
    starts = np.cumsum(sizes) - sizes
    # Round group sizes up to four significant bits.
    alignment = 1 << np.maximum(np.frexp(sizes)[1] - 4, 0)
    widths = -(-sizes // alignment) * alignment
    for width in np.unique(widths[widths > 0]).tolist():
        group_ids, offsets = np.flatnonzero(widths == width), np.arange(width)
        is_valid = offsets < sizes[group_ids, None]
        entries = starts[group_ids, None] + offsets * is_valid
        padded_weights = (weights[entries] * is_valid)[:, None]
        padded_indices = indices[entries]
        batch_size = max(1, _GATHER_BATCH_ROWS // width)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(group_ids), batch_size)
        ):
            sums[group_ids[batch]] = (
                padded_weights[batch] @ dense.take(padded_indices[batch], axis=0)
            )[:, 0]
    return sums


@dataclass(frozen=True)
class TfIdf:
    """Sparse TF-IDF matrix in COO format, with one L2-normalised row per passage. Entries are sorted by row."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, term_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, idf: np.ndarray
    ) -> TfIdf:
        """Build the matrix for the passages `term_ids[start:end]`, excluding terms whose `idf` is 0."""
        positions = np.flatnonzero((idf > 0)[term_ids])
        row_starts = np.searchsorted(positions, starts)
        rows, offsets = enumerate_groups(np.searchsorted(positions, ends) - row_starts)
        keys = np.sort(rows << 32 | term_ids[positions][row_starts[rows] + offsets])
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        rows = keys[run_starts] >> 32
        terms = keys[run_starts] & 0xFFFFFFFF
        values = np.sqrt(np.diff(run_starts, append=len(keys))) * idf[terms]
        norms = np.sqrt(np.bincount(rows, values * values, len(starts)))
        return cls(len(starts), rows, terms, (values / norms[rows]).astype(np.float32))

    def folded(self, num_columns: int) -> TfIdf:
        """Return a copy with term IDs taken modulo `num_columns`, so multiple terms may share a column."""
        return replace(self, terms=self.terms % num_columns)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Compute `A @ dense`, where A is this matrix and `dense` has one row per term."""
        return _grouped_sums(self.rows, self.count, self.terms, self.values, dense)

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Compute `A.T @ A @ dense`, where A is this matrix and `dense` has one row per term."""
        order = np.sort(self.terms << 32 | np.arange(len(self.terms))) & 0xFFFFFFFF
        return _grouped_sums(
            self.terms[order],
            len(dense),
            self.rows[order],
            self.values[order],
            self.times(dense),
        )

    def embed(self, basis: np.ndarray) -> np.ndarray:
        """Project the rows onto the latent `basis` and L2-normalise them. Empty rows remain zero."""
        embeddings = self.times(basis)
        return (
            embeddings
            / np.maximum(np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings)), 1e-12)[
                :, None
            ]
        )


def _sum_strips(strips: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(strip.as_buffer(), np.float32).astype(float)
        for strip in strips["sum"]
    )
    return pa.table(
        {"strip": strips["strip"][:1], "sum": [total.astype(np.float32).tobytes()]}
    )


def corpus_gram_product(
    df: DataFrame,
    vectorize: Callable[[Iterator[pa.RecordBatch]], Iterator[TfIdf]],
    dense: np.ndarray,
) -> np.ndarray:
    """Compute `TfIdf.gram_times` over all passages in `df`. The driver collects one matrix the size of `dense`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (tfidf.gram_times(dense) for tfidf in vectorize(batches)),
            np.zeros_like(dense),
        )
        strips = range(0, len(dense), _STRIP_TERMS)
        yield pa.record_batch(
            {
                "strip": strips,
                "sum": [
                    total[start : start + _STRIP_TERMS].tobytes() for start in strips
                ],
            }
        )

    schema = "strip bigint, sum binary"
    # Coalesce to a few partitions per core to bound the number of partial sums, regardless of the input file count.
    sums = df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        compute_partial_sums, schema
    )
    grouped = sums.withColumn(
        "group", F.spark_partition_id() % _NUM_SUM_GROUPS
    ).groupBy("strip", "group")
    strips = (
        grouped.applyInArrow(_sum_strips, schema)
        .groupBy("strip")
        .applyInArrow(_sum_strips, schema)
    )
    product = np.zeros_like(dense)
    for strip, values in strips.collect():
        product[strip : strip + _STRIP_TERMS] = np.frombuffer(
            values, np.float32
        ).reshape(-1, dense.shape[1])
    return product


def right_singular_vectors(
    gram_product: Callable[[np.ndarray], np.ndarray],
    warm_start: Callable[[np.ndarray], np.ndarray],
    num_terms: int,
    rank: int,
    passes: int = 1,
) -> np.ndarray:
    """Return the top right singular vectors of A as columns, given a `gram_product` that computes `A.T @ A @ X`.

    A Gaussian test matrix is refined with the cheap `warm_start` product, followed by `passes` subspace iterations.
    The last iteration also yields the singular vectors, via the Nystrom method.
    """
    sketch = warm_start(
        np.random.default_rng(0).standard_normal(
            (num_terms, min(rank + _OVERSAMPLING, num_terms)), np.float32
        )
    )
    for _ in range(passes):
        basis = np.linalg.qr(sketch)[0]
        sketch = gram_product(np.ascontiguousarray(basis))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T.astype(float) @ sketch)
    is_significant = eigenvalues > eigenvalues.max() * 1e-6
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ).astype(np.float32)
    return np.ascontiguousarray(np.linalg.svd(factor, full_matrices=False)[0][:, :rank])
