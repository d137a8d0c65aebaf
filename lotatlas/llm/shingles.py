"""Build word shingle sets and count how many of each document's shingles occur elsewhere in the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.llm.corpus import total
from lotatlas.llm.words import GOLDEN_RATIO_64, Words, blocks, enumerate_groups, mix
from lotatlas.workspace import get_shuffle_partitions

# Bytes of input text per map-side aggregation block and per post-shuffle hash bucket, respectively.
BLOCK_BYTES = 4 << 20
_BUCKET_BYTES = 12 << 20
# Sentinel document index for a shingle found in multiple documents of a block. No block has this many rows.
_MULTIPLE_DOCS = 0xFFFF
_DOC_STATS_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("n_shingles", "i8"),
        ("n_shared", "i8"),
        ("fingerprint", "u8", 2),
    ]
)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the text index of each hash."""
    words = Words.between_spaces(texts)
    # Zero-padding after each text stops shingles from spanning texts and completes the single shingle of a short text.
    pad_offsets = np.arange(len(texts)) * (size - 1)
    padded = np.zeros(len(words.hashes) + (len(texts) + 1) * size, np.uint64)
    padded[np.arange(len(words.hashes)) + np.repeat(pad_offsets, words.counts)] = mix(
        words.hashes
    )
    rolling_hashes = padded[:-size].copy()
    for shift in range(1, size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - size]

    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    starts = np.cumsum(words.counts) - words.counts + pad_offsets
    hashes = mix(rolling_hashes)
    shingles = np.concatenate(
        [np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)]
    )
    doc_indices, positions = enumerate_groups(counts)
    is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], doc_indices[is_first]


def shingle_table(texts: DataFrame, size: int) -> DataFrame:
    """Return (`doc_id`, `size`, `shingles`) with the shingle set of each text."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, doc_indices = shingle_sets(block["text"], size)
            offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
            shingle_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "size": np.diff(offsets),
                    "shingles": shingle_lists,
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id bigint, size bigint, shingles array<bigint>"
    )


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted `values`: equal to the previous element, and equal to either neighbour."""
    equals_previous = np.zeros(len(values), bool)
    equals_previous[1:] = values[1:] == values[:-1]
    return equals_previous, equals_previous | np.roll(equals_previous, -1)


def _partition_shingles(
    size: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document block and hash bucket, with the distinct shingles and their document indices.

    Each block also emits one row whose `roster` column holds its per-document statistics.
    """
    for block in blocks(batches, max_bytes=BLOCK_BYTES):
        shingles, doc_indices = shingle_sets(block["text"], size)
        doc_stats = np.zeros(len(block), _DOC_STATS_DTYPE)
        doc_stats["doc_id"], doc_stats["n_shingles"] = block["doc_id"], np.bincount(
            doc_indices, minlength=len(block)
        )
        offsets = np.append(0, np.cumsum(doc_stats["n_shingles"]))
        for half, hashes in enumerate((shingles, mix(shingles))):
            doc_stats["fingerprint"][:, half] = np.diff(
                np.append(np.uint64(0), np.cumsum(hashes))[offsets]
            )

        order = np.argsort(shingles)
        shingles, doc_indices = shingles[order], doc_indices[order]
        is_duplicate, is_shared = _duplicate_masks(shingles)
        doc_stats["n_shared"] = np.bincount(
            doc_indices[is_shared], minlength=len(block)
        )
        shingles, shingle_docs = shingles[~is_duplicate], np.where(
            is_shared, _MULTIPLE_DOCS, doc_indices
        )[~is_duplicate].astype(np.uint16)

        bucket_ids = (
            (shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).astype(np.int64)
        bucket_starts = np.flatnonzero(~_duplicate_masks(bucket_ids)[0])
        block_id = int(doc_stats["doc_id"][0])
        # Splitting at index 0 yields an empty first chunk, which becomes the row that holds the document statistics.
        yield pa.record_batch(
            {
                "bucket": [block_id % buckets, *bucket_ids[bucket_starts].tolist()],
                "block": [block_id] * (len(bucket_starts) + 1),
                "shingles": [
                    chunk.tobytes()
                    for chunk in np.split(shingles.astype(np.uint32), bucket_starts)
                ],
                "holders": [
                    chunk.tobytes() for chunk in np.split(shingle_docs, bucket_starts)
                ],
                "roster": [doc_stats.tobytes(), *[b""] * len(bucket_starts)],
            }
        )


def _concat_to_numpy(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _find_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Filter each row's `holders` to the document indices whose shingle occurs more than once in the bucket."""
    shingles = _concat_to_numpy(bucket["shingles"], np.uint32)
    doc_indices = _concat_to_numpy(bucket["holders"], np.uint16)
    sorted_keys = np.sort(
        shingles.astype(np.uint64) << np.uint64(32)
        | np.arange(len(shingles), dtype=np.uint64)
    )
    shared_positions = np.sort(
        sorted_keys[_duplicate_masks(sorted_keys >> np.uint64(32))[1]].astype(np.uint32)
    )
    shared_positions = shared_positions[doc_indices[shared_positions] != _MULTIPLE_DOCS]
    row_ends = np.cumsum([len(chunk) // 2 for chunk in bucket["holders"].to_pylist()])
    shared_docs = [
        chunk.tobytes()
        for chunk in np.split(
            doc_indices[shared_positions],
            np.searchsorted(shared_positions, row_ends[:-1]),
        )
    ]
    return pa.table(
        {"block": bucket["block"], "holders": shared_docs, "roster": bucket["roster"]}
    )


def _aggregate_doc_stats(block: pa.Table) -> pa.Table:
    doc_stats = _concat_to_numpy(block["roster"], _DOC_STATS_DTYPE)
    cross_block_counts = np.bincount(
        _concat_to_numpy(block["holders"], np.uint16), minlength=len(doc_stats)
    )
    return pa.table(
        {
            "doc_id": doc_stats["doc_id"],
            "n_shingles": doc_stats["n_shingles"],
            "n_shared": doc_stats["n_shared"] + cross_block_counts,
            "fingerprint": [
                fingerprint.tobytes() for fingerprint in doc_stats["fingerprint"]
            ],
        }
    )


def compute_shingle_stats(texts: DataFrame, size: int) -> DataFrame:
    """Return each document's `n_shingles`, 128-bit shingle set `fingerprint`, and `n_shared` with other documents.

    Each shingle adds six bytes to the shuffle, and frequent shingles are sent only once per block. `n_shared` is
    based on truncated hashes, so it may slightly overcount but never undercounts.
    """
    buckets = math.ceil(total(texts, F.octet_length("text")) / _BUCKET_BYTES)
    buckets = max(buckets, get_shuffle_partitions(texts.sparkSession))
    # Sort so that a task retried after executor loss produces the same blocks.
    bucketed = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_partition_shingles, size, buckets),
        "bucket bigint, block bigint, shingles binary, holders binary, roster binary",
    )
    shared = bucketed.groupBy("bucket").applyInArrow(
        _find_shared_shingles, "block bigint, holders binary, roster binary"
    )
    stats_schema = (
        "doc_id bigint, n_shingles bigint, n_shared bigint, fingerprint binary"
    )
    return shared.groupBy("block").applyInArrow(_aggregate_doc_stats, stats_schema)
