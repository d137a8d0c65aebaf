"""Remove repeated substrings using a distributed suffix array.

Suffixes are range-partitioned by prefix using sampled splitters, and each bucket is sorted with multikey quicksort
(see `suffixes`). A skewed prefix that is too frequent for one bucket is salted across all buckets between its
splitters. Suffixes that such buckets cannot resolve locally are compared across buckets: the distinct ones are
repartitioned by longer prefixes, and finally by whole windows. Every comparison is on raw bytes, so the result is exact.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.llm.corpus import join_with_auto_broadcast, select_texts, total
from lotatlas.llm.salting import salted_join
from lotatlas.llm.suffixes import Suffix, densify, repeated_ranges, sparse_suffixes
from lotatlas.llm.words import blocks
from lotatlas.workspace import scratch, get_shuffle_partitions, stage

# Target number of suffixes per bucket, and the maximum a task holds in memory at once.
BUCKET_SUFFIXES = 12_000
HELD_SUFFIXES = 48_000
# Above this many ranges, each range is sharded into buckets by prefix hash. This bounds the sample size.
MAX_RANGES = 8192
_SAMPLES_PER_RANGE = 16
_BUCKETS_PER_TASK = 4

Batches = Iterator[pa.RecordBatch]
# Each row is a repeated byte range or, if `offset` and `text` are set, a suffix still to be compared across buckets.
_FINDINGS_SCHEMA = "doc_id bigint, start bigint, end bigint, offset bigint, text binary"
_FINDINGS_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "end", "offset"], pa.int64()),
        "text": pa.binary(),
    }
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _chunk_suffixes(suffixes: Iterator[Suffix]) -> Iterator[list[Suffix]]:
    return iter(lambda: list(islice(suffixes, HELD_SUFFIXES)), [])


def _to_findings_batches(rows: Iterable[tuple]) -> Batches:
    if columns := list(zip(*rows)):
        yield pa.record_batch(
            [list(column) for column in columns], _FINDINGS_ARROW_SCHEMA
        )


@dataclass(frozen=True)
class _SortPass:
    """Executor-side steps of one sort pass over the suffixes that `read` extracts from the input batches.

    Unresolved suffixes are densified to `next_reach` and emitted for the next pass.
    """

    read: Callable[[Batches], Iterator[Suffix]]
    width: int
    reach: int
    next_reach: int

    def _leads(self, suffixes: list[Suffix]) -> list[bytes]:
        prefix_length = self.width - self.reach + 1
        return [
            text[offset : offset + prefix_length] for _, _, offset, text in suffixes
        ]

    def draw(self, fraction: float, batches: Batches) -> Batches:
        """Sample roughly `fraction` of the suffixes and yield their prefixes, each with a random sort key."""
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in _chunk_suffixes(self.read(batches)):
            if sampled := list(compress(chunk, rng.random(len(chunk)) < fraction)):
                yield pa.record_batch(
                    {"lot": rng.random(len(sampled)), "lead": self._leads(sampled)}
                )

    def deal(self, splitters: np.ndarray, shards: int, batches: Batches) -> Batches:
        """Partition suffixes into one compressed payload per bucket and chunk. Salted buckets have negative IDs."""
        for chunk in _chunk_suffixes(self.read(batches)):
            prefixes = self._leads(chunk)
            padded = np.array(prefixes, splitters.dtype)
            lows, highs = (
                np.searchsorted(splitters, padded, side).tolist()
                for side in ("left", "right")
            )
            buckets = defaultdict(list)
            for suffix, prefix, low, high in zip(chunk, prefixes, lows, highs):
                if high - low > 1:
                    buckets[
                        -1 - low * shards - hash(suffix[:2]) % ((high - low) * shards)
                    ].append(suffix)
                else:
                    buckets[high * shards + zlib.crc32(prefix) % shards].append(suffix)
            payloads = [pickle.dumps(suffixes) for suffixes in buckets.values()]
            compressed = [
                pa.compress(payload, "zstd", asbytes=True) for payload in payloads
            ]
            yield pa.record_batch(
                {
                    "bucket": list(buckets),
                    "size": list(map(len, payloads)),
                    "parcel": compressed,
                }
            )

    def sort_bucket(self, is_salted: bool, batches: Batches) -> Batches:
        """Yield a bucket's repeated ranges, plus its distinct suffixes if their prefixes may also occur elsewhere."""
        payload_rows = (
            row for block in blocks(batches, "parcel") for row in block.to_pylist()
        )
        deserialised = (
            pickle.loads(pa.decompress(row["parcel"], row["size"], "zstd"))
            for row in payload_rows
        )
        is_partial = is_salted
        for chunk in _chunk_suffixes(
            suffix for suffixes in deserialised for suffix in suffixes
        ):
            yield from _to_findings_batches(
                (*byte_range, None, None)
                for byte_range in repeated_ranges(chunk, self.width, self.reach)
            )
            is_partial = is_partial or len(chunk) == HELD_SUFFIXES
            if is_partial:
                distinct = {suffix[2:]: suffix for suffix in chunk}.values()
                for dense_chunk in _chunk_suffixes(
                    densify(distinct, self.width, self.next_reach)
                ):
                    unresolved = {suffix[2:]: suffix for suffix in dense_chunk}.values()
                    yield from _to_findings_batches(
                        (doc_id, start, None, offset, text)
                        for doc_id, start, offset, text in unresolved
                    )


def _run(sort: _SortPass, rows: DataFrame, expected_suffixes: int) -> DataFrame:
    """Sample splitters, partition the suffixes of `rows` into buckets, then sort each bucket and stage the results."""
    num_buckets = max(
        math.ceil(expected_suffixes / BUCKET_SUFFIXES),
        get_shuffle_partitions(rows.sparkSession),
    )
    sample_size = min(num_buckets, MAX_RANGES) * _SAMPLES_PER_RANGE
    row_fraction = min(1.0, sample_size / max(rows.count(), 1))
    sample_prefixes = partial(
        sort.draw, 2 * sample_size / max(row_fraction * expected_suffixes, 1)
    )
    sampled = (
        rows.sample(row_fraction, seed=0)
        .mapInArrow(sample_prefixes, "lot double, lead binary")
        .orderBy("lot")
        .limit(sample_size)
    )
    prefixes = sorted(bytes(row.lead) for row in sampled.collect())
    splitters = np.array(
        prefixes[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE],
        f"S{sort.width - sort.reach + 1}",
    )

    def sort_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return sort.sort_bucket(key[0].as_py() < 0, batches)

    assign_buckets = partial(
        sort.deal, splitters, math.ceil(num_buckets / (len(splitters) + 1))
    )
    payloads = rows.mapInArrow(
        assign_buckets, "bucket bigint, size bigint, parcel binary"
    )
    num_partitions = max(
        num_buckets // _BUCKETS_PER_TASK, get_shuffle_partitions(rows.sparkSession)
    )
    by_bucket = payloads.repartition(num_partitions, "bucket").groupBy("bucket")
    return stage(
        by_bucket.applyInArrow(sort_bucket, _FINDINGS_SCHEMA), "suffix-findings"
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for block in blocks(batches):
        yield from zip(*(column.to_pylist() for column in block.columns))


def _find_repeated_ranges(encoded_docs: DataFrame, width: int) -> DataFrame:
    """Return possibly overlapping (`doc_id`, `start`, `end`) ranges that cover exactly the repeated windows."""
    reach = width - width // 12
    second_reach = math.isqrt(reach)
    first_pass = _SortPass(
        lambda batches: sparse_suffixes(_iter_rows(batches), width, reach),
        width,
        reach,
        second_reach,
    )
    # The minimizer changes about twice every `reach` positions.
    findings = _run(
        first_pass,
        encoded_docs,
        2 * total(encoded_docs, F.octet_length("text")) // reach,
    )
    ranges = findings.filter("text IS NULL").select("doc_id", "start", "end")

    unresolved = findings.filter("text IS NOT NULL").drop("end")
    if num_unresolved := unresolved.count():
        findings = _run(
            _SortPass(_iter_rows, width, second_reach, 1), unresolved, num_unresolved
        )
        windows = findings.filter("text IS NOT NULL")
        duplicate_texts = stage(
            windows.groupBy("text").count().filter("count > 1"), "shared-windows"
        )
        repeated_windows = salted_join(
            windows, duplicate_texts, "text", "doc_id", "left_semi", duplicate_texts
        )
        resolved = findings.filter("text IS NULL").unionByName(
            repeated_windows.withColumn("end", F.col("start") + width)
        )
        ranges = ranges.unionByName(resolved.select(*ranges.columns))
    return ranges


def _merge_ranges(batches: Batches) -> Batches:
    for batch in batches:
        merged = []
        for ranges in batch["ranges"]:
            starts, ends = (field.to_numpy() for field in ranges.values.flatten())
            max_ends = np.maximum.accumulate(ends)
            is_gap = starts[1:] > max_ends[:-1]
            merged.append(
                list(
                    zip(
                        starts[np.append(True, is_gap)],
                        max_ends[np.append(is_gap, True)],
                    )
                )
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(merged, _SPANS_ARROW_TYPE)}
        )


def _remove_spans(batches: Batches) -> Batches:
    for block in blocks(batches):
        texts = block["text"].to_pylist()
        for index, spans in enumerate(block["spans"].to_pylist()):
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span.values()),
                None,
            ]
            texts[index] = b"".join(
                texts[index][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        yield block.drop_columns("text").append_column(
            "kept", pa.array(texts, pa.binary())
        )


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return each document's UTF-8 size `n_bytes`, the removed `spans` and the remaining bytes, `kept`.

    A byte is removed if it lies in a substring of length `min_bytes` that also occurs at another position, in the same
    document or a different one. All occurrences are removed, including overlapping ones. Spans are maximal, sorted,
    zero-based and end-exclusive. They may split a multi-byte character; use `make_valid_utf8(cast(kept AS string))` to
    get valid text. Null, empty and short texts are left intact. Irregular rows are handled as described in
    `lotatlas.llm`, so a duplicate row does not count as a repeat of its own text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    encoded_docs = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with scratch(docs.sparkSession) as stage_result:
        ranges = _find_repeated_ranges(encoded_docs, min_bytes)
        ranges_by_doc = ranges.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
        )
        spans = stage_result(
            ranges_by_doc.mapInArrow(
                _merge_ranges, f"doc_id bigint, spans {_SPANS_TYPE}"
            ),
            "repeated-spans",
        )
    docs_with_spans = join_with_auto_broadcast(
        encoded_docs, spans, extra_bytes=32 * F.size("spans")
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        "text",
    )
    return docs_with_spans.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary",
    )
