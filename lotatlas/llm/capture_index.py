"""Build a globally sorted index of web archives with an external merge sort.

Each task sorts its index lines into a run. Sampled split points range-partition the runs, even within a single heavily
captured URL, and each range merges its runs with a loser tree. Runs are shuffled in blocks, which Spark delivers in
the order the merge consumes them, so a task holds only one block per run in memory. If the number of runs exceeds the
fan-in, they are merged in multiple passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotatlas.algorithms.ordered import RangeSlicer
from lotatlas.llm import loser_tree
from lotatlas.llm.salting import salted_join
from lotatlas.workspace import scratch, stage

BLOCK_LINES = 256
# `after` is the last line of the run's previous block. This block is needed once the loser tree emits that line.
_BLOCK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["range", "run", "number"], pa.int64()),
        "after": pa.string(),
        "is_last": pa.bool_(),
        "lines": pa.list_(pa.string()),
    }
)

Batches = Iterator[pa.RecordBatch]


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for offset in range(0, len(batch), 64)
        for row in batch.slice(offset, 64).to_pylist()
    )


def _to_record_batches(blocks: Iterator[dict]) -> Batches:
    while chunk := list(islice(blocks, 64)):
        yield pa.RecordBatch.from_pylist(chunk, _BLOCK_SCHEMA)


def _split_into_blocks(key: tuple[int, int], lines: Iterator[str]) -> Iterator[dict]:
    prev_line = None
    block = list(islice(lines, BLOCK_LINES))
    block_numbers = count()
    while block:
        next_block = list(islice(lines, BLOCK_LINES))
        yield dict(
            zip(
                _BLOCK_SCHEMA.names,
                (*key, next(block_numbers), prev_line, not next_block, block),
            )
        )
        prev_line, block = block[-1], next_block


def _split_runs(batches: Batches) -> Batches:
    runs = groupby(_iter_rows(batches), itemgetter("range", "run"))
    return _to_record_batches(
        block
        for key, rows in runs
        for block in _split_into_blocks(key, map(itemgetter("line"), rows))
    )


def _iter_merged_lines(blocks: Iterator[dict]) -> Iterator[str]:
    """Merge sorted runs. `blocks` must arrive in consumption order, starting with the first block of every run."""
    first_blocks = []
    while (block := next(blocks, None)) and block["number"] == 0:
        first_blocks.append(block)
    remaining_blocks = chain([block], blocks)

    def iter_run(current: dict) -> Iterator[str]:
        yield from current["lines"]
        while not current["is_last"]:
            current = next(remaining_blocks)
            yield from current["lines"]

    return loser_tree.merge([iter_run(first_block) for first_block in first_blocks])


def _merge_runs(batches: Batches) -> Batches:
    merge_groups = groupby(_iter_rows(batches), itemgetter("range", "into"))
    return _to_record_batches(
        block
        for key, blocks in merge_groups
        for block in _split_into_blocks(key, _iter_merged_lines(blocks))
    )


def merge_sort_lines(
    lines: DataFrame, fan_in: int = 256, min_range_rows: int = 1000
) -> DataFrame:
    """Return each non-null `line` of a staged table with its 0-based `position` in byte order, keeping duplicates."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    lines = lines.select("line").where("line IS NOT NULL")
    with_ranges = RangeSlicer(lines, [], ["line"], min_range_rows).number(lines)
    with_run_ids = with_ranges.select(
        F.col("_slice").alias("range"), F.spark_partition_id().alias("run"), "line"
    )
    blocks = initial_blocks = stage(
        with_run_ids.sortWithinPartitions("range", "line").mapInArrow(
            _split_runs, schema
        ),
        "runs",
    )

    max_run_id = initial_blocks.agg(F.max("run")).first()[0]
    while max_run_id:
        repartitioned = blocks.withColumn(
            "into", F.expr(f"run DIV {fan_in}")
        ).repartition("range", "into")
        blocks = repartitioned.sortWithinPartitions(
            "range", "into", "after", "run", "number"
        ).mapInArrow(_merge_runs, schema)
        max_run_id //= fan_in

    # The unpartitioned window and broadcast are safe: there is one row per range, and the number of ranges is bounded.
    range_sizes = initial_blocks.groupBy("range").agg(
        F.sum(F.size("lines")).alias("size")
    )
    range_offsets = range_sizes.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("first"),
    )
    exploded = blocks.join(F.broadcast(range_offsets), "range").select(
        "first", "number", F.posexplode("lines")
    )
    return exploded.selectExpr(
        f"first + number * {BLOCK_LINES} + pos AS position", "col AS line"
    )


def build_capture_index(
    captures: DataFrame, fan_in: int = 256, min_range_rows: int = 1000
) -> DataFrame:
    """Build an index from the output of `warc.read_captures`, ordered by `url_key` and `timestamp`.

    Adds the global `position`, the 1-based `capture_number` among the URL's `n_captures`, and the CDXJ `line`.
    Ties on URL and timestamp are broken by the rest of the line. `fan_in` and `min_range_rows` affect only the
    execution plan.
    """
    details = captures.drop("url_key", "timestamp", "payload")
    line = F.concat_ws(
        " ", "url_key", "timestamp", F.to_json(F.struct(*details.columns))
    )
    with scratch(captures.sparkSession) as stage_result:
        merged = merge_sort_lines(
            stage(captures.select(line.alias("line")), "index-lines"),
            fan_in,
            min_range_rows,
        )
        index = stage_result(
            merged.withColumn("url_key", F.substring_index("line", " ", 1)),
            "capture-index",
        )
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("count")
    )
    parts = F.split("line", " ", 3)
    joined = salted_join(index, url_stats, "url_key", "position", counts=url_stats)
    return joined.withColumn("details", F.from_json(parts[2], details.schema)).select(
        "position",
        "url_key",
        parts[1].alias("timestamp"),
        (F.col("position") - F.col("first") + 1).alias("capture_number"),
        F.col("count").alias("n_captures"),
        "details.*",
        "line",
    )
