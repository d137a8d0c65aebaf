"""Sort-based exact deduplication.

The normalised texts are range-partitioned on sampled splitters, Spark's external sort orders each range, and every
text is compared in full with the previous one. Equality never relies on a hash. Splitters include the `doc_id`, so a
huge duplicate group spans many ranges; the runs at the range boundaries are compared again to merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms.ordered import RangeSlicer
from lotatlas.llm.corpus import deduplicate_by_key, select_texts, without
from lotatlas.workspace import stage

# Matches runs of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
# A splitter stores this many prefix bytes plus a content hash, so its size is independent of text length.
_SPLITTER_BYTES = 32


def _assign_sorted_runs(docs: DataFrame, min_range_rows: int) -> DataFrame:
    """Assign each document to a run of equal texts in its range. Only a boundary run's first row keeps `content`."""
    content = F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )
    normalized = select_texts(docs).select("doc_id", content.alias("content"))
    keyed = normalized.withColumns(
        {
            "head": F.substring("content", 1, _SPLITTER_BYTES),
            "rest": F.xxhash64("content"),
        }
    )
    partitioned = RangeSlicer(
        keyed, [], ["head", "rest", "doc_id"], min_range_rows
    ).number(keyed)

    sorted_window = Window.partitionBy("_slice").orderBy("content", "doc_id")
    full_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_key = F.struct("head", "rest")
    flagged = partitioned.withColumns(
        {
            "opens_run": ~F.lag("content")
            .over(sorted_window)
            .eqNullSafe(F.col("content")),
            "at_end": (range_key == F.min(range_key).over(full_window))
            | (range_key == F.max(range_key).over(full_window)),
            "position": F.row_number().over(sorted_window),
        }
    )
    projected = flagged.select(
        "_slice",
        "position",
        "doc_id",
        F.when(
            F.col("opens_run"),
            F.struct("doc_id", F.sha2("content", 256).alias("sha256")),
        ).alias("opener"),
        F.when(F.col("opens_run") & F.col("at_end"), F.col("content")).alias("content"),
    )
    run_start = F.last("opener", ignorenulls=True).over(
        Window.partitionBy("_slice").orderBy("position")
    )
    runs = projected.withColumn("opener", run_start).withColumn(
        "run_id", F.col("opener.doc_id")
    )
    run_size = F.count("*").over(Window.partitionBy("_slice", "run_id"))
    return runs.select(
        "doc_id", "run_id", run_size.alias("run_size"), "opener.sha256", "content"
    )


def find_duplicate_groups(docs: DataFrame, min_range_rows: int = 100) -> DataFrame:
    """Return each document's `keep_id`, `group_size`, `kept` flag and the `text_sha256` of its normalised text.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; nothing is
    trimmed. The smallest `doc_id` in each group is kept. Null and empty texts form one group. `min_range_rows` affects
    only the query plan. See `lotatlas.llm` for how irregular input rows are handled.
    """
    runs = stage(_assign_sorted_runs(docs, min_range_rows), "sorted-runs")
    content_window = Window.partitionBy("content")
    # Small enough to broadcast: about two rows per range, and the number of ranges is bounded.
    boundary_runs = runs.filter(F.col("content").isNotNull()).select(
        "run_id",
        F.min("run_id").over(content_window).alias("first_id"),
        F.sum("run_size").over(content_window).alias("joined_size"),
    )
    keep_id = F.coalesce("first_id", "run_id")
    return runs.join(F.broadcast(boundary_runs), "run_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("joined_size", "run_size").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, returning the documents that `find_duplicate_groups` marks as `kept`."""
    docs = deduplicate_by_key(docs)
    return without(docs, find_duplicate_groups(docs).filter("NOT kept"))
