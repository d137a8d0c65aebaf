"""Staging of intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotatlas.sources.files import HadoopFileSystem

# Paths staged so far in this thread's innermost active `scratch` scope.
_active_staging_scope: ContextVar[list[str] | None] = ContextVar(
    "open_block", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotatlas-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application so that old data is easy to expire."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/lotatlas-{app_id}/{label}-{uuid.uuid4().hex}"


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _stage_in_scope(block: list[str] | None, rows: DataFrame, label: str) -> DataFrame:
    path = new_staging_path(rows.sparkSession, label)
    staged_df = save(rows, path)
    if block is not None:
        block.append(path)
    return staged_df


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet and truncate their lineage.

    The staged table supports column pruning and survives executor loss. The optimizer also sees its actual
    size, so an aggregate that turns out small is broadcast and the large side of the join is not shuffled.
    """
    return _stage_in_scope(_active_staging_scope.get(), rows, label)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a staging scope that, on exit, deletes only the tables `stage` wrote inside it.

    Yields a variant of `stage` for results that must outlive the scope.
    """
    outer_scope = _active_staging_scope.get()
    staged_paths = []
    token = _active_staging_scope.set(staged_paths)
    try:
        yield partial(_stage_in_scope, outer_scope)
    finally:
        _active_staging_scope.reset(token)
        for path in staged_paths:
            fs, hadoop_path = HadoopFileSystem(spark).locate(path)
            fs.delete(hadoop_path, True)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of `rows` from plan statistics, without running a Spark job."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_scan_partitions(df: DataFrame, target_partitions: int) -> int:
    """Estimate the scan partition count of `df`. Skips file size lookups if the file count reaches `target_partitions`."""
    paths = df.inputFiles()
    if len(paths) >= target_partitions:
        return len(paths)
    fs = HadoopFileSystem(df.sparkSession)
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return sum(math.ceil(fs.size(path) / split_bytes) for path in paths)


def spread(rows: DataFrame, files_of: DataFrame | None = None) -> DataFrame:
    """Repartition `rows` to parallelize expensive per-row work if its scan has fewer partitions than cores.

    Large tables are returned unchanged, whether they have many files or a few splittable ones, so raw bodies are never
    shuffled at scale. A streaming DataFrame cannot list its input files; pass a batch read of the table as `files_of`.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    source_df = rows if files_of is None else files_of
    needs_repartition = (
        not source_df.isStreaming
        and 0 < _estimate_scan_partitions(source_df, num_cores) < num_cores
    )
    return rows.repartition(num_cores) if needs_repartition else rows
