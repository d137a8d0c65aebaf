"""Stream raw input files into a store, applying each micro-batch exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.sources.files import HadoopFileSystem
from lotatlas.sources.store import Store, read_table
from lotatlas.sources.tables import Table
from lotatlas.streaming.outputs import write_batch
from lotatlas.workspace import scratch, session_defaults, spread

# State has one row per key and would outgrow the executor heap. Changelog checkpointing uploads only the changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark rejects aggregations after a custom stateful operator because a watermark could drop rows. No job sets one.
_CHAINED_STATE_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
# A query copies the session config on startup, so jobs that share a session must start one at a time.
_START_LOCK = Lock()
# Maximum number of batch keys to push down as an IN filter. More keys would scan most of the table anyway.
_FILTER_KEYS = 2000


def filter_by_batch_keys(static_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of `static_df` whose `key` appears in the staged `batch`.

    For small batches, the keys are pushed down to the Parquet scan, which skips most of a table sorted by `key`.
    """
    keys_df = batch.select(key).dropna().distinct()
    key_values = [row[0] for row in keys_df.take(_FILTER_KEYS + 1)]
    return (
        static_df.filter(F.col(key).isin(key_values))
        if len(key_values) <= _FILTER_KEYS
        else join_lookup_table(static_df, keys_df, [key], "left_semi")
    )


def _write_intermediate_batch(folder: str, batch: DataFrame, number: int) -> None:
    """Write `batch` atomically under `<folder>/rows`. A replayed batch only updates the state store."""
    fs = HadoopFileSystem(batch.sparkSession)
    target_path = f"{folder}/rows/{number}"
    if fs.exists(target_path):
        batch.write.format("noop").mode("append").save()
        return
    temp_path = f"{folder}/unfinished/{number}-{uuid.uuid4().hex}"
    batch.write.parquet(temp_path)
    fs.rename(temp_path, target_path)


class StreamJob:
    """A named streaming job that reads raw tables from `data_dir` and writes to a store.

    Three options control its pacing. `files_per_batch` limits the number of files read per table in each batch.
    `every` sets a trigger interval, such as '1 minute'; without it, the job processes the available files and stops.
    A job that maintains a stored table rewrites it on completion or, if set, only every `batches_per_merge` batches.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        files_per_batch: int | None = None,
        every: str | None = None,
        batches_per_merge: int | None = None,
    ) -> None:
        self.store = Store.for_job(spark, data_dir, store_dir)
        self._name = f"streams/{name}"
        self._data_dir = data_dir
        self._limits = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        self._every = every
        self._batches_per_merge = batches_per_merge
        self._queries: list[StreamingQuery] = []

    def read(self, table: Table) -> DataFrame:
        """Read a raw table as a stream with its declared schema."""
        # Use a glob so that the path can match either a folder of files or a single file.
        return self._stream_of(
            f"{self._data_dir}/{{{table.name}}}.parquet", table.schema, **self._limits
        )

    def read_bodies(self, table: Table) -> DataFrame:
        """Like `read`, but repartition as needed for a table whose rows are expensive to parse."""
        return spread(
            self.read(table),
            files_of=read_table(self.store.spark, self._data_dir, table),
        )

    def open(self, initial: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Return streams that emit the `initial` rows in the first batch. The rows are copied on the job's first run."""
        if self.store.mark(self._name) is None:
            for table, rows in initial.items():
                self.store.replace(table, rows)
            self.store.commit(self._name, -1)
        return [
            self._stream_of(self.store.path_of(table), table.schema)
            for table in initial
        ]

    def relay(self, step: str, rows: DataFrame, mode: str = "append") -> DataFrame:
        """Write `rows` in a separate query and read them back as a stream for the next stateful stage.

        Spark allows only one custom stateful operator per query. Batches are delivered exactly once, atomically and in
        order. Append mode uses Spark's file sink, which supports no other mode; other modes write one folder per batch.
        """
        folder = f"{self.store.folder}/_{self._name}-{step}"
        writer = rows.writeStream.outputMode(mode)
        path = f"{folder}/rows"
        if mode == "append":
            writer = writer.format("parquet").option("path", path)
        else:
            writer = writer.foreachBatch(partial(_write_intermediate_batch, folder))
            path = f"{path}/*"
        query = self._start(writer, f"{folder}/progress")
        if not self._every:
            query.awaitTermination()
            self._queries.remove(query)
        return self._stream_of(path, rows.schema)

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write `rows` as the current batch's output for `table` and read them back."""
        return write_batch(self.store, table, self.store.mark(self._name) + 1, rows)

    def run(
        self,
        rows: DataFrame,
        mode: str,
        batch_fn: Callable[[DataFrame], object],
        merge_fn: Callable[[], bool] | None = None,
    ) -> None:
        """Call `batch_fn` to write each batch of `rows`, and `merge_fn` to update stored tables as the pacing requires.

        A batch's tables are committed atomically with its batch ID. If the job stops between that commit and
        Spark's checkpoint commit, the replayed batch is detected and not applied again. Evaluating a batch updates
        the state store, so `batch_fn` must write or stage it before reusing it. Staged data is cleaned up afterwards.
        `merge_fn` returns whether there was anything to merge.
        """
        self.open({})

        def process_batch(batch: DataFrame, number: int) -> None:
            if number <= self.store.mark(self._name):
                batch.write.format("noop").mode("append").save()
                return
            with scratch(self.store.spark):
                batch_fn(batch)
            if (
                merge_fn
                and self._batches_per_merge
                and (number + 1) % self._batches_per_merge == 0
            ):
                merge_fn()
            self.store.commit(self._name, number)

        try:
            self._start(
                rows.writeStream.outputMode(mode).foreachBatch(process_batch),
                f"{self.store.folder}/_{self._name}",
            )
            while not any(query.awaitTermination(timeout=1) for query in self._queries):
                continue
        finally:
            for query in self._queries:
                query.stop()
        # Reload the last commit, since a query stopped externally may have left a partially applied batch.
        self.store = Store(self.store.spark, self.store.folder)
        if merge_fn and not self._batches_per_merge and merge_fn():
            self.store.commit(f"{self._name}/merge")

    def _stream_of(
        self, path: str, schema: StructType | str, **options: int
    ) -> DataFrame:
        """Read Parquet files as a stream, regardless of how old their modification times are."""
        return (
            self.store.spark.readStream.schema(schema)
            .options(maxFileAge="36500d", **options)
            .parquet(path)
        )

    def _start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        with _START_LOCK, session_defaults(
            self.store.spark, _ROCKSDB_STATE_CONF | _CHAINED_STATE_CONF
        ):
            self._queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
            )
        return self._queries[-1]
