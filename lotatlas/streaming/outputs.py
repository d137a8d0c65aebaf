"""Read and write streaming output, stored as plain Parquet in `<store>/batches/<table>/batch=<batch_id>`.

Each store commit records the last completed batch of each table, so these functions are safe to call on a newly
opened `Store` while the stream is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.sources.files import HadoopFileSystem
from lotatlas.sources.store import Store
from lotatlas.sources.tables import Table
from lotatlas.workspace import save


def get_last_batch_id(store: Store, table: Table) -> int:
    """Return the ID of the last completed batch of `table`, or -1 if there is none."""
    batch_id = store.mark(f"batches/{table.name}")
    return -1 if batch_id is None else batch_id


def write_batch(store: Store, table: Table, batch_id: int, df: DataFrame) -> DataFrame:
    """Write one batch of `table` and read it back. Output from an interrupted attempt is moved to `_abandoned`."""
    fs = HadoopFileSystem(store.spark)
    batch_dir = f"{store.folder}/batches/{table.name}/batch={batch_id}"
    if fs.exists(batch_dir):
        fs.move(batch_dir, f"{store.folder}/_abandoned/{table.name}-{uuid.uuid4().hex}")
    written_df = save(table.conform(df.select(*table.columns)), batch_dir)
    store.note(f"batches/{table.name}", batch_id)
    return written_df


def read_batches(store: Store, table: Table, since: int = 0) -> DataFrame:
    """Read the completed batches of `table` starting at batch ID `since`, with the ID in a `batch` column."""
    base_path = f"{store.folder}/batches/{table.name}"
    batch_dirs = [
        f"{base_path}/batch={batch_id}"
        for batch_id in range(since, get_last_batch_id(store, table) + 1)
    ]
    if not batch_dirs:
        return table.empty(store.spark).withColumn("batch", F.lit(since).cast("bigint"))
    return (
        store.spark.read.schema(f"{table.schema}, batch bigint")
        .option("basePath", base_path)
        .parquet(*batch_dirs)
    )


def read_latest_rows(store: Store, table: Table, since: int = 0) -> DataFrame:
    """Return each key's rows from the latest batch that contains the key, ignoring batches before `since`."""
    df = read_batches(store, table, since)
    if get_last_batch_id(store, table) > since:
        recency_rank = F.rank().over(
            Window.partitionBy(*table.key).orderBy(F.desc("batch"))
        )
        df = df.withColumn("age", recency_rank).filter("age = 1")
    return df.select(*table.columns)
