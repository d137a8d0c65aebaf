"""Read and write bucketed Parquet tables. Tables with matching bucketing can be joined without a shuffle.

The files are plain Parquet, with the bucket ID in the file name. Spark only reads bucketing metadata from a
catalog, so a folder is temporarily registered as an external table while it is being written or opened.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.sources.files import HadoopFileSystem
from lotatlas.sources.tables import Table
from lotatlas.workspace import session_defaults, stored_bytes

# Target maximum and minimum bucket sizes. Each bucket is joined by one task, so smaller ones are not worth the overhead.
BUCKET_BYTES = 1 << 30
_MIN_BUCKET_BYTES = 16 << 20
# The largest power of two that Spark accepts by default.
_MAX_BUCKETS = 1 << 16
# A bucket with more than this multiple of the mean row count would be a straggler in every join.
_MAX_SKEW = 4


def choose_bucket_count(*tables: DataFrame) -> int:
    """Return a power-of-two bucket count based on the stored size of the largest of `tables`."""
    max_bytes = max(map(stored_bytes, tables))
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    target_count = max(
        max_bytes / BUCKET_BYTES, min(max_bytes / _MIN_BUCKET_BYTES, cores), 2
    )
    return min(2 ** math.ceil(math.log2(target_count)), _MAX_BUCKETS)


def _bucket_id(table: Table, buckets: int) -> Column:
    return F.pmod(F.hash(table.bucket_by), F.lit(buckets))


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its data files are left in place."""
    table_name = f"lotatlas_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_table(
    dfs: list[DataFrame],
    table: Table,
    folder: str,
    buckets: int | None,
    sort_cols: Sequence[str] = (),
    files: int = 0,
) -> int | None:
    """Write the union of `dfs` to a new folder, split into `buckets` buckets if the table has a bucket column.

    Bucketed files are sorted by `sort_cols`. If `files` exceeds `buckets`, the files in each bucket cover disjoint
    ranges of those columns, so filters on them can skip most files.

    Returns the bucket count to pass to `open_table`, or None if the output is unbucketed or skewed by a hot key:
    adaptive query execution can split a shuffle partition but not a bucket.
    """
    rows = reduce(DataFrame.union, dfs)
    if not (buckets and table.bucket_by):
        rows.write.parquet(folder)
        return None
    spark = rows.sparkSession
    if files > buckets:
        repartitioned = rows.repartitionByRange(
            files, _bucket_id(table, buckets), *sort_cols, *table.key
        )
    else:
        repartitioned = reduce(
            DataFrame.union, (df.repartition(buckets, table.bucket_by) for df in dfs)
        )
    writer = repartitioned.write.bucketBy(buckets, table.bucket_by).option(
        "path", HadoopFileSystem(spark).absolute(folder)
    )
    # An input with matching bucketing needs no shuffle, provided that Spark keeps the bucketed scan.
    bucketed_scan_conf = {
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
    }
    with _temp_external_table(spark) as table_name, session_defaults(
        spark, bucketed_scan_conf
    ):
        (writer.sortBy(*sort_cols) if sort_cols else writer).saveAsTable(
            table_name, format="parquet"
        )
    return (
        None
        if _is_skewed(open_table(spark, table, folder), table, buckets)
        else buckets
    )


def _is_skewed(rows: DataFrame, table: Table, buckets: int) -> bool:
    if stored_bytes(rows) <= BUCKET_BYTES:
        return False
    max_rows, total_rows = (
        rows.groupBy(_bucket_id(table, buckets))
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return bool(total_rows) and max_rows * buckets > _MAX_SKEW * total_rows


def open_table(
    spark: SparkSession, table: Table, folder: str, buckets: int | None = None
) -> DataFrame:
    """Read a Parquet folder with the table's schema, as a bucketed table if `buckets` is set."""
    if not buckets:
        return spark.read.schema(table.schema).parquet(folder)
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({table.schema}) USING parquet "
            f"CLUSTERED BY ({table.bucket_by}) INTO {buckets:d} BUCKETS LOCATION {{folder}}",
            folder=HadoopFileSystem(spark).absolute(folder),
        )
        return spark.table(table_name)
