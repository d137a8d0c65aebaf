"""Read and write the published lots and details snapshot, with a layout optimized for the map's searches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotatlas.sources.buckets import choose_bucket_count, write_table
from lotatlas.sources.files import HadoopFileSystem
from lotatlas.sources.publication import Edition, Publication
from lotatlas.sources.store import Store
from lotatlas.sources.tables import (
    CATALOG_LOTS,
    EXPORTED_NAMES,
    LOT_DETAILS,
    LOTS,
    Table,
)
from lotatlas.workspace import stored_bytes


class Snapshot(NamedTuple):
    """The lots and details tables of a single export."""

    lots: DataFrame
    details: DataFrame


@dataclass(frozen=True)
class ExportLayout:
    """Bucket count and target file size for an export. By default, `buckets` is derived from the data size."""

    buckets: int | None = None
    file_bytes: int = 128 << 20


def write_snapshot(
    lots: DataFrame,
    details: DataFrame,
    folder: str,
    lots_table: Table = LOTS,
    layout: ExportLayout = ExportLayout(),
    **notes: str,
) -> Edition:
    """Publish both tables as `<name>.parquet` in `folder`, replacing any previous export. Empty details are skipped.

    Both tables are bucketed by lot_id so that searches can join them without a shuffle. Files within a bucket cover
    disjoint ranges of the search filter columns (price and seller location), so Parquet statistics can prune most of
    them. `notes` are stored as edition metadata. Raises FileExistsError if `folder` contains anything but an export.
    """
    publication = Publication(lots.sparkSession, folder)
    if (
        HadoopFileSystem(lots.sparkSession).names_in(publication.folder)
        - EXPORTED_NAMES
    ):
        raise FileExistsError(f"{folder} holds something other than an export.")
    tables = [(lots_table, lots, ["reserve_price"])]
    if not details.isEmpty():
        tables.append((LOT_DETAILS, details, ["seller_province", "seller_city"]))
    staging_dir = publication.new_home()
    num_buckets = layout.buckets or choose_bucket_count(lots, details)
    buckets_by_table = {}
    for table, df, sort_cols in tables:
        num_files = math.ceil(stored_bytes(df) / layout.file_bytes)
        buckets_by_table[table.file_name] = write_table(
            [df], table, table.path_in(staging_dir), num_buckets, sort_cols, num_files
        )
    return publication.install(publication.seal(staging_dir, buckets_by_table, **notes))


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Read an export, store or data folder using the declared schemas. A missing details table reads as empty.

    If replacement of an export is in progress or was interrupted, this returns either the complete old version or
    the complete new one.
    """
    store = Store(spark, folder)
    store.start_empty(LOT_DETAILS)
    return Snapshot(
        store.read(CATALOG_LOTS if store.has(CATALOG_LOTS) else LOTS),
        store.read(LOT_DETAILS),
    )
