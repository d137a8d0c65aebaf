"""Atomic multi-table commits on top of plain Parquet folders.

Each table is always written in full to a new folder. A small JSON file in `_commits` then records each table's
folder, so readers see either all of a run's tables or none, and an interrupted run leaves the previous state intact.
A table not listed in any commit is read from the store's seed folder, or from `<table>.parquet` if there is no seed.
Files are never overwritten or deleted, and a store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotatlas.algorithms.keyed import exclude_incoming_keys
from lotatlas.sources.buckets import open_table, write_table
from lotatlas.sources.files import HadoopFileSystem
from lotatlas.sources.publication import Edition, Publication
from lotatlas.sources.tables import EXPORTED_NAMES, Table
from lotatlas.workspace import new_staging_path, spread, stage


class Store:
    """A view of the latest commit in `folder`, plus this instance's uncommitted writes."""

    def __init__(
        self, spark: SparkSession, folder: str, seed: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = HadoopFileSystem(spark)
        last_commit = self._files.last_match(f"{self.folder}/_commits/*.json")
        if last_commit:
            self._state = json.loads(self._files.read_text(last_commit))
            if "buckets" not in self._state:
                raise ValueError(
                    f"Release 0.1 wrote {self.folder}. Use it to save the tables as <table>.parquet."
                )
        else:
            seed = self._files.absolute(str(seed or self.folder))
            seed = None if seed == self._files.absolute(self.folder) else seed
            self._state = {
                "version": 0,
                "seed": seed,
                "buckets": None,
                "tables": {},
                "marks": {},
            }
        self._seed = Store(spark, self._state["seed"]) if self._state["seed"] else None

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None
    ) -> Store:
        """Open a job's output store in `store_dir` (or a new staging folder), seeded from `data_dir`."""
        return cls(spark, store_dir or new_staging_path(spark, "store"), seed=data_dir)

    def has(self, table: Table) -> bool:
        """Return whether `table` exists in the store or its seed."""
        if table.name in self._state["tables"]:
            return True
        return (
            self._seed.has(table)
            if self._seed
            else self._files.exists(self._by_name(table)[0])
        )

    def read(self, table: Table) -> DataFrame:
        """Read `table` with its declared schema. Columns missing from older files are null."""
        entry = self._state["tables"].get(table.name)
        if entry is None:
            return (
                self._seed.read(table)
                if self._seed
                else open_table(self.spark, table, *self._by_name(table))
            )
        if not entry:
            return table.empty(self.spark)
        return open_table(self.spark, table, self.path_of(table), entry["buckets"])

    def path_of(self, table: Table) -> str:
        """Return the Parquet folder of a table written to this store."""
        return f"{self.folder}/{self._state['tables'][table.name]['folder']}"

    def start_empty(self, *tables: Table) -> None:
        """Initialize any of `tables` that do not exist yet as empty."""
        for table in tables:
            if not self.has(table):
                self.clear(table)

    def clear(self, table: Table) -> None:
        """Logically truncate `table` without deleting its files."""
        self._state["tables"][table.name] = {}

    def use_buckets(self, num_buckets: int) -> None:
        """Set the bucket count for subsequent writes of tables that have a `bucket_by` column."""
        self._state["buckets"] = num_buckets

    def replace(
        self, table: Table, *dfs: DataFrame, is_sound: bool = False
    ) -> DataFrame:
        """Replace the contents of `table` with `dfs` and read it back. `is_sound` marks the data as validated."""
        folder = f"{table.name}/{self._state['version'] + 1}-{uuid.uuid4().hex}"
        conformed_dfs = [table.conform(df.select(*table.columns)) for df in dfs]
        num_buckets = write_table(
            conformed_dfs, table, f"{self.folder}/{folder}", self._state["buckets"]
        )
        self._state["tables"][table.name] = {
            "folder": folder,
            "buckets": num_buckets,
            "is_sound": is_sound,
        }
        return self.read(table)

    def merge_staged(
        self, table: Table, updates_df: DataFrame, is_sound: bool = False
    ) -> None:
        """Upsert `updates_df` into `table` by key, rewriting the whole table. `updates_df` is evaluated twice."""
        self.replace(
            table,
            exclude_incoming_keys(self.read(table), updates_df, table.key),
            updates_df,
            is_sound=is_sound,
        )

    def merge(self, table: Table, updates_df: DataFrame) -> DataFrame:
        """Stage `updates_df` to avoid recomputing it, upsert it with `merge_staged`, and return the staged rows."""
        staged_df = stage(
            table.conform(updates_df.select(*table.columns)), "merged-rows"
        )
        self.merge_staged(table, staged_df)
        return staged_df

    def is_sound(self, table: Table) -> bool:
        """Return whether the job that last wrote `table` validated its constraints."""
        return self._state["tables"].get(table.name, {}).get("is_sound", False)

    def mark(self, job: str) -> Any:
        """Return the progress marker last recorded for `job`, or None if there is none."""
        return self._state["marks"].get(job)

    def note(self, job: str, marker: Any) -> None:
        """Record a progress marker for `job`, to be included in the next commit by any job."""
        self._state["marks"][job] = marker

    def commit(self, job: str, marker: Any = True) -> None:
        """Commit all pending writes, with a JSON-serializable progress marker that `job` can resume from."""
        self._state["version"] += 1
        self.note(job, marker)
        path = f"{self.folder}/_commits/{self._state['version']:012d}.json"
        self._files.publish_text(path, json.dumps(self._state, indent=1))

    @cached_property
    def _edition(self) -> Edition | None:
        """The current complete edition if the folder is an export, otherwise None."""
        may_be_export = self._files.names_in(self.folder) <= EXPORTED_NAMES
        return Publication(self.spark, self.folder).current() if may_be_export else None

    def _by_name(self, table: Table) -> tuple[str, int | None]:
        """Resolve the path and bucket count of a table that is not listed in any commit."""
        if table.file_name not in EXPORTED_NAMES or not self._edition:
            return table.path_in(self.folder), None
        return table.path_in(self._edition.place), self._edition.tables.get(
            table.file_name, {}
        ).get("buckets")


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read `tables` from a plain data folder, store or snapshot, all as of the same commit."""
    store = Store(spark, data_dir)
    return [store.read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single table from a plain data folder, store or snapshot."""
    return Store(spark, data_dir).read(table)


def read_bodies(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table for parsing, repartitioning as needed so that even a single file uses all cores."""
    return spread(read_table(spark, data_dir, table))
