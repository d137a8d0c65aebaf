"""Helpers for writing test tables and comparing results with expected rows or a query's reference SQL."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotatlas.algorithms.ordered import SLICE_ROWS_SETTING
from lotatlas.duckdb_sql import statement
from lotatlas.sources import tables
from lotatlas.sources.publication import Publication
from lotatlas.sources.store import Store

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
del TABLES[tables.CATALOG_LOTS.name]
# Forces small tables through the large-data code paths: sliced groups, shuffle joins and multiple partitions.
LARGE_DATA_CONF = {
    SLICE_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def append_file(folder, table_name, rows):
    """Append `rows` to a table in `folder` as a single Parquet file."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].types.items()
        }
    )
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write, then rename, so a running stream never sees a partial file. Spark ignores underscore-prefixed names.
    pq.write_table(pa.Table.from_pylist(rows, schema), path / "_landing")
    (path / "_landing").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(folder, **rows):
    """Write the given rows to their tables, create all other tables empty, and return the folder path."""
    for table_name in TABLES:
        append_file(folder, table_name, rows.get(table_name, []))
    return str(folder)


def read_stored_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    return {row[key]: row for row in collect_rows(df)}


def run_reference_sql(folder, query_name):
    """Run a query's `.sql` file in DuckDB against the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if (Path(folder) / f"{table}.parquet").exists():
                connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        return pa.table(connection.sql(statement(query_name)))


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [
            f"{value:.6e}" for value in row.values() if isinstance(value, float)
        ]

    return sorted((dict(sorted(row.items())) for row in rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a rounding tolerance for floats only."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        floats = {
            name: value
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        approx_floats = {
            name: pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
            for name, value in floats.items()
        }
        assert (
            actual_row == expected_row | approx_floats
        ), f"\n{actual_row} is not\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, folder, query_name):
    actual = df.toArrow()
    expected = run_reference_sql(folder, query_name)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to `values` and return the results as a list."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, _ARROW_TYPES[data_type])})
    )
    return df.select(function(df["value"])).toArrow().column(0).to_pylist()


def get_executed_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


@contextmanager
def settings(spark, options):
    previous_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(before_commit=None, after_commit=None):
    """Raise `Stopped` just before or just after the wrapped job's nth commit or publication (1-based)."""
    commit_counter = count(1)

    def inject_failure(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(*args):
            commit_number = next(commit_counter)
            if commit_number != before_commit:
                result = original_method(*args)
            if commit_number in (before_commit, after_commit):
                raise Stopped
            return result

        return patch.object(cls, method_name, wrapper)

    with inject_failure(Store, "commit"), inject_failure(Publication, "install"):
        yield
