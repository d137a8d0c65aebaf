"""Joins that deal the rows of a hot key over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import disable_broadcast
from lotatlas.workspace import get_shuffle_partitions

ROWS_PER_SALT = 500
# A key that is not among this many most frequent ones holds too small a share of the rows to need a salt.
_MAX_SALTED_KEYS = 100_000
# A table whose files hold at most this many bytes is broadcast, and then no key is hot. In memory it takes
# about ten times as much.
SMALL_TABLE_BYTES = 4 << 20


def is_broadcastable(table: DataFrame) -> bool:
    """Whether a staged table, or a selection or summary of one, may be broadcast. It takes no job to tell."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_TABLE_BYTES
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, in which a `key` may be hot, to a `table` with one row per key that derives from staged ones.

    The table is broadcast if it `is_small`. Otherwise this is `salted_shuffle_join`.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    return salted_shuffle_join(rows, table, key, spread_by, how, counts)


def salted_shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """`salted_join` for a table with many rows per document, which only a tiny corpus could broadcast.

    The rows of a hot key are dealt out by their `spread_by` column, and its row of `table` is repeated for each
    share. `counts` (`key`, `count`) gives the rows per key, if they are known already.
    """
    counts = rows.groupBy(key).count() if counts is None else counts
    salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT),
        F.lit(get_shuffle_partitions(rows.sparkSession)),
    )
    hottest = (
        counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    hot = F.broadcast(hottest.select(key, salts.cast("int").alias("_salts")))
    shares = F.coalesce("_salts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn(
        "_salt", F.pmod(F.hash(spread_by), shares)
    )
    repeated = table.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), shares - 1))
    )
    return (
        dealt.drop("_salts")
        .join(disable_broadcast(repeated.drop("_salts")), [key, "_salt"], how)
        .drop("_salt")
    )
