"""Helpers for ranking, deduplicating, upserting and joining rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName, as_column
from lotatlas.workspace import stored_bytes


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based `position` column.

    Spark applies the limit in each map task before the shuffle (WindowGroupLimit), so a hot key sends
    its reducer only `limit` rows per task. This applies up to spark.sql.optimizer.windowGroupLimitThreshold,
    which defaults to 1000.
    """
    position = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, with the same map-side limit as `top_n_per_key`."""
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(
            *(as_column(col).desc() for col in order_by)
        )
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def drop_duplicates_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one arbitrary row per key. Intended for wide rows where rows sharing a key are known to be identical."""
    return get_latest_per_key(df, [key_col], [key_col])


def select_join_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Select `key_cols`, allowing a broadcast in the next join only if the full source files are small enough.

    Spark assigns each string column an equal share of the file size, but keys compress poorly and take up most of it.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    keys_df = df.select(*key_cols)
    return disable_broadcast(keys_df) if stored_bytes(df) > threshold else keys_df


def exclude_incoming_keys(
    current: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `current` whose key is not in `incoming`."""
    return current.join(
        select_join_keys(incoming, key_cols).distinct(), list(key_cols), "left_anti"
    ).select(*current.columns)


def upsert(
    current: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `incoming` into `current`, replacing all existing rows for each incoming key."""
    return exclude_incoming_keys(current, incoming, key_cols).unionByName(incoming)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has only one or a few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Adding the key's hash to the join keys ensures both.
    """
    key_hash = F.xxhash64(*on)
    joined = df.withColumn("_key", key_hash).join(
        lookup_df.withColumn("_key", key_hash), ["_key", *on], how
    )
    return joined.drop("_key")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join with `df` is broadcast.

    Spark estimates an exploded table at its size before the explode, so an automatic broadcast is unsafe.
    """
    return df.hint("merge")


def key_conflicts(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return the distinct (`key_col`, `id_col`) pairs for keys that map to more than one ID."""
    id_bounds = df.groupBy(key_col).agg(
        F.min(id_col).alias("least"), F.max(id_col).alias("greatest")
    )
    conflicting_keys = id_bounds.filter("least <> greatest").select(key_col)
    return join_lookup_table(
        df.select(key_col, id_col), conflicting_keys, [key_col], "left_semi"
    ).distinct()
