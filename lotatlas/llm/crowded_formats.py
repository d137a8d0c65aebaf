"""Assign surrogates in formats with so few unused values that random draws keep colliding. DataFrame operations only.

The unused values of each such format are enumerated and matched one-to-one with its entities in keyed pseudorandom
order. Enumeration starts at a key-derived offset and covers only as many values as needed to guarantee enough unused
ones, so the cost scales with the number of entities rather than the size of the format's value space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import disable_broadcast
from lotatlas.llm.surrogates import (
    entity_format,
    format_size,
    keyed_digest,
    nth_format_value,
)
from lotatlas.workspace import get_shuffle_partitions, stage

# A format's values are enumerated in chunks of this size, which can be distributed across tasks.
STRIP_VALUES = 1 << 14


def _find_unused_surrogates(
    pending: DataFrame, reserved: DataFrame, key: str
) -> DataFrame:
    """Per `format`, return at least one non-`reserved` `surrogate` per `pending` entity, or all that are available."""
    pending_counts = pending.groupBy("kind", "format").agg(
        F.min("value").alias("value"), F.count("*").alias("waiting")
    )
    reserved_counts = reserved.groupBy(
        "kind", F.length("surrogate").alias("length")
    ).agg(F.count("*").alias("obstacles"))
    formats = (
        pending_counts.withColumn("length", F.length("value"))
        .join(reserved_counts, ["kind", "length"])
        .withColumn("places", entity_format(F.col("kind"), F.col("value")))
        .withColumn("size", format_size(F.col("places")))
        .withColumn("last", F.least("size", F.col("obstacles") + F.col("waiting")) - 1)
        .withColumn(
            "offset", F.pmod(F.xxhash64(keyed_digest(key, F.col("format"))), "size")
        )
    )
    chunks = formats.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(STRIP_VALUES)))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(pending.sparkSession), "format", "first"
    )
    steps = F.sequence("first", F.least(F.col("first") + STRIP_VALUES - 1, "last"))
    indices = F.transform(steps, lambda step: (step + F.col("offset")) % F.col("size"))
    values = F.transform(
        indices, lambda index: nth_format_value(F.col("kind"), F.col("places"), index)
    )
    candidates = repartitioned.select(
        "kind", "format", F.explode(values).alias("surrogate")
    )
    return candidates.join(
        disable_broadcast(reserved), ["kind", "surrogate"], "left_anti"
    ).drop("kind")


def _rank_by_keyed_order(rows: DataFrame, order_col: str, key: str) -> DataFrame:
    """Add each row's `position` within its `format`, ordered by a keyed hash of `order_col`."""
    hashed = stage(
        rows.withColumn(
            "draw", keyed_digest(key, F.concat_ws(" ", "format", order_col))
        ),
        f"{order_col}-order",
    )
    return ordered.scan(
        hashed, ["format"], ["draw"], {"position": ordered.position()}
    ).drop("draw")


def assign_unused_surrogates(
    entities: DataFrame, reserved: DataFrame, key: str
) -> DataFrame:
    """Add a `surrogate` to `entities` (`kind`, `value`, ...), dropping any whose format has no unused values left.

    `reserved` (`kind`, `surrogate`) lists the values that must not be used, including the entities' own values.
    Surrogates are unique within a format, but overlapping formats may assign the same one.
    """
    format_id = F.md5(
        F.to_json(
            F.struct(
                "kind", entity_format(F.col("kind"), F.col("value")).alias("places")
            )
        )
    )
    pending = stage(entities.withColumn("format", format_id), "crowded-entities")
    unused = _rank_by_keyed_order(
        _find_unused_surrogates(pending, reserved, key), "surrogate", key
    )
    matched = _rank_by_keyed_order(pending, "value", key).join(
        unused, ["format", "position"]
    )
    return matched.select(*entities.columns, "surrogate")
