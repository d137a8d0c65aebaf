"""Find the few keys shared by multiple items when each item has many keys, using only DataFrame operations.

Keys are counted on their own first, and only repeated keys are shuffled with their items. Partial aggregation emits
each key once per task, so even a hot key that occurs in a third of all items does not skew the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.bloom import maybe_wanted
from lotatlas.llm.corpus import join_with_auto_broadcast
from lotatlas.llm.salting import salted_join
from lotatlas.workspace import stage


def shared_keys(entries: DataFrame) -> DataFrame:
    """Return (`key`, `item`, `hub`, `count`, `is_pair`) for the distinct `entries` whose key has multiple items.

    `hub` is the smallest of the key's `count` items, and `is_pair` marks keys with exactly two items.
    `entries` (`key`, `item`) is scanned twice.
    """
    repeated_keys = stage(
        entries.groupBy("key").count().filter("count > 1").select("key"),
        "repeated-keys",
    )
    candidates = stage(
        maybe_wanted(entries, repeated_keys, "key", repeated_keys.count()).distinct(),
        "likely-postings",
    )
    min_max = F.min("item").alias("hub"), F.max("item").alias("last")
    key_stats = stage(
        candidates.groupBy("key")
        .agg(*min_max, F.count("*").alias("count"))
        .filter("count > 1"),
        "shared-keys",
    )
    # Most keys have exactly two items, which the min and max already provide without a join.
    pairs = key_stats.filter("count = 2").select(
        "key", F.explode(F.array("hub", "last")).alias("item"), "hub", "count"
    )
    frequent_keys = stage(key_stats.filter("count > 2").drop("last"), "crowded-keys")
    postings = pairs.unionByName(
        salted_join(candidates, frequent_keys, "key", "item", counts=frequent_keys)
    )
    return postings.withColumn("is_pair", F.col("count") == 2)


def central_hubs(postings: DataFrame) -> DataFrame:
    """Return (`item`, `hub`) for staged `postings` from `shared_keys`, using each key's most central item as its hub.

    An item's centrality is the sum of `count` over its keys. An original contains every key that its modified copies
    share, so it is more likely to match each copy than another copy is.
    """
    centrality = postings.groupBy("item").agg(F.sum("count").alias("reach"))
    by_key = join_with_auto_broadcast(postings, centrality, "inner", "item").groupBy(
        "key", "count"
    )
    hubs = stage(
        by_key.agg(F.max(F.struct("reach", "item"))["item"].alias("hub")),
        "central-hubs",
    )
    return salted_join(
        postings.select("key", "item"), hubs, "key", "item", counts=hubs
    ).select("item", "hub")
