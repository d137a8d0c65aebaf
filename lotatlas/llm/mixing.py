"""Mix sources to target weights using systematic sampling. Uses DataFrame operations only.

Within each source, the cumulative sum of expected copies plus one random offset assigns each document an interval.
A document is emitted once for each integer in its interval. Documents are sorted by size, so a source's sampled word
count differs from its target by less than its largest document. Large sources are sliced to compute the prefix sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.llm.corpus import (
    join_with_auto_broadcast,
    select_doc_columns,
    deduplicate_by_key,
)
from lotatlas.llm.salting import salted_join
from lotatlas.workspace import stage

# Expected copies are summed as decimals so that the sums do not depend on partitioning.
_COPIES_TYPE = "decimal(20, 14)"
# There are few sources, so even small ones are sliced to spread the prefix sums across all tasks.
_SLICE_DOCUMENTS = 10


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over the
    sources in code point order, nulls last. The total word budget is `volume` times the corpus word count. Each source
    is capped at `max_epochs` times its own word count, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def weight(self, source: Column, position: Column) -> Column:
        """Return the weight of `source`, given its zero-based `position` in the source order."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            (position % len(self.weights)).cast("int"),
        )


def compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document `count` of each `source`, along with its `source_size` and `target` in words."""
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    totals = stage(totals.withColumn("is_unnamed", F.col("source").isNull()), "sources")
    indexed = ordered.scan(
        totals,
        [],
        ["is_unnamed", "source"],
        {"position": ordered.sum_preceding(F.lit(1))},
    )
    weight = config.weight(F.col("source"), F.col("position"))
    limit = F.when(weight > 0, F.col("source_size") * config.max_epochs).otherwise(0)
    source_limits = indexed.withColumns(
        {"weight": weight, "limit": limit, "full_at": F.try_divide(limit, weight)}
    )
    source_limits = stage(source_limits, "source-limits")

    # Water-filling: sources reach their limits in `full_at` order. Assuming that a prefix of them is saturated can
    # only underestimate the words per unit of weight for the rest, so the true level is the maximum estimate.
    aggregates = {
        "words": ordered.group_total("source_size"),
        "weights": ordered.group_total("weight"),
        "full_words": ordered.sum_preceding("limit"),
        "full_weights": ordered.sum_preceding("weight"),
    }
    sums = ordered.scan(source_limits, [], ["full_at", "position"], aggregates)
    estimate = F.try_divide(
        sums.words * config.volume - sums.full_words, sums.weights - sums.full_weights
    )
    words_per_weight = sums.agg(F.max(estimate)).first()[0] or 0.0
    return source_limits.select(
        "source",
        "count",
        "source_size",
        F.least("limit", F.col("weight") * words_per_weight).alias("target"),
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's `size` in words, its source's size and `target`, its `copies` and the words `taken`.

    `docs` must also have a `source` column; null counts as a separate source. Words are split on ASCII whitespace.
    Documents without words are never sampled, and a source without words has a target of 0. Ties in size are broken
    by a seeded hash, so results are deterministic. See `lotatlas.llm` for how irregular rows are handled.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)
    ).cast("bigint")
    source_docs = select_doc_columns(
        docs, "doc_id", F.col("source").cast("string").alias("source"), "text"
    )
    doc_sizes = stage(
        source_docs.select("doc_id", "source", word_count.alias("size")), "sizes"
    )
    # Null struct fields compare equal, so wrapping the source in a struct gives a null-safe join key.
    join_key = F.struct("source")
    targets = (
        compute_source_targets(doc_sizes, config)
        .withColumn("origin", join_key)
        .drop("source")
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    expected = salted_join(
        doc_sizes.withColumn("origin", join_key),
        targets,
        "origin",
        "doc_id",
        counts=targets,
    )
    expected = expected.withColumns(
        {
            "expected": sampling_rate.cast(_COPIES_TYPE),
            "lot": F.xxhash64("doc_id", F.lit(config.seed)),
        }
    )
    order_by = ["size", "lot", "doc_id"]
    aggregates = {"before": ordered.sum_preceding("expected")}
    cumulative = ordered.scan(
        stage(expected, "expected"),
        ["source"],
        order_by,
        aggregates,
        min_slice_rows=_SLICE_DOCUMENTS,
    )
    offset = (
        F.pmod(F.xxhash64("source", F.lit(config.seed)), F.lit(1 << 32)) / (1 << 32)
    ).cast(_COPIES_TYPE)
    start = F.col("before") + offset
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    sampled_words = (copies * F.col("size")).alias("taken")
    return cumulative.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of `docs` according to `plan_mix`. The 1-based `copy` column replaces any existing one."""
    docs = deduplicate_by_key(docs)
    copy_counts = stage(
        plan_mix(docs, config).filter("copies > 0").select("doc_id", "copies"), "mix"
    )
    packed = docs.drop("copy").select("doc_id", F.struct("*").alias("row"))
    return join_with_auto_broadcast(packed, copy_counts, "inner").select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
