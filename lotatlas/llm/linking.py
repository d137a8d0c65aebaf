"""Connected components of similar items, avoiding all-pairs comparison in large groups. DataFrame operations only.

Potentially similar items (`node`) share a blocking `key`. Each item is first compared with one hub per key, which
connects a cluster of near duplicates in a linear number of comparisons. Then all pairs that share a key but are still
in different components are compared. Skipped pairs are already connected, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import disable_broadcast
from lotatlas.llm.salting import is_broadcastable, salted_join
from lotatlas.workspace import stage

# Approximate maximum number of items on each side of a tile, which bounds a task's comparisons for one key.
TILE_ROWS = 1000
# Pointer jumps per iteration when the parent table can be broadcast, since those joins need no shuffle.
_FREE_POINTER_JUMPS = 2


def _relabel_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Replace the endpoints of `edges` with their component labels from `names` and drop self-loops."""
    relabeled = edges
    for side, other_side in (("src", "dst"), ("dst", "src")):
        joined = salted_join(
            relabeled,
            names.toDF(side, "component"),
            side,
            other_side,
            "left",
            edges.groupBy(side).count(),
        )
        relabeled = joined.select(F.coalesce("component", side).alias(side), other_side)
    return relabeled.filter("src <> dst")


def _compose_components(fine_labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Map each node in `fine_labels` to the component that `coarse_labels` merges its current component into."""
    merged = salted_join(
        fine_labels,
        coarse_labels.toDF("component", "merged"),
        "component",
        "node",
        "left",
    )
    return merged.select("node", F.coalesce("merged", "component").alias("component"))


def components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every endpoint of the staged `edges` (`src`, `dst`).

    Components are labeled by an arbitrary member. Each iteration merges every node into its neighbour with the lowest
    random rank, so a chain converges in a logarithmic number of iterations. Ranks are fixed across iterations, so a
    hub first merges into its lowest-ranked neighbour, and all its other neighbours then merge into that node.
    """
    parent_tables: list[DataFrame] = []
    src_rank = F.xxhash64("src")
    dst_rank = F.xxhash64("dst")
    while not parent_tables or edges.count():
        parent_candidates = edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            F.when(src_rank < dst_rank, F.col("src"))
            .otherwise(F.col("dst"))
            .alias("offer"),
            F.least(src_rank, dst_rank).alias("rank"),
        )
        parents = stage(
            parent_candidates.groupBy("node").agg(
                F.min_by("offer", "rank").alias("component")
            ),
            "parents",
        )
        pointer_jumps = [parents] * (
            _FREE_POINTER_JUMPS if is_broadcastable(parents) else 1
        )
        edges = stage(reduce(_relabel_edges, pointer_jumps, edges), "edges")
        parent_tables += pointer_jumps
    labels = parent_tables[0]
    for parents in parent_tables[1:]:
        labels = _compose_components(
            labels if is_broadcastable(parents) else stage(labels, "components"),
            parents,
        )
    return stage(labels, "components")


def pairs_across(
    postings: DataFrame,
    may_link: Callable[[Column, Column], Column],
    demand: Column | int = 0,
    offer: Column | int = 0,
) -> DataFrame:
    """Return (`probe`, `held`) struct pairs of `postings` that share a `key`, differ in `component` and pass `may_link`.

    The build side (`held`) only includes postings with a non-null `demand`. The probe side only includes postings
    whose `offer` is at least the minimum demand of their key. Postings in a key's largest component are never paired
    with each other, and the remaining pairs are generated in tiles of bounded size.
    """
    posting_cols = postings.columns
    postings = postings.withColumns({"demand": F.lit(demand), "offer": F.lit(offer)})
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("n"),
        F.count("demand").alias("held"),
        F.min("demand").alias("demand"),
    )
    key_stats = component_stats.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("largest"),
        F.sum("n").alias("count"),
        F.sum("held").alias("held"),
        F.min("demand").alias("least_demand"),
    )
    key_stats = stage(
        key_stats.filter("largest.n < count AND held > 0"), "contested-keys"
    )
    key_stats = key_stats.withColumn("largest", F.col("largest.component"))
    unresolved_postings = stage(
        salted_join(postings, key_stats, "key", "node", counts=key_stats), "contested"
    )

    in_largest = F.col("component") == F.col("largest")
    grid_rows, grid_cols = (
        F.ceil(F.col(count_col) / TILE_ROWS) for count_col in ("count", "held")
    )
    probe_side = unresolved_postings.filter("offer >= least_demand").select(
        *posting_cols,
        F.pmod(F.xxhash64("node"), grid_rows).alias("row"),
        F.explode(F.sequence(F.lit(0), grid_cols - 1)).alias("column"),
        F.explode(F.array_distinct(F.array(F.lit(False), ~in_largest))).alias(
            "meets_largest"
        ),
    )
    build_side = unresolved_postings.filter("demand IS NOT NULL").select(
        *(F.col(name).alias(f"held_{name}") for name in posting_cols),
        "key",
        F.explode(F.sequence(F.lit(0), grid_rows - 1)).alias("row"),
        F.pmod(F.xxhash64("node"), grid_cols).alias("column"),
        in_largest.alias("meets_largest"),
    )
    pairs = probe_side.join(
        disable_broadcast(build_side), ["key", "row", "column", "meets_largest"]
    ).select(
        F.struct(*posting_cols).alias("probe"),
        F.struct(*(F.col(f"held_{name}").alias(name) for name in posting_cols)).alias(
            "held"
        ),
    )
    return pairs.filter(
        (pairs.probe.component != pairs.held.component)
        & may_link(pairs.probe, pairs.held)
    )


def plan_cross_component_tiles(
    postings: DataFrame,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the staged `postings` of multi-component keys and a function that tiles them for in-task comparison.

    The function replicates each row for every `tile` it belongs to, with `probes` marking the probe or build side.
    Each posting outside its key's largest component probes exactly one tile containing any given other posting of that
    key. Postings flagged `in_largest` are build-side only. Columns joined to the postings before tiling are preserved.
    """
    component_stats = postings.groupBy("key", "component").agg(F.count("*").alias("n"))
    key_stats = component_stats.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("count")
    )
    key_stats = stage(key_stats.filter("largest.n < count"), "contested-keys")
    unresolved_postings = stage(
        salted_join(postings, key_stats, "key", "node", counts=key_stats), "contested"
    )

    def assign_tiles(df: DataFrame) -> DataFrame:
        grid_rows, grid_cols = (
            F.ceil(F.expr(count_expr) / TILE_ROWS)
            for count_expr in ("count - largest.n", "count")
        )
        is_probe = F.col("probes")
        replica_index = F.col("across")
        row = F.when(is_probe, F.pmod(F.xxhash64("node"), grid_rows)).otherwise(
            replica_index
        )
        column = F.when(is_probe, replica_index).otherwise(
            F.pmod(F.xxhash64("node"), grid_cols)
        )
        return (
            df.withColumn(
                "in_largest", F.col("component") == F.col("largest.component")
            )
            .withColumn(
                "probes",
                F.explode(
                    F.array_distinct(F.array(F.lit(False), ~F.col("in_largest")))
                ),
            )
            .withColumn(
                "across",
                F.explode(
                    F.sequence(
                        F.lit(0), F.when(is_probe, grid_cols).otherwise(grid_rows) - 1
                    )
                ),
            )
            .withColumn("tile", F.xxhash64("key", row, column))
            .drop("largest", "count", "across")
        )

    return unresolved_postings, assign_tiles


def build_components(
    postings: DataFrame,
    hub_edges: DataFrame,
    find_remaining_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (`node`, `component`) for every node with at least one edge.

    `hub_edges` (`src`, `dst`) are the verified edges to hubs. `find_remaining_edges` receives the `postings` labeled
    with the `component` derived from those edges, and returns every verified edge between different components.
    """
    hub_components = components(stage(hub_edges, "hub-links"))
    labeled_postings = salted_join(
        postings, hub_components, "node", "key", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    cross_edges = stage(find_remaining_edges(labeled_postings), "bridges")
    if cross_edges.isEmpty():
        return hub_components
    merged_components = components(
        stage(_relabel_edges(cross_edges, hub_components), "edges")
    )
    return stage(
        _compose_components(hub_components, merged_components)
        .unionByName(merged_components)
        .distinct(),
        "components",
    )
