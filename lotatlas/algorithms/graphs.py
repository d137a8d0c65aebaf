"""Connected components and shortest paths, in a number of iterations logarithmic in the path length.

Both algorithms alternate two steps: each task solves the problem locally for its own edges, and a shuffle
merges the partial results. Edges are partitioned independently of components, so a giant component or a
high-degree node is spread across tasks. Every iteration is materialized to shared storage.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import get_latest_per_key, join_lookup_table
from lotatlas.workspace import stage

# Approximate number of edges a task processes at a time, regardless of partition size.
CHUNK_ROWS = 1_000_000


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= CHUNK_ROWS:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the lowest-ranked node reachable within that chunk."""
    for edges in _iter_chunks(batches):
        endpoints = (
            pa.chunked_array([*edges["src"].chunks, *edges["dst"].chunks])
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        root = np.arange(len(nodes))
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(root, compressed := root[root]):
                root = compressed
            src, dst = root[src], root[dst]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Collect each node's local `roots`, at most one per chunk, and select the lowest-ranked as its `parent`."""
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    # Sort so that a task retried after an executor loss produces the same chunks and roots.
    partitioned = ranked.hint("rebalance", "dst").sortWithinPartitions("dst", "src")
    local_roots = partitioned.mapInArrow(
        _find_local_roots, edges.toDF("node", "root").schema
    )
    roots = local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
    ranked_roots = F.transform(
        "roots",
        lambda root: F.struct(F.xxhash64(F.lit(seed), root), root.alias("root")),
    )
    return roots.withColumn("parent", F.array_min(ranked_roots)["root"])


def _contract_edges(parents: DataFrame) -> DataFrame:
    """Return the edges that remain after merging every node into its parent."""
    root_edges = parents.select(
        F.explode("roots").alias("node"), F.col("parent").alias("src")
    ).distinct()
    edges = join_lookup_table(
        root_edges,
        parents.select("node", F.col("parent").alias("dst")),
        ["node"],
        "inner",
    )
    return edges.filter("src <> dst").select("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in the undirected `edges` (`src`, `dst`).

    The component ID is an arbitrary member node. Each iteration merges every node into the neighbour with the lowest
    random rank, or a more distant node reachable within a task, which removes a constant fraction of the nodes
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    levels = [stage(_choose_parents(edges.select("src", "dst"), seed=0), "components")]
    while not levels[-1].filter(F.size("roots") > 1).isEmpty():
        levels.append(
            stage(
                _choose_parents(_contract_edges(levels[-1]), seed=len(levels)),
                "components",
            )
        )

    labels = levels.pop().select("node", F.col("parent").alias("component"))
    for parents in reversed(levels):
        joined = join_lookup_table(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"]
        )
        labels = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return labels


def _compute_local_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra's algorithm within each chunk of edges, starting from source nodes that already have a depth."""
    for edges in _iter_chunks(batches):
        adjacency, sources = defaultdict(list), set()
        columns = (
            edges[name].to_pylist()
            for name in ("src", "dst", "steps", "depth", "origin")
        )
        for src, dst, steps, depth, origin in zip(*columns):
            adjacency[src].append((dst, steps))
            if depth is not None:
                sources.add((depth, origin, src))
        queue, visited = sorted(sources), {}
        while queue:
            depth, origin, node = heapq.heappop(queue)
            if node not in visited:
                visited[node] = {"node": node, "depth": depth, "origin": origin}
                for dst, steps in adjacency.get(node, ()):
                    heapq.heappush(queue, (depth + steps, origin, dst))
        schema = pa.schema(
            {
                "node": edges["src"].type,
                "depth": pa.int64(),
                "origin": edges["src"].type,
            }
        )
        yield pa.RecordBatch.from_pylist(list(visited.values()), schema)


def select_nearest_label(labels: DataFrame) -> DataFrame:
    """Return the minimum (`depth`, `origin`) label for each `node`."""
    return (
        labels.groupBy("node")
        .agg(F.min(F.struct("depth", "origin")).alias("best"))
        .select("node", "best.*")
    )


def propagate_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate `labels` one hop along `edges`, incrementing `depth`."""
    labelled_edges = join_lookup_table(
        edges, labels.withColumnRenamed("node", "src"), ["src"], "inner"
    )
    return labelled_edges.select(
        F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"), "origin"
    )


def _has_converged(labels: DataFrame, edges: DataFrame) -> bool:
    candidates = propagate_labels(labels, edges).select(
        "node", F.struct("depth", "origin").alias("offer")
    )
    joined = join_lookup_table(
        candidates,
        labels.select("node", F.struct("depth", "origin").alias("label")),
        ["node"],
    )
    return joined.filter("label IS NULL OR offer < label").isEmpty()


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Compose each shortcut with the next (pointer jumping). Each node has at most one, so the count cannot grow."""
    next_hops = shortcuts.selectExpr("src AS dst", "dst AS beyond", "steps AS further")
    joined = join_lookup_table(shortcuts, next_hops, ["dst"], "inner")
    return joined.selectExpr("src", "beyond AS dst", "steps + further AS steps").filter(
        "src <> dst"
    )


def _choose_next_shortcuts(
    shortcuts: DataFrame, edges: DataFrame, labels: DataFrame, seed: int
) -> DataFrame:
    """Select each node's shortcut if it leads to an unvisited node, or else a random edge that does.

    Edges back to visited nodes, such as every page's link to the home page, would stop the path doubling.
    """
    candidates = join_lookup_table(
        shortcuts.unionByName(edges),
        labels.selectExpr("node AS dst"),
        ["dst"],
        "left_anti",
    )
    return get_latest_per_key(
        candidates, ["src"], ["steps", F.xxhash64(F.lit(seed), "src", "dst")]
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (`node`, `depth`, `origin`) for each node reachable from `origins` via directed `edges` (`src`, `dst`).

    `depth` is the minimum hop count from any origin, and `origin` is the smallest origin at that distance. Edges are
    range-partitioned to co-locate nodes with similar IDs. For graphs without such locality, each iteration
    adds shortcuts of twice the length, so a long path never needs one iteration per edge.
    """
    edges = stage(
        edges.select("src", "dst", F.lit(1).cast("bigint").alias("steps")), "edges"
    )
    labels = origins.select(
        "node", F.lit(0).cast("bigint").alias("depth"), F.col("node").alias("origin")
    )
    augmented_edges = shortcuts = edges
    for seed in count():
        labelled_edges = join_lookup_table(
            augmented_edges, labels.withColumnRenamed("node", "src"), ["src"]
        )
        partitioned = labelled_edges.repartitionByRange(
            "src", "dst"
        ).sortWithinPartitions("src", "dst")
        local_labels = partitioned.mapInArrow(_compute_local_distances, labels.schema)
        labels = stage(select_nearest_label(labels.unionByName(local_labels)), "depths")
        if _has_converged(labels, edges):
            return labels
        shortcuts = stage(
            _double_shortcuts(_choose_next_shortcuts(shortcuts, edges, labels, seed)),
            "shortcuts",
        )
        augmented_edges = augmented_edges.unionByName(shortcuts)
