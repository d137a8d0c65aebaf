"""Exact density-based clustering (DBSCAN) of geographic points, without enumerating all neighbour pairs.

Space is partitioned into cells small enough that all points in a cell are neighbours (Gan and Tao, "DBSCAN
revisited", 2015). A cell with enough points is dense, and all its points are core without computing any
distances. Only the few points in sparse cells need a neighbour search. Two dense cells are connected as soon
as one pair within the radius is found; bounding boxes, subdivided when inconclusive, find or rule out that pair.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.graphs import connected_components
from lotatlas.algorithms.grid import (
    AXES,
    CUBE_COLUMNS,
    get_cube_indexes,
    squared_distance,
    explode_nearby_cubes,
)
from lotatlas.algorithms.keyed import join_lookup_table, disable_broadcast
from lotatlas.functions.geo import chord_length_m, to_cartesian
from lotatlas.workspace import stage

# Below this radius, a cell's three indexes no longer fit in one bigint.
MIN_RADIUS_M = 20
# Splits per axis for an unresolved box. A box with at most _MAX_SUBCELLS locations is split per location instead.
_REFINEMENT_FACTOR = 4
_MAX_SUBCELLS = _REFINEMENT_FACTOR**3


def _pack_cell_indexes(indexes: list[Column]) -> Column:
    return reduce(lambda packed, index: packed * 2**21 + index, indexes)


def _compute_bounding_boxes(locations: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and return a `box` struct with the keys, counts, bounds and a representative `point`."""
    boxes = locations.groupBy(*keys).agg(
        F.count("*").alias("spots"),
        F.sum("weight").alias("weight"),
        *(F.min(f"point.{axis}").alias(f"min_{axis}") for axis in AXES),
        *(F.max(f"point.{axis}").alias(f"max_{axis}") for axis in AXES),
        F.min("point").alias("point"),
    )
    return boxes.select(F.struct("*").alias("box"))


def _boxes_within_distance(eps: float) -> Column:
    """Return a predicate that is true when boxes `a` and `b` are within `eps` of each other."""
    gaps = (
        F.expr(
            f"pow(greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0), 2)"
        )
        for axis in AXES
    )
    return reduce(add, gaps) <= eps**2


def _classify_box_pairs(box_pairs: DataFrame, eps: float) -> DataFrame:
    """Add each box's location count and a `touching` flag, true if the representative points are within `eps`."""
    within_eps = squared_distance(F.col("a.point"), F.col("b.point")) <= eps**2
    return box_pairs.withColumns(
        {
            "touching": within_eps,
            "src_spots": F.col("a.spots"),
            "dst_spots": F.col("b.spots"),
        }
    )


def _find_adjacent_cells(
    locations: DataFrame, eps: float, cell_size: float
) -> DataFrame:
    """Return cell pairs (`a`, `b`) that may contain neighbours, in both directions and at most 125 per cell."""
    cells = _compute_bounding_boxes(locations, "cell")
    # Candidates are at most two cells apart, so join their representative points on blocks six cells wide.
    point = F.col("box.point")
    search_radius = 3 * cell_size
    indexed_cells = cells.select(
        F.col("box").alias("b"),
        _pack_cell_indexes(get_cube_indexes(point, 2 * search_radius)).alias("block"),
    )
    probes = explode_nearby_cubes(cells, point, search_radius, 2 * search_radius)
    probes = probes.select(
        F.col("box").alias("a"),
        _pack_cell_indexes([F.col(name) for name in CUBE_COLUMNS]).alias("block"),
    )
    return probes.join(disable_broadcast(indexed_cells), "block").filter(
        _boxes_within_distance(eps)
    )


def _count_sparse_neighbours(
    locations: DataFrame, cell_pairs: DataFrame, eps: float
) -> DataFrame:
    """For each location in a sparse cell, sum the `weight` of its neighbours per `other_cell`.

    Neighbours in sparse cells are also grouped by `other_spot`, which is null for dense cells.
    """
    sparse_pairs = cell_pairs.filter(~F.col("src_dense")).selectExpr(
        "src AS cell", "dst AS other_cell", "dst_dense"
    )
    probes = locations.join(sparse_pairs, "cell").select(
        "spot", "cell", "point", "other_cell", "dst_dense"
    )
    candidates = locations.selectExpr(
        "cell AS other_cell", "spot AS other_spot", "point AS other_point", "weight"
    )
    pairs = join_lookup_table(candidates, probes, ["other_cell"], "inner")
    neighbours = pairs.filter(
        squared_distance(F.col("point"), F.col("other_point")) <= eps**2
    )
    neighbour_id = F.when(~F.col("dst_dense"), F.col("other_spot")).alias("other_spot")
    return neighbours.groupBy("spot", "cell", "other_cell", neighbour_id).agg(
        F.sum("weight").alias("weight")
    )


def _find_dense_cell_edges(
    locations: DataFrame, cell_pairs: DataFrame, eps: float, cell_size: float
) -> DataFrame:
    """Return the dense cell pairs (`src`, `dst`) with at least one pair of locations within `eps`."""
    pairs = cell_pairs.filter("src_dense AND dst_dense AND src < dst")
    pairs = pairs.withColumns(
        {
            f"{endpoint}_part": F.col(endpoint).cast("string")
            for endpoint in ("src", "dst")
        }
    )
    members = locations.withColumn("part", F.col("cell").cast("string"))
    edge_dfs = []
    while True:
        edge_dfs.append(pairs.filter("touching").select("src", "dst").distinct())
        unresolved = pairs.join(edge_dfs[-1], ["src", "dst"], "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        cell_size /= _REFINEMENT_FACTOR
        parents = unresolved.selectExpr(
            "stack(2, src_part, src_spots, dst_part, dst_spots) AS (part, spots)"
        ).distinct()
        subcell_index = F.concat_ws(":", *get_cube_indexes(F.col("point"), cell_size))
        subcell_id = F.concat_ws(
            "/",
            "part",
            F.when(F.col("spots") <= _MAX_SUBCELLS, F.col("spot")).otherwise(
                subcell_index
            ),
        )
        members = join_lookup_table(members, parents, ["part"], "inner")
        members = members.select(
            "spot",
            "point",
            "weight",
            F.col("part").alias("parent"),
            subcell_id.alias("part"),
        )
        subcells = _compute_bounding_boxes(members, "parent", "part")
        refined = (
            unresolved.select("src", "dst", "src_part", "dst_part")
            .join(subcells.selectExpr("box AS a", "box.parent AS src_part"), "src_part")
            .join(subcells.selectExpr("box AS b", "box.parent AS dst_part"), "dst_part")
            .filter(_boxes_within_distance(eps))
            .withColumns({"src_part": F.col("a.part"), "dst_part": F.col("b.part")})
        )
        pairs = stage(_classify_box_pairs(refined, eps).drop("a", "b"), "box-pairs")


def _assign_cell_clusters(core_locations: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each cell with a core location a `cluster`: the smallest core location ID in its connected component."""
    cells = core_locations.groupBy("cell").agg(F.min("spot").alias("first_spot"))
    components = connected_components(edges).withColumnRenamed("node", "cell")
    cells = cells.join(components, "cell", "left").withColumn(
        "component", F.coalesce("component", "cell")
    )
    cluster_ids = cells.groupBy("component").agg(F.min("first_spot").alias("cluster"))
    return join_lookup_table(cells, cluster_ids, ["component"], "inner").select(
        "cell", "cluster"
    )


def cluster_by_density(
    points: DataFrame, id_col: str, radius_m: float, min_points: int
) -> DataFrame:
    """Run DBSCAN on the `latitude` and `longitude` of `points`, adding `role` and `cluster` columns.

    A point is 'core' if at least `min_points` points, including itself, lie within `radius_m`. Neighbouring core
    points form a cluster, identified by their smallest `id_col` value. A 'border' point takes the smallest cluster
    ID among its core neighbours, and 'noise' points have a null cluster.
    """
    if radius_m < MIN_RADIUS_M:
        raise ValueError(f"The radius must be at least {MIN_RADIUS_M} metres.")
    eps = chord_length_m(radius_m)
    cell_size = eps / math.sqrt(3) * (1 - 1e-9)
    locations = points.groupBy("latitude", "longitude").agg(
        F.min(id_col).alias("spot"), F.count("*").alias("weight")
    )
    locations = locations.withColumn("point", to_cartesian("latitude", "longitude"))
    locations = stage(
        locations.withColumn(
            "cell", _pack_cell_indexes(get_cube_indexes(F.col("point"), cell_size))
        ),
        "spots",
    )

    endpoint_cols = {"src": F.col("a.cell"), "dst": F.col("b.cell")}
    density_cols = {
        "src_dense": F.col("a.weight") >= min_points,
        "dst_dense": F.col("b.weight") >= min_points,
    }
    cell_pairs = _classify_box_pairs(
        _find_adjacent_cells(locations, eps, cell_size), eps
    ).withColumns({**endpoint_cols, **density_cols})
    cell_pairs = stage(cell_pairs.drop("a", "b", "block"), "cell-pairs")
    neighbour_counts = stage(
        _count_sparse_neighbours(locations, cell_pairs, eps), "contacts"
    )

    # Only locations with too few neighbours are non-core. All core locations in a cell share a cluster.
    non_core = (
        neighbour_counts.groupBy("spot")
        .agg(F.sum("weight").alias("neighbours"))
        .filter(F.col("neighbours") < min_points)
    )
    core_neighbours = neighbour_counts.join(
        non_core.select(F.col("spot").alias("other_spot")), "other_spot", "left_anti"
    )
    sparse_edges = core_neighbours.join(non_core, "spot", "left_anti").selectExpr(
        "cell AS src", "other_cell AS dst"
    )
    edges = sparse_edges.filter("src <> dst").union(
        _find_dense_cell_edges(locations, cell_pairs, eps, cell_size)
    )
    cell_clusters = stage(
        _assign_cell_clusters(locations.join(non_core, "spot", "left_anti"), edges),
        "cells",
    )

    neighbour_clusters = core_neighbours.select(
        "spot", F.col("other_cell").alias("cell")
    ).join(cell_clusters, "cell")
    border_clusters = non_core.join(
        neighbour_clusters.groupBy("spot").agg(F.min("cluster").alias("beside")),
        "spot",
        "left",
    )
    is_core = F.col("neighbours").isNull()
    role = (
        F.when(is_core, "core")
        .when(F.col("beside").isNotNull(), "border")
        .otherwise("noise")
    )
    cluster = F.when(is_core, F.col("cluster")).otherwise(F.col("beside"))
    joined = join_lookup_table(locations, cell_clusters, ["cell"]).join(
        border_clusters, "spot", "left"
    )
    assignments = joined.select(
        "latitude", "longitude", role.alias("role"), cluster.alias("cluster")
    )
    return join_lookup_table(points, assignments, ["latitude", "longitude"], "inner")
