"""Distributed version of the greedy marker clustering used by web maps, for data too large for one machine.

At each zoom level, from highest to lowest, markers are visited in order. An unassigned marker seeds a cluster of all
unassigned markers within a fixed pixel radius, and their weighted centroid becomes a marker at the next level.

A browser visits markers in load order. Here the order is deterministic so that the work can be partitioned:
by the colour of the marker's cell in a four-coloured grid, then by ID. Cells of the same colour are at least
one radius apart, so a marker's assignment depends only on a few surrounding cells. A tile that includes
this margin from its neighbours produces exactly the same clusters as a single pass over the whole map.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import (
    top_n_per_key,
    join_lookup_table,
    disable_broadcast,
)
from lotatlas.workspace import stage

_TILE_CELLS = 96
# Errors at a tile boundary propagate six cells per zoom level, and the cell size doubles: 6 + 3 + 1.5 ... < 12.
_MARGIN_CELLS = 12
# A pass's input markers are at least 1 / 2**3 of a cell apart, so a tile holds at most about (120 * 8)**2.
_ZOOMS_PER_PASS = 3
# At the maximum zoom, markers can be arbitrarily close, so each iteration adds at most this many candidates per cell.
_CANDIDATES_PER_CELL = 32
_SCHEMA = pa.schema(
    {
        "zoom": pa.int32(),
        "marker": pa.string(),
        "x": pa.float64(),
        "y": pa.float64(),
        "n": pa.int64(),
    }
)

Marker = tuple[str, float, float, int]


def _merge_nearby_markers(markers: list[Marker], radius: float) -> list[Marker]:
    """Cluster the markers at one zoom level. Each cluster keeps the ID of its seed marker."""
    unassigned: dict[tuple[int, int], dict[str, Marker]] = defaultdict(dict)
    colour_buckets: list[list] = [[], [], [], []]
    for marker in sorted(markers):
        column, row = math.floor(marker[1] / radius), math.floor(marker[2] / radius)
        unassigned[column, row][marker[0]] = marker
        colour_buckets[column % 2 * 2 + row % 2].append((marker, column, row))
    merged = []
    for (marker_id, x, y, _), column, row in (
        entry for bucket in colour_buckets for entry in bucket
    ):
        if marker_id not in unassigned[column, row]:
            continue
        x_sum = y_sum = total = 0
        for cell in filter(
            None,
            (
                unassigned.get((column + dx, row + dy))
                for dx in (-1, 0, 1)
                for dy in (-1, 0, 1)
            ),
        ):
            for other_id, other_x, other_y, count in list(cell.values()):
                if (other_x - x) * (other_x - x) + (other_y - y) * (
                    other_y - y
                ) <= radius * radius:
                    x_sum = x_sum + other_x * count
                    y_sum = y_sum + other_y * count
                    total = total + count
                    del cell[other_id]
        merged.append((marker_id, x_sum / total, y_sum / total, total))
    return merged


def _cluster_tiles(markers: DataFrame, radius_by_zoom: dict[int, float]) -> DataFrame:
    """Cluster markers at several consecutive zoom levels with a single shuffle into overlapping tiles."""
    tile_size = _TILE_CELLS * max(radius_by_zoom.values())
    margin = _MARGIN_CELLS * max(radius_by_zoom.values())

    def cluster_tile(key: tuple, table: pa.Table) -> pa.Table:
        tile_index = tuple(index.as_py() for index in key)
        clusters = list(zip(*(table[name].to_pylist() for name in _SCHEMA.names[1:])))
        tile_clusters = []
        for zoom, radius in radius_by_zoom.items():
            clusters = _merge_nearby_markers(clusters, radius)
            tile_clusters += [
                (zoom, *c)
                for c in clusters
                if (math.floor(c[1] / tile_size), math.floor(c[2] / tile_size))
                == tile_index
            ]
        return pa.Table.from_struct_array(pa.array(tile_clusters, pa.struct(_SCHEMA)))

    for axis in ("x", "y"):
        first = F.floor((F.col(axis) - margin) / tile_size)
        last = F.floor((F.col(axis) + margin) / tile_size)
        markers = markers.withColumn(f"tile_{axis}", F.explode(F.sequence(first, last)))
    tiles = markers.groupBy("tile_x", "tile_y")
    return tiles.applyInArrow(
        cluster_tile, "zoom int, marker string, x double, y double, n bigint"
    )


def _cluster_at_max_zoom(markers: DataFrame, zoom: int, radius: float) -> DataFrame:
    """Cluster markers at the maximum zoom, where a single cell may contain any number of markers.

    Seeds are selected per tile from only the first few markers in each cell. A join then assigns every marker to the
    first seed within the radius that is visited no later than the marker itself. Unassigned markers could be seeds,
    so they are added to the candidates and the selection is repeated. A cell never has more than three seeds.
    """
    cell_cols = ["column", "row"]
    gridded = markers.withColumns(
        {"column": F.floor(F.col("x") / radius), "row": F.floor(F.col("y") / radius)}
    )
    gridded = stage(
        gridded.withColumn(
            "turn", F.expr("struct(pmod(column, 2), pmod(row, 2), marker)")
        ),
        "placed",
    )
    candidates = top_n_per_key(
        gridded, cell_cols, ["marker"], _CANDIDATES_PER_CELL
    ).select(*gridded.columns)
    while True:
        seeds = _cluster_tiles(
            candidates.selectExpr("marker", "x", "y", "1L AS n"), {zoom: radius}
        )
        exploded_seeds = candidates.join(seeds, "marker", "left_semi").select(
            *(
                F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)).alias(
                    f"next_{axis}"
                )
                for axis in cell_cols
            ),
            F.struct("turn", "x", "y").alias("gatherer"),
        )
        seeds_by_cell = (
            exploded_seeds.toDF(*cell_cols, "gatherer")
            .groupBy(*cell_cols)
            .agg(F.collect_list("gatherer").alias("gatherers"))
        )

        def is_eligible_seed(seed: Column) -> Column:
            dx = seed["x"] - F.col("x")
            dy = seed["y"] - F.col("y")
            return (dx * dx + dy * dy <= radius * radius) & (
                seed["turn"] <= F.col("turn")
            )

        seed_id = F.array_min(F.filter("gatherers", is_eligible_seed))["turn"][
            "marker"
        ].alias("owner")
        assignments = stage(
            join_lookup_table(
                gridded, disable_broadcast(seeds_by_cell), cell_cols
            ).select(*gridded.columns, seed_id),
            "gathered",
        )
        unassigned = assignments.filter("owner IS NULL")
        if unassigned.isEmpty():
            break
        new_candidates = top_n_per_key(
            unassigned, cell_cols, ["marker"], _CANDIDATES_PER_CELL
        ).select(*gridded.columns)
        candidates = stage(candidates.union(new_candidates), "candidates")
    exact_means = (
        F.avg(F.col(axis).cast("decimal(20,18)")).cast("double").alias(axis)
        for axis in ("x", "y")
    )
    clusters = assignments.groupBy(F.col("owner").alias("marker")).agg(
        *exact_means, F.count("*").alias("n")
    )
    return clusters.select(F.lit(zoom).alias("zoom"), "*")


def cluster_markers(
    markers: DataFrame, min_zoom: int, max_zoom: int, radius: float
) -> DataFrame:
    """Cluster `markers` (`marker`, `x`, `y`) at every zoom level and return (`zoom`, `marker`, `x`, `y`, `n`).

    `radius` is the clustering radius at zoom 0, in the units of x and y. It halves with each zoom level.
    """
    current = stage(
        _cluster_at_max_zoom(
            markers.select("marker", "x", "y"), max_zoom, radius / 2**max_zoom
        ),
        "markers",
    )
    lower_zooms = range(max_zoom - 1, min_zoom - 1, -1)
    levels = [current]
    for zooms in (
        lower_zooms[i : i + _ZOOMS_PER_PASS]
        for i in range(0, len(lower_zooms), _ZOOMS_PER_PASS)
    ):
        radius_by_zoom = {zoom: radius / 2**zoom for zoom in zooms}
        levels.append(
            stage(
                _cluster_tiles(current.select(*_SCHEMA.names[1:]), radius_by_zoom),
                "markers",
            )
        )
        current = levels[-1].filter(F.col("zoom") == zooms[-1])
    return reduce(DataFrame.union, levels)
