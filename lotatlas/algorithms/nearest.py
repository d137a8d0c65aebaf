"""Exact k-nearest-neighbour search over geographic points, at a cost that does not grow with point density.

A fixed grid degenerates into a cross join in dense areas such as city centres. Instead, each location's search
radius is bounded by the distance to the k-th closest of its neighbours along a Z-order curve. The search then
uses a grid with cubes of about that size, so dense areas use fine grids and sparse areas use coarse ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms.grid import (
    CUBE_COLUMNS,
    get_cube_indexes,
    squared_distance,
    explode_nearby_cubes,
)
from lotatlas.algorithms.keyed import (
    top_n_per_key,
    join_lookup_table,
    disable_broadcast,
)
from lotatlas.algorithms.ordered import RangeSlicer
from lotatlas.functions.geo import distance_m, to_cartesian
from lotatlas.workspace import stage

# Each grid level is this many times finer than the previous one.
_REFINEMENT_FACTOR = 4
# Added to every search radius so that rounding errors cannot exclude a neighbour exactly on the boundary.
_MARGIN_M = 0.001


def _z_order() -> Column:
    """Interleave the bits of latitude and longitude. Parsing binary digits as base 4 puts a zero between bits."""
    lat_bits = F.floor((F.col("latitude") + 90) / 360 * 2**30)
    lon_bits = F.floor((F.col("longitude") + 180) / 360 * 2**30)
    lat_bits, lon_bits = (
        F.conv(F.bin(bits), 4, 10).cast("bigint") for bits in (lat_bits, lon_bits)
    )
    return lat_bits * 2 + lon_bits


def _compute_search_radii(
    candidates: DataFrame, group_col: str, k: int, radius_m: float
) -> DataFrame:
    """Compute each location's search radius (`reach`), covering its k nearest points, and grid cube size (`side`)."""
    curve_window = Window.partitionBy(group_col, "_slice").orderBy(
        "curve", "latitude", "longitude", "position"
    )
    sliced = RangeSlicer(
        candidates, [group_col], ["curve", "latitude", "longitude"]
    ).number(candidates)
    curve_neighbours = F.array(
        *(
            F.lag("point", offset).over(curve_window)
            for offset in range(-k, k + 1)
            if offset
        )
    )
    locations = sliced.withColumn("around", curve_neighbours).filter("position = 1")
    squared_distances = F.array(
        *(squared_distance(F.col("point"), F.col("around")[i]) for i in range(2 * k))
    )
    # Missing neighbours are null and sort last.
    kth_squared_distance = F.array_sort(squared_distances)[k - 1]
    max_radius = radius_m + _MARGIN_M
    with_radius = locations.withColumn(
        "reach", F.least(F.sqrt(kth_squared_distance) + _MARGIN_M, F.lit(max_radius))
    )
    level = F.floor(F.log(float(_REFINEMENT_FACTOR), max_radius / F.col("reach")))
    cube_size = 2 * max_radius / F.pow(F.lit(_REFINEMENT_FACTOR), level)
    return with_radius.select(
        group_col, "latitude", "longitude", "point", "reach", cube_size.alias("side")
    )


def find_nearest_neighbours(
    points: DataFrame, id_col: str, group_col: str, k: int, radius_m: float
) -> DataFrame:
    """Find each point's `k` nearest neighbours in the same group within `radius_m`, returning one row per pair.

    `points` must have `latitude` and `longitude`. The result adds a 1-based `position`, `distance_m` and the struct
    `other`, which holds the neighbour's remaining columns. Ties are broken by ascending `id_col`.
    """
    points = stage(points, "points")
    location_cols = [group_col, "latitude", "longitude"]
    neighbour_struct = F.struct(
        id_col,
        *(name for name in points.columns if name not in (id_col, *location_cols)),
    )
    # Only the first k + 1 points at a location can be among any point's k nearest neighbours.
    candidates = top_n_per_key(points, location_cols, [id_col], k + 1)
    candidates = stage(
        candidates.withColumns(
            {"point": to_cartesian("latitude", "longitude"), "curve": _z_order()}
        ),
        "sites",
    )
    locations = stage(
        _compute_search_radii(candidates, group_col, k, radius_m), "spots"
    )

    probes = explode_nearby_cubes(
        locations, F.col("point"), F.col("reach"), F.col("side")
    )
    probes = probes.select(
        *location_cols,
        "point",
        "reach",
        F.xxhash64("side", *CUBE_COLUMNS).alias("cube"),
    )
    # Safe to collect: there is one size per grid level, about a dozen between a millimetre and ten kilometres.
    cube_sizes = [row.side for row in locations.select("side").distinct().collect()]
    indexed_candidates = candidates.withColumn(
        "side", F.explode(F.lit(cube_sizes).cast("array<double>"))
    ).select(
        group_col,
        F.xxhash64("side", *get_cube_indexes(F.col("point"), F.col("side"))).alias(
            "cube"
        ),
        F.col("point").alias("other_point"),
        F.col("latitude").alias("other_latitude"),
        F.col("longitude").alias("other_longitude"),
        neighbour_struct.alias("other"),
    )
    within_radius = squared_distance(F.col("point"), F.col("other_point")) <= F.pow(
        "reach", 2
    )
    candidate_pairs = (
        indexed_candidates.join(disable_broadcast(probes), ["cube", group_col])
        .filter(within_radius)
        .select(
            *location_cols,
            distance_m(*location_cols[1:], "other_latitude", "other_longitude").alias(
                "distance_m"
            ),
            "other",
        )
    )
    nearest = top_n_per_key(
        candidate_pairs, location_cols, ["distance_m", f"other.{id_col}"], k + 1
    )
    neighbour_lists = (
        nearest.filter(F.col("distance_m") <= radius_m)
        .groupBy(*location_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "other"))).alias(
                "shortlist"
            )
        )
    )

    neighbours = F.slice(
        F.filter("shortlist", lambda entry: entry["other"][id_col] != F.col(id_col)),
        1,
        k,
    )
    exploded = join_lookup_table(
        points, neighbour_lists, location_cols, "inner"
    ).select("*", F.posexplode(neighbours).alias("index", "entry"))
    return exploded.select(
        *points.columns, (F.col("index") + 1).alias("position"), "entry.*"
    )
