"""Repeatable k-means in the plane.

MLlib's k-means draws its starting centres per partition, so its result changes with the layout of the
files. Here the start is chosen on a grid summary of fixed size, and Lloyd's iterations over all points
add up in exact decimals. The same points therefore give the same centres on any cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRID_SIZE = 200
_NUM_STARTS = 3
_NUM_CANDIDATES = 8
# Iterations stop once moving the centres to their means would gain less than this share of the error.
_TOLERANCE = 0.01


def _centroid_aggregates(x: str, y: str) -> list[Column]:
    """The mean x, mean y and size of a group, whatever the order of its rows."""
    return [
        *(F.avg(F.col(axis).cast("decimal(18,14)")).cast("double") for axis in (x, y)),
        F.count("*"),
    ]


def _squared_distances(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (places[:, :1] - centres[:, 0]) ** 2 + (places[:, 1:] - centres[:, 1]) ** 2


def _start(
    places: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Greedy k-means++ on the weighted grid cells, polished by a few iterations. Returns the error too."""
    random = np.random.default_rng(seed)
    centres = places[[weights.argmax()]]
    errors = _squared_distances(places, centres)[:, 0] * weights
    while len(centres) < k and errors.sum() > 0:
        candidates = places[
            random.choice(len(places), _NUM_CANDIDATES, p=errors / errors.sum())
        ]
        outcomes = np.minimum(
            _squared_distances(places, candidates) * weights[:, None], errors[:, None]
        )
        best = outcomes.sum(axis=0).argmin()
        centres = np.vstack([centres, candidates[best]])
        errors = outcomes[:, best]
    for _ in range(10):
        owner = _squared_distances(places, centres).argmin(axis=1)
        centres = np.array(
            [
                np.average(places[owner == n], 0, weights[owner == n])
                for n in np.unique(owner)
            ]
        )
    return float(_squared_distances(places, centres).min(axis=1) @ weights), centres


def with_nearest_centre(
    points: DataFrame, x: str, y: str, centres: list[list[float]]
) -> DataFrame:
    """`points` with `centre`, the number of the nearest of `centres` from 1, and their `squared_distance`."""
    distances = ", ".join(
        f"pow(`{x}` - {a!r}D, 2) + pow(`{y}` - {b!r}D, 2)" for a, b in centres
    )
    measured = points.withColumn(
        "distances", F.expr(f"CAST(array({distances}) AS array<double>)")
    )
    measured = measured.withColumn("squared_distance", F.array_min("distances"))
    nearest = F.array_position("distances", F.col("squared_distance")).cast("int")
    return measured.withColumn("centre", nearest).drop("distances")


def fit_centres(points: DataFrame, x: str, y: str, k: int) -> list[list[float]]:
    """At most `k` centres for `points`, which are read several times and should be staged."""
    width = points.agg(F.greatest(F.max(x) - F.min(x), F.max(y) - F.min(y))).first()[0]
    if width is None:
        return []
    cell = (F.floor(F.col(axis) / (width / _GRID_SIZE or 1)) for axis in (x, y))
    cells = np.array(
        sorted(
            row[2:]
            for row in points.groupBy(*cell).agg(*_centroid_aggregates(x, y)).collect()
        )
    )
    starts = (_start(cells[:, :2], cells[:, 2], k, seed) for seed in range(_NUM_STARTS))
    centres = min(starts, key=lambda start: start[0])[1]
    while True:
        assigned = with_nearest_centre(points, x, y, centres.tolist())
        groups = np.array(
            sorted(
                assigned.groupBy("centre")
                .agg(*_centroid_aggregates(x, y), F.sum("squared_distance"))
                .collect()
            )
        )
        centres = centres[groups[:, 0].astype(int) - 1]
        means = groups[:, 1:3]
        gain = ((centres - means) ** 2).sum(axis=1) @ groups[:, 3]
        if gain <= _TOLERANCE * groups[:, 4].sum() + 1e-12:
            return sorted(centres.tolist())
        centres = means
