"""Cubic grids over the x, y and z coordinates from `geo.to_cartesian`, which turn a distance join into an equi-join."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
CUBE_COLUMNS = tuple(f"cube_{axis}" for axis in AXES)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two (x, y, z) structs."""
    return reduce(add, (F.pow(left[axis] - right[axis], 2) for axis in AXES))


def get_cube_indexes(point: Column, cube_size: Column | float) -> list[Column]:
    """Return the three grid indexes of the cube containing `point`."""
    return [
        F.floor(point[axis] / cube_size).alias(name)
        for axis, name in zip(AXES, CUBE_COLUMNS)
    ]


def explode_nearby_cubes(
    df: DataFrame, point: Column, radius: Column | float, cube_size: Column | float
) -> DataFrame:
    """Emit each row once per cube within `radius` of `point`: at most eight times if `cube_size` is twice `radius`."""
    for axis, name in zip(AXES, CUBE_COLUMNS):
        first = F.floor((point[axis] - radius) / cube_size)
        last = F.floor((point[axis] + radius) / cube_size)
        df = df.withColumn(name, F.explode(F.sequence(first, last)))
    return df
