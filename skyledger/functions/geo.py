"""Spherical geometry in 3D Cartesian space, which avoids edge cases at the poles and antimeridian.

A *point* is a struct of ``x``, ``y`` and ``z`` in integer nanometres, offset to be non-negative. A
*cube* is a struct of its minimum corner and an ``edge`` length, which is a power of two.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000
NANOS_PER_METRE = 10**9
AXES = ("x", "y", "z")

_EARTH_RADIUS_NANOS = EARTH_RADIUS_METRES * NANOS_PER_METRE


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert a latitude and longitude in degrees to a Cartesian point."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    scaled = [
        F.rint(coord * _EARTH_RADIUS_NANOS).cast("long") + _EARTH_RADIUS_NANOS
        for coord in unit_vector
    ]
    return F.struct(*[value.alias(axis) for axis, value in zip(AXES, scaled)])


def get_enclosing_cube(point: Column, edge: Column) -> Column:
    """Return the grid cube of the given edge length that contains a point or a smaller cube."""
    corner = [point[axis].bitwiseAND(-edge).alias(axis) for axis in AXES]
    return F.struct(*corner, edge.cast("long").alias("edge"))


def great_circle_distance(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, to the nearest metre."""
    return _arc_metres([point_a[axis] - point_b[axis] for axis in AXES])


def min_cube_distance(cube_a: Column, cube_b: Column) -> Column:
    """Return a lower bound on the great-circle distance between points in two cubes, in metres."""

    def axis_gap(low: Column, high: Column, axis: str) -> Column:
        return high[axis] - low[axis] - low["edge"]

    return _arc_metres(
        [
            F.greatest(
                axis_gap(cube_a, cube_b, axis), axis_gap(cube_b, cube_a, axis), F.lit(0)
            )
            for axis in AXES
        ]
    )


def _arc_metres(deltas: list[Column]) -> Column:
    half_chord = F.sqrt(reduce(add, [F.pow(delta, 2) for delta in deltas])) / (
        2 * _EARTH_RADIUS_NANOS
    )
    return F.floor(
        2 * EARTH_RADIUS_METRES * F.asin(F.least(half_chord, F.lit(1.0))) + 0.5
    )
