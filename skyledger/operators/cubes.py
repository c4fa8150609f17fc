"""A spatial index that groups locations into nested cubes (see :mod:`skyledger.functions.geo`).

Each cube stores a bounded number of its locations, those with the smallest ids. A cube over
capacity is flagged as ``crowded``. A search subdivides it only while the omitted locations could
still affect the result. A hotspot with a third of all locations therefore adds a few iterations,
but does not increase the rows per task or require an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    NANOS_PER_METRE,
    get_enclosing_cube,
    to_cartesian,
)

# Edge length of the root cube enclosing the globe, and the divisor applied at each subdivision.
WORLD_EDGE = 2**54
SUBDIVISION_FACTOR = 4


def with_points(locations: DataFrame) -> DataFrame:
    """Return ``location_id`` and the Cartesian ``point`` computed from ``lat`` and ``lon``."""
    return locations.select(
        "location_id", to_cartesian(F.col("lat"), F.col("lon")).alias("point")
    )


def take_smallest_ids(df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each group, ordered by ``location_id``.

    Spark applies the limit before the shuffle, so large groups are never shuffled in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy("location_id")
    )
    return (
        df.withColumn("number", row_number)
        .filter(F.col("number") <= limit)
        .drop("number")
    )


def list_cubes(points: DataFrame, edge_lengths: list[int], capacity: int) -> DataFrame:
    """Return each occupied ``cube`` of the given sizes, with sorted ``members`` and ``crowded``."""
    points_with_cubes = points.withColumn(
        "edge", F.explode(F.lit(edge_lengths))
    ).select(
        "location_id",
        "point",
        get_enclosing_cube(F.col("point"), F.col("edge")).alias("cube"),
    )
    return (
        take_smallest_ids(points_with_cubes, "cube", capacity + 1)
        .groupBy("cube")
        .agg(
            F.sort_array(F.collect_list(F.struct("location_id", "point"))).alias(
                "members"
            )
        )
        .withColumn("crowded", F.size("members") > capacity)
    )


def explode_nearby_cubes(
    df: DataFrame, radius_metres: Column, edge_length: Column
) -> DataFrame:
    """Explode to one row per ``cube`` within ``radius_metres`` of ``point`` on all three axes."""
    point = F.col("point")
    radius_nanos = radius_metres.cast("long") * NANOS_PER_METRE
    spans = {
        axis: (
            (point[axis] - radius_nanos).bitwiseAND(-edge_length),
            point[axis] + radius_nanos,
        )
        for axis in AXES
    }
    return _explode_cubes_in_spans(df, spans, edge_length)


def subdivide_cubes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per child of its ``cube``."""
    cube = F.col("cube")
    spans = {axis: (cube[axis], cube[axis] + cube["edge"] - 1) for axis in AXES}
    return _explode_cubes_in_spans(
        df, spans, (cube["edge"] / SUBDIVISION_FACTOR).cast("long")
    )


def _explode_cubes_in_spans(
    df: DataFrame, spans: dict[str, tuple[Column, Column]], edge_length: Column
) -> DataFrame:
    for axis, (start, stop) in spans.items():
        df = df.withColumn(axis, F.explode(F.sequence(start, stop, edge_length)))
    return df.withColumn("cube", F.struct(*AXES, edge_length.alias("edge"))).drop(*AXES)
