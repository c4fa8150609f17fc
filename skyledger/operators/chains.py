"""Single-linkage clustering of locations by distance, using :mod:`skyledger.operators.cubes`."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    NANOS_PER_METRE,
    get_enclosing_cube,
    great_circle_distance,
    min_cube_distance,
)
from skyledger.operators import cubes
from skyledger.operators.components import (
    COORDINATE_BITS,
    find_component_roots,
    encode_grid_node,
    replace_by_root,
)
from skyledger.operators.frames import with_fields
from skyledger.operators.skew import salted_join, repartition_for_compute
from skyledger.sources.workspace import materialize

_CUBE_CAPACITY = 32
_CUBES_PER_BLOCK_EDGE = 8


def cluster_by_distance(locations: DataFrame, max_metres: int) -> DataFrame:
    """Assign each ``location_id`` to a ``group`` connected by hops of at most ``max_metres``.

    Cubes are small enough that all locations within one are linked, so each cube is a graph node.
    A single link connects two cubes. Over-capacity cubes are subdivided to search for a link only
    if no other path already connects them.
    """
    edge_length = 2 ** int(
        math.log2(max(max_metres, 1) * NANOS_PER_METRE / math.sqrt(3))
    )
    if cubes.WORLD_EDGE // edge_length > 2**COORDINATE_BITS:
        raise ValueError(
            f"{max_metres} metres is too short a step to number the cubes for"
        )
    points = cubes.with_points(locations)
    distinct_points = points.groupBy("point").agg(
        F.min("location_id").alias("location_id")
    )

    checked_pairs = _check_pair_links(
        _find_candidate_pairs(distinct_points, edge_length, max_metres), max_metres
    )
    links = checked_pairs.filter("linked")
    roots = find_component_roots(links)

    unresolved_pairs = checked_pairs.filter("not linked").withColumns(
        {"root_a": F.col("a"), "root_b": F.col("b")}
    )
    disconnected_pairs = replace_by_root(
        unresolved_pairs, roots, "root_a", "root_b"
    ).filter("root_a != root_b")
    if extra_links := _find_links_by_subdivision(
        disconnected_pairs, distinct_points, edge_length, max_metres
    ):
        roots = find_component_roots(reduce(DataFrame.unionByName, extra_links, links))
    nodes = points.select(
        "location_id", _point_to_node("point", edge_length).alias("node")
    )
    nodes_with_roots = salted_join(nodes, roots, ["node"], F.col("location_id"), "left")
    return nodes_with_roots.select(
        "location_id", F.coalesce("root", "node").alias("group")
    )


def _find_candidate_pairs(
    points: DataFrame, edge_length: int, max_metres: int
) -> DataFrame:
    """Return candidate node pairs ``a`` and ``b`` with their cubes ``left`` and ``right``.

    Each cube is joined to the cubes in the few surrounding blocks. A block has a fixed number of
    cubes, which bounds the join fan-out.
    """
    occupied_cubes = cubes.list_cubes(points, [edge_length], _CUBE_CAPACITY)
    node = _point_to_node("cube", edge_length)
    block_edge_length = F.lit(_CUBES_PER_BLOCK_EDGE * edge_length)
    first_point = F.col("members")[0]["point"].alias("point")
    left_cubes = occupied_cubes.select(
        node.alias("a"), _cube_struct("left"), first_point
    )
    block = get_enclosing_cube(F.col("cube"), block_edge_length).alias("cube")
    right_cubes = occupied_cubes.select(node.alias("b"), _cube_struct("right"), block)
    # Search twice the distance: a linked point is within max_metres of some cube member, which is
    # itself within max_metres of first_point.
    exploded_left = cubes.explode_nearby_cubes(
        repartition_for_compute(left_cubes, "a"),
        F.lit(2 * max_metres + 1),
        block_edge_length,
    )
    return exploded_left.join(right_cubes, "cube").filter("a < b")


def _check_pair_links(pairs: DataFrame, max_metres: int) -> DataFrame:
    """Return cube pairs ``linked`` by their stored members, or possibly linked by omitted ones."""

    def has_right_neighbour(point: Column) -> Column:
        return F.exists(
            "right.members",
            lambda member: great_circle_distance(point, member["point"]) <= max_metres,
        )

    is_linked = F.exists("left.members.point", has_right_neighbour).alias("linked")
    nearby_pairs = pairs.filter(
        min_cube_distance(F.col("left.cube"), F.col("right.cube")) <= max_metres
    )
    checked_pairs = with_fields(
        nearby_pairs.select("a", "b", "left", "right"), F.struct(is_linked)
    )
    return materialize(checked_pairs.filter("linked or left.crowded or right.crowded"))


def _find_links_by_subdivision(
    pairs: DataFrame, points: DataFrame, edge_length: int, max_metres: int
) -> list[DataFrame]:
    """Subdivide both cubes of each pair until a link is found or ruled out by distance."""
    links = []
    while not pairs.isEmpty():
        parent = get_enclosing_cube(F.col("cube"), F.lit(edge_length)).alias("parent")
        edge_length = max(edge_length // cubes.SUBDIVISION_FACTOR, 1)
        child_cubes = cubes.list_cubes(points, [edge_length], _CUBE_CAPACITY)
        for side in ("left", "right"):
            parent_pairs = pairs.withColumn("parent", F.col(f"{side}.cube")).drop(side)
            pairs = parent_pairs.join(
                child_cubes.select(parent, _cube_struct(side)), "parent"
            )
        checked_pairs = _check_pair_links(pairs, max_metres)
        new_links = checked_pairs.filter("linked")
        if not new_links.isEmpty():
            links.append(new_links)
        pairs = checked_pairs.join(new_links.select("a", "b"), ["a", "b"], "left_anti")
    return links


def _point_to_node(point_col: str, edge_length: int) -> Column:
    return encode_grid_node(
        *[
            F.shiftright(f"{point_col}.{axis}", edge_length.bit_length() - 1)
            for axis in AXES
        ]
    )


def _cube_struct(name: str) -> Column:
    return F.struct("cube", "members", "crowded").alias(name)
