"""Connected components of a graph whose nodes lie on a three-dimensional grid.

Edges connect nearby nodes, so most fall within a single grid tile, and the number of edges per
tile is bounded. Each pass contracts the components within each tile into single nodes, then
repeats on the cross-tile edges with larger tiles. The number of passes depends on the extent of
the grid, not on the diameter of the graph.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.workspace import materialize

# Bits of a node id used by each of the second and third coordinates. The first uses the rest.
COORDINATE_BITS = 18

_FIRST_TILE_BITS = 6
_WHOLE_GRID_BITS = 63 - 2 * COORDINATE_BITS
_EDGES_FOR_ONE_TASK = 1_000_000


def encode_grid_node(first: Column, second: Column, third: Column) -> Column:
    """Pack three non-negative coordinates into a node id that preserves lexicographic order."""
    return (
        first.cast("long") * 2**COORDINATE_BITS + second
    ) * 2**COORDINATE_BITS + third


def encode_grid_offset(first: int, second: int, third: int) -> int:
    """Return the node id delta for an offset along the three axes."""
    return (first * 2**COORDINATE_BITS + second) * 2**COORDINATE_BITS + third


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the smallest id in its component.

    Roots themselves are omitted from the result; see :func:`replace_by_root`.
    """
    roots_by_pass, tile_bits = [], _FIRST_TILE_BITS
    edges = materialize(edges.select("a", "b"))
    while True:
        tiled_edges = edges.withColumn("tile", _tile_id(F.col("a"), tile_bits))
        is_same_tile = F.col("tile") == _tile_id(F.col("b"), tile_bits)
        edges_by_tile = tiled_edges.filter(is_same_tile).groupBy("tile")
        roots_by_pass.append(
            materialize(edges_by_tile.applyInArrow(local_roots, "node long, root long"))
        )
        if tile_bits >= _WHOLE_GRID_BITS:
            break
        cross_tile_edges = replace_by_root(
            tiled_edges.filter(~is_same_tile), roots_by_pass[-1], "a", "b"
        )
        edges = materialize(cross_tile_edges.select("a", "b").distinct())
        edge_count = edges.count()
        if not edge_count:
            break
        tile_bits = (
            _WHOLE_GRID_BITS if edge_count <= _EDGES_FOR_ONE_TASK else tile_bits + 2
        )

    roots = roots_by_pass.pop()
    for previous_roots in reversed(roots_by_pass):
        roots = roots.unionByName(replace_by_root(previous_roots, roots, "root"))
        if previous_roots is not roots_by_pass[0]:
            roots = materialize(roots)
    return roots


def replace_by_root(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in the given columns with their component roots."""
    for name in columns:
        root_lookup = roots.select(
            F.col("node").alias(name), F.col("root").alias("_root")
        )
        df = df.join(root_lookup, name, "left").withColumn(
            name, F.coalesce("_root", name)
        )
        df = df.drop("_root")
    return df


def _tile_id(node: Column, tile_bits: int) -> Column:
    low_mask = 2 ** min(tile_bits, COORDINATE_BITS) - 1
    return node.bitwiseAND(
        ~encode_grid_offset(
            2 ** min(tile_bits, _WHOLE_GRID_BITS) - 1, low_mask, low_mask
        )
    )


def local_roots(edges: pa.Table) -> pa.Table:
    """Compute :func:`find_component_roots` in memory, for edges that fit in a single task.

    Uses vectorised union-find: attach each edge's larger endpoint to its smaller one and compress
    paths, until no edges remain.
    """
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent][is_non_root]})
