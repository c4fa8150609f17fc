"""Connected components of an arbitrary graph, using iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import local_roots, replace_by_root
from skyledger.sources.workspace import materialize

EDGES_FOR_ONE_TASK = 500_000


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given edges from ``a`` to ``b``.

    Each step relabels every node with the lowest-ranked among itself and its neighbours. The first
    step ranks by id, which fully contracts a star centred on its smallest node. Later steps use
    random ranks, which shrink any graph by a constant factor. Once at most ``EDGES_FOR_ONE_TASK``
    edges remain, they are resolved in a single task.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    step = 0
    while step == 0 or edges.count() > EDGES_FOR_ONE_TASK:
        labelled = materialize(labelled) if step else labelled
        roots = materialize(_find_min_rank_neighbours(edges, step))
        labelled = replace_by_root(labelled, roots, "component")
        contracted = replace_by_root(edges, roots, "a", "b").filter("a != b")
        canonical = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical.distinct())
        step += 1
    final_roots = edges.groupBy().applyInArrow(local_roots, "node long, root long")
    return replace_by_root(labelled, materialize(final_roots), "component")


def _find_min_rank_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` that has a lower-ranked neighbour to its lowest-ranked one, as ``root``."""
    a, b = F.col("a"), F.col("b")
    ranks = [
        F.xxhash64(F.lit(step), endpoint) if step else endpoint for endpoint in (a, b)
    ]
    a_is_lower = ranks[0] < ranks[1]
    lower = F.when(a_is_lower, a).otherwise(b)
    higher = F.when(a_is_lower, b).otherwise(a)
    edges_by_node = edges.filter("a != b").groupBy(higher.alias("node"))
    return edges_by_node.agg(F.min_by(lower, F.least(*ranks)).alias("root"))
