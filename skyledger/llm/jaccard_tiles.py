"""Skew-tolerant similarity search within the blocks of the Jaccard join.

Each block is split into chunks and searched in *tiles* of one or two chunks, so that a task holds
a roughly fixed number of shingles, or a few very long texts. A tile outputs a link count and one
edge per node, never the matching pairs.

In an oversized block, the nodes close to the most central node form a *core*. Jaccard distance is
a metric, so by the triangle inequality they are all linked and need no pairwise comparison.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.divide_skip import InvertedIndex
from skyledger.llm.placement import broadcast_if_small
from skyledger.llm.words import isin_sorted, shingle_sets, slice_batches
from skyledger.operators.components import local_roots
from skyledger.operators.skew import repartition_for_compute
from skyledger.sources.workspace import materialize

CHUNK_LOAD = 150_000

# Fixed load per node, on top of its shingle count. Bounds the number of pairs for short texts.
_BASE_NODE_LOAD = 150
# Pool id for a block's nodes that have no core, or whose core is too small to fill a chunk.
_MIXED = -1


def search_blocks(
    nodes: DataFrame, texts: DataFrame, percent: int, counted: bool
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` connected to it, and a partial ``n_links`` count.

    If ``counted`` is false, a core includes every node linked to its centre, and the counts only
    indicate whether a node has any links.
    """
    members = nodes.withColumn("block", F.explode("blocks"))
    block_stats = members.groupBy("block").agg(
        F.min(F.struct("oddity", "node")).alias("centre"),
        F.min("size").alias("smallest"),
        _estimate_node_load(),
    )
    oversized_blocks = materialize(
        block_stats.filter(F.col("load") > CHUNK_LOAD).drop("load")
    )
    members = members.join(broadcast_if_small(oversized_blocks), "block", "left")
    # The required overlap grows with the size of the other node in the pair.
    min_pair_size = F.col("size") + F.coalesce("smallest", "n_shared")
    members = members.filter(
        F.col("n_shared") * (100 + percent) >= min_pair_size * percent
    )

    min_similarity = Fraction(100 + percent, 200) if counted else Fraction(percent, 100)
    cores = _assign_cores(
        members.filter(F.col("centre").isNotNull()), texts, min_similarity
    )
    core_links = cores.join(
        cores.groupBy("core").agg(F.sum("copies").alias("all")), "core"
    )
    core_links = core_links.select("node", "core", F.col("all") - F.col("copies"))

    tiles = _assign_tiles(members.join(cores.drop("copies"), "node", "left")).join(
        texts, "node"
    )
    tiles = repartition_for_compute(tiles, "tile").groupBy("tile")
    schema = "node long, root long, n_links long"
    tile_links = tiles.applyInArrow(lambda tile: _search_tile(tile, percent), schema)
    return materialize(tile_links.union(core_links))


def _assign_cores(
    members: DataFrame, texts: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Assign each ``node`` its best centre as ``core``, and materialize the result.

    Nodes whose similarity to that centre is below ``min_similarity`` are dropped.
    """
    candidates = members.groupBy("node", "copies").agg(
        F.min("centre")["node"].alias("core")
    )
    candidates = materialize(candidates)
    if candidates.isEmpty():
        return candidates

    def filter_by_similarity(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ["text", "centre_text"]):
            node_sets, centre_sets = shingle_sets(batch["text"]), shingle_sets(
                batch["centre_text"]
            )
            pairs = [
                (node_sets.row(row), centre_sets.row(row)) for row in range(len(batch))
            ]
            overlaps = np.array([isin_sorted(*pair).sum() for pair in pairs])
            unions = node_sets.sizes + centre_sets.sizes - overlaps
            is_similar = (
                overlaps * min_similarity.denominator
                >= unions * min_similarity.numerator
            )
            yield batch.select(["node", "copies", "core"]).filter(is_similar)

    candidates = broadcast_if_small(candidates)
    centres = materialize(
        texts.toDF("core", "centre_text").join(candidates, "core", "left_semi")
    )
    text_pairs = texts.join(candidates, "node").join(
        broadcast_if_small(centres), "core"
    )
    return materialize(text_pairs.mapInArrow(filter_by_similarity, candidates.schema))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``side`` of every ``tile`` that includes its chunk.

    Chunks of the same core are never paired. A node pair is handled in the first block it shares:
    ``met_in`` holds a node's earlier blocks and its core, and a tile skips pairs whose ``met_in``
    values overlap.
    """
    members = members.withColumn("kind", F.coalesce("core", F.lit(_MIXED)))
    pool = F.when(F.col("load") > CHUNK_LOAD, F.col("kind")).otherwise(_MIXED)
    n_chunks = F.ceil(
        F.sum("load").over(Window.partitionBy("block", "pool")) / CHUNK_LOAD
    ).cast("int")
    pools = F.collect_set(F.struct("pool", "lanes")).over(Window.partitionBy("block"))
    pool_assignments = materialize(
        members.groupBy("block", "kind")
        .agg(_estimate_node_load())
        .withColumn("pool", pool)
        .withColumn("lanes", n_chunks)
        .withColumn("pools", pools)
        .drop("load")
    )

    def make_chunk_key(pool: Column, bucket: Column) -> Column:
        return F.struct(pool.alias("pool"), bucket.alias("lane"))

    own = make_chunk_key(F.col("pool"), F.pmod(F.hash("node"), "lanes"))
    other = make_chunk_key(F.col("other.pool"), F.col("other_lane"))
    earlier_blocks = F.filter("blocks", lambda block: block < F.col("block"))
    return (
        members.join(broadcast_if_small(pool_assignments), ["block", "kind"])
        .withColumn("other", F.explode("pools"))
        .filter((F.col("pool") == _MIXED) | (F.col("pool") != F.col("other.pool")))
        .withColumn(
            "other_lane", F.explode(F.sequence(F.lit(0), F.col("other.lanes") - 1))
        )
        .select(
            F.to_json(
                F.struct("block", F.least(own, other), F.greatest(own, other))
            ).alias("tile"),
            F.when(own < other, 1).when(own > other, 2).otherwise(0).alias("side"),
            "node",
            "size",
            "copies",
            F.array_compact(
                F.array_append(earlier_blocks, F.bitwise_not("core"))
            ).alias("met_in"),
        )
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked ``node`` in a tile with its local component ``root`` and ``n_links``.

    Side 0 is searched against itself, and sides 1 and 2 against each other. A node only searches
    for candidates of at least its own size, which raises the minimum overlap.
    """
    tile = tile.sort_by([("side", "ascending"), ("size", "ascending")])
    index = InvertedIndex(shingle_sets(tile["text"].combine_chunks()))
    sides, sizes, nodes, copies = (
        tile[n].to_numpy() for n in ("side", "size", "node", "copies")
    )
    seen_in = list(map(set, tile["met_in"].to_pylist()))
    split = np.searchsorted(sides, 2)

    pairs = [np.zeros((2, 0), np.int64)]
    for query, (side, size) in enumerate(zip(sides.tolist(), sizes.tolist())):
        start, end = [(query + 1, len(tile)), (split, len(tile)), (0, split)][side]
        low, high = sizes[start:end].searchsorted(
            [size + (side == 2), size * 100 // percent + 1]
        )
        if low < high:
            min_overlap = -(-2 * size * percent // (100 + percent))
            is_new = seen_in[query].isdisjoint
            row_range = range(start + low, start + high)
            matches, overlaps = index.search(
                query, row_range, min_overlap, lambda r: is_new(seen_in[r])
            )
            matches = matches[
                100 * overlaps >= percent * (size + sizes[matches] - overlaps)
            ]
            pairs.append(np.stack([np.full(len(matches), query), matches]))

    a, b = np.concatenate(pairs, axis=1)
    n_links = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    relabelled = local_roots(pa.table({"a": nodes[a], "b": nodes[b]})).to_pydict()
    roots = dict(zip(relabelled["node"], relabelled["root"]))
    linked = nodes[n_links > 0]
    return pa.table(
        {
            "node": linked,
            "root": pa.array(
                [roots.get(node, node) for node in linked.tolist()], pa.int64()
            ),
            "n_links": n_links[n_links > 0].astype(np.int64),
        }
    )


def _estimate_node_load() -> Column:
    """Sum the node loads, capping each at one chunk because a very long text cannot be split."""
    return F.sum(F.least(F.col("size") + _BASE_NODE_LOAD, F.lit(CHUNK_LOAD))).alias(
        "load"
    )
