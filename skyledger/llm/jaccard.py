"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A document's shingle set is its distinct word 5-grams after ASCII lowercasing; a shorter text has
one shingle of all its words. A null text, or one without words, has an empty set and no links.

1. Prefix filtering drops documents with too many unshared shingles to reach the required overlap.
2. Identical texts are deduplicated into one *node*.
3. Each node is assigned to the *blocks* of its rarest shingles. Linked nodes always share a block.
4. Nodes of equal size that differ only in unshared shingles, such as pages generated from one
   template, form an *equivalence class*. They have the same links, so one represents them all.
5. Each block is searched with DivideSkip, in :mod:`.jaccard_tiles`, and its links are contracted
   into connected components.

Long texts are not truncated. If linked texts tie for the smallest id, their digest breaks the tie.
Empty input gives empty output, and other columns are ignored regardless of their names.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import apply_findings, select_keyed_texts, text_or_empty
from skyledger.llm.graphs import with_connected_components
from skyledger.llm.jaccard_tiles import search_blocks
from skyledger.llm.placement import STEP_SETTINGS, broadcast_if_small, find_hot_keys
from skyledger.llm.words import positions_within_rows, shingle_sets, slice_batches
from skyledger.session import with_defaults
from skyledger.sources.workspace import materialize

MIN_SIMILARITY_PERCENT = 80

# Extend a document's hash-ordered prefix by one shingle for every this many in its set.
_PREFIX_MARGIN = 10
_EQUIVALENCE_KEY = ["size", "n_shared", "shared_hash"]


def jaccard_components(
    docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their Jaccard similarity is at least ``percent`` / 100; duplicate
    rows are linked like any other copies. ``component_id`` is the smallest id in the connected
    component, including the document's own, and is null only if all those ids are null.
    """

    def select_output(df: DataFrame, cluster: Column) -> DataFrame:
        return df.select(
            "doc_id",
            "n_shingles",
            F.coalesce(cluster["component_id"], "doc_id").alias("component_id"),
            F.coalesce(cluster["n_links"], F.lit(0)).alias("n_links"),
        )

    with with_defaults(docs.sparkSession, STEP_SETTINGS):
        clusters = _find_duplicate_clusters(docs, percent, counted=True)
    with_sizes = select_keyed_texts(docs).withColumn(
        "n_shingles", _shingle_set_size(F.col("text"))
    )
    return apply_findings(
        with_sizes, clusters, select_output, key={"digest": _text_digest()}
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster of near-duplicates."""

    def keep_first(df: DataFrame, cluster: Column) -> DataFrame:
        is_first = cluster["is_first"] & F.col("doc_id").eqNullSafe(
            cluster["component_id"]
        )
        canonical_docs = df.filter(is_first).dropDuplicates(["doc_id", "text"])
        return df.filter(cluster.isNull()).union(canonical_docs)

    with with_defaults(docs.sparkSession, STEP_SETTINGS):
        clusters = _find_duplicate_clusters(docs, percent, counted=False)
    return apply_findings(
        docs, clusters.drop("n_links"), keep_first, key={"digest": _text_digest()}
    )


def _find_duplicate_clusters(docs: DataFrame, percent: int, counted: bool) -> DataFrame:
    """Return materialized cluster assignments, with one row per ``digest`` of a linked text."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    distinct = _apply_prefix_filter(
        select_keyed_texts(docs).drop("text_hash"), percent
    ).groupBy("text")
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    nodes = materialize(
        distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "digest": _text_digest()}
        )
    )
    texts = nodes.select("node", "text")
    members = materialize(
        _assign_blocks(texts, percent).join(nodes.drop("text"), "node")
    )
    representatives = members.groupBy(_EQUIVALENCE_KEY).agg(
        *[F.min(name).alias(name) for name in ("node", "blocks", "oddity")],
        F.sum("copies").alias("copies"),
    )
    representatives = materialize(representatives)

    links = search_blocks(representatives, texts, percent, counted)
    inter_class_links = links.groupBy("node").agg(F.sum("n_links").alias("outward"))
    classes = representatives.select(
        *_EQUIVALENCE_KEY, "node", F.col("copies").alias("all_twins")
    )
    classes = with_connected_components(
        classes, links.select("node", "root").toDF("a", "b")
    )
    classes = materialize(classes.join(inter_class_links, "node", "left").drop("node"))

    members_match = F.col("n_shared") * (100 + percent) >= 2 * F.col("size") * percent
    intra_class_links = F.when(
        members_match, F.col("all_twins") - F.col("copies")
    ).otherwise(0)
    near_dup_links = intra_class_links + F.coalesce("outward", F.lit(0))
    linked = members.join(broadcast_if_small(classes), _EQUIVALENCE_KEY).select(
        "digest",
        "first_id",
        F.when(near_dup_links > 0, F.col("component"))
        .otherwise(F.col("node"))
        .alias("component"),
        (near_dup_links + F.col("copies") - 1).alias("n_links"),
    )
    linked = materialize(linked.filter("n_links > 0"))

    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    canonical_docs = materialize(
        linked.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    clusters = linked.join(broadcast_if_small(canonical_docs), "component").select(
        "digest",
        F.col("first.first_id").alias("component_id"),
        (F.col("digest") == F.col("first.digest")).alias("is_first"),
        "n_links",
    )
    return materialize(clusters)


def _apply_prefix_filter(texts: DataFrame, percent: int) -> DataFrame:
    """Filter out documents that cannot have a link, at the cost of shuffling 30% of the shingles.

    Each set is sorted by hash. Its prefix length is the number of shingles that may go unmatched,
    plus a margin. The prefixes of two linked sets then overlap by at least the smaller margin, so
    a document needs that many prefix shingles that also occur in another prefix. Documents with
    non-unique ids are kept.
    """

    def prefix_length(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            sizes, sizes * (100 - percent) // 100 + -(-sizes // _PREFIX_MARGIN)
        )

    size = F.col("size")
    max_misses = F.floor(size * (100 - percent) / 100)
    min_match_size = F.ceil(size * percent / 100)
    max_unshared = F.least(size, max_misses + F.ceil(size / _PREFIX_MARGIN)) - F.ceil(
        min_match_size / _PREFIX_MARGIN
    )
    pruned = (
        _build_postings(texts.select("doc_id", "text"), prefix_length)
        .groupBy("shingle")
        .agg(F.count("*"), F.max("owner"), F.max(size))
        .toDF("shingle", "holders", "doc_id", "size")
        .filter("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(F.col("count") > max_unshared)
    )
    ids = texts.groupBy("doc_id").agg(F.count("*").alias("uses")).toDF("id", "uses")
    candidates = ids.join(
        pruned, (F.col("id") == F.col("doc_id")) & (F.col("uses") == 1), "left_anti"
    )
    candidates = broadcast_if_small(materialize(candidates.select("id")))
    non_blank = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return non_blank.join(
        candidates, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi"
    )


def _assign_blocks(texts: DataFrame, percent: int) -> DataFrame:
    """Return each ``node``'s ``size``, ``blocks``, and the count and hash of its shared shingles.

    A shingle's block id is the smallest node that contains it. With shingles ordered from rare to
    frequent, linked sets share one before either exceeds its allowance of unmatched shingles. Hot
    shingles sort last. ``oddity`` is the mean inverse frequency of a node's shingles, so it is low
    when they are all common.
    """
    hot_keys = find_hot_keys(
        texts, _build_postings, "shingle", F.min("owner").alias("block")
    )
    postings = _build_postings(texts).join(hot_keys, "shingle", "left")
    # Hot shingles need no count, so salt their partition key with the node id to avoid skew.
    is_hot = F.col("probed_rows").isNotNull()
    shingle_window = Window.partitionBy("shingle", F.when(is_hot, F.col("owner")))
    posting_stats = postings.select(
        F.col("owner").alias("node"),
        "size",
        "shingle",
        is_hot.alias("is_busy"),
        F.coalesce("probed_rows", F.count("*").over(shingle_window)).alias("holders"),
        F.coalesce("block", F.min("owner").over(shingle_window)).alias("block"),
    )

    frequency_window = Window.partitionBy("node").orderBy("is_busy", "holders", "block")
    n_preceding = F.sum("count").over(frequency_window) - F.col("count")
    is_shared = F.col("holders") > 1
    shared_hash = F.bit_xor(F.when(is_shared, F.col("shingle")))
    in_prefix = F.col("passed") * 100 <= F.col("size") * (100 - percent)
    return (
        posting_stats.groupBy(posting_stats.drop("shingle").columns)
        .agg(F.count("*").alias("count"), shared_hash.alias("xor"))
        .withColumn("passed", n_preceding)
        .groupBy("node", "size")
        .agg(
            F.collect_set(F.when(is_shared & in_prefix, F.col("block"))).alias(
                "blocks"
            ),
            F.sum(F.when(is_shared, F.col("count")).otherwise(0)).alias("n_shared"),
            F.coalesce(F.bit_xor("xor"), F.col("node")).alias("shared_hash"),
            F.sum(F.col("count") / F.col("holders") / F.col("size")).alias("oddity"),
        )
    )


def _build_postings(
    texts: DataFrame, length: Callable[[np.ndarray], np.ndarray] = np.copy
) -> DataFrame:
    """Explode rows of an id and a ``text`` into ``owner`` (the id), set ``size`` and ``shingle``.

    Only the ``length(size)`` shingles with the smallest hashes are emitted for each set.
    """

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"])
            counts = length(sets.sizes)
            rows = np.repeat(np.arange(len(batch)), counts)
            shingles = sets.values[
                sets.bounds[rows] + positions_within_rows(counts)
            ].view(np.int64)
            columns = [batch.column(0).take(rows), sets.sizes[rows], shingles]
            yield pa.record_batch(columns, ["owner", "size", "shingle"])

    return texts.mapInArrow(emit_postings, "owner long, size long, shingle long")


def _shingle_set_size(text: Column) -> Column:
    @F.arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([shingle_sets(batch["text"]).sizes for batch in slices])
        )

    return count_shingles(text)


def _text_digest() -> Column:
    """Return the text's SHA-256, truncated to 128 bits.

    MD5 is unsuitable because colliding texts have been published and may appear in a web crawl.
    """
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))
