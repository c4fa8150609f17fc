"""Reshard a corpus to new target shard sizes with minimal data movement.

The old shards are the corpus's non-empty Parquet files, numbered in path order. Old shard ``i``
maps to new shard ``i``, if it exists. A minimum-cost flow from the old sizes to the new capacities
determines how many bytes move between shards. Each transfer becomes a block of consecutive rows,
and only shards that gain or lose a block are rewritten. The text is never shuffled, and the
transfer plan needs only the total size of each file.

A document's size is the UTF-8 byte length of its text plus one, so a null text has size one.
Duplicate rows and texts are not deduplicated.

Long texts are never split, and ids are ignored. Ties between equal-cost plans are broken by shard
number. Empty input produces empty output. Other columns pass through, unless an output column of
the same name overwrites them.
"""

import json
import re
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import apply_findings, make_temp_column_name, text_or_empty
from skyledger.llm.expressions import create_parameter_df
from skyledger.llm.flows import Arc, find_min_cost_flow_paths
from skyledger.llm.placement import broadcast_if_small
from skyledger.operators.frames import require_columns
from skyledger.sources.files import StoragePath
from skyledger.sources.workspace import materialize, materialise

MANIFEST_FILE = "_resharding.json"

_ROWS_PER_PAGE = 4_096
_CROSS_SITE_COST = 10


class ShardTransfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. No data moves when ``old == new``."""

    old: int
    new: int
    size: int


class ReshardResult(NamedTuple):
    """The documents with ``shard`` and ``slot``, the transfer plan, and the files reused as is."""

    docs: DataFrame
    transfers: list[ShardTransfer]
    untouched: dict[int, str]


class _Block(NamedTuple):
    path: str
    first_row: int
    end_row: int
    shard: int
    first_slot: int


def document_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + 1


def reshard(
    docs: DataFrame,
    weights: Sequence[float],
    out_dir: str,
    sites: Mapping[int, Hashable] | None = None,
) -> ReshardResult:
    """Split a corpus into ``len(weights)`` shards with byte sizes proportional to the weights.

    ``docs`` should be a plain Parquet scan; any other input is materialized first. A shard deviates
    from its capacity by at most half a document per block boundary. Its slots are contiguous from
    0: retained rows first, then incoming blocks, all in their original order. Changed shards are
    written to ``out_dir/shard=<n>``, which must not exist yet. Old files are not modified, and a
    manifest, written last, lists those that are reused as shards.
    """
    require_columns(docs, "text")
    if not weights or min(weights) < 0 or not max(weights):
        raise ValueError("shares must not be negative, and one must be positive")
    docs = docs if _is_plain_parquet_scan(docs) else materialize(docs)
    metadata = docs.metadataColumn("_metadata")
    sizes = docs.select(
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row"),
        document_size().alias("size"),
    )
    sizes = materialize(
        sizes.withColumn("page", F.floor(F.col("row") / _ROWS_PER_PAGE))
    )
    file_sizes = sorted(sizes.groupBy("path").agg(F.sum("size")).collect())
    paths = [path for path, _ in file_sizes]
    old_sizes = [size for _, size in file_sizes]

    transfers = plan_transfers(
        old_sizes, _compute_shard_capacities(sum(old_sizes), weights), sites
    )
    blocks = _plan_blocks(sizes, paths, transfers)
    blocks_per_shard = Counter(b.shard for b in blocks)
    blocks_per_file = Counter(b.path for b in blocks)
    untouched = {
        b.shard: b.path
        for b in blocks
        if blocks_per_shard[b.shard] == blocks_per_file[b.path] == 1
    }
    rewritten_df = _read_blocks(docs, [b for b in blocks if b.shard not in untouched])
    rewritten_df = materialise(rewritten_df, out_dir, "shard")
    manifest = {"untouched": untouched, "old_shards": paths, "transfers": transfers}
    StoragePath(docs.sparkSession, out_dir).add_text(
        MANIFEST_FILE, json.dumps(manifest)
    )
    untouched_df = _read_blocks(docs, [b for b in blocks if b.shard in untouched])
    return ReshardResult(rewritten_df.union(untouched_df), transfers, untouched)


def plan_transfers(
    old_sizes: Sequence[int],
    capacities: Sequence[int],
    sites: Mapping[int, Hashable] | None = None,
) -> list[ShardTransfer]:
    """Return the minimum-cost transfers, ordered by old shard with its retained bytes first.

    The cost per byte is zero if it stays in its shard and one if it moves. ``sites`` optionally
    maps shards to storage sites; a cross-site move costs ten per byte.
    """
    total, sites = sum(old_sizes), sites or {}
    if total > sum(capacities):
        raise ValueError("the new shards are too small for the old ones")
    arcs = []
    for shard, size in enumerate(old_sizes):
        arcs.append(Arc("source", ("old", shard), size, 0))
        arcs.append(Arc(("old", shard), ("site", sites.get(shard)), size, 1))
    for shard, capacity in enumerate(capacities):
        arcs.append(Arc(("old", shard), ("new", shard), capacity, 0))
        arcs.append(Arc(("site", sites.get(shard)), ("new", shard), capacity, 0))
        arcs.append(Arc(("new", shard), "sink", capacity, 0))
    for site in dict.fromkeys([None, *sites.values()]):
        arcs.append(Arc(("site", site), "between sites", total, _CROSS_SITE_COST - 1))
        arcs.append(Arc("between sites", ("site", site), total, 0))

    transfer_sizes = Counter()
    for (_, (_, old), *_, (_, new), _), amount in find_min_cost_flow_paths(
        arcs, "source", "sink"
    ):
        transfer_sizes[old, new] += amount
    transfers = [
        ShardTransfer(old, new, size) for (old, new), size in transfer_sizes.items()
    ]
    return sorted(transfers, key=lambda t: (t.old, t.old != t.new, t.new))


def _is_plain_parquet_scan(docs: DataFrame) -> bool:
    """Return whether the DataFrame is a direct, untransformed read of Parquet files."""
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return False
    files = docs.inputFiles()
    if not files or not all(name.endswith(".parquet") for name in files):
        return False
    return (
        docs.sparkSession.read.parquet(_escape_glob_path(files[0])).schema
        == docs.schema
    )


def _compute_shard_capacities(total: int, weights: Sequence[float]) -> list[int]:
    cumulative = list(accumulate(map(Fraction, weights), initial=0))
    return [
        b - a
        for a, b in pairwise(total * weight // cumulative[-1] for weight in cumulative)
    ]


def _plan_blocks(
    sizes: DataFrame, paths: list[str], transfers: list[ShardTransfer]
) -> list[_Block]:
    """Convert byte transfers to row ranges and assign each its starting slot in the new shard."""
    end_offsets = [
        (paths[old], offset)
        for old, shard_transfers in groupby(transfers, lambda transfer: transfer.old)
        for offset in accumulate(transfer.size for transfer in shard_transfers)
    ]
    rows_before = _count_rows_before_offsets(sizes, end_offsets)
    retained_first = sorted(
        zip(transfers, end_offsets), key=lambda pair: pair[0].old != pair[0].new
    )
    blocks, next_slot = [], Counter()
    for transfer, (path, offset) in retained_first:
        start = rows_before.get((path, offset - transfer.size), 0)
        end = rows_before[path, offset]
        if start < end:
            blocks.append(
                _Block(path, start, end, transfer.new, next_slot[transfer.new])
            )
            next_slot[transfer.new] += end - start
    return blocks


def _count_rows_before_offsets(
    sizes: DataFrame, offsets: list[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """For each file and positive byte offset, count the rows whose midpoint precedes the offset.

    Page totals locate the page containing each offset, so row-level running sums are computed only
    for those pages.
    """
    offsets = [{"path": path, "cut": offset} for path, offset in offsets]
    offsets = create_parameter_df(sizes.sparkSession, offsets, "path string, cut long")
    pages = sizes.groupBy("path", "page").agg(F.sum("size").alias("page_size"))
    page_end = F.sum("page_size").over(Window.partitionBy("path").orderBy("page"))
    offset_in_page = F.col("cut") - F.col("page_end") + F.col("page_size")
    boundary_pages = pages.withColumn("page_end", page_end).join(offsets, "path")
    boundary_pages = materialize(
        boundary_pages.filter(offset_in_page.between(1, F.col("page_size")))
    )

    row_end = F.sum("size").over(Window.partitionBy("path", "cut").orderBy("row"))
    counts = (
        sizes.join(broadcast_if_small(boundary_pages), ["path", "page"])
        .withColumn("is_before", 2 * row_end - F.col("size") < 2 * offset_in_page)
        .groupBy("path", "cut")
        .agg(F.min("row") + F.count_if("is_before"))
    )
    return {(path, offset): count for path, offset, count in counts.collect()}


def _read_blocks(docs: DataFrame, blocks: list[_Block]) -> DataFrame:
    """Read the blocks' rows and add ``shard`` and ``slot``. Only referenced files are opened."""
    spark = docs.sparkSession
    if not blocks:
        return docs.filter("false").withColumns(
            {"shard": F.lit(0), "slot": F.lit(0).cast("long")}
        )
    source_df = spark.read.schema(docs.schema).parquet(
        *sorted({_escape_glob_path(b.path) for b in blocks})
    )
    metadata_col = make_temp_column_name()
    path = F.col(metadata_col)["file_path"]
    row_index = F.col(metadata_col)["row_index"]

    def assign_slots(df: DataFrame, block: Column) -> DataFrame:
        block_rows = df.filter(
            row_index.between(block["first_row"], block["end_row"] - 1)
        )
        slot = block["first_slot"] + row_index - block["first_row"]
        return block_rows.withColumns({"shard": block["shard"], "slot": slot})

    schema = "path string, first_row long, end_row long, shard int, first_slot long"
    blocks_df = create_parameter_df(
        spark, [block._asdict() for block in blocks], schema
    )
    with_metadata = source_df.withColumn(
        metadata_col, source_df.metadataColumn("_metadata")
    )
    return apply_findings(
        with_metadata, blocks_df, assign_slots, "inner", {"path": path}
    ).drop(metadata_col)


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
