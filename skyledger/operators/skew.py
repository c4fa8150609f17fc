"""Joins, group aggregates and row replication for skewed data.

Hot keys are salted to spread their rows across tasks. No rows are dropped or sampled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.files import StoragePath

BROADCAST_ROW_LIMIT = 1_000_000
ROWS_PER_LANE = 100_000
# Narrow rows use about 50 times as much space in a sort or aggregation as they do in Parquet.
FILE_BYTES_PER_TASK = 4 << 20

_MAX_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 4_096
_COPIES_PER_CHUNK = 10_000
_MAX_SAMPLED_FILES = 100


class Measure(NamedTuple):
    """A per-row value and its aggregate function, which must also merge partial results."""

    value: Column
    merge: Callable[[Column], Column]


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Inner join to a narrow dimension table, counting it first to broadcast it only if small."""
    if dimension.count() <= BROADCAST_ROW_LIMIT:
        return facts.join(F.broadcast(dimension), key)
    return salted_join(facts, dimension, [key], spread_by)


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    key: list[str],
    spread_by: Column,
    how: Literal["inner", "left"] = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Join ``facts`` to ``other``, salting each hot join key in proportion to its row count.

    A first pass counts the rows per key. Only the hottest keys have their ``other`` rows
    replicated, once per salt bucket; the rest join as usual. ``fan_out`` is the estimated number
    of matches per fact row.
    """
    key_hash = F.xxhash64(*key)
    required_buckets = F.least(
        F.floor(F.count("*") * fan_out / ROWS_PER_LANE), F.lit(_MAX_SALT_BUCKETS)
    )
    bucket_counts = (
        facts.groupBy(key_hash)
        .agg(required_buckets.cast("int").alias("lanes"))
        .filter("lanes > 1")
    )
    hot_key_buckets = dict(bucket_counts.orderBy(F.desc("lanes")).take(_MAX_HOT_KEYS))
    if not hot_key_buckets:
        return facts.join(other, key, how)
    bucket_count_map = F.map_from_arrays(
        F.lit(list(hot_key_buckets)), F.lit(list(hot_key_buckets.values()))
    )
    num_buckets = F.when(
        key_hash.isin(*hot_key_buckets), bucket_count_map[key_hash]
    ).otherwise(1)
    salted = facts.withColumn("_lane", F.pmod(F.hash(spread_by), num_buckets))
    replicated = other.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*key, "_lane"], how).drop("_lane")


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], measures: Mapping[str, Measure], spread_by: str
) -> DataFrame:
    """Add group-level aggregates to every row, like a window partitioned by a non-null ``key``.

    A window processes each group in a single task. This salts the group by ``spread_by`` instead,
    and merges only the partial aggregates of its salt buckets.
    """
    salted = df.withColumn("_lane", F.pmod(F.hash(spread_by), F.lit(_MAX_SALT_BUCKETS)))
    partial_aggs = salted.groupBy(*key, "_lane").agg(
        *[merge(value).alias(name) for name, (value, merge) in measures.items()]
    )
    group_window = Window.partitionBy(*key)
    final_aggs = {
        name: measure.merge(F.col(name)).over(group_window)
        for name, measure in measures.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*key, "_lane"]).drop(
        "_lane"
    )


def repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition small, compute-heavy rows, which Spark would coalesce into too few tasks."""
    return df.repartition(get_shuffle_partitions(df), *columns)


def repartition_by_size(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition memory-heavy rows, scaling the partition count with the input file size.

    With many files, the size is estimated from a sample. If the input is small or not backed by
    files, Spark chooses the partition count.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    stride = len(files) // _MAX_SAMPLED_FILES + 1
    estimated_bytes = stride * sum(
        StoragePath(spark, unquote(uri)).total_size() for uri in files[::stride]
    )
    num_partitions = estimated_bytes // FILE_BYTES_PER_TASK
    is_small = num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return (
        df.repartition(*columns)
        if is_small
        else df.repartition(num_partitions, *columns)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its ``count_column`` value, splitting large counts across tasks."""
    output_columns = [name for name in df.columns if name != count_column]
    remaining_counts = F.sequence(
        F.col(count_column), F.lit(1), F.lit(-_COPIES_PER_CHUNK)
    )
    chunks = df.filter(F.col(count_column) > 0).withColumn(
        "_remaining", F.explode(remaining_counts)
    )
    copy_indices = F.sequence(F.lit(1), F.least("_remaining", F.lit(_COPIES_PER_CHUNK)))
    repartitioned = repartition_for_compute(chunks, *output_columns, "_remaining")
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).select(
        output_columns
    )
