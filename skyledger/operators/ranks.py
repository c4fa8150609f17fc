"""Exact ranks within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank_range(
    counts: DataFrame, group_columns: Sequence[str], value_column: str, bucket: Column
) -> DataFrame:
    """Add ``last_rank`` and ``group_size`` to a table with a ``count`` per group and value.

    Each value covers ``count`` ascending ranks ending at ``last_rank``. ``bucket`` must be
    monotonically non-decreasing in the value. Values are sorted only within their bucket, and the
    group-level window processes one row per bucket.
    """
    bucketed = counts.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*group_columns)
    bucket_offsets = (
        bucketed.groupBy(*group_columns, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .select(
            *group_columns,
            "_bucket",
            (
                F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size")
            ).alias("_before"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    rank_in_bucket = F.sum("count").over(
        Window.partitionBy(*group_columns, "_bucket").orderBy(value_column)
    )
    return (
        bucketed.join(bucket_offsets, [*group_columns, "_bucket"])
        .withColumn("last_rank", F.col("_before") + rank_in_bucket)
        .drop("_bucket", "_before")
    )
