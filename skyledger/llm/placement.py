"""Size-checked broadcasts, hot-key detection and running totals. Partitioning never affects results."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.operators.skew import get_shuffle_partitions
from skyledger.sources.workspace import materialize

BROADCAST_BYTES = 32 << 20

# For a chain of materialized steps: send texts to Python in small Arrow batches, and let Spark
# clean up each step's shuffle files once its table is written.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 8
_HOT_KEYS_PER_TASK = 20
_MAX_HOT_KEYS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. This scans ``df``, so it should be cheap to read."""
    size_bytes = (
        df.select(F.sum(_estimate_size_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def find_hot_keys(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    *aggregations: Column,
) -> DataFrame:
    """Return the keys of ``transform(docs)`` that would overload a task, with a broadcast hint.

    The keys, ``probed_rows`` and any extra aggregations come from a 2% sample of the documents.
    A key must account for a fixed share of the rows of all frequent keys, which bounds the result
    size. A missed key only loses its skew handling.
    """
    row_count = F.col("probed_rows")
    counts = transform(docs.sample(_SAMPLE_FRACTION, seed=0)).groupBy(key)
    counts = counts.agg(F.count("*").alias("probed_rows"), *aggregations)
    frequent_keys = materialize(counts.filter(row_count >= _MIN_SAMPLED_ROWS))
    total_rows = frequent_keys.select(F.sum(row_count)).first()[0] or 0
    max_keys = min(_HOT_KEYS_PER_TASK * get_shuffle_partitions(docs), _MAX_HOT_KEYS)
    return F.broadcast(frequent_keys.filter(row_count * max_keys >= total_rows))


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total of each amount within each non-null ``group``.

    ``df`` must have a ``bucket`` column that is non-decreasing along ``order``. Rows are sorted only
    within their bucket, and the group-level window processes one row per bucket. ``<amount>_total``
    is the sum over the whole group.
    """
    group_window = Window.partitionBy(*group)
    bucket_sums = df.groupBy(*group, "bucket").agg(
        *[F.sum(v).alias(k) for k, v in amounts.items()]
    )
    bucket_offsets = bucket_sums.select(
        *group,
        "bucket",
        *[
            (F.sum(k).over(group_window.orderBy("bucket")) - F.col(k)).alias(k)
            for k in amounts
        ],
        *[F.sum(k).over(group_window).alias(f"{k}_total") for k in amounts],
    )
    running_window = Window.partitionBy(*group, "bucket").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return df.join(bucket_offsets, [*group, "bucket"]).withColumns(totals)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, in bytes."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(8),
        )
    elif isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_size_bytes(element, data_type.elementType)
        )
        payload_bytes = F.aggregate(
            sizes, F.lit(16).cast("long"), lambda acc, size: acc + size
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 8
