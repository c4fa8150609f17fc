"""Reconciliation audits across the pipeline: fetch log, topic and archive directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import seconds_to_micros
from skyledger.operators.messages import decode, value_bytes
from skyledger.operators.replies import get_distinct_accepted_responses
from skyledger.operators.skew import Measure, with_group_aggregates
from skyledger.sources.workspace import materialize

_PARTITION_KEY = ["topic", "msg_partition"]


def audit_files(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each listed or logged file's ``status``: uncommitted, missing, altered, empty or ok.

    For an uncommitted file, ``copy_of`` names the first committed file with the same content. If
    set, the file is safe to delete. Contents are compared by SHA-256 to avoid shuffling file text.
    """
    file_stats = files.select(
        "file_name",
        F.octet_length("csv_text").cast("long").alias("actual_bytes"),
        F.sha2("csv_text", 256).alias("digest"),
    )
    commit_log = commits.select(
        "file_name", "batch_id", F.col("size_bytes").alias("logged_bytes")
    )
    all_files = materialize(
        file_stats.join(commit_log.distinct(), "file_name", "full").fillna(
            {"digest": ""}
        )
    )

    is_committed = F.col("batch_id").isNotNull()
    size = F.col("actual_bytes")
    status = (
        F.when(~is_committed, "uncommitted")
        .when(size.isNull(), "missing")
        .when(size != F.col("logged_bytes"), "altered")
        .when(size == 0, "empty")
        .otherwise("ok")
    )
    aggregates = {"original": Measure(F.when(is_committed, F.col("file_name")), F.min)}
    return with_group_aggregates(
        all_files, ["digest"], aggregates, spread_by="file_name"
    ).select(
        "file_name",
        status.alias("status"),
        "batch_id",
        "logged_bytes",
        "actual_bytes",
        F.when(~is_committed & (size > 0), F.col("original")).alias("copy_of"),
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report message volume, offset gaps and resent messages per topic partition."""
    offset_span = F.col("last_offset") - F.col("first_offset") + 1
    return (
        _count_offset_runs(messages)
        .join(_count_first_occurrences(messages), _PARTITION_KEY, "left")
        .select(
            *_PARTITION_KEY,
            "records",
            "first_offset",
            "last_offset",
            (offset_span - F.col("records")).alias("missing_offsets"),
            (F.col("runs") - 1).alias("holes"),
            "value_bytes",
            (F.col("filled") - F.coalesce("first_copies", F.lit(0))).alias("resent"),
        )
    )


def _count_offset_runs(messages: DataFrame) -> DataFrame:
    """Count runs of consecutive offsets without sorting a partition.

    Each block of 64 offsets is aggregated into two bitmaps: offsets that are present, and offsets
    whose successor is present. A run ends wherever a bit is set only in the first bitmap.
    """
    offset = F.col("msg_offset")
    is_present = F.col("step") == 0
    bit_mask = F.expr("shiftleft(1L, int((msg_offset - step) & 63))")
    exploded = messages.select(
        *_PARTITION_KEY,
        offset,
        value_bytes().alias("size"),
        F.explode(F.lit([0, 1])).alias("step"),
    )
    present_bitmap = F.bit_or(F.when(is_present, bit_mask).otherwise(0))
    has_next_bitmap = F.bit_or(F.when(~is_present, bit_mask).otherwise(0))
    block_stats = exploded.groupBy(
        *_PARTITION_KEY, F.shiftright(offset - F.col("step"), 6)
    ).agg(
        F.bit_count(present_bitmap).alias("records"),
        F.bit_count(present_bitmap.bitwiseAND(F.bitwise_not(has_next_bitmap))).alias(
            "runs"
        ),
        F.sum(F.when(is_present, F.col("size"))).alias("value_bytes"),
        F.count_if(is_present & (F.col("size") > 0)).alias("filled"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )
    return block_stats.groupBy(*_PARTITION_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("records", "runs", "value_bytes", "filled")
        ],
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def _count_first_occurrences(messages: DataFrame) -> DataFrame:
    """Count each topic's distinct non-empty values by the partition they first appeared in."""
    arrival_order = F.struct("appended_at", "msg_partition")
    # Values share a common prefix, so leading with their hash makes the sort several times faster.
    return (
        messages.filter(value_bytes() > 0)
        .groupBy(F.xxhash64("msg_value"), "topic", "msg_value")
        .agg(F.min(arrival_order)["msg_partition"].alias("msg_partition"))
        .groupBy(*_PARTITION_KEY)
        .agg(F.count("*").alias("first_copies"))
    )


def audit_publishes(
    responses: DataFrame, messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each accepted response's ``copies`` in the topic, ``state`` and ``keep`` columns.

    Messages are matched on fetch time, and on location if they have one. An unmatched response is
    ``pending`` until the topic has a message at least as recent, and ``missing`` after that.
    """
    accepted = get_distinct_accepted_responses(
        responses, "location_id", F.unix_micros("fetched_at").alias("fetched_us"), *keep
    )
    fetched_us = seconds_to_micros(F.col("timestamp"))
    message_counts = materialize(
        decode(messages, ("location_id", "timestamp"))
        .filter(fetched_us.isNotNull())
        .groupBy("location_id", fetched_us.alias("fetched_us"))
        .count()
    )
    location_counts = message_counts.withColumnRenamed("count", "located")
    null_location_counts = message_counts.filter(F.col("location_id").isNull()).select(
        "fetched_us", F.col("count").alias("unlocated")
    )
    latest_append_us = messages.select(F.unix_micros(F.max("appended_at"))).scalar()
    state = (
        F.when(F.col("copies") == 1, "published")
        .when(F.col("copies") > 1, "duplicated")
        .when(latest_append_us >= F.col("fetched_us"), "missing")
        .otherwise("pending")
    )
    return (
        accepted.join(location_counts, ["location_id", "fetched_us"], "left")
        .join(null_location_counts, "fetched_us", "left")
        .withColumn("copies", F.zeroifnull("located") + F.zeroifnull("unlocated"))
        .select("response_id", "location_id", "copies", state.alias("state"), *keep)
    )
