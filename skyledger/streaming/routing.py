"""Stateless streaming jobs that process each message independently, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import to_epoch_seconds
from skyledger.functions.logic import is_not_true
from skyledger.functions.measures import is_finite
from skyledger.operators.messages import (
    POSITION_COLUMNS,
    decode,
    validate_messages,
    value_bytes,
)
from skyledger.schemas import RECORD_SCHEMA
from skyledger.sources.csv_archive import read_archive
from skyledger.sources.stored_tables import KeyedTable
from skyledger.streaming import sinks
from skyledger.streaming.runner import StreamJob

MAX_SECONDS_EARLY = 60
MAX_SECONDS_LATE = 600


def fan_out(messages: DataFrame, work_dir: str, only: str | None = None) -> StreamJob:
    """Append every record both to a CSV ``archive`` and to a Parquet ``mirror``.

    Each sink is a query with its own offsets, trigger and checkpoint, so either may lag.
    ``only`` selects a single sink, to restart it or run it with a different trigger interval.
    """
    spark = messages.sparkSession
    records = decode(messages, RECORD_SCHEMA.names)
    archive_path = f"{work_dir}/archive"
    mirror_path = f"{work_dir}/mirror"

    def read_result() -> DataFrame:
        archive_df = read_archive(spark, archive_path).select(
            F.lit("archive").alias("sink"), "*"
        )
        mirror_df = sinks.read_parquet_sink(records, mirror_path).withColumn(
            "sink", F.lit("mirror")
        )
        return archive_df.unionByName(mirror_df)

    sink_factories = {"archive": sinks.csv_sink, "mirror": sinks.parquet_sink}
    outputs = [
        sink_factories[name](
            records, f"{work_dir}/{name}", f"{work_dir}/checkpoints/{name}"
        )
        for name in ([only] if only else sink_factories)
    ]
    return StreamJob(spark, outputs, read_result)


def quarantine(messages: DataFrame, work_dir: str) -> StreamJob:
    """Archive valid messages and quarantine invalid ones with their payload and failure reason.

    The job's result contains the quarantined messages.
    """
    validated_df = validate_messages(messages)
    valid_df = validated_df.filter(F.col("reason").isNull()).select(RECORD_SCHEMA.names)
    invalid_df = validated_df.filter(F.col("reason").isNotNull()).select(
        *POSITION_COLUMNS,
        "reason",
        "field_name",
        value_bytes().alias("value_bytes"),
        "msg_value",
    )
    path = f"{work_dir}/quarantine"
    outputs = [
        sinks.csv_sink(
            valid_df, f"{work_dir}/archive", f"{work_dir}/checkpoints/archive"
        ),
        sinks.parquet_sink(invalid_df, path, f"{work_dir}/checkpoints/quarantine"),
    ]
    return StreamJob(
        messages.sparkSession,
        outputs,
        lambda: sinks.read_parquet_sink(invalid_df, path),
    )


def route_by_delay(messages: DataFrame, work_dir: str) -> StreamJob:
    """Append records partitioned by route: no_clock, future, late or on_time.

    The delay is the broker timestamp minus the producer timestamp.
    """
    records = decode(messages, keep=(*POSITION_COLUMNS, "appended_at"))
    delay = to_epoch_seconds(F.col("appended_at")) - F.col("timestamp")
    route = (
        F.when(is_not_true(is_finite(F.col("timestamp"))), "no_clock")
        .when(delay < -MAX_SECONDS_EARLY, "future")
        .when(delay > MAX_SECONDS_LATE, "late")
        .otherwise("on_time")
    )
    routed_df = records.withColumn("route", route)
    path = f"{work_dir}/routes"
    output = sinks.parquet_sink(routed_df, path, f"{work_dir}/checkpoint").partitionBy(
        "route"
    )
    return StreamJob(
        messages.sparkSession,
        [output],
        lambda: sinks.read_parquet_sink(routed_df, path),
    )


def preview(messages: DataFrame, work_dir: str) -> StreamJob:
    """Print each batch of records, from the start of the topic on every run.

    A few rows may not be representative of a large batch, so the job also stores and returns
    each batch's record count and per-field non-null counts.
    """
    records = decode(messages, RECORD_SCHEMA.names)

    def compute_batch_stats(batch: DataFrame, batch_id: int) -> DataFrame:
        non_null_counts = [
            F.count(name).alias(f"with_{name}") for name in RECORD_SCHEMA.names
        ]
        batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
        return batch.agg(batch_id_col, F.count("*").alias("records"), *non_null_counts)

    stats_table = KeyedTable(
        messages.sparkSession,
        f"{work_dir}/batches",
        compute_batch_stats(records, 0).schema,
    )

    def preview_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.print_batch(batch, batch_id)
        stats_table.write(compute_batch_stats(batch, batch_id))

    return StreamJob(
        messages.sparkSession,
        [sinks.console_sink(records, preview_batch)],
        stats_table.read,
    )
