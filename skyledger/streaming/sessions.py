"""Incremental sessionization of the topic's messages by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    MICROS_PER_MINUTE,
    floor_div,
    to_epoch_minute,
)
from skyledger.operators.frames import cached
from skyledger.operators.messages import decode
from skyledger.sources.stored_tables import KeyedTable
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.sinks import table_sink

# An inactivity gap this long means that one of the twice-daily runs was missed.
SESSION_GAP_MINUTES = 13 * HOUR

_SESSION_GAP_MICROS = SESSION_GAP_MINUTES * MICROS_PER_MINUTE
_SESSION_KEY = ("location_id", "first_at")


def reporting_sessions(messages: DataFrame, work_dir: str) -> StreamJob:
    """Maintain ``first_at``, ``last_at`` and ``records`` for all sessions, including open ones.

    Spark's session windows emit a session only after the watermark closes it, and drop late data.
    This job uses the stored sessions as its state, so a late message can still merge two sessions.
    Each batch reads and rewrites only the sessions recent enough to be affected by it.
    """
    spark = messages.sparkSession
    arrivals = decode(messages, ("location_id",), keep=("appended_at",)).dropna()
    table = KeyedTable(
        spark,
        f"{work_dir}/table",
        _build_partial_sessions(arrivals).schema,
        _SESSION_KEY,
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch)) as new_sessions:
            earliest_us = (
                new_sessions.select(F.unix_micros(F.min("first_at"))).first()[0] or 0
            )
            is_recent = F.col("last_at") > F.timestamp_micros(
                F.lit(earliest_us - _SESSION_GAP_MICROS)
            )
            stored_sessions = table.read(
                matching=new_sessions.select("location_id").distinct(), within=is_recent
            )
            table.write(
                merge_sessions(new_sessions.unionByName(stored_sessions)),
                batch_id,
                replacing=stored_sessions,
            )

    output = table_sink(arrivals, table, f"{work_dir}/checkpoint", merge_batch)
    return StreamJob(spark, [output], table.read)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each location's sessions that overlap or are less than the session gap apart."""
    location_window = Window.partitionBy("location_id").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_us = F.unix_micros("first_at") - F.unix_micros(previous_end)
    new_session_flag = F.when(gap_us < _SESSION_GAP_MICROS, 0).otherwise(1)
    return (
        sessions.withColumn("starts", new_session_flag)
        .withColumn("session", F.sum("starts").over(location_window))
        .groupBy("location_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("records").alias("records"),
        )
        .drop("session")
    )


def _build_partial_sessions(arrivals: DataFrame) -> DataFrame:
    """Pre-aggregate arrivals into time buckets too short to contain a session gap.

    This reduces each location to about two rows per day.
    """
    time_bucket = floor_div(to_epoch_minute(F.col("appended_at")), SESSION_GAP_MINUTES)
    return (
        arrivals.groupBy("location_id", time_bucket.alias("period"))
        .agg(
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
            F.count("*").alias("records"),
        )
        .drop("period")
    )
