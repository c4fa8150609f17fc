"""Aggregate tables that are updated incrementally from the topic.

There is no watermark, so late messages are always included. Each batch is pre-aggregated before
the shuffle, and only the updated groups are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    minute_to_timestamp,
    minute_to_epoch_seconds,
    to_utc_date,
    truncate_to_utc_hour,
)
from skyledger.functions.measures import null_if_implausible, is_plausible
from skyledger.operators.codes import join_weather_codes
from skyledger.operators.frames import cached
from skyledger.operators.locations import CELL, assign_grid_cells
from skyledger.operators.messages import decode
from skyledger.operators.readings import filter_valid_keys, filter_valid_times
from skyledger.sources.stored_tables import KeyedTable, dates_in
from skyledger.sources.workspace import materialize
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.sinks import table_sink

_WINDOW_DURATION = "6 hours"
_SLIDE_DURATION = "2 hours"

# Approximate percentiles of reading age, with a relative rank error of 1 / _AGE_ACCURACY.
AGE_PERCENTILES = (50, 95, 99)
_AGE_ACCURACY = 5_000


def stream_to_table(
    updates: DataFrame, key_cols: tuple[str, ...], work_dir: str
) -> StreamJob:
    """Upsert a stream into a stored table by ``key_cols``, or append if ``key_cols`` is empty."""
    table = KeyedTable(
        updates.sparkSession, f"{work_dir}/table", updates.schema, key_cols
    )
    output = table_sink(updates, table, f"{work_dir}/checkpoint")
    return StreamJob(updates.sparkSession, [output], table.read)


def current_conditions(messages: DataFrame, work_dir: str) -> StreamJob:
    """Maintain each location's message count and latest unvalidated reading by ``raw_time``."""
    value_cols = ("temperature", "weathercode", "is_day")
    arrival_cols = ("appended_at", "msg_partition", "msg_offset")
    records = filter_valid_keys(
        decode(messages, ("location_id", "raw_time", *value_cols), keep=arrival_cols)
    )
    latest_df = records.groupBy("location_id").agg(
        F.max(F.struct("raw_time", *arrival_cols, *value_cols)).alias("newest"),
        F.count("*").alias("messages_seen"),
    )
    updates = latest_df.select("location_id", "newest.*", "messages_seen").drop(
        *arrival_cols
    )
    return stream_to_table(updates, ("location_id",), work_dir)


def hourly_conditions(
    messages: DataFrame, weather_codes: DataFrame, work_dir: str
) -> StreamJob:
    """Aggregate counts and plausible temperatures by observation hour and condition group."""
    records = filter_valid_times(
        decode(messages, ("raw_time", "temperature", "weathercode"))
    )
    temperature = null_if_implausible(F.col("temperature"))
    updates = (
        join_weather_codes(records, weather_codes, "left")
        .groupBy(
            truncate_to_utc_hour(minute_to_timestamp(F.col("minute"))).alias(
                "window_start"
            ),
            F.coalesce("condition_group", F.lit("unknown")).alias("condition_group"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(temperature).alias("mean_temperature"),
        )
    )
    return stream_to_table(updates, ("window_start", "condition_group"), work_dir)


def sliding_cells(
    messages: DataFrame, locations: DataFrame, work_dir: str
) -> StreamJob:
    """Aggregate temperatures per one-degree grid cell over six-hour sliding windows.

    Windows start at every even UTC hour. The locations table may be too large to broadcast, and
    messages may be skewed towards one location, so each batch is pre-aggregated by location before
    the join and then merged into the stored aggregates. These are partitioned by date, and each
    batch reads only the partitions that it updates.
    """
    decoded = decode(messages, ("location_id", "raw_time", "temperature"))
    records = filter_valid_keys(decoded.filter(is_plausible(F.col("temperature"))))
    key_cols = (*CELL, "window_start")
    cell_lookup = materialize(assign_grid_cells(locations))
    sum_exprs = [F.sum("records").alias("records"), F.sum("total").alias("total")]
    agg_exprs = [*sum_exprs, F.min("lowest").alias("lowest")]

    def aggregate_by_window(batch: DataFrame) -> DataFrame:
        tumbling_window = F.window(
            minute_to_timestamp(F.col("minute")), _SLIDE_DURATION
        )
        return (
            batch.withColumns({"records": F.lit(1), "total": F.col("temperature")})
            .withColumnRenamed("temperature", "lowest")
            .groupBy("location_id", tumbling_window.alias("step"))
            .agg(*agg_exprs)
            .join(cell_lookup, "location_id")
            .withColumn(
                "window_start",
                F.window("step.start", _WINDOW_DURATION, _SLIDE_DURATION).start,
            )
            .groupBy(*key_cols, to_utc_date(F.col("window_start")).alias("window_date"))
            .agg(*agg_exprs)
        )

    schema = aggregate_by_window(records).schema
    table = KeyedTable(
        messages.sparkSession, f"{work_dir}/table", schema, key_cols, "window_date"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(aggregate_by_window(batch)) as updates:
            dates = dates_in(updates, "window_date")
            combined_df = updates.unionByName(
                table.read(matching=updates.select(*key_cols), only=dates.__contains__)
            )
            table.write(
                combined_df.groupBy(*key_cols, "window_date").agg(*agg_exprs), batch_id
            )

    def read_result() -> DataFrame:
        mean = (F.col("total") / F.col("records")).alias("mean_temperature")
        return table.read().select(
            *key_cols, "records", mean, F.col("lowest").alias("min_temperature")
        )

    output = table_sink(records, table, f"{work_dir}/checkpoint", merge_batch)
    return StreamJob(messages.sparkSession, [output], read_result)


def reading_ages(messages: DataFrame, work_dir: str) -> StreamJob:
    """Aggregate observation-to-topic latency, in milliseconds, by UTC arrival date."""
    records = filter_valid_times(decode(messages, ("raw_time",), keep=("appended_at",)))
    age_ms = (
        F.unix_millis("appended_at") - minute_to_epoch_seconds(F.col("minute")) * 1000
    )
    percentiles = F.percentile_approx(
        age_ms, [pct / 100 for pct in AGE_PERCENTILES], _AGE_ACCURACY
    )
    updates = records.groupBy(
        to_utc_date(F.col("appended_at")).alias("arrival_date")
    ).agg(
        F.count("*").alias("records"),
        F.max(age_ms).alias("max_ms"),
        *[
            percentiles[index].alias(f"p{pct}_ms")
            for index, pct in enumerate(AGE_PERCENTILES)
        ],
    )
    return stream_to_table(updates, ("arrival_date",), work_dir)
