"""Streaming jobs for message deduplication and delivery confirmation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_SECOND, seconds_to_micros
from skyledger.functions.logic import any_of
from skyledger.operators.frames import cached
from skyledger.operators.messages import POSITION_COLUMNS, decode
from skyledger.operators.replies import is_success
from skyledger.operators.skew import salted_join
from skyledger.schemas import LOCATED_RECORD_SCHEMA
from skyledger.sources.stored_tables import KeyedTable
from skyledger.sources.topics import ACK_TIMEOUT_SECONDS
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.sinks import table_sink
from skyledger.streaming.summaries import stream_to_table

_FETCH_KEY = ["location_id", "fetched_us"]
_CONFIRMATION_COLUMNS = ("response_id", *POSITION_COLUMNS, "location_id", "delay_us")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an
    aggregation combines them before the shuffle. In a stream, ``current_timestamp`` is the batch
    timestamp and does not change when the batch is replayed.
    """
    return (
        df.withColumn("_seen_at", F.current_timestamp())
        .groupBy(df.columns)
        .agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def drop_resends(messages: DataFrame, work_dir: str) -> StreamJob:
    """Append deduplicated records, however late duplicates arrive. Drop all-null records."""
    records = decode(messages)
    has_any_field = any_of(
        F.col(name).isNotNull() for name in LOCATED_RECORD_SCHEMA.names
    )
    return stream_to_table(
        deduplicate_stream(records.filter(has_any_field)), (), work_dir
    )


def confirmations(
    messages: DataFrame, responses: DataFrame, work_dir: str
) -> StreamJob:
    """Join each successful fetch to the messages that delivered it within the ack timeout.

    Either side can arrive arbitrarily late, so a stream-stream join would keep both in state
    indefinitely and shuffle all duplicates of a row to one task. Instead, past events are stored
    in a table, and each batch reads only the range of fetch times that it covers.
    """
    spark = messages.sparkSession
    events = _get_successful_fetches(responses).unionByName(
        _get_deliveries(messages), allowMissingColumns=True
    )
    history_table = KeyedTable(spark, f"{work_dir}/seen", events.schema)
    matches_table = KeyedTable(
        spark, f"{work_dir}/table", events.select(*_CONFIRMATION_COLUMNS).schema
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as new_events:
            if batch_id > matches_table.last_batch_id():
                past_events = history_table.read(
                    matching=new_events.select(*_FETCH_KEY),
                    within=_time_range_filter(new_events),
                )
                matches_table.write(
                    _find_new_matches(new_events, past_events), batch_id
                )
            history_table.write(new_events, batch_id)

    return StreamJob(
        spark,
        [table_sink(events, history_table, f"{work_dir}/checkpoint", merge_batch)],
        matches_table.read,
    )


def _get_successful_fetches(responses: DataFrame) -> DataFrame:
    successes = responses.filter(is_success(F.col("status_code")))
    fetched_us = F.unix_micros("fetched_at").alias("fetched_us")
    return successes.select("location_id", fetched_us, "response_id")


def _get_deliveries(messages: DataFrame) -> DataFrame:
    """Return on-time deliveries. Messages include their fetch time, so no join is needed."""
    timeout_us = ACK_TIMEOUT_SECONDS * MICROS_PER_SECOND
    return (
        decode(
            messages,
            ("location_id", "timestamp"),
            keep=(*POSITION_COLUMNS, "appended_at"),
        )
        .withColumn("fetched_us", seconds_to_micros(F.col("timestamp")))
        .withColumn(
            "delay_us", F.try_subtract(F.unix_micros("appended_at"), "fetched_us")
        )
        .filter(
            F.col("location_id").isNotNull()
            & F.col("delay_us").between(-timeout_us, timeout_us)
        )
        .select(*_FETCH_KEY, *POSITION_COLUMNS, "delay_us")
    )


def _time_range_filter(events: DataFrame) -> Column:
    """Build a predicate for Parquet file skipping, with a range per side since one may lag."""
    time_ranges = events.groupBy(_is_fetch()).agg(
        F.min("fetched_us"), F.max("fetched_us")
    )
    return any_of(
        F.col("fetched_us").between(min_us, max_us)
        for _, min_us, max_us in time_ranges.collect()
    )


def _find_new_matches(new_events: DataFrame, past_events: DataFrame) -> DataFrame:
    """Return the fetch-delivery matches in which at least one side is new."""
    events = new_events.withColumn("is_new", F.lit(True)).unionByName(
        past_events.withColumn("is_new", F.lit(False))
    )
    fetches = (
        events.filter(_is_fetch())
        .groupBy(*_FETCH_KEY, "response_id")
        .agg(F.bool_and("is_new").alias("is_new_fetch"))
    )
    deliveries = events.filter(~_is_fetch()).drop("response_id")
    matched = salted_join(
        deliveries, fetches, _FETCH_KEY, spread_by=F.col("msg_offset")
    )
    return matched.filter("is_new or is_new_fetch")


def _is_fetch() -> Column:
    return F.col("response_id").isNotNull()
