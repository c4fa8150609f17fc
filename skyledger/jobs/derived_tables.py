"""Derived tables, bootstrapped from the archive and then updated incrementally from the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import cached
from skyledger.operators.messages import decode_observations
from skyledger.operators.readings import READING_KEY, temperature_readings, with_date
from skyledger.sources.stored_tables import KeyedTable, PartitionedTable, dates_in
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.sinks import table_sink

# Versions of a reading are ordered by these columns, and the greatest is kept.
_VERSION_COLUMNS = ("ingest_ts", "temperature", "weathercode", "is_day")


def load_readings(observations: DataFrame, path: str) -> KeyedTable:
    """Return the readings table at ``path``, bootstrapping it from the archive if it is missing."""
    readings = _get_readings_with_date(observations).withColumn(
        "change_kind", F.lit("kept")
    )
    table = KeyedTable(
        observations.sparkSession, path, readings.schema, READING_KEY, "obs_date"
    )
    if not table.exists():
        table.write(readings)
    return table


def merge_readings(
    messages: DataFrame, table: KeyedTable, checkpoint: str
) -> StreamJob:
    """Upsert each micro-batch into the readings table. An older version never replaces a newer one.

    ``change_kind`` compares a row with the initial load: kept, updated or inserted. Each batch
    reads only the affected date partitions and writes only the changed readings.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_get_readings_with_date(batch)) as incoming:
            dates = dates_in(incoming, "obs_date")
            existing = table.read(
                matching=incoming.select(*READING_KEY), only=dates.__contains__
            )
            table.write(_detect_changes(incoming, existing), batch_id)

    writer = table_sink(decode_observations(messages), table, checkpoint, upsert_batch)
    return StreamJob(messages.sparkSession, [writer], table.read)


def load_daily_summary(observations: DataFrame, path: str) -> PartitionedTable:
    """Return the daily summary at ``path``, bootstrapping it from the archive if it is missing.

    A minimum or maximum cannot be corrected from the aggregates alone, so each row also stores its
    source readings (at most 1,440) in the ``basis`` column, which other readers never load.
    """
    summary = _aggregate_daily(with_date(temperature_readings(observations)))
    table = PartitionedTable(
        observations.sparkSession, path, summary.schema, partition_by="obs_date"
    )
    if not table.exists():
        table.replace_partitions(summary)
    return table


def refresh_daily_summary(
    table: PartitionedTable, messages: DataFrame, checkpoint: str
) -> StreamJob:
    """Merge a stream of messages into the summary, overwriting only the changed date partitions.

    The merge is idempotent, so a replayed batch writes nothing.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(with_date(temperature_readings(batch))) as incoming:
            existing = table.read(only=dates_in(incoming, "obs_date").__contains__)
            with cached(_recompute_summary(existing, incoming)) as summary:
                if changed_dates := dates_in(summary.filter("changed"), "obs_date"):
                    is_changed = F.col("obs_date").cast("string").isin(changed_dates)
                    table.replace_partitions(summary.filter(is_changed))

    writer = decode_observations(messages).writeStream.foreachBatch(merge_batch)
    writers = [writer.option("checkpointLocation", checkpoint)]
    return StreamJob(messages.sparkSession, writers, lambda: table.read().drop("basis"))


def _recompute_summary(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Re-aggregate existing summaries with incoming readings, flagging the rows that ``changed``."""
    readings = (
        existing.select(
            "location_id", "obs_date", F.inline("basis"), F.lit(True).alias("is_stored")
        )
        .unionByName(incoming.withColumn("is_stored", F.lit(False)))
        .repartition("location_id", "obs_date")
        .groupBy("obs_date", *READING_KEY)
        .agg(F.max(F.struct("ingest_ts", "temperature", "is_stored")).alias("latest"))
        .select("obs_date", *READING_KEY, "latest.*")
    )
    return _aggregate_daily(readings, F.bool_or(~F.col("is_stored")).alias("changed"))


def _get_readings_with_date(observations: DataFrame) -> DataFrame:
    return with_date(temperature_readings(observations, "weathercode", "is_day"))


def _detect_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    existing_versions = existing.select(
        *READING_KEY, F.struct(*_VERSION_COLUMNS).alias("before"), "change_kind"
    )
    in_initial_load = F.col("change_kind").isin("kept", "updated")
    return (
        incoming.join(existing_versions, list(READING_KEY), "left")
        .filter(
            F.col("before").isNull() | (F.struct(*_VERSION_COLUMNS) > F.col("before"))
        )
        .withColumn(
            "change_kind", F.when(in_initial_load, "updated").otherwise("inserted")
        )
    )


def _aggregate_daily(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    return readings.groupBy("location_id", "obs_date").agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.collect_list(F.struct("minute", "ingest_ts", "temperature")).alias("basis"),
        *extra_aggs,
    )
