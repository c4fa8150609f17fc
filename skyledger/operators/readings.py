"""Deduplicate archive rows into readings.

A *reading* is what one location reported for one wall-clock minute. The archive has one row per
poll, and several polls may repeat or revise the same reading. These functions keep the latest
version of each. They aggregate before the shuffle, so a location yields at most 1,440 rows per
day regardless of polling frequency.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    minute_to_date,
    minute_to_timestamp,
    parse_wall_clock_minute,
)
from skyledger.functions.logic import is_not_true
from skyledger.functions.measures import is_finite, is_plausible
from skyledger.operators.codes import join_weather_codes
from skyledger.operators.frames import with_fields

READING_KEY = ("location_id", "minute")


def with_minute(df: DataFrame) -> DataFrame:
    """Add the wall-clock ``minute`` of ``raw_time``, or null if it is malformed or invalid."""
    return with_fields(
        df, F.struct(parse_wall_clock_minute(F.col("raw_time")).alias("minute"))
    )


def filter_valid_times(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``raw_time``, and add ``minute``."""
    return with_minute(df).filter(F.col("minute").isNotNull())


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``location_id`` and a valid ``raw_time``, and add ``minute``."""
    return filter_valid_times(df.filter(F.col("location_id").isNotNull()))


def get_latest_versions(df: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest row per reading. Ties go to the greatest ``value_columns``, in order."""
    return (
        filter_valid_keys(df.filter(is_finite(F.col("ingest_ts"))))
        .groupBy(*READING_KEY)
        .agg(F.max(F.struct("ingest_ts", *value_columns)).alias("latest"))
        .select(*READING_KEY, "latest.*")
    )


def temperature_readings(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest plausible temperature for each reading.

    The result has ``location_id``, ``minute``, ``ingest_ts``, ``temperature`` and any
    ``extra_columns``.
    """
    plausible_df = observations.filter(is_plausible(F.col("temperature")))
    return get_latest_versions(plausible_df, "temperature", *extra_columns)


def condition_readings(observations: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Return readings with a known weather code, enriched from the code lookup table."""
    matched_df = join_weather_codes(observations, weather_codes, "left_semi")
    return join_weather_codes(
        get_latest_versions(matched_df, "weathercode"), weather_codes
    )


def with_date(readings: DataFrame) -> DataFrame:
    """Add ``obs_date``, the wall-clock date."""
    return readings.withColumn("obs_date", minute_to_date(F.col("minute")))


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the reading count and min, max and mean temperature per location and date."""
    return (
        with_date(readings)
        .groupBy("location_id", "obs_date")
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("mean_temperature"),
        )
    )


def summarise_poll_history(observations: DataFrame) -> DataFrame:
    """Return each reading's latest values (unvalidated), poll counts and ``revised`` flag."""
    version = F.struct("ingest_ts", "temperature", "weathercode", "is_day")
    poll_stats = (
        filter_valid_keys(observations.filter(is_finite(F.col("ingest_ts"))))
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("ingest_ts").alias("polls"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max(version).alias("latest"),
            (~F.min("temperature").eqNullSafe(F.max("temperature"))).alias("revised"),
        )
    )
    return poll_stats.select(
        "location_id",
        minute_to_timestamp(F.col("minute")).alias("observed_at"),
        "records",
        "polls",
        "first_ingest_ts",
        F.col("latest.ingest_ts").alias("last_ingest_ts"),
        "latest.temperature",
        "latest.weathercode",
        "latest.is_day",
        "revised",
    )


def get_invalid_rows(observations: DataFrame) -> DataFrame:
    """Return archive rows with an invalid reading key or ``ingest_ts``, each with a ``reason``."""
    reason = (
        F.when(F.col("location_id").isNull(), "no_location")
        .when(is_not_true(is_finite(F.col("ingest_ts"))), "bad_clock")
        .when(parse_wall_clock_minute(F.col("raw_time")).isNull(), "bad_time")
    )
    return observations.withColumn("reason", reason).filter(F.col("reason").isNotNull())
