"""Long-term history: merge all copies of the data and apply retention to the archive."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import format_minute
from skyledger.functions.measures import null_if_implausible, is_finite, is_plausible
from skyledger.operators.readings import (
    READING_KEY,
    filter_valid_keys,
    with_date,
    with_minute,
)
from skyledger.sources.stored_tables import PartitionedTable

RETENTION_DAYS = 30

# Deduplication keeps the record that sorts highest by these columns, compared in order.
_VERSION_COLUMNS = ("ingest_ts", "temperature", "weathercode", "is_day")


def merge_latest_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest record for each reading, with the names of the sources that contain it."""
    tagged_dfs = [
        records.withColumnRenamed("timestamp", "ingest_ts").select(
            "location_id", "raw_time", *_VERSION_COLUMNS, F.lit(1 << bit).alias("found")
        )
        for bit, records in enumerate(sources.values())
    ]
    is_valid = is_finite(F.col("ingest_ts")) & is_plausible(F.col("temperature"))
    names = [
        F.when(F.bit_get("found", F.lit(bit)) == 1, name)
        for bit, name in enumerate(sources)
    ]
    return (
        filter_valid_keys(reduce(DataFrame.union, tagged_dfs).filter(is_valid))
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.struct(*_VERSION_COLUMNS)).alias("latest"),
            F.bit_or("found").alias("found"),
        )
        .select(
            "location_id",
            format_minute(F.col("minute")).alias("raw_time"),
            "latest.*",
            F.concat_ws(",", *names).alias("sources"),
        )
    )


class TieredArchive:
    """Date-partitioned archive: recent and undated rows stay raw, older ones are rolled up daily."""

    def __init__(self, observations: DataFrame, path: str):
        """Open the archive at ``path``, initialising it from ``observations`` if it is missing."""
        spark = observations.sparkSession
        rows = with_date(with_minute(observations)).drop("minute")
        self.raw = PartitionedTable(
            spark, f"{path}/raw", rows.schema, partition_by="obs_date"
        )
        schema = _aggregate_daily(rows).schema
        self.summary = PartitionedTable(
            spark, f"{path}/summary", schema, partition_by="obs_date"
        )
        if not self.raw.exists():
            self.raw.replace_partitions(rows)

    def expire(self, as_of: date, retention_days: int = RETENTION_DAYS) -> None:
        """Summarise expired partitions, validate the row counts, then drop the raw rows.

        No other partition is read or written. If a run fails between the write and the drop, the
        next run recovers by rewriting the same summaries.
        """
        cutoff_date = (as_of - timedelta(days=retention_days)).isoformat()
        expired_dates = {
            day for day in self.raw.partition_values() if day < cutoff_date
        }
        if not expired_dates:
            return
        expired = self.raw.read(only=expired_dates.__contains__)

        def validate_row_count(staged: DataFrame) -> None:
            expected = expired.count()
            actual = staged.select(F.sum("records")).first()[0]
            if expected != actual:
                raise RuntimeError(
                    f"{expected} rows are due, but their summaries count {actual}"
                )

        self.summary.replace_partitions(_aggregate_daily(expired), validate_row_count)
        self.raw.drop_partitions(expired_dates)

    def describe(self) -> DataFrame:
        """Return statistics for each location and date, labelled with their storage ``tier``."""
        raw_dates = self.raw.partition_values()
        tiers = {
            "raw": _aggregate_daily(self.raw.read()),
            "summary": self.summary.read(only=lambda day: day not in raw_dates),
        }
        key_cols = self.summary.schema.names[:2]
        metric_cols = self.summary.schema.names[2:]
        tier_dfs = [
            df.select(*key_cols, F.lit(tier).alias("tier"), *metric_cols)
            for tier, df in tiers.items()
        ]
        return reduce(DataFrame.union, tier_dfs)


def _aggregate_daily(df: DataFrame) -> DataFrame:
    temperature = null_if_implausible(F.col("temperature"))
    return df.groupBy("location_id", "obs_date").agg(
        F.count("*").alias("records"),
        F.count(temperature).alias("measured"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        F.avg(temperature).alias("mean_temperature"),
    )
