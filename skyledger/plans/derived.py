"""Plans that maintain derived tables of readings, where revisions replace earlier versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import format_minute
from skyledger.jobs import derived_tables, history
from skyledger.operators.messages import decode
from skyledger.operators.readings import summarise_poll_history, get_invalid_rows
from skyledger.operators.replies import classify_responses, is_accepted
from skyledger.plans import inputs
from skyledger.sources.csv_archive import get_committed_lines, parse_lines
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import materialise, resolve_work_dir

# Default reference date for computing the retention cutoff.
EXPIRE_AS_OF = "2025-07-15"


def collapse_repeated_polls(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one row per archived reading with its poll history, and quarantine invalid rows."""
    run_dir = resolve_work_dir(spark, work_dir)
    observations = read_table(spark, data_dir, "observations")
    get_invalid_rows(observations).write.parquet(f"{run_dir}/unusable")
    return materialise(summarise_poll_history(observations), f"{run_dir}/readings")


def upsert_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load a keyed table of readings from the archive, then upsert the topic's messages."""
    run_dir = resolve_work_dir(spark, work_dir)
    observations = read_table(spark, data_dir, "observations")
    table = derived_tables.load_readings(observations, f"{run_dir}/table")
    messages = inputs.open_weather_topic(spark, data_dir).stream()
    merged = derived_tables.merge_readings(
        messages, table, f"{run_dir}/checkpoint"
    ).drain()
    formatted = merged.withColumn("minute", format_minute(F.col("minute")))
    return formatted.withColumnRenamed("minute", "raw_time").drop("obs_date")


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarise the archive by day, then merge the topic's new, late and revised readings."""
    run_dir = resolve_work_dir(spark, work_dir)
    observations = read_table(spark, data_dir, "observations")
    table = derived_tables.load_daily_summary(observations, f"{run_dir}/table")
    messages = inputs.open_weather_topic(spark, data_dir).stream()
    return derived_tables.refresh_daily_summary(
        table, messages, f"{run_dir}/checkpoint"
    ).drain()


def consolidate_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge readings from the CSV files, archive, topic and fetch log into one history table."""
    archive_tables = inputs.read_tables(
        spark, data_dir, "archive_files", "archive_commits"
    )
    sources = {
        "csv": parse_lines(get_committed_lines(*archive_tables)),
        "archive": read_table(spark, data_dir, "observations"),
        "topic": decode(inputs.open_weather_topic(spark, data_dir).read()),
        "log": classify_responses(read_table(spark, data_dir, "responses")).filter(
            is_accepted()
        ),
    }
    return materialise(
        history.merge_latest_records(sources),
        f"{resolve_work_dir(spark, work_dir)}/history",
    )


def expire_old_observations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: str = EXPIRE_AS_OF,
) -> DataFrame:
    """Roll up rows older than 30 days into daily summaries in a stored copy of the archive."""
    observations = read_table(spark, data_dir, "observations")
    archive = history.TieredArchive(observations, resolve_work_dir(spark, work_dir))
    archive.expire(date.fromisoformat(as_of))
    return archive.describe()
