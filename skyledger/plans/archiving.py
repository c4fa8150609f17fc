"""Plans that write, read and maintain the CSV archive."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import upkeep
from skyledger.jobs.archive import ArchiveSettings, catch_up, replay_fetch_log
from skyledger.operators.messages import decode_leniently
from skyledger.plans import inputs
from skyledger.sources.csv_archive import get_committed_lines, parse_lines
from skyledger.sources.stored_tables import KeyedTable
from skyledger.sources.tables import read_table
from skyledger.sources.topics import DEFAULT_TOPIC
from skyledger.sources.workspace import resolve_work_dir

_MAX_CONCURRENT_TOPICS = 4


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the retained messages of all topics, keeping their broker metadata for tracing."""
    metadata_columns = ("topic", "msg_partition", "msg_offset", "appended_at")
    return decode_leniently(
        read_table(spark, data_dir, "messages"), keep=metadata_columns
    )


def archive_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the archive job until it has caught up with the topic, and return the archive."""
    run_dir = resolve_work_dir(spark, work_dir)
    return catch_up(
        spark, ArchiveSettings.under(run_dir, inputs.broker(data_dir), strict=True)
    )


def archive_topics_bounded(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive each broker topic to its own directory, in time-limited runs."""
    run_dir = resolve_work_dir(spark, work_dir)
    topic_rows = (
        read_table(spark, data_dir, "messages").select("topic").distinct().collect()
    )
    topics = sorted(row.topic for row in topic_rows) or [DEFAULT_TOPIC]

    def run_archive_job(topic: str) -> DataFrame:
        settings = ArchiveSettings.under(
            run_dir, inputs.broker(data_dir), topic, strict=True
        )
        records = catch_up(spark, settings)
        return records.select(F.lit(topic).alias("topic"), "*")

    with ThreadPoolExecutor(_MAX_CONCURRENT_TOPICS) as pool:
        return reduce(DataFrame.unionByName, pool.map(run_archive_job, topics))


def ingest_to_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay logged responses through the ingest and archive jobs, keeping the location id."""
    run_dir = resolve_work_dir(spark, work_dir)
    settings = ArchiveSettings.under(
        run_dir, f"{run_dir}/broker", with_location=True, console=False, strict=True
    )
    return replay_fetch_log(
        read_table(spark, data_dir, "responses"), settings, f"{run_dir}/ingest"
    )


def read_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV archive's committed files as typed records."""
    archive_tables = inputs.read_tables(
        spark, data_dir, "archive_files", "archive_commits"
    )
    return parse_lines(get_committed_lines(*archive_tables))


def compact_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact small archive files into a date-partitioned table, and summarise each partition."""
    archive_tables = inputs.read_tables(
        spark, data_dir, "archive_files", "archive_commits"
    )
    return upkeep.summarise_date_partitions(
        upkeep.compact(*archive_tables, f"{resolve_work_dir(spark, work_dir)}/table")
    )


def backfill_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missing messages into a copy of the archive after a checkpoint is lost."""
    observations = read_table(spark, data_dir, "observations")
    archive_copy = KeyedTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/archive", observations.schema
    )
    if not archive_copy.exists():
        archive_copy.write(observations)
    return upkeep.backfill(
        archive_copy, inputs.open_weather_topic(spark, data_dir).read()
    )
