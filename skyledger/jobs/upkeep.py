"""Archive maintenance: export, small-file compaction and backfill."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import floor_div
from skyledger.functions.measures import null_if_implausible
from skyledger.operators.messages import decode_observations
from skyledger.operators.readings import with_date, with_minute
from skyledger.operators.skew import repeat_rows
from skyledger.schemas import LOCATED_RECORD_SCHEMA, TABLE_SCHEMAS
from skyledger.sources import csv_archive
from skyledger.sources.stored_tables import KeyedTable, PartitionedTable
from skyledger.sources.tables import read_table, table_path
from skyledger.sources.workspace import materialize

_LOG = logging.getLogger(__name__)

# Characters the CSV writer trims from both ends of a string: everything up to and including space.
_TRIM_CHARACTERS = "".join(map(chr, range(ord(" ") + 1)))


def export_tables(spark: SparkSession, archive_path: str, data_dir: str) -> None:
    """Export a CSV archive's records, files and commit log as new tables in ``data_dir``."""
    records = csv_archive.read_archive(spark, archive_path, LOCATED_RECORD_SCHEMA)
    tables = {
        "observations": records.withColumnRenamed("timestamp", "ingest_ts"),
        "archive_files": csv_archive.list_files(spark, archive_path),
        "archive_commits": csv_archive.list_commits(spark, archive_path),
    }
    for name, df in tables.items():
        df.select(TABLE_SCHEMAS[name].names).write.parquet(table_path(data_dir, name))
    exported = read_table(spark, data_dir, "observations")
    if exported.dropna(subset="location_id").isEmpty() and not exported.isEmpty():
        _LOG.warning(
            "no record has a location, so reports will be empty; see --with-location"
        )


def compact(files: DataFrame, commits: DataFrame, path: str) -> DataFrame:
    """Rewrite all committed records as a table partitioned by ``obs_date``, and return it.

    Records without a valid time go to the null partition. The new table replaces any existing one
    at ``path``, but only after its row count is validated against the input line count.
    """
    lines = csv_archive.get_committed_lines(files, commits)
    records = with_date(with_minute(csv_archive.parse_lines(lines))).drop("minute")
    table = PartitionedTable(
        files.sparkSession, path, records.schema, partition_by="obs_date"
    )

    def validate_row_count(staged: DataFrame) -> None:
        read_count = lines.count()
        written_count = staged.count()
        if read_count != written_count:
            raise RuntimeError(f"read {read_count} records but wrote {written_count}")

    table.replace(records, validate_row_count)
    return table.read()


def summarise_date_partitions(compacted: DataFrame) -> DataFrame:
    """Return summary statistics for each date partition of a compacted archive."""
    temperature = null_if_implausible(F.col("temperature"))
    return compacted.groupBy("obs_date").agg(
        F.count("*").alias("records"),
        F.count_distinct("file_name").alias("source_files"),
        F.count_distinct("location_id").alias("locations"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
    )


def backfill(archive: KeyedTable, messages: DataFrame) -> DataFrame:
    """Append the topic records that are missing from the archive, and return the appended rows."""
    archive.write(find_missing_records(archive.read(), messages))
    return archive.last_write()


def find_missing_records(archived: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the multiset difference of the topic's records minus the archive's.

    Records have no id, so they are compared on all columns, normalised as the archive stores them.
    Unlike ``exceptAll``, this never builds all copies of a heavily duplicated record in one task.
    """
    normalised_time = F.nullif(F.btrim("raw_time", F.lit(_TRIM_CHARACTERS)), F.lit(""))
    published = materialize(
        decode_observations(messages).withColumn("raw_time", normalised_time)
    )

    # The archive has much more history than the topic, so shuffle only rows from hours present in
    # the topic. Hours are taken modulo about a century to bound the size of the broadcast.
    hour = F.zeroifnull(floor_div(F.col("ingest_ts"), 3600).bitwiseAND(2**20 - 1))
    topic_hours = published.select(hour.alias("hour")).distinct()
    overlap = archived.join(
        F.broadcast(topic_hours), hour == F.col("hour"), "left_semi"
    )
    count_diffs = (
        published.withColumn("copies", F.lit(1))
        .unionByName(overlap.withColumn("copies", F.lit(-1)))
        .groupBy(archived.columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(count_diffs, "copies")
