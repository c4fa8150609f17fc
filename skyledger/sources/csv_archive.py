"""Readers for the headerless CSV archive, whose commit log determines which files are valid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import LOCATED_RECORD_SCHEMA, RECORD_SCHEMA, TABLE_SCHEMAS
from skyledger.sources.files import StoragePath, to_glob_pattern

LARGE_FILE_BYTES = 32 << 20

# Directory where Spark's file sink logs the files of each committed batch.
_COMMIT_LOG_DIR = "_spark_metadata"

# Spark's parser ignores extra fields, but fails the job on a line with more than this many.
_MAX_FIELDS = 20_000
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"?)?[^,]*+'

# Matches a full record as written by the sink, where a quoted raw_time may contain newlines.
# Falls back to matching any single line.
_LINE_PATTERN = (
    r'(?s)(?:[^,"\n]*+,){4}"(?:[^"\\]++|\\.)*+"(?:,-?[0-9]*+)*+(?=\n)|[^\n]++'
)


def read_archive(
    spark: SparkSession, path: str, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Read the committed records from an archive directory.

    Pass the directory itself: with a glob such as ``*.csv`` Spark would bypass the commit log.
    """
    # Set lineSep explicitly: auto-detection can mistake a carriage return inside a value for it.
    return spark.read.schema(schema).csv(path, multiLine=True, lineSep="\n")


def last_batch_id(spark: SparkSession, path: str) -> int:
    """Return the ID of the latest batch a file sink committed to ``path``, or -1 if none."""
    return StoragePath(spark, f"{path}/{_COMMIT_LOG_DIR}").last_number()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return all CSV files in an archive, committed or not, as an ``archive_files`` table."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
    return reader.load(to_glob_pattern(path)).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


def list_commits(spark: SparkSession, path: str) -> DataFrame:
    """Return the commit log of an archive directory as an ``archive_commits`` table.

    Spark compacts old log entries, after which their ``batch_id`` is that of the compaction batch.
    """
    if last_batch_id(spark, path) < 0:
        return spark.createDataFrame([], TABLE_SCHEMAS["archive_commits"])
    # Use the RDD API because DataFrame readers skip all files in the commit log directory.
    log_rdd = spark.sparkContext._jsc.textFile(f"{path}/{_COMMIT_LOG_DIR}/[0-9]*").rdd()
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    lines = DataFrame(
        spark._jsparkSession.createDataset(log_rdd, encoder).toDF(), spark
    ).select(
        F.regexp_extract(F.input_file_name(), r"/([0-9]+)[^/]*$", 1)
        .cast("long")
        .alias("batch_id"),
        F.col("value").alias("line"),
    )
    return (
        lines.filter(F.col("line").startswith("{"))
        .withColumn("entry", F.from_json("line", "path string, size long"))
        .groupBy(F.substring_index("entry.path", "/", -1).alias("file_name"))
        .agg(
            F.min("batch_id").alias("batch_id"), F.min("entry.size").alias("size_bytes")
        )
    )


def get_committed_lines(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``line`` for each non-empty line of the committed files.

    A newline inside a quoted ``raw_time`` does not end a line. A backlog produces a few very large
    files, so only the lines of large files are rebalanced across partitions for parsing.
    """
    is_large = F.col("size_bytes") > LARGE_FILE_BYTES
    lines = _split_committed_files(files, commits.filter(~is_large))
    large_commits = commits.filter(is_large)
    return (
        lines
        if large_commits.isEmpty()
        else lines.union(_split_committed_files(files, large_commits).hint("rebalance"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed record. Missing, empty and unparsable fields become null."""
    line = F.col("line")
    truncated_line = F.regexp_extract(
        line, f"^(?:{_FIELD_PATTERN},?){{{len(LOCATED_RECORD_SCHEMA)}}}", 0
    )
    parsable_line = F.when(F.octet_length(line) < _MAX_FIELDS, line).otherwise(
        truncated_line
    )
    record = F.from_csv(parsable_line, LOCATED_RECORD_SCHEMA.simpleString())
    return lines.select("file_name", record.alias("record")).select(
        "file_name", "record.*"
    )


def _split_committed_files(files: DataFrame, commits: DataFrame) -> DataFrame:
    lines = F.explode(F.regexp_extract_all("csv_text", F.lit(_LINE_PATTERN), 0)).alias(
        "line"
    )
    committed_files = files.join(commits.select("file_name"), "file_name", "left_semi")
    return committed_files.select("file_name", lines)
