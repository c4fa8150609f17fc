"""Readers for a data directory's tables, each a file or directory named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.files import to_glob_pattern


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a batch DataFrame."""
    return spark.read.schema(schema).options(**(options or {})).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .options(**(options or {}))
        .parquet(to_glob_pattern(path))
    )
