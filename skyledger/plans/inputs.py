"""Shared loaders for the inputs that plans read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.locations import get_valid_coordinates
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.readings import condition_readings, temperature_readings
from skyledger.sources.files import StoragePath
from skyledger.sources.tables import read_table, table_path
from skyledger.sources.topics import Topic, open_topic
from skyledger.sources.workspace import materialise_if_absent

# Must cover the largest neighbour count that any plan requests.
_STORED_NEIGHBOURS = 8


def broker(data_dir: str) -> str:
    """Return the path of the ``messages`` table for use as a broker address."""
    return table_path(data_dir, "messages")


def open_weather_topic(spark: SparkSession, data_dir: str) -> Topic:
    return open_topic(spark, broker(data_dir))


def readings(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return temperature_readings(read_table(spark, data_dir, "observations"), *extra)


def conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_readings(
        *read_tables(spark, data_dir, "observations", "weather_codes")
    )


def load_or_compute_neighbours(
    spark: SparkSession,
    data_dir: str,
    cache_path: str | None,
    num_neighbours: int,
    max_metres: int | None = None,
) -> DataFrame:
    """Return the nearest neighbours of each location.

    ``cache_path`` points to a table shared between plans, which is computed on first use. Use a
    new path when the locations change.
    """
    locations = get_valid_coordinates(read_table(spark, data_dir, "locations"))
    if not cache_path:
        return nearest_neighbours(locations, num_neighbours, max_metres)
    if not (StoragePath(spark, cache_path) / "_SUCCESS").exists():
        materialise_if_absent(
            nearest_neighbours(locations, _STORED_NEIGHBOURS), cache_path
        )
    neighbours = spark.read.parquet(cache_path).filter(
        F.col("ranking") <= num_neighbours
    )
    return (
        neighbours
        if max_metres is None
        else neighbours.filter(F.col("distance_m") <= max_metres)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]
