"""Joins against the weather code lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_weather_codes(
    df: DataFrame, weather_codes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the weather code lookup table on ``weathercode``.

    Codes have two digits, so the table has at most 100 rows regardless of data volume. It is
    broadcast because shuffling by code would skew most rows into a few tasks.
    """
    return df.join(F.broadcast(weather_codes), "weathercode", how)
