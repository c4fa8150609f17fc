"""Validity and threshold checks for numeric measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degrees Celsius, just beyond the extremes ever measured on Earth.
MIN_TEMPERATURE = -90.0
MAX_TEMPERATURE = 60.0


def is_plausible(temperature: Column) -> Column:
    """Return whether a temperature is in the plausible range. NaN and sentinels like -999 are not."""
    return temperature.between(MIN_TEMPERATURE, MAX_TEMPERATURE)


def null_if_implausible(temperature: Column) -> Column:
    """Replace an implausible temperature with null so that aggregates ignore it."""
    return F.when(is_plausible(temperature), temperature)


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def exceeds(value: Column, threshold: Column, decimals: int) -> Column:
    """Return whether a value exceeds a threshold when both are rounded to ``decimals`` places.

    Rounding keeps floating-point error from affecting the result. The unrounded comparison is
    logically redundant, but short-circuits the slow decimal arithmetic for most rows.
    """
    return (value > threshold) & (
        F.round(value, decimals) > F.round(threshold, decimals)
    )
