"""Least-squares fit of a linear trend and a daily temperature cycle for each location."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    floor_div,
    minute_to_hour,
    minute_to_epoch_seconds,
)
from skyledger.operators.skew import repartition_by_size

MAX_SECONDS_FROM_INGEST = 48 * 3600
MIN_READINGS = 30
MIN_HOURS_OF_DAY = 8
MIN_DATES = 7

_TERMS = ("days", "cos", "sin")
_VARIABLES = (*_TERMS, "temperature")


def fit_daily_cycles(readings: DataFrame, origin_minute: int) -> DataFrame:
    """Fit ``base + trend * d + a cos(2 pi d) + b sin(2 pi d)``, with d in days from the origin.

    A single aggregation computes each location's means and covariances, and the three normal
    equations are then solved in closed form. Readings (at most 1,440 per location and day) are
    shuffled first, because partial aggregates would have as many rows and be ten times as wide.
    """
    minute = F.col("minute")
    phase = F.pmod(minute - origin_minute, F.lit(DAY)) * (2 * math.pi / DAY)
    terms = {
        "days": (minute - origin_minute) / DAY,
        "cos": F.cos(phase),
        "sin": F.sin(phase),
    }
    hour_bitmask = F.bit_or(F.pow(2, minute_to_hour(minute)).cast("int"))
    variable_pairs = combinations_with_replacement(_VARIABLES, 2)
    ingest_lag = F.abs(F.col("ingest_ts") - minute_to_epoch_seconds(minute))
    moments = (
        repartition_by_size(
            readings.filter(ingest_lag <= MAX_SECONDS_FROM_INGEST), "location_id"
        )
        .withColumns(terms)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("readings"),
            F.bit_count(hour_bitmask).alias("hours"),
            F.count_distinct(floor_div(minute, DAY)).alias("dates"),
            *[F.avg(name).alias(name) for name in _VARIABLES],
            *[
                F.covar_pop(*pair).alias(_covariance_column_name(*pair))
                for pair in variable_pairs
            ],
        )
        .filter(F.col("readings") >= MIN_READINGS)
        .filter((F.col("hours") >= MIN_HOURS_OF_DAY) & (F.col("dates") >= MIN_DATES))
    )

    # Cramer's rule: replace each term's column with the temperature column in turn.
    slopes = {
        f"per_{term}": _covariance_determinant(
            ["temperature" if name == term else name for name in _TERMS]
        )
        / F.col("determinant")
        for term in _TERMS
    }
    mean_contribution = sum(F.col(f"per_{term}") * F.col(term) for term in _TERMS)
    explained_variance = sum(
        F.col(f"per_{t}") * F.col(_covariance_column_name(t, "temperature"))
        for t in _TERMS
    )
    residual_variance = (
        F.col(_covariance_column_name("temperature", "temperature"))
        - explained_variance
    )
    return (
        moments.withColumn("determinant", _covariance_determinant(_TERMS))
        .withColumns(slopes)
        .select(
            "location_id",
            "readings",
            (F.col("temperature") - mean_contribution).alias("base"),
            F.col("per_days").alias("trend_per_day"),
            F.hypot("per_cos", "per_sin").alias("amplitude"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
        )
    )


def _covariance_column_name(first: str, second: str) -> str:
    return "_by_".join(sorted([first, second]))


def _covariance_determinant(columns: list[str] | tuple[str, ...]) -> Column:
    """Return the determinant of the 3x3 covariance matrix between the terms and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(_covariance_column_name(term, name)) for name in columns]
        for term in _TERMS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
