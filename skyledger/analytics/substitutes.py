"""Impute temperatures for a location's missed scheduled runs from its neighbours' readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    WALL_CLOCK_OFFSET_MINUTES,
    format_minute,
)
from skyledger.operators.readings import READING_KEY
from skyledger.operators.sequences import with_adjacent
from skyledger.sources.workspace import materialize

# Runs are scheduled at 08:00 and 20:00 UTC.
RUN_INTERVAL_MINUTES = 12 * HOUR
FIRST_RUN_MINUTE = 8 * HOUR + WALL_CLOCK_OFFSET_MINUTES

# A location with no readings for longer than this is assumed to have been off the schedule.
MAX_GAP_MINUTES = 7 * DAY
NUM_DONORS = 3


def impute_missing_readings(readings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return an imputed ``temperature`` or a ``reason`` per missed run in gaps of up to a week.

    Each of the location's ``neighbours`` that did report contributes its temperature, adjusted by
    the mean difference between the two over the runs that both reported; ``donors`` counts the
    contributors. Unlike linear interpolation, this captures weather changes within the gap. The
    reasons for having no estimate are ``no_neighbour`` (the location has no known position, or no
    other location does), ``no_shared_run`` and ``neighbours_silent``.
    """
    is_scheduled = (
        F.pmod(F.col("minute") - FIRST_RUN_MINUTE, F.lit(RUN_INTERVAL_MINUTES)) == 0
    )
    scheduled_readings = materialize(
        readings.filter(is_scheduled).select(*READING_KEY, "temperature")
    )
    missed_runs = materialize(_find_missed_runs(scheduled_readings))
    donor_readings = scheduled_readings.withColumnsRenamed(
        {"location_id": "neighbour_id", "temperature": "offered"}
    )

    # The join key includes the minute, which spreads a heavily used donor's rows across tasks.
    offsets = (
        neighbours.join(missed_runs, "location_id", "left_semi")
        .join(scheduled_readings, "location_id")
        .join(donor_readings, ["neighbour_id", "minute"], "left")
        .groupBy("location_id", "neighbour_id")
        .agg(F.avg(F.col("temperature") - F.col("offered")).alias("shift"))
    )
    estimate = F.col("offered") + F.col("shift")
    reason = (
        F.when(F.count("neighbour_id") == 0, "no_neighbour")
        .when(F.count("shift") == 0, "no_shared_run")
        .when(F.count(estimate) == 0, "neighbours_silent")
    )
    return (
        missed_runs.join(offsets, "location_id", "left")
        .join(donor_readings, ["neighbour_id", "minute"], "left")
        .groupBy("location_id", format_minute(F.col("minute")).alias("raw_time"))
        .agg(
            F.avg(estimate).alias("temperature"),
            F.count(estimate).alias("donors"),
            reason.alias("reason"),
        )
    )


def _find_missed_runs(readings: DataFrame) -> DataFrame:
    gap_start = F.col("minute") + RUN_INTERVAL_MINUTES
    gap_end = F.col("next.minute") - RUN_INTERVAL_MINUTES
    missed_minute = F.explode(
        F.sequence(gap_start, gap_end, F.lit(RUN_INTERVAL_MINUTES))
    ).alias("minute")
    return (
        with_adjacent(readings, MAX_GAP_MINUTES)
        .filter(gap_start <= gap_end)
        .select("location_id", missed_minute)
    )
