"""Data quality checks on the archive: missed runs, invalid values and implausible temperatures."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    is_ingest_time_consistent,
    floor_div,
    format_minute,
)
from skyledger.functions.logic import any_of
from skyledger.functions.measures import exceeds, is_plausible
from skyledger.operators.codes import join_weather_codes
from skyledger.operators.frames import with_fields
from skyledger.operators.readings import with_minute
from skyledger.operators.sequences import collapse_runs, reading_slab, with_adjacent
from skyledger.operators.skew import salted_join
from skyledger.schemas import TABLE_SCHEMAS

MIN_STUCK_READINGS = 4
MIN_STUCK_MINUTES = DAY

SPIKE_THRESHOLD_DEGREES = 8
MAX_SPIKE_GAP_MINUTES = 12 * HOUR

NUM_NEIGHBOURS = 8
NEIGHBOUR_RADIUS_METRES = 25_000
MIN_REPORTING_NEIGHBOURS = 3
MAX_DEGREES_FROM_NEIGHBOURS = 8
_TYPICAL_WEEKS = 50


@dataclass(frozen=True)
class Schedule:
    """A fixed-interval schedule. A run is served by a poll within ``grace`` after its due time."""

    first_due: datetime
    last_due: datetime
    every: timedelta = timedelta(hours=12)
    grace: timedelta = timedelta(minutes=15)

    @classmethod
    def twice_daily(cls, start_date: str, end_date: str) -> "Schedule":
        """Create a schedule with runs at 08:00 and 20:00 UTC between two ISO dates, inclusive."""
        return cls(
            datetime.fromisoformat(start_date).replace(hour=8, tzinfo=UTC),
            datetime.fromisoformat(end_date).replace(hour=20, tzinfo=UTC),
        )

    @property
    def runs(self) -> int:
        return (self.last_due - self.first_due) // self.every + 1


def missed_runs(
    locations: DataFrame, observations: DataFrame, schedule: Schedule
) -> DataFrame:
    """Count served runs, missed runs and the longest streak of misses per listed location."""
    start = int(schedule.first_due.timestamp())
    period = int(schedule.every.total_seconds())
    ingest_ts = F.col("ingest_ts")
    # Collecting run numbers bounds each set by the schedule length, regardless of poll frequency.
    served_runs = (
        observations.filter(
            (ingest_ts >= start) & (ingest_ts < start + schedule.runs * period)
        )
        .filter((ingest_ts - start) % period < schedule.grace.total_seconds())
        .groupBy("location_id")
        .agg(
            F.sort_array(
                F.collect_set(floor_div(F.floor(ingest_ts) - start, period))
            ).alias("runs")
        )
    )
    runs = F.coalesce("runs", F.array())
    miss_streaks = F.zip_with(
        F.array_prepend(runs, -1),
        F.concat(runs, F.lit([schedule.runs])),
        lambda previous_run, next_run: next_run - previous_run - 1,
    )
    return locations.join(served_runs, "location_id", "left").select(
        "location_id",
        F.size(runs).cast("long").alias("served"),
        (schedule.runs - F.size(runs)).cast("long").alias("missed"),
        F.array_max(miss_streaks).alias("longest_miss"),
        F.timestamp_seconds(start + F.array_max(runs) * period).alias("last_served_at"),
    )


def count_row_errors(
    observations: DataFrame, locations: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Count archive rows and each type of validation error per location, including null ids."""
    columns = TABLE_SCHEMAS["observations"].names
    known_codes = weather_codes.select("weathercode", F.lit(True).alias("known_code"))
    distinct_rows = join_weather_codes(
        with_minute(observations.groupBy(columns).count()), known_codes, "left"
    )
    has_time = F.col("minute").isNotNull()
    # Maps each error type to the condition a valid row must satisfy. A null counts as a failure.
    checks = {
        "blank": any_of(
            F.col(name).isNotNull() for name in columns if name != "location_id"
        ),
        "bad_temperature": is_plausible(F.col("temperature")),
        "bad_code": F.col("known_code"),
        "bad_is_day": F.col("is_day").isin(0, 1),
        "bad_time": has_time,
        "clock_mismatch": ~has_time
        | is_ingest_time_consistent(F.col("ingest_ts"), F.col("minute")),
    }
    row_count = F.col("count")
    error_counts = distinct_rows.groupBy("location_id").agg(
        F.sum(row_count).alias("records"),
        F.sum(row_count - 1).alias("repeats"),
        *[
            F.sum(F.when(is_valid, 0).otherwise(row_count)).alias(name)
            for name, is_valid in checks.items()
        ],
    )
    known_locations = locations.select("location_id", F.lit(True).alias("listed"))
    return error_counts.join(known_locations, "location_id", "left").select(
        "location_id",
        F.col("listed").isNotNull().alias("listed"),
        "records",
        "repeats",
        *checks,
    )


def detect_stuck_temperatures(readings: DataFrame) -> DataFrame:
    """Find runs of constant temperature spanning at least four readings and at least one day."""
    runs = collapse_runs(
        readings,
        position=F.col("minute"),
        slab=reading_slab(),
        label=F.col("temperature"),
        keep=(F.col("length") >= MIN_STUCK_READINGS)
        & (F.col("last") - F.col("first") >= MIN_STUCK_MINUTES),
    )
    return runs.select(
        "location_id",
        format_minute(F.col("first")).alias("first_time"),
        format_minute(F.col("last")).alias("last_time"),
        F.col("length").alias("readings"),
        F.col("label").alias("temperature"),
    )


def detect_spikes(readings: DataFrame) -> DataFrame:
    """Find readings above, or below, both adjacent readings by more than a threshold.

    The threshold is 8 degrees plus one degree per hour between the readings.
    """

    def get_jump_direction(side: str) -> Column:
        """Return 1 for a jump up from the ``side`` reading, -1 for a jump down, otherwise null."""
        delta = F.col("temperature") - F.col(f"{side}.temperature")
        gap_hours = F.abs(F.col("minute") - F.col(f"{side}.minute")) / HOUR
        return F.when(
            exceeds(F.abs(delta), SPIKE_THRESHOLD_DEGREES + gap_hours, decimals=2),
            F.signum(delta),
        )

    return (
        with_adjacent(readings, MAX_SPIKE_GAP_MINUTES)
        .filter(get_jump_direction("previous") == get_jump_direction("next"))
        .select(
            "location_id",
            format_minute(F.col("minute")).alias("raw_time"),
            "temperature",
            F.col("previous.temperature").alias("previous_temperature"),
            F.col("next.temperature").alias("next_temperature"),
        )
    )


def detect_spatial_outliers(readings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Find readings more than 8 degrees from the median of nearby locations for the same minute.

    Readings are shuffled as one map per location and week rather than as individual rows. A map has
    at most one entry per minute, and each location joins at most eight maps per week. Co-located
    locations share the same few neighbours, so the join is salted to spread those hot keys.
    """
    weekly_series = readings.groupBy(
        "location_id", floor_div(F.col("minute"), 7 * DAY).alias("week")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("minute", "temperature"))).alias(
            "series"
        )
    )
    neighbour_series = weekly_series.withColumnRenamed("location_id", "neighbour_id")
    joined = salted_join(
        neighbours,
        neighbour_series,
        ["neighbour_id"],
        F.col("location_id"),
        fan_out=_TYPICAL_WEEKS,
    )
    grouped_neighbours = joined.groupBy("location_id", "week").agg(
        F.collect_list("series").alias("around")
    )

    neighbour_temps = [
        F.get("around", index)[F.col("minute")] for index in range(NUM_NEIGHBOURS)
    ]
    sorted_temps = F.sort_array(F.array(*neighbour_temps), asc=False).alias("others")
    with_neighbours = weekly_series.join(
        grouped_neighbours, ["location_id", "week"]
    ).select(
        "location_id", "around", F.explode("series").alias("minute", "temperature")
    )
    # Neighbours without a reading are nulls, which sort to the end.
    neighbour_count = sum(
        F.col("others")[index].isNotNull().cast("int")
        for index in range(NUM_NEIGHBOURS)
    )
    middle_values = [
        F.get("others", F.shiftright(F.col("neighbours") - offset, 1))
        for offset in (0, 1)
    ]
    deviation = F.abs(F.col("temperature") - F.col("neighbour_median"))
    return (
        with_fields(with_neighbours, F.struct(sorted_temps))
        .withColumn("neighbours", neighbour_count)
        .filter(F.col("neighbours") >= MIN_REPORTING_NEIGHBOURS)
        .select(
            "location_id",
            format_minute(F.col("minute")).alias("raw_time"),
            "temperature",
            "neighbours",
            ((middle_values[0] + middle_values[1]) / 2).alias("neighbour_median"),
        )
        .filter(exceeds(deviation, F.lit(MAX_DEGREES_FROM_NEIGHBOURS), decimals=2))
    )
