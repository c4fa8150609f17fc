"""Per-location time series reports on readings (see :mod:`skyledger.operators.readings`).

Window partitions are bounded: one row per day when partitioned by location, and at most 60 per
day when partitioned by location and hour of day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    floor_div,
    minute_to_hour,
    format_minute,
)
from skyledger.functions.measures import exceeds
from skyledger.operators.readings import daily_temperatures, with_date
from skyledger.operators.sequences import collapse_runs, reading_slab, with_adjacent
from skyledger.operators.skew import Measure

MAX_INTERPOLATION_GAP_MINUTES = 12 * HOUR
MAX_SPELL_GAP_MINUTES = 13 * HOUR

BASELINE_DAYS = 14
MIN_BASELINE_READINGS = 7
MIN_BASELINE_STDDEV = 0.5
ANOMALY_Z_SCORE_THRESHOLD = 3

MIN_FROST_DAYS = 3
HEATING_BASE_TEMPERATURE = 18.0
GROWING_BASE_TEMPERATURE = 10.0


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute daily temperature extremes and means per location. Requires an ``is_day`` column."""
    temperature = F.col("temperature")
    warmest_minute = F.min(F.struct(-temperature, "minute"))["minute"]
    return (
        with_date(readings)
        .groupBy("location_id", "obs_date")
        .agg(
            F.count("*").alias("readings"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(temperature).alias("mean_temperature"),
            format_minute(warmest_minute).alias("warmest_time"),
            F.avg(F.when(F.col("is_day") == 1, temperature)).alias("day_mean"),
            F.avg(F.when(F.col("is_day") == 0, temperature)).alias("night_mean"),
        )
    )


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample temperatures hourly, interpolating linearly across gaps of up to 12 hours."""
    minute, hour = F.col("minute"), F.col("hour")
    first_hour = minute + F.pmod(-minute, F.lit(HOUR))
    interval_end = F.coalesce(F.col("next.minute") - 1, minute)
    fraction = (hour - minute) / (F.col("next.minute") - minute)
    temperature_delta = (F.col("next.temperature") - F.col("temperature")) * fraction
    return (
        with_adjacent(readings, MAX_INTERPOLATION_GAP_MINUTES)
        .filter(first_hour <= interval_end)
        .withColumn(
            "hour", F.explode(F.sequence(first_hour, interval_end, F.lit(HOUR)))
        )
        .select(
            "location_id",
            format_minute(hour).alias("local_hour"),
            (F.col("temperature") + F.zeroifnull(temperature_delta)).alias(
                "temperature"
            ),
            (hour != minute).alias("interpolated"),
        )
    )


def find_condition_spells(conditions: DataFrame) -> DataFrame:
    """Find runs of one condition group, with the next group unless a data gap separates them."""
    spells = collapse_runs(
        conditions,
        position=F.col("minute"),
        slab=reading_slab(),
        label=F.col("condition_group"),
        measures={"max_severity": Measure(F.col("severity"), F.max)},
        max_gap=MAX_SPELL_GAP_MINUTES,
    )
    is_next_contiguous = F.col("next.first") - F.col("last") <= MAX_SPELL_GAP_MINUTES
    return spells.select(
        "location_id",
        format_minute(F.col("first")).alias("first_time"),
        format_minute(F.col("last")).alias("last_time"),
        F.col("label").alias("condition_group"),
        F.col("length").alias("readings"),
        "max_severity",
        F.when(is_next_contiguous, F.col("next.label")).alias("next_group"),
    )


def detect_rolling_anomalies(readings: DataFrame) -> DataFrame:
    """Find readings more than three standard deviations from their rolling baseline.

    The baseline covers the same location and hour of day over the previous 14 days.
    """
    minute = F.col("minute")
    baseline_window = (
        Window.partitionBy("location_id", minute_to_hour(minute))
        .orderBy(floor_div(minute, DAY))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    stddev = F.greatest("baseline_spread", F.lit(MIN_BASELINE_STDDEV))
    return (
        readings.withColumns(
            {
                "baseline_count": F.count("*").over(baseline_window),
                "baseline_mean": F.avg("temperature").over(baseline_window),
                "baseline_spread": F.stddev_samp("temperature").over(baseline_window),
            }
        )
        .filter(F.col("baseline_count") >= MIN_BASELINE_READINGS)
        .select(
            "location_id",
            format_minute(minute).alias("raw_time"),
            "temperature",
            "baseline_count",
            "baseline_mean",
            ((F.col("temperature") - F.col("baseline_mean")) / stddev).alias("score"),
        )
        .filter(exceeds(F.abs("score"), F.lit(ANOMALY_Z_SCORE_THRESHOLD), decimals=6))
    )


def find_frost_spells(readings: DataFrame) -> DataFrame:
    """Find runs of at least three consecutive dates with a reading below freezing."""
    date_window = Window.partitionBy("location_id").orderBy("obs_date")
    # Gaps and islands: date minus row number is constant across consecutive dates.
    spell_id = F.unix_date("obs_date") - F.row_number().over(date_window)
    coldest_day = F.min(F.struct("min_temperature", "obs_date"))
    return (
        daily_temperatures(readings.filter(F.col("temperature") < 0))
        .withColumn("spell", spell_id)
        .groupBy("location_id", "spell")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").cast("int").alias("frost_days"),
            coldest_day["min_temperature"].alias("min_temperature"),
            coldest_day["obs_date"].alias("coldest_date"),
        )
        .filter(F.col("frost_days") >= MIN_FROST_DAYS)
        .drop("spell")
    )


def compute_degree_days(readings: DataFrame) -> DataFrame:
    """Compute daily and cumulative heating and growing degree days.

    Days with fewer than two readings are excluded.
    """
    midpoint = (F.col("min_temperature") + F.col("max_temperature")) / 2
    degree_days = (
        daily_temperatures(readings)
        .filter(F.col("readings") >= 2)
        .select(
            "location_id",
            "obs_date",
            F.greatest(HEATING_BASE_TEMPERATURE - midpoint, F.lit(0.0)).alias(
                "heating"
            ),
            F.greatest(midpoint - GROWING_BASE_TEMPERATURE, F.lit(0.0)).alias(
                "growing"
            ),
        )
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("obs_date")
    return degree_days.withColumns(
        {
            f"{name}_to_date": F.sum(name).over(cumulative_window)
            for name in ("heating", "growing")
        }
    )


def find_daily_extremes(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` warmest and coldest locations for each date.

    Spark applies the row number limit within each task before the shuffle, so a date's window
    partition receives only the top rows from each task.
    """

    def build_rank_entry(kind: str, temperature_col: str, sign: int) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(temperature_col).alias("temperature"),
            (sign * F.col(temperature_col)).alias("order"),
        )

    entries = F.array(
        build_rank_entry("warmest", "max_temperature", -1),
        build_rank_entry("coldest", "min_temperature", 1),
    )
    rank_window = Window.partitionBy("obs_date", "kind").orderBy("order", "location_id")
    return (
        daily_temperatures(readings)
        .select("obs_date", "location_id", F.inline(entries))
        .withColumn("ranking", F.row_number().over(rank_window))
        .filter(F.col("ranking") <= top_n)
        .select("obs_date", "kind", "ranking", "location_id", "temperature")
    )
