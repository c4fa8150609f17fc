"""Plans that describe each location's weather over time."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import climate, estimates
from skyledger.plans import inputs
from skyledger.sources.workspace import materialise, resolve_work_dir


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily temperatures per location: minimum, maximum, mean and day versus night."""
    return climate.compute_daily_summary(inputs.readings(spark, data_dir, "is_day"))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to an hourly temperature series, filling short gaps."""
    return climate.resample_hourly(inputs.readings(spark, data_dir))


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's consecutive readings into spells of the same weather type."""
    return climate.find_condition_spells(inputs.conditions(spark, data_dir))


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are unusually warm or cold for their location and hour of day."""
    return climate.detect_rolling_anomalies(inputs.readings(spark, data_dir))


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's runs of consecutive frost days."""
    return climate.find_frost_spells(inputs.readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative heating and growing degree days for energy and farm planning."""
    return climate.compute_degree_days(inputs.readings(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten warmest and ten coldest locations."""
    return climate.find_daily_extremes(inputs.readings(spark, data_dir))


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate location and reading counts per weather type over a trailing 7-day window."""
    daily_sketches = estimates.build_daily_coverage_sketches(
        *inputs.read_tables(spark, data_dir, "observations", "weather_codes")
    )
    return estimates.estimate_weekly_coverage(
        materialise(daily_sketches, f"{resolve_work_dir(spark, work_dir)}/daily_reach")
    )
