"""Plans that fit models to the archive. Models and reports are saved to a new ``work_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import datetime_to_minute
from skyledger.models import faulty_feeds, forecasts
from skyledger.models.climate_groups import (
    assign_clusters,
    compute_climate_features,
    train_clusters,
)
from skyledger.models.daily_cycle import fit_daily_cycles
from skyledger.models.documents import resolve_new_model_dir
from skyledger.models.offsets import estimate_offsets
from skyledger.models.patterns import compute_principal_components
from skyledger.plans import inputs
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import materialize

# Default wall-clock times for the trend origin and the forecast train/test cutoff.
TREND_ORIGIN = "2025-06-01T00:00"
HOLD_OUT_FROM = "2025-07-01T00:00"


def location_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's temperature offset relative to its area."""
    locations = read_table(spark, data_dir, "locations")
    return estimate_offsets(inputs.readings(spark, data_dir), locations)


def daily_cycle_fit(
    spark: SparkSession, data_dir: str, origin: str = TREND_ORIGIN
) -> DataFrame:
    """Fit a trend from ``origin`` and a daily temperature cycle for every location."""
    origin_minute = datetime_to_minute(datetime.fromisoformat(origin))
    return fit_daily_cycles(inputs.readings(spark, data_dir), origin_minute)


def forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = HOLD_OUT_FROM,
) -> DataFrame:
    """Train a 12-hour-ahead temperature model and return predictions for the holdout period."""
    model_dir = resolve_new_model_dir(spark, work_dir)
    readings = inputs.readings(spark, data_dir)
    return forecasts.backtest_temperature(
        readings, datetime.fromisoformat(cutoff), model_dir
    )


def forecast_wet_weather(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = HOLD_OUT_FROM,
) -> DataFrame:
    """Train a 3-hour-ahead precipitation model and return probabilities for the holdout period."""
    model_dir = resolve_new_model_dir(spark, work_dir)
    conditions = inputs.conditions(spark, data_dir)
    return forecasts.backtest_wet(conditions, datetime.fromisoformat(cutoff), model_dir)


def climate_groups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster the locations into five groups of similar climate."""
    model_dir = resolve_new_model_dir(spark, work_dir)
    features = materialize(compute_climate_features(inputs.readings(spark, data_dir)))
    train_clusters(features, model_dir)
    return assign_clusters(features, model_dir)


def temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of day-to-day variation across locations."""
    return compute_principal_components(inputs.readings(spark, data_dir))


def detect_faulty_feeds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a baseline of normal feed behaviour and rank location-days by anomaly score."""
    model_dir = resolve_new_model_dir(spark, work_dir)
    tables = inputs.read_tables(spark, data_dir, "observations", "locations")
    fault_metrics = materialize(faulty_feeds.compute_daily_fault_metrics(*tables))
    faulty_feeds.fit_baseline(fault_metrics, model_dir)
    return faulty_feeds.rank_anomalous_days(fault_metrics, model_dir)
