"""Short-range temperature and precipitation forecasts, with backtests on held-out days.

A forecast is made at an *origin* reading for a fixed lead time, using only that reading and
earlier ones. Readings a multiple of the lead time apart form a *series*. Windows are partitioned
by series, which have only a few rows per day regardless of how often a location is polled.
"""

import json
import logging
import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR, datetime_to_minute, format_minute
from skyledger.models.documents import load_model_json, save_model_json
from skyledger.sources.workspace import materialize

_LOG = logging.getLogger(__name__)

TEMPERATURE_LEAD = 12 * HOUR
WET_LEAD = 3 * HOUR

_LOOKBACK_MINUTES = 14 * DAY
_MAX_PLAUSIBLE_ANOMALY = 7.0
_FEATURES = [
    "swing",
    "anomaly",
    "spike",
    "half_day_ago",
    "day_ago",
    "phase_cos",
    "phase_sin",
]

# Weight, in samples, used to smooth each frequency towards the next coarser backoff level.
_PRIOR_PSEUDOCOUNT = 20
_BACKOFF_KEYS = (
    ["is_wet"],
    ["is_wet", "weathercode"],
    ["is_wet", "weathercode", "before"],
)


def temperature_origins(readings: DataFrame) -> DataFrame:
    """Return each reading's features and the ``actual`` temperature 12 hours later, if known."""
    series_window = _series_window(TEMPERATURE_LEAD)
    temperature = F.col("temperature")
    lookback_window = series_window.rangeBetween(-_LOOKBACK_MINUTES, 0)
    is_morning = F.pmod("minute", F.lit(DAY)) < TEMPERATURE_LEAD
    history = readings.withColumns(
        {
            "actual": _value_at_lead(temperature, TEMPERATURE_LEAD),
            "mornings": F.avg(F.when(is_morning, temperature)).over(lookback_window),
            "evenings": F.avg(F.when(~is_morning, temperature)).over(lookback_window),
            "half_day_ago": F.max(temperature).over(
                series_window.rangeBetween(-DAY // 2, -DAY // 2)
            ),
            "day_ago": F.max(temperature).over(series_window.rangeBetween(-DAY, -DAY)),
        }
    )

    def clip_anomaly(anomaly: Column) -> Column:
        limit = F.lit(_MAX_PLAUSIBLE_ANOMALY)
        return F.least(F.greatest(F.zeroifnull(anomaly), -limit), limit)

    origin_mean = F.when(is_morning, F.col("mornings")).otherwise(F.col("evenings"))
    target_mean = F.when(is_morning, F.col("evenings")).otherwise(F.col("mornings"))
    anomaly = temperature - origin_mean
    phase = _daily_phase()
    return history.select(
        "location_id",
        "minute",
        "temperature",
        "actual",
        F.zeroifnull(target_mean - origin_mean).alias("swing"),
        clip_anomaly(anomaly).alias("anomaly"),
        (anomaly - clip_anomaly(anomaly)).alias("spike"),
        clip_anomaly(F.col("half_day_ago") - target_mean).alias("half_day_ago"),
        clip_anomaly(F.col("day_ago") - origin_mean).alias("day_ago"),
        F.cos(phase).alias("phase_cos"),
        F.sin(phase).alias("phase_sin"),
    )


def train_temperature(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save a linear model of temperature change. With no data, it predicts no change."""
    weights, intercept = [0.0] * len(_FEATURES), 0.0
    if not train_df.isEmpty():
        labelled = train_df.withColumn("label", F.col("actual") - F.col("temperature"))
        assembled = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(labelled)
        lr_model = LinearRegression(solver="normal", regParam=1e-3).fit(assembled)
        weights = lr_model.coefficients.toArray().tolist()
        intercept = lr_model.intercept
    model = {"intercept": intercept, "weights": dict(zip(_FEATURES, weights))}
    save_model_json(train_df.sparkSession, model_dir, "model", model)


def predict_temperature(origins: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted``, the saved model's temperature forecast for 12 hours ahead."""
    model = load_model_json(origins.sparkSession, model_dir, "model")
    terms = [F.col(name) * weight for name, weight in model["weights"].items()]
    return origins.withColumn(
        "predicted", sum(terms, F.col("temperature") + model["intercept"])
    )


def backtest_temperature(
    readings: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train before a wall-clock cutoff and report RMSE after it against a persistence baseline."""
    train_df, test_df = _train_test_split(
        temperature_origins(readings), TEMPERATURE_LEAD, cutoff
    )
    train_temperature(train_df, model_dir)
    predictions = predict_temperature(test_df, model_dir)
    _log_holdout_errors(
        predictions,
        model_dir,
        rmse=F.sqrt(_mean_squared_error(F.col("predicted"))),
        baseline_rmse=F.sqrt(_mean_squared_error(F.col("temperature"))),
    )
    return predictions.select(
        "location_id", target_time(TEMPERATURE_LEAD), "actual", "predicted"
    )


def wet_origins(conditions: DataFrame) -> DataFrame:
    """Return readings with the wet state 3 hours ``before`` and after (``actual``), if known."""
    lag_window = _series_window(WET_LEAD).rangeBetween(-WET_LEAD, -WET_LEAD)
    wet_state = F.when(F.col("is_wet"), "wet").otherwise("dry")
    return conditions.select(
        "location_id",
        "minute",
        "is_wet",
        "weathercode",
        F.coalesce(F.max(wet_state).over(lag_window), F.lit("unknown")).alias("before"),
        _value_at_lead(F.col("is_wet").cast("int"), WET_LEAD).alias("actual"),
    )


def train_wet(train_df: DataFrame, model_dir: str) -> None:
    """Estimate and save the probability of wet weather for each feature combination.

    A combination is a weather code and one of three previous states, so the code table bounds the
    model size. Rare combinations are smoothed towards coarser backoff levels.
    """
    agg_exprs = F.sum("actual").alias("wet"), F.count("*").alias("cases")
    counts = train_df.groupBy(_BACKOFF_KEYS[-1]).agg(*agg_exprs).toPandas()
    base_rate = (
        float(counts["wet"].sum() / counts["cases"].sum()) if len(counts) else 0.5
    )
    probability_by_key, probability = {}, base_rate
    for key_cols in _BACKOFF_KEYS:
        totals = counts.groupby(key_cols)[["wet", "cases"]].transform("sum")
        probability = (totals["wet"] + _PRIOR_PSEUDOCOUNT * probability) / (
            totals["cases"] + _PRIOR_PSEUDOCOUNT
        )
        keys = [
            "/".join(map(str, row)).lower()
            for row in counts[key_cols].itertuples(False)
        ]
        probability_by_key.update(zip(keys, probability))
    model = {"wet_share": base_rate, "chances": probability_by_key}
    save_model_json(train_df.sparkSession, model_dir, "model", model)


def predict_wet(origins: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``probability`` of wet weather in 3 hours, using the most specific matching key."""
    model = load_model_json(origins.sparkSession, model_dir, "model")
    probability_by_key = F.from_json(
        F.lit(json.dumps(model["chances"])), "map<string,double>"
    )
    lookups = [
        probability_by_key[F.concat_ws("/", *key_cols)]
        for key_cols in reversed(_BACKOFF_KEYS)
    ]
    return origins.withColumn(
        "probability", F.coalesce(*lookups, F.lit(model["wet_share"]))
    )


def backtest_wet(conditions: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train before a wall-clock cutoff and report Brier score after it against the base rate."""
    train_df, test_df = _train_test_split(wet_origins(conditions), WET_LEAD, cutoff)
    train_wet(train_df, model_dir)
    predictions = predict_wet(test_df, model_dir)
    base_rate = load_model_json(conditions.sparkSession, model_dir, "model")[
        "wet_share"
    ]
    _log_holdout_errors(
        predictions,
        model_dir,
        brier_score=_mean_squared_error(F.col("probability")),
        baseline_brier_score=_mean_squared_error(F.lit(base_rate)),
    )
    was_wet = (F.col("actual") == 1).alias("is_wet")
    return predictions.select(
        "location_id", target_time(WET_LEAD), was_wet, "probability"
    )


def target_time(lead_minutes: int) -> Column:
    """Return the forecast's target time as a ``raw_time`` column."""
    return format_minute(F.col("minute") + lead_minutes).alias("raw_time")


def _series_window(lead_minutes: int) -> WindowSpec:
    return Window.partitionBy(
        "location_id", F.pmod("minute", F.lit(lead_minutes))
    ).orderBy("minute")


def _value_at_lead(value: Column, lead_minutes: int) -> Column:
    return F.max(value).over(
        _series_window(lead_minutes).rangeBetween(lead_minutes, lead_minutes)
    )


def _daily_phase() -> Column:
    return F.pmod("minute", F.lit(DAY)) * (2 * math.pi / DAY)


def _train_test_split(
    origins: DataFrame, lead_minutes: int, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into train (target before cutoff) and test (origin at or after it)."""
    labelled = materialize(origins.where(F.col("actual").isNotNull()))
    minute = F.col("minute")
    cutoff_minute = datetime_to_minute(cutoff)
    return labelled.where(minute < cutoff_minute - lead_minutes), labelled.where(
        minute >= cutoff_minute
    )


def _mean_squared_error(forecast: Column) -> Column:
    return F.avg(F.pow(forecast - F.col("actual"), 2))


def _log_holdout_errors(
    predictions: DataFrame, model_dir: str, **metrics: Column
) -> None:
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    report = predictions.agg(F.count("*").alias("cases"), *agg_exprs).first().asDict()
    save_model_json(predictions.sparkSession, model_dir, "report", report)
    _LOG.info("held-out error of the model in %s: %s", model_dir, report)
