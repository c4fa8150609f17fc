"""Rank location-days by the likelihood of faulty data, as opposed to unusual weather.

Unusual weather also affects nearby locations, whereas a fault does not. Each temperature is
therefore compared first with its location's mean for that hour of day, and then with the regional
anomaly at the same time. Each day gets five fault metrics, all of which are low for healthy data:

========  ====================================================================
offset    absolute mean residual after removing the regional anomaly
jump      largest deviation of an hourly residual from the daily mean residual
flatness  how much of the expected intraday variation is missing
garbage   fraction of rows with an invalid temperature, time or day flag
clock     fraction of rows whose event time and ingest time are inconsistent
========  ====================================================================

The model is unsupervised: most days are healthy, so their quantiles define the baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    is_ingest_time_consistent,
    floor_div,
    minute_to_date,
    epoch_seconds_to_minute,
)
from skyledger.functions.logic import is_not_true
from skyledger.functions.measures import null_if_implausible, is_plausible
from skyledger.models.documents import load_model_json, save_model_json
from skyledger.operators.locations import CELL, assign_grid_cells
from skyledger.operators.ranks import with_rank_range
from skyledger.operators.readings import with_minute
from skyledger.sources.workspace import materialize

# Lower bound on the scale used to normalise each fault metric's excess over its median.
_MIN_SCALES = {
    "offset": 0.5,
    "jump": 1.0,
    "flatness": 0.05,
    "garbage": 0.1,
    "clock": 0.1,
}

# Daily temperature ranges that count as clearly varying and as nearly constant, respectively.
_VARYING_THRESHOLD_DEGREES = 4.0
_FLATLINE_THRESHOLD_DEGREES = 0.25

# If fewer locations report in a cell, fall back to the network-wide anomaly for that hour.
_MIN_PEERS = 3

_MAX_CLOCK_SECONDS = 2**32
_UNKNOWN_CELL = 999


def compute_daily_fault_metrics(
    observations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return ``location_id``, ``obs_date``, ``records`` and the five fault metrics."""
    anomaly = F.col("mean") - F.col("usual")
    residual = F.col("residual")
    hour_of_day_window = Window.partitionBy("location_id", F.pmod("hour", F.lit(24)))
    hourly_stats = materialize(
        _aggregate_hourly(observations)
        .withColumn("usual", F.avg("mean").over(hour_of_day_window))
        .join(assign_grid_cells(locations), "location_id", "left")
        .fillna(_UNKNOWN_CELL, list(CELL))
    )
    median_anomaly = F.when(
        F.count(anomaly) >= _MIN_PEERS, F.percentile_approx(anomaly, 0.5, 100)
    )
    cell_anomaly = F.when(F.col("cell_lat") != _UNKNOWN_CELL, median_anomaly).alias(
        "in_cell"
    )
    global_anomalies = hourly_stats.groupBy("hour").agg(median_anomaly.alias("overall"))
    regional_anomalies = (
        hourly_stats.groupBy(*CELL, "hour")
        .agg(cell_anomaly)
        .join(global_anomalies, "hour")
    )

    expected = F.when(F.col("mean").isNotNull(), F.col("usual"))
    expected_variation = F.tanh(
        (F.max(expected) - F.min(expected)) / _VARYING_THRESHOLD_DEGREES
    )
    observed_flatness = F.exp(
        (F.min("mean") - F.max("mean")) / _FLATLINE_THRESHOLD_DEGREES
    )
    offset = F.avg(residual)
    # Smooth with two extra valid rows per day, so one bad row out of two does not score too high.
    smoothed_count = F.sum("records") + 2
    return (
        hourly_stats.join(regional_anomalies, [*CELL, "hour"])
        .withColumn("residual", anomaly - F.coalesce("in_cell", "overall", F.lit(0.0)))
        .groupBy("location_id", minute_to_date(F.col("hour") * HOUR).alias("obs_date"))
        .agg(
            F.sum("records").alias("records"),
            F.abs(offset).alias("offset"),
            F.greatest(F.max(residual) - offset, offset - F.min(residual)).alias(
                "jump"
            ),
            (expected_variation * observed_flatness).alias("flatness"),
            (F.sum("garbage") / smoothed_count).alias("garbage"),
            (F.sum("clock") / smoothed_count).alias("clock"),
        )
        .fillna(0.0, list(_MIN_SCALES))
    )


def fit_baseline(fault_metrics: DataFrame, model_dir: str) -> None:
    """Save each fault metric's median and scale (90th percentile minus median, with a floor)."""
    quantiles = fault_metrics.approxQuantile(list(_MIN_SCALES), [0.5, 0.9], 0.001)
    model = {}
    for (name, min_scale), metric_quantiles in zip(_MIN_SCALES.items(), quantiles):
        median, p90 = metric_quantiles or (0.0, 0.0)
        model[name] = {"median": median, "scale": max(p90 - median, min_scale)}
    save_model_json(fault_metrics.sparkSession, model_dir, "model", model)


def rank_anomalous_days(fault_metrics: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score``, its top contributor ``main_symptom``, and ``ranking``. Ties share a rank."""
    model = load_model_json(fault_metrics.sparkSession, model_dir, "model")

    def score_metric(name: str) -> Column:
        return F.greatest(
            (F.col(name) - model[name]["median"]) / model[name]["scale"], F.lit(0.0)
        )

    metric_scores = [
        F.struct(score_metric(name).alias("size"), F.lit(name).alias("name"))
        for name in model
    ]
    scored = fault_metrics.withColumns(
        {
            "score": F.rint(
                F.sqrt(sum(score_metric(name) ** 2 for name in model)) * 1000
            )
            / 1000,
            "main_symptom": F.greatest(*metric_scores)["name"],
        }
    )
    ranks = with_rank_range(
        scored.groupBy("score").count(), [], "score", F.floor("score")
    )
    ranking = (F.col("group_size") - F.col("last_rank") + 1).alias("ranking")
    # Scores have three decimals and stay below 1,000, so the rank table is safe to broadcast.
    return scored.join(F.broadcast(ranks.select("score", ranking)), "score").select(
        "ranking", "location_id", "obs_date", "score", "main_symptom", "records", *model
    )


def _aggregate_hourly(observations: DataFrame) -> DataFrame:
    """Aggregate by location and hour, falling back to ingest time if the event time is invalid."""
    minute = F.col("minute")
    ingest_ts = F.col("ingest_ts")
    temperature = F.col("temperature")
    ingest_minute = F.when(
        ingest_ts.between(1, _MAX_CLOCK_SECONDS), epoch_seconds_to_minute(ingest_ts)
    )
    is_valid = (
        is_plausible(temperature) & minute.isNotNull() & F.col("is_day").isin(0, 1)
    )
    is_time_consistent = minute.isNull() | is_ingest_time_consistent(ingest_ts, minute)
    return (
        with_minute(observations.filter(F.col("location_id").isNotNull()))
        .withColumn("hour", floor_div(F.coalesce(minute, ingest_minute), HOUR))
        .filter(F.col("hour").isNotNull())
        .groupBy("location_id", "hour")
        .agg(
            F.count("*").alias("records"),
            F.avg(null_if_implausible(temperature)).alias("mean"),
            F.count_if(is_not_true(is_valid)).alias("garbage"),
            F.count_if(is_not_true(is_time_consistent)).alias("clock"),
        )
    )
