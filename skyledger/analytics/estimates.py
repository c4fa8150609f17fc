"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import to_utc_date
from skyledger.functions.measures import is_plausible
from skyledger.operators.codes import join_weather_codes
from skyledger.operators.locations import CELL, assign_grid_cells
from skyledger.operators.messages import decode
from skyledger.operators.readings import filter_valid_keys, with_date
from skyledger.operators.skew import join_dimension

# Temperature percentiles to estimate. The relative rank error is at most 1 / _PERCENTILE_ACCURACY.
TEMPERATURE_PERCENTILES = (5, 50, 95)
_PERCENTILE_ACCURACY = 1_000

# 2**15 registers give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
DAYS_PER_WEEK = 7

# A heavy hitter is a location with at least 1% of a day's messages. The count error is under 0.05%
# of the daily total, so a 0.9% threshold has no false negatives and at most 120 locations reach it.
_HEAVY_HITTER_MIN_SHARE = 0.009
_MAX_HEAVY_HITTERS = 120
_MAX_TRACKED_LOCATIONS = 10_000


def estimate_temperature_quantiles(
    observations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Estimate percentiles of plausible archived temperatures per grid cell and month."""
    valid_observations = filter_valid_keys(
        observations.filter(is_plausible(F.col("temperature")))
    )
    probabilities = [percent / 100 for percent in TEMPERATURE_PERCENTILES]
    quantiles = F.percentile_approx("temperature", probabilities, _PERCENTILE_ACCURACY)
    return (
        join_dimension(
            valid_observations,
            assign_grid_cells(locations),
            "location_id",
            spread_by=F.struct("minute", "ingest_ts"),
        )
        .groupBy(*CELL, F.substring("raw_time", 1, len("yyyy-MM")).alias("obs_month"))
        .agg(
            F.count("*").alias("records"),
            *[
                quantiles[index].alias(f"p{percent:02}")
                for index, percent in enumerate(TEMPERATURE_PERCENTILES)
            ],
        )
    )


def build_daily_coverage_sketches(
    observations: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Count rows and build HLL sketches of locations and readings per condition group and date."""
    valid_observations = with_date(
        filter_valid_keys(join_weather_codes(observations, weather_codes))
    )
    return valid_observations.groupBy("condition_group", "obs_date").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("location_id", _HLL_LG_CONFIG_K).alias("locations"),
        F.hll_sketch_agg(F.xxhash64("location_id", "minute"), _HLL_LG_CONFIG_K).alias(
            "readings"
        ),
    )


def estimate_weekly_coverage(daily_sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_coverage_sketches` output over the week ending on each row's date."""
    return (
        daily_sketches.withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy("condition_group", F.date_add("obs_date", "days_on").alias("obs_date"))
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("locations"),
            F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("readings"),
            F.bool_or(F.col("days_on") == 0).alias("occurs"),
        )
        .filter("occurs")
        .drop("occurs")
    )


def find_heavy_hitter_locations(messages: DataFrame) -> DataFrame:
    """Find locations with about 1% or more of a day's messages, using a frequent-items sketch."""
    top_locations = F.expr(
        f"approx_top_k(location_id, {_MAX_HEAVY_HITTERS}, {_MAX_TRACKED_LOCATIONS})"
    )
    return (
        decode(messages, ("location_id",), keep=("appended_at",))
        .filter(F.col("location_id").isNotNull())
        .groupBy(to_utc_date(F.col("appended_at")).alias("arrival_date"))
        .agg(F.count("*").alias("day_records"), top_locations.alias("leaders"))
        .select("*", F.inline("leaders").alias("location_id", "estimated_records"))
        .filter(
            F.col("estimated_records") >= _HEAVY_HITTER_MIN_SHARE * F.col("day_records")
        )
        .select("arrival_date", "location_id", "day_records", "estimated_records")
    )
