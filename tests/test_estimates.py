"""Check sketches against exact counts and ranks, on inputs large enough to force approximation."""

import bisect
import random
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from skyledger.analytics import estimates
from skyledger.plans import geography, weather
from tests import brute_force
from tests.odd_tables import WEATHER_CODES
from tests.support import make_timestamp, create_df, make_message, read_table_rows


def assert_rank_within_tolerance(
    values: list, estimate, quantile: float, relative_error: float
) -> None:
    values = sorted(values)
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect_right(values, estimate)
    margin = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - margin <= quantile * len(values) <= max_rank + margin


def test_temperature_quantiles_are_within_rank_tolerance(spark, data_dir):
    cells = brute_force.read_grid_cells(data_dir)
    groups = brute_force.group_by_key(
        ((*cells[row["location_id"]], row["raw_time"][:7]), row["temperature"])
        for row in brute_force.read_valid_rows(data_dir)
        if row["location_id"] in cells and brute_force.is_plausible(row["temperature"])
    )
    actual = geography.approx_temperature_quantiles(spark, str(data_dir)).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in actual:
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert_rank_within_tolerance(groups[row[:3]], estimate, quantile, 0.01)


def test_weekly_distinct_counts_are_within_tolerance(spark, data_dir):
    condition_by_code = {
        c["weathercode"]: c["condition_group"]
        for c in read_table_rows(data_dir, "weather_codes")
    }
    daily_readings = brute_force.group_by_key(
        (
            (condition_by_code[row["weathercode"]], row["time"].date()),
            (row["location_id"], row["time"]),
        )
        for row in brute_force.read_valid_rows(data_dir)
        if row["weathercode"] in condition_by_code
    )
    actual = weather.approx_weekly_reach(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in actual) == sorted(daily_readings)
    for condition, day, record_count, location_count, reading_count in actual:
        window = [
            reading
            for lag in range(7)
            for reading in daily_readings.get((condition, day - timedelta(lag)), [])
        ]
        assert record_count == len(window)
        for estimate, exact in [
            (location_count, len(dict(window))),
            (reading_count, len(set(window))),
        ]:
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_daily_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    observations_df = spark.range(600_000).select(
        (F.col("id") % 200_000).alias("location_id"),
        F.lit(0).alias("weathercode"),
        F.format_string("2025-06-0%dT00:00", 1 + F.col("id") % 3).alias("raw_time"),
    )
    sketches_df = estimates.build_daily_coverage_sketches(
        observations_df, create_df(spark, "weather_codes", WEATHER_CODES)
    )
    assert sketches_df.agg(F.max(F.length("readings"))).first()[0] < 40_000
    latest_row = (
        estimates.estimate_weekly_coverage(sketches_df)
        .orderBy(F.desc("obs_date"))
        .first()
    )
    assert (
        abs(latest_row.locations / 200_000 - 1) < 0.03
        and abs(latest_row.readings / 600_000 - 1) < 0.03
    )


def test_finds_heavy_hitters_when_locations_exceed_sketch_capacity(spark):
    counts = Counter(
        {1: 33_000, 2: 1_000, 3: 799, **dict.fromkeys(range(10, 65_211), 1)}
    )
    location_ids = [*counts.elements(), None]
    random.Random(7).shuffle(location_ids)
    rows = [
        make_message(offset, {"location_id": location_id})
        for offset, location_id in enumerate(location_ids)
    ]
    actual = estimates.find_heavy_hitter_locations(
        create_df(spark, "messages", rows)
    ).collect()
    assert sorted(row.location_id for row in actual) == [1, 2]
    for row in actual:
        assert row.day_records == 100_000
        assert abs(row.estimated_records - counts[row.location_id]) <= 200
