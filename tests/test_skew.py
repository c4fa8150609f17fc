"""Tests that the skew-handling operators match the standard windows and joins they replace."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import skew
from skyledger.operators.ranks import with_rank_range
from skyledger.operators.skew import (
    Measure,
    join_dimension,
    repeat_rows,
    with_group_aggregates,
)
from skyledger.plans import modelling, monitoring, weather
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def history() -> list[tuple[int, int, int]]:
    """Return sorted (location_id, position, label) rows where consecutive labels tend to repeat."""
    rng, rows, label = random.Random(3), [], 0
    for location_id in (1, 2):
        for position in sorted(rng.sample(range(-500, 500), 400)):
            label = rng.randrange(3) if rng.random() < 0.2 else label
            rows.append((location_id, position, label))
    return rows


def create_history_df(spark, history):
    return spark.createDataFrame(history, "location_id long, step long, kind long")


def test_group_aggregates_match_window_function(spark):
    df = spark.range(5_000).withColumn("key", F.greatest(F.col("id") % 30, F.lit(20)))
    result_df = with_group_aggregates(
        df, ["key"], {"total": Measure(F.col("id"), F.sum)}, "id"
    )
    expected_df = df.select("key", "id", F.sum("id").over(Window.partitionBy("key")))
    assert_rows_equal(result_df, expected_df.collect())


def test_rank_ranges_match_window_function(spark):
    values_df = spark.range(3_000).selectExpr(
        "id % 3 as key", "hash(id) % 400 as value"
    )
    counts_df = values_df.groupBy("key", "value").count()
    window = Window.partitionBy("key")
    total = F.sum("count")
    expected_df = counts_df.select(
        "*", total.over(window), total.over(window.orderBy("value"))
    )
    result_df = with_rank_range(counts_df, ["key"], "value", F.shiftright("value", 4))
    assert_rows_equal(result_df, expected_df.collect())


@pytest.mark.parametrize(("limit", "is_dealt"), [(10, False), (9, True)])
def test_dimension_join_salts_hot_keys_above_broadcast_limit(
    spark, monkeypatch, limit, is_dealt
):
    monkeypatch.setattr(skew, "BROADCAST_ROW_LIMIT", limit)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    facts_df = spark.range(900).selectExpr("id", "nullif(least(id - 3, 7), 0) as key")
    dimension_df = spark.range(10).selectExpr("id as key", "-id as value")
    result_df = join_dimension(facts_df, dimension_df, "key", spread_by=F.col("id"))
    assert ("_lane" in get_physical_plan(result_df)) == is_dealt
    assert_rows_equal(result_df, facts_df.join(dimension_df, "key").collect())


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [("many", 250_001), ("even", 10_000), (None, 2), ("none", 0), ("owed", -3)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "name string, copies long"), "copies"
    )
    assert_rows_equal(repeated_df.groupBy("name").count(), counts[:3])
    partitions_df = (
        repeated_df.select("name", F.spark_partition_id())
        .distinct()
        .filter("name = 'many'")
    )
    assert partitions_df.count() > 1


def test_daily_extremes_applies_top_n_before_shuffle_and_pushes_down_filters(
    spark, odd_data
):
    plan = get_physical_plan(weather.daily_extremes(spark, str(odd_data)))
    assert "row_number(), 10, Partial" in plan
    assert "PushedFilters: [IsNotNull(" in plan and "weathercode" not in plan


def assert_tasks_scale_with_file_count(plan, spark, data_dir, monkeypatch):
    expected = plan(spark, str(data_dir)).collect()
    file_size = (data_dir / "observations.parquet").stat().st_size
    for num_tasks in (12, 24):
        monkeypatch.setattr(
            skew, "FILE_BYTES_PER_TASK", file_size // num_tasks, raising=False
        )
        result_df = plan(spark, str(data_dir))
        assert result_df.rdd.getNumPartitions() == num_tasks
        assert_rows_equal(result_df, expected)
    assert expected


def test_daily_cycle_fit_parallelism_scales_with_input_size(
    spark, sample_data, monkeypatch
):
    plan = modelling.daily_cycle_fit
    assert_tasks_scale_with_file_count(plan, spark, sample_data / "sf0.01", monkeypatch)


def test_stuck_temperatures_parallelism_scales_with_input_size(
    spark, sample_data, monkeypatch
):
    plan = monitoring.stuck_temperatures
    assert_tasks_scale_with_file_count(plan, spark, sample_data / "sf0.01", monkeypatch)
