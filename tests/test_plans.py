"""Tests that plans match their reference SQL and do not overwrite existing models."""

import pytest

from skyledger.plans import catalogue
from skyledger.plans.sql import has_statement, load_statement
from tests.support import assert_matches_sql, get_physical_plan, run_sql

PLANS = catalogue()
PLANS_WITH_SQL = [name for name in PLANS if has_statement(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    result_df = PLANS[name](spark, str(data_dir))
    assert_matches_sql(result_df, data_dir, load_statement(name))
    physical_plan = get_physical_plan(result_df)
    assert (
        "CartesianProduct" not in physical_plan
        and "NestedLoopJoin" not in physical_plan
    )
    assert not spark.streams.active


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_tables(odd_data, name):
    _, rows = run_sql(odd_data, load_statement(name))
    assert rows


def test_plans_share_materialised_neighbour_table(spark, odd_data, tmp_path):
    for name in ("nearest_locations", "neighbour_check", "substitute_missed_readings"):
        result_df = PLANS[name](
            spark, str(odd_data), neighbour_table=f"{tmp_path}/neighbours"
        )
        assert_matches_sql(result_df, odd_data, load_statement(name))


@pytest.mark.parametrize(
    "name",
    [
        "forecast_temperature",
        "forecast_wet_weather",
        "climate_groups",
        "detect_faulty_feeds",
    ],
)
def test_existing_model_raises_before_reading_tables(spark, tmp_path, name):
    (tmp_path / "model.json").write_text("{}")
    with pytest.raises(FileExistsError, match="already holds a model"):
        PLANS[name](spark, f"{tmp_path}/no-tables", str(tmp_path))
