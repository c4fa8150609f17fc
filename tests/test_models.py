"""Tests for the models, using dense NumPy reference solutions, holdout data and injected faults."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from statistics import fmean, pstdev

import numpy as np
import pytest

from skyledger.models import forecasts
from skyledger.models.offsets import TOLERANCE_DEGREES, estimate_offsets
from skyledger.models.patterns import compute_principal_components
from skyledger.operators.readings import temperature_readings
from skyledger.plans import inputs, modelling
from skyledger.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import WEATHER_CODES, write_tables
from tests.support import (
    append_rows,
    assert_rows_equal,
    make_timestamp,
    create_df,
    make_observation,
    collect_sorted_rows,
    read_table_rows,
)

CUTOFF = datetime(2025, 7, 1)


@pytest.mark.parametrize("readings_for_one_task", [10**6, 150])
def test_offsets_match_penalised_least_squares_solution(
    spark, data_dir, readings_for_one_task
):
    cells = brute_force.read_grid_cells(data_dir)
    readings_by_cell_time = brute_force.group_by_key(
        ((cells[location_id], time), (location_id, temperature))
        for (location_id, time), temperature in brute_force.readings(data_dir).items()
        if location_id in cells
    )
    multi_location_groups = [
        group for group in readings_by_cell_time.values() if len(group) > 1
    ]
    samples = [
        (group_index, *reading)
        for group_index, group in enumerate(multi_location_groups)
        for reading in group
    ]
    location_ids = sorted({location_id for _, location_id, _ in samples})
    design = np.zeros((len(samples), len(location_ids) + len(multi_location_groups)))
    for row_index, (group_index, location_id, _) in enumerate(samples):
        design[
            row_index,
            [location_ids.index(location_id), len(location_ids) + group_index],
        ] = 1
    penalty = np.diag([1] * len(location_ids) + [0] * len(multi_location_groups))
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ [sample[2] for sample in samples]
    )
    expected = zip(
        location_ids, design.sum(axis=0).astype(int).tolist(), coefficients.tolist()
    )

    locations_df = read_table(spark, str(data_dir), "locations")
    readings_df = inputs.readings(spark, str(data_dir))
    result_df = estimate_offsets(readings_df, locations_df, readings_for_one_task)
    assert_rows_equal(result_df, expected, tolerance=TOLERANCE_DEGREES)


def test_daily_cycle_fit_matches_least_squares_solution(spark, data_dir):
    versions_by_key = brute_force.group_by_key(
        ((row["location_id"], row["time"]), (row["ingest_ts"], row["temperature"]))
        for row in brute_force.read_valid_rows(data_dir)
        if brute_force.is_plausible(row["temperature"])
        and brute_force.has_valid_ingest_ts(row)
    )
    series_by_location = brute_force.group_by_key(
        (location_id, (time, max(readings)[1]))
        for (location_id, time), readings in versions_by_key.items()
        if abs(time.replace(tzinfo=UTC).timestamp() + 3 * 3600 - max(readings)[0])
        <= 48 * 3600
    )
    expected = []
    for location_id, readings in series_by_location.items():
        times, temperatures = zip(*readings)
        hours = {time.hour for time in times}
        dates = {time.date() for time in times}
        if len(readings) >= 30 and len(hours) >= 8 and len(dates) >= 7:
            days = np.array(
                [(time - datetime(2025, 6, 1)) / timedelta(days=1) for time in times]
            )
            phase = 2 * np.pi * days
            design = np.column_stack(
                [np.ones(len(days)), days, np.cos(phase), np.sin(phase)]
            )
            (intercept, trend, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
                design, temperatures
            )
            rmse = math.sqrt(rss / len(readings))
            expected.append(
                (
                    location_id,
                    len(readings),
                    intercept,
                    trend,
                    math.hypot(cos_coef, sin_coef),
                    rmse,
                )
            )
    assert expected
    assert_rows_equal(
        modelling.daily_cycle_fit(spark, str(data_dir)), expected, tolerance=1e-8
    )


@pytest.mark.parametrize("dates_for_one_pass", [512, 10])
def test_principal_components_match_leading_singular_vectors(
    spark, data_dir, dates_for_one_pass
):
    readings = brute_force.readings(data_dir)
    daily_temperatures = brute_force.group_by_key(
        ((location_id, time.date()), t) for (location_id, time), t in readings.items()
    )
    location_ids, dates = (
        sorted(set(key_values)) for key_values in zip(*daily_temperatures)
    )
    matrix = np.array(
        [
            [
                fmean(daily_temperatures.get((location_id, day), [math.nan]))
                for day in dates
            ]
            for location_id in location_ids
        ]
    )
    matrix = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    _, singular_values, vectors = np.linalg.svd(matrix)
    expected = [
        (
            component,
            day,
            weight * np.sign(max(vector, key=abs)),
            singular_value**2 / (matrix**2).sum(),
        )
        for component, singular_value, vector in zip(
            (1, 2, 3), singular_values, vectors
        )
        for day, weight in zip(dates, vector)
    ]
    result_df = compute_principal_components(
        inputs.readings(spark, str(data_dir)), 3, dates_for_one_pass
    )
    assert_rows_equal(result_df, expected, tolerance=1e-6)


def test_component_count_does_not_exceed_matrix_rank(spark):
    rows = [
        make_observation(location_id, 0.1 * location_id * day, days=day)
        for location_id in range(4)
        for day in range(5)
    ]
    result_df = compute_principal_components(
        temperature_readings(create_df(spark, "observations", rows))
    )
    assert_rows_equal(result_df.select("component", "explained_share"), [(1, 1.0)] * 5)


def test_climate_clusters_are_compact_and_converged(spark, data_dir, tmp_path):
    series_by_location = brute_force.group_by_key(
        (location_id, t)
        for (location_id, _), t in brute_force.readings(data_dir).items()
    )
    expected = [
        (
            location_id,
            fmean(temperatures),
            pstdev(temperatures),
            fmean(t < 0 for t in temperatures),
        )
        for location_id, temperatures in series_by_location.items()
        if len(temperatures) >= 30
    ]
    result_df = modelling.climate_groups(spark, str(data_dir), str(tmp_path))
    assert_rows_equal(result_df.drop("group_id"), expected)

    rows = collect_sorted_rows(result_df)
    clusters = brute_force.group_by_key((row[-1], row[0]) for row in rows)
    assert len(clusters) == 5 and all(
        group_id == min(location_ids) for group_id, location_ids in clusters.items()
    )
    features, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == group_id].mean(axis=0) for group_id in clusters]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.array(list(clusters))[squared_distances.argmin(axis=1)] == labels).all()
    assert squared_distances.min(axis=1).sum() <= (features**2).sum() / 2
    assert len(json.loads((tmp_path / "model.json").read_text())["centres"]) == 5


def test_two_distinct_climates_form_two_clusters(spark, tmp_path):
    rows = [
        make_observation(location_id, 10.1 + location_id % 2, hours=h)
        for location_id in range(7)
        for h in range(30 + location_id)
    ]
    append_rows(tmp_path, "observations", rows)
    result_df = modelling.climate_groups(spark, str(tmp_path)).select(
        "location_id", "group_id"
    )
    assert_rows_equal(
        result_df, [(location_id, location_id % 2) for location_id in range(7)]
    )


@pytest.fixture(params=["sample", "simulated"])
def weather_data(request, sample_data, tmp_path_factory) -> Path:
    """Return a forecastable dataset: sample data or a simulated daily cycle with persistent showers."""
    if request.param == "sample":
        return sample_data / "sf0.01"
    rng, rows, weather_code = random.Random(9), [], 0
    for location_id, step in np.ndindex(6, 40 * 8):
        weather_code = (
            rng.choice([0, 3, 61, 95]) if rng.random() < 0.15 else weather_code
        )
        temperature = (
            3 * location_id + 6 * math.sin(step * math.pi / 4) + rng.gauss(0, 0.5)
        )
        row = make_observation(location_id, temperature, weather_code, hours=3 * step)
        null_override = {rng.choice(list(row)): None} if rng.random() < 0.1 else {}
        rows += [row | null_override] * rng.choice([0, 1, 1, 1, 1, 2]) + [
            row | {"ingest_ts": math.nan}
        ]
    data_dir = tmp_path_factory.mktemp("simulated")
    return write_tables(
        data_dir, {"observations": rows, "weather_codes": WEATHER_CODES}
    )


def test_temperature_forecast_beats_persistence_baseline(spark, weather_data, tmp_path):
    data_dir = weather_data
    horizon = timedelta(hours=12)
    readings = brute_force.readings(data_dir)
    holdout_cases = {
        (location_id, time.isoformat(timespec="minutes"), temperature): readings[
            location_id, time - horizon
        ]
        for (location_id, time), temperature in readings.items()
        if time - horizon >= CUTOFF and (location_id, time - horizon) in readings
    }
    rows = collect_sorted_rows(
        modelling.forecast_temperature(spark, str(data_dir), str(tmp_path))
    )
    assert sorted(row[:3] for row in rows) == sorted(holdout_cases)
    rmse = math.sqrt(fmean((actual - predicted) ** 2 for *_, actual, predicted in rows))
    baseline_rmse = math.sqrt(
        fmean(
            (case[2] - origin_temperature) ** 2
            for case, origin_temperature in holdout_cases.items()
        )
    )
    assert rmse <= 0.5 * baseline_rmse
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == pytest.approx(
        {"cases": len(holdout_cases), "rmse": rmse, "baseline_rmse": baseline_rmse}
    )


def test_wet_weather_forecast_beats_base_rate_baseline(spark, weather_data, tmp_path):
    data_dir = weather_data
    horizon = timedelta(hours=3)
    is_wet_by_code = {
        row["weathercode"]: row["is_wet"]
        for row in read_table_rows(data_dir, "weather_codes")
    }
    versions_by_key = brute_force.group_by_key(
        ((row["location_id"], row["time"]), (row["ingest_ts"], row["weathercode"]))
        for row in brute_force.read_valid_rows(data_dir)
        if row["weathercode"] in is_wet_by_code and brute_force.has_valid_ingest_ts(row)
    )
    cases = [
        (location_id, time, is_wet_by_code[max(versions)[1]])
        for (location_id, time), versions in versions_by_key.items()
        if (location_id, time - horizon) in versions_by_key
    ]
    base_rate = fmean(is_wet for _, time, is_wet in cases if time < CUTOFF)
    holdout_cases = [
        (location_id, time.isoformat(timespec="minutes"), is_wet)
        for location_id, time, is_wet in cases
        if time - horizon >= CUTOFF
    ]
    rows = collect_sorted_rows(
        modelling.forecast_wet_weather(spark, str(data_dir), str(tmp_path))
    )
    assert sorted(row[:3] for row in rows) == sorted(holdout_cases)
    assert all(0 <= row[3] <= 1 for row in rows)
    brier_score = fmean((is_wet - probability) ** 2 for *_, is_wet, probability in rows)
    baseline_brier_score = fmean(
        (is_wet - base_rate) ** 2 for *_, is_wet in holdout_cases
    )
    assert brier_score <= 0.6 * baseline_brier_score
    report = json.loads((tmp_path / "report.json").read_text())
    assert list(report.values()) == pytest.approx(
        [len(rows), brier_score, baseline_brier_score]
    )


@pytest.mark.parametrize(
    ("source", "origins"),
    [
        (inputs.readings, forecasts.temperature_origins),
        (inputs.conditions, forecasts.wet_origins),
    ],
)
def test_features_do_not_leak_future_data(spark, odd_data, source, origins):
    readings_df = source(spark, str(odd_data))
    cutoff_filter = f"minute <= {make_timestamp(days=20).timestamp() // 60}"
    full_history_features_df = origins(readings_df).filter(cutoff_filter).drop("actual")
    assert_rows_equal(
        full_history_features_df,
        collect_sorted_rows(origins(readings_df.filter(cutoff_filter)).drop("actual")),
    )


def test_forecast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    rows = [make_observation(1, 4.0, days=40), make_observation(1, 9.0, days=40.5)]
    append_rows(tmp_path, "observations", rows)
    result_df = modelling.forecast_temperature(spark, str(tmp_path))
    assert_rows_equal(result_df.select("actual", "predicted"), [(9.0, 4.0)])


def test_injected_faults_rank_above_regional_heat_wave(spark, tmp_path):
    rng, rows = random.Random(8), []
    for location_id, day, step in np.ndindex(12, 30, 8):
        heat_wave = 15 if location_id < 6 and day == 20 else 0
        temperature = (
            10
            + location_id / 4
            + 5 * math.sin(step * math.pi / 4)
            + heat_wave
            + rng.gauss(0, 0.4)
        )
        row = make_observation(location_id, temperature, days=day, hours=3 * step)
        faults = {
            (0, 3): {"temperature": temperature + 9},
            (1, 5): {"temperature": temperature + 20 * (step == 4)},
            (2, 7): {"temperature": 10.5},
            (7, 9): {"temperature": -999.0},
            (8, 11): {"ingest_ts": row["ingest_ts"] * 1000},
        }
        rows.append(row | faults.get((location_id, day), {}))
    append_rows(tmp_path, "observations", [*rows, dict.fromkeys(rows[0])])
    locations = [
        dict(location_id=i, latitude=str(i // 6 * 9), longitude="0.5")
        for i in range(11)
    ]
    append_rows(tmp_path, "locations", locations)

    ranked_rows = (
        modelling.detect_faulty_feeds(spark, str(tmp_path)).orderBy("ranking").collect()
    )
    assert len(ranked_rows) == 12 * 30 and ranked_rows[0].ranking == 1
    assert [row.score for row in ranked_rows] == sorted(
        (row.score for row in ranked_rows), reverse=True
    )
    assert {
        (row.location_id, row.obs_date.day - 1, row.main_symptom)
        for row in ranked_rows[:5]
    } == {
        (0, 3, "offset"),
        (1, 5, "jump"),
        (2, 7, "flatness"),
        (7, 9, "garbage"),
        (8, 11, "clock"),
    }
