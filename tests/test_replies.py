"""Tests for HTTP response classification. The malformed bodies are synthetic."""

import json
import random

from skyledger.operators.replies import (
    classify_responses,
    is_accepted,
    resolve_final_attempts,
)
from skyledger.schemas import RECORD_SCHEMA
from tests import json_model
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    create_df,
    make_response_body,
    response,
)

WEATHER_KEYS = ["temperature", "weathercode", "is_day", "time"]

OUTCOME_CASES = [
    (200, make_response_body(), "ok"),
    (200, make_response_body(temperature=0, is_day=0, weathercode=0), "ok"),
    (200, make_response_body(temperature=None, is_day="1"), "ok"),
    (200, make_response_body(temperature=float("nan")), "ok"),
    (200, '{"current_weather":null,' + make_response_body()[1:] + " \n", "ok"),
    (None, make_response_body(), "network_error"),
    (500, make_response_body(), "http_error"),
    (203, make_response_body(), "http_error"),
    (200, None, "invalid_json"),
    (200, "", "invalid_json"),
    (200, "<html>", "invalid_json"),
    (200, make_response_body() + "]", "invalid_json"),
    (200, '{}],"items":[' + make_response_body(), "invalid_json"),
    (200, "1,2", "invalid_json"),
    (200, f"[{make_response_body()}]", "bad_shape"),
    (200, "null", "bad_shape"),
    (200, "NaN", "bad_shape"),
    (200, '""', "bad_shape"),
    (200, json.dumps(make_response_body()), "bad_shape"),
    (200, "{}", "no_current_weather"),
    (200, make_response_body().replace("current", "Current"), "no_current_weather"),
    (200, make_response_body()[:-1] + ',"current_weather":[ ]}', "no_current_weather"),
    *[
        (200, f'{{"current_weather":{falsy_value}}}', "no_current_weather")
        for falsy_value in ["null", "{ }", '""', "0", "-0.00", "0e5", "false"]
    ],
    *[
        (200, f'{{"current_weather":{non_object_value}}}', "bad_shape")
        for non_object_value in ['"0"', '"{}"', '" "', "true", "[0]", "NaN"]
    ],
    (200, make_response_body().replace("is_day", "daylight"), "missing_field"),
    *[
        (200, body.replace("TOKEN", token), outcome)
        for token in ["+INF", "-INF", "INF", "+Infinity"]
        for body, outcome in [
            (make_response_body().replace("12.3", "TOKEN"), "invalid_json"),
            (make_response_body().replace("25.0", "TOKEN"), "invalid_json"),
            ("TOKEN", "invalid_json"),
            (make_response_body(time="TOKEN"), "ok"),
        ]
    ],
]


def test_classifies_response_outcomes(spark):
    rows = [
        response(response_id, body, status)
        for response_id, (status, body, _) in enumerate(OUTCOME_CASES)
    ]
    result_df = classify_responses(create_df(spark, "responses", rows)).select(
        "response_id", "outcome"
    )
    assert_rows_equal(
        result_df,
        [(response_id, case[2]) for response_id, case in enumerate(OUTCOME_CASES)],
    )


def judge(body: str) -> tuple[str, dict | None]:
    try:
        document = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(document, dict):
        return "bad_shape", None
    weather = document.get("current_weather")
    if not weather:
        return "no_current_weather", None
    if not isinstance(weather, dict):
        return "bad_shape", None
    return (
        ("ok", weather)
        if weather.keys() >= set(WEATHER_KEYS)
        else ("missing_field", None)
    )


def test_outcomes_and_records_match_python_json_parser(spark):
    rng = random.Random(2)
    bodies = [
        json_model.random_json_object(rng, ["current_weather"]) for _ in range(3_000)
    ]
    for _ in range(12_000):
        weather = [json_model.random_json_object(rng, WEATHER_KEYS) for _ in range(2)]
        bodies.append(json_model.random_json_object(rng, ["current_weather"], weather))
    bodies = [json_model.maybe_corrupt(rng, body) for body in bodies]
    reference_results = list(enumerate(map(judge, bodies)))

    classified_df = classify_responses(
        create_df(spark, "responses", map(response, range(len(bodies)), bodies))
    )
    expected_outcomes = [
        (response_id, outcome) for response_id, (outcome, _) in reference_results
    ]
    assert_rows_equal(classified_df.select("response_id", "outcome"), expected_outcomes)
    expected_records = [
        (
            response_id,
            make_timestamp(seconds=2).timestamp(),
            json_model.as_double(weather["temperature"]),
            json_model.as_integer(weather["weathercode"]),
            json_model.as_integer(weather["is_day"]),
            json_model.to_json_text(weather["time"]),
        )
        for response_id, (_, weather) in reference_results
        if weather
    ]
    accepted_df = classified_df.filter(is_accepted())
    assert_rows_equal(
        accepted_df.select("response_id", *RECORD_SCHEMA.names), expected_records
    )


def test_only_crashed_attempts_are_retried(spark):
    attempts_by_location = {
        1: [(1, "[]"), (2, make_response_body())],
        2: [(1, "<html>"), (2, make_response_body())],
        3: [
            (1, "[]"),
            (2, '{"current_weather":{"time":0}}'),
            (3, make_response_body()),
        ],
        4: [(2, make_response_body())],
        5: [(1, make_response_body()), (1, "[]"), (2, "[]")],
        6: [(1, "[]")],
    }
    rows = [
        response(
            10 * location_id + index, body, location_id=location_id, attempt=attempt
        )
        for location_id, attempts in attempts_by_location.items()
        for index, (attempt, body) in enumerate(attempts)
    ]
    runs_df = resolve_final_attempts(
        classify_responses(create_df(spark, "responses", rows * 2))
    )
    assert_rows_equal(
        runs_df.select("response_id", "outcome", "state"),
        [
            (11, "ok", "published"),
            (20, "invalid_json", "skipped"),
            (31, "missing_field", "failed"),
            (50, "ok", "published"),
            (60, "bad_shape", "failed"),
        ],
    )
