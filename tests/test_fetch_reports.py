"""Check fetch log reports against hand-computed results. The malformed bodies are synthetic."""

from datetime import date

from skyledger.analytics.fetch_log import compute_ingest_funnel
from skyledger.analytics.maps import compute_wind_roses
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    create_df,
    make_response_body,
    response,
    make_raw_time,
)


def test_wind_roses_handle_sector_boundaries_calm_and_revised_readings(spark):
    northerly_winds = [(10, 0), (20, 22.4), (30, 337.5), (40, 360)]
    winds = [*northerly_winds, (8, 22.5), (1, 337.4), (0.9, 90), (5, 361)]
    bodies = [
        make_response_body(
            time=make_raw_time(hours=hour), windspeed=speed, winddirection=direction
        )
        for hour, (speed, direction) in enumerate(winds)
    ]
    responses = [response(response_id, body) for response_id, body in enumerate(bodies)]
    revised_body = make_response_body(
        time=make_raw_time(hours=4),
        windspeed=6,
        winddirection=67.4,
        gusts={"peak": 9.5},
    )
    responses += [response(99, revised_body, fetched_at=make_timestamp(hours=5))] * 2
    locations_df = create_df(
        spark, "locations", [dict(location_id=1, latitude="-0.5", longitude="3.5")]
    )
    assert_rows_equal(
        compute_wind_roses(create_df(spark, "responses", responses), locations_df),
        [
            (-1, 3, "N", 4, 25.0, None, 4 / 7),
            (-1, 3, "NE", 1, 6.0, 9.5, 1 / 7),
            (-1, 3, "NW", 1, 1.0, None, 1 / 7),
            (-1, 3, "calm", 1, 0.9, None, 1 / 7),
        ],
    )


def test_ingest_funnel_drops_each_failure_type_at_expected_stage(spark):
    cases = [
        (None, None),
        (make_response_body(), 204),
        ("<html>", 200),
        ("[]", 200),
        ('{"current_weather": {}}', 200),
        ('{"current_weather": 7}', 200),
        ('{"current_weather": {"time": null}}', 200),
        (make_response_body(temperature=-999.0), 200),
        (make_response_body(time="noon"), 200),
        (make_response_body(), 200),
    ]
    rows = [response(response_id, *case) for response_id, case in enumerate(cases)]
    rows += [
        rows[-1],
        response(99, make_response_body(), fetched_at=make_timestamp(seconds=-1)),
    ]
    assert_rows_equal(
        compute_ingest_funnel(create_df(spark, "responses", rows)),
        [
            (date(2025, 6, 1), 10, 9, 8, 7, 4, 3, 1),
            (date(2025, 5, 31), 1, 1, 1, 1, 1, 1, 1),
        ],
    )
