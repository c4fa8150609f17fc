"""Tests for repair and recovery jobs, using deliberately malformed or missing rows."""

from skyledger.jobs.repairs import repair_coordinates, repair_times
from skyledger.plans import monitoring, recovery
from tests.support import (
    append_rows,
    assert_rows_equal,
    make_timestamp,
    create_df,
    make_response_body,
    make_message,
    make_observation,
    response,
    make_raw_time,
)


def test_republish_is_idempotent_and_limited_to_topic_time_range(spark, tmp_path):
    responses = [
        response(hour, make_response_body(), fetched_at=make_timestamp(hours=hour))
        for hour in (0, 2, 3, 9)
    ]
    append_rows(tmp_path, "responses", responses)
    delivered_message = make_message(
        1, {"timestamp": make_timestamp(hours=2).timestamp()}, make_timestamp(hours=4)
    )
    append_rows(
        tmp_path,
        "messages",
        [make_message(0, "", make_timestamp(hours=1)), delivered_message],
    )
    for expected_hours in ([3], []):
        dry_run_df = recovery.republish_lost_replies(
            spark, str(tmp_path), f"{tmp_path}/work"
        )
        assert_rows_equal(
            dry_run_df,
            [
                (make_timestamp(hours=h).timestamp(), 12.3, 3, 1, make_raw_time(), 1)
                for h in expected_hours
            ],
        )

    broker = f"{tmp_path}/messages.parquet"
    for expected_hours in ([3, 9], []):
        republished_df = recovery.republish_lost_replies(
            spark, str(tmp_path), broker=broker
        )
        assert_rows_equal(
            republished_df.select("timestamp"),
            [(make_timestamp(hours=h).timestamp(),) for h in expected_hours],
        )
    audit_df = monitoring.publish_loss_audit(spark, str(tmp_path)).select(
        "response_id", "state"
    )
    assert_rows_equal(
        audit_df, [(0, "missing"), *[(hour, "published") for hour in (2, 3, 9)]]
    )


def test_message_location_is_backfilled_only_for_unique_match(spark, tmp_path):
    fetches = [(1, 10, 12.3), (1, 11, 5.0), (2, 10, 12.3), (2, 11, 12.3)]
    responses = [
        response(
            response_id,
            make_response_body(temperature=temperature),
            location_id=location_id,
            fetched_at=make_timestamp(hours=hour),
        )
        for response_id, (hour, location_id, temperature) in enumerate(fetches)
    ]
    append_rows(tmp_path, "responses", responses)
    record = {"temperature": 12.3, "raw_time": make_raw_time()}
    messages = [
        make_message(h, record | {"timestamp": make_timestamp(hours=h).timestamp()})
        for h in (1, 2, 3)
    ]
    append_rows(tmp_path, "messages", messages)
    assert_rows_equal(
        recovery.locate_old_messages(spark, str(tmp_path)),
        [(0, 1, 10, "located"), (0, 2, None, "ambiguous"), (0, 3, None, "unmatched")],
    )


def test_time_repair_requires_consistent_event_and_ingest_times(spark):
    row = make_observation(1, 5.0, hours=9)
    ingest_ts = row["ingest_ts"]
    repairable_times = [
        " 2025-06-01T09:00 ",
        "2025-06-01 09:00:00",
        "2025-06-01T12:00Z",
        "01/06/2025, 09:00",
        f"{ingest_ts - 5:.0f}",
    ]
    skipped_times = [
        row["raw_time"],
        "06/01/2025, 09:00",
        "2025-06-01T09:00Z",
        "noon",
        None,
    ]
    rows = [
        row | {"raw_time": raw_time} for raw_time in repairable_times + skipped_times
    ]
    rows += [row | {"ingest_ts": value} for value in (ingest_ts * 1000, 0.0, None)]
    result_df = repair_times(create_df(spark, "observations", rows))
    expected = [
        (raw_time, ingest_ts, row["raw_time"])
        for raw_time in [*repairable_times, row["raw_time"]]
    ]
    assert_rows_equal(
        result_df.select("raw_time", "fixed_ingest_ts", "fixed_time"), expected
    )


def test_coordinates_are_repaired_only_when_unambiguous(spark):
    raw_coordinates = [
        ("-34,5", " 1.5e1"),
        ("34.5° S", "15° E"),
        ("\N{MINUS SIGN}34.5&longitude=15", None),
        ("-34.5", "15"),
        ("-34.5° S", "15"),
        ("34.5° E", "15"),
        ("NaN", "15"),
        ("134,5", "15"),
        ("-34.5", None),
    ]
    rows = [
        dict(location_id=i, latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(raw_coordinates)
    ]
    result_df = repair_coordinates(create_df(spark, "locations", rows)).select(
        "location_id", "lat", "lon"
    )
    assert_rows_equal(
        result_df, [(location_id, -34.5, 15.0) for location_id in range(3)]
    )


def test_missed_reading_is_imputed_from_neighbour_plus_typical_offset(spark, tmp_path):
    temperatures = [3.0, 9.0, 4.0, 8.0, 2.0, -12.0, 25.0, 7.0, 1.0]
    rows = [
        make_observation(1, temperature, hours=5 + 12 * run)
        for run, temperature in enumerate(temperatures)
    ]
    rows += [
        make_observation(2, temperatures[run] + 2, hours=5 + 12 * run)
        for run in (0, 1, 2, 3, 4, 7)
    ]
    append_rows(tmp_path, "observations", rows)
    locations = [
        dict(location_id=location_id, latitude=f"0.{location_id}", longitude="0")
        for location_id in (1, 2)
    ]
    append_rows(tmp_path, "locations", locations)
    result_df = recovery.substitute_missed_readings(spark, str(tmp_path))
    assert_rows_equal(
        result_df,
        [
            (2, make_raw_time(hours=65), -10.0, 1, None),
            (2, make_raw_time(hours=77), 27.0, 1, None),
        ],
    )


def test_each_missed_run_has_estimate_or_failure_reason(spark, tmp_path):
    runs_by_location = {1: (0, 2, 4), 2: (0, 1), 3: (0, 2), 4: (20, 22)}
    rows = [
        make_observation(location_id, float(location_id), hours=5 + 12 * run)
        for location_id in runs_by_location
        for run in runs_by_location[location_id]
    ]
    append_rows(tmp_path, "observations", rows)
    latitudes = {1: "0", 2: "80", 3: "north", 4: "-80"}
    locations = [
        dict(location_id=location_id, latitude=lat, longitude="0")
        for location_id, lat in latitudes.items()
    ]
    append_rows(tmp_path, "locations", locations)
    assert_rows_equal(
        recovery.substitute_missed_readings(spark, str(tmp_path)),
        [
            (1, make_raw_time(hours=17), 1.0, 1, None),
            (1, make_raw_time(hours=41), None, 0, "neighbours_silent"),
            (3, make_raw_time(hours=17), None, 0, "no_neighbour"),
            (4, make_raw_time(hours=257), None, 0, "no_shared_run"),
        ],
    )
