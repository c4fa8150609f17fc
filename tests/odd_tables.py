"""Generate a small dataset with many ties, boundary values and malformed records.

All data is synthetic, and some of it is intentionally corrupted.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.support import (
    append_rows,
    make_timestamp,
    make_response_body,
    make_message,
    make_observation,
    response,
    make_raw_time,
)

NAN, INFINITY = float("nan"), float("inf")
BIG_ID = 2**40

WEATHER_CODES = [
    dict(
        weathercode=code,
        condition_name=group,
        condition_group=group,
        is_wet=is_wet,
        severity=severity,
    )
    for code, group, is_wet, severity in [
        (0, "clear", False, 0),
        (3, "cloud", False, 0),
        (61, "rain", True, 1),
        (65, "rain", True, 3),
        (95, "storm", True, 3),
    ]
]

_COORDINATES = [
    *[(f"-34.{6000 + 170 * step}", f"-58.{3000 + 90 * step**2}") for step in range(8)],
    ("-34.60", "-58.3"),
    ("0", "-0.0"),
    ("-0", "0.000"),
    ("10.1", "179.99"),
    ("10.1", "-180"),
    ("90", "12"),
    ("89.99", "-170"),
    ("80.1", "3.3"),
    ("90.01", "0"),
    ("1e1", "2"),
    (" 1", "2"),
    ("1\n", "2"),
    ("-34,6", "~é&x=*/+ %"),
    ("34,5° S", "\N{MINUS SIGN}58.25"),
    ("-3° S", "4° O"),
    ("-3.5&longitude=+7", None),
    ("", "5"),
    (None, "5"),
    (None, None),
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00",
    "2025-06-01T24:00",
    "2025-06-01T10:00\n",
    " 2025-06-01T10:00 ",
    "2025-06-01T10:00:00",
    "2025-6-1T10:00",
    "2025-06-01T10:00+99:99",
    "31/02/2025, 10:00",
    'día "1", \\ a\r\nb',
    "1582-10-10T05:00",
    "9999-12-31T10:00",
    "1969-12-31T23:45",
    "1970-01-01T00:00",
]
_INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>",
    "[1]",
    '"busy"',
    "{}",
    '{"current_weather": { }}',
    '{"current_weather":0.0}',
    '{"current_weather":"0"}',
    '{"current_weather":{"time":1,"time":"x"}}',
    make_response_body() + "<!-- cached -->",
    make_response_body()[:-3],
]
_INVALID_MESSAGE_VALUES = [
    None,
    b"",
    b"\xff\xfe",
    "not json",
    "[{}]",
    "{}",
    "7",
    '{"timestamp": 1.5, "is_',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    location_ids = [BIG_ID + i for i in range(len(_COORDINATES))]
    observations = _generate_observations(rng, [*location_ids[:-2], 7, None])
    responses = _generate_responses(rng, location_ids[:4])
    files, commits = _generate_archive_files_and_commits()
    return {
        "locations": [
            dict(location_id=location_id, latitude=lat, longitude=lon)
            for location_id, (lat, lon) in zip(location_ids, _COORDINATES)
        ],
        "observations": observations,
        "responses": responses,
        "messages": _generate_messages(rng, observations, responses),
        "archive_files": files,
        "archive_commits": commits,
        "weather_codes": WEATHER_CODES,
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    for name, rows in tables.items():
        append_rows(data_dir, name, rows)
    return data_dir


def _generate_observations(rng: random.Random, location_ids: list) -> list[dict]:
    rows = [dict.fromkeys(make_observation(1, 0.0))] * 3
    for location_id in location_ids:
        minutes, temperature, code = 5 * 60, 1.0, 0
        while minutes < 40 * 24 * 60:
            if rng.random() < 0.45:
                temperature = rng.choice(
                    [-3.0, -0.5, -0.0, 0.0, 1.5, 2.0, 9.75, 12.25, 25.0]
                )
                code = rng.choice([0, 3, 61, 65, 95])
            row = make_observation(
                location_id, temperature, code, minutes // 720 % 2, minutes=minutes
            )
            rows += [_corrupt_row(rng, row) for _ in range(rng.choice([1, 1, 1, 2, 3]))]
            minutes_to_next_run = 720 - (minutes - 300) % 720
            minutes += rng.choice(
                [15, 45, 60, 780, 781, *[minutes_to_next_run] * 6, 180]
            )
    return rows


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    ingest_ts = row["ingest_ts"]
    corruptions = {
        "ingest_ts": [
            None,
            NAN,
            INFINITY,
            0.0,
            1e300,
            *[ingest_ts + s for s in (-5, 895, 3595, 3596)],
        ],
        "temperature": [None, NAN, -999.0, -90.0, 60.0, 60.1, 4.5],
        "weathercode": [None, -1, 65],
        "is_day": [None, 7],
        "raw_time": _INVALID_TIMESTAMPS,
    }
    if 0 < ingest_ts < 2e9:
        local_time = datetime.fromtimestamp(
            ingest_ts - 5, timezone(timedelta(hours=-3))
        )
        time_formats = [
            "%d/%m/%Y, %H:%M",
            "%Y-%m-%d\n%H:%M",
            '{"local":"%Y-%m-%dT%H:%M"}',
        ]
        timestamps = [
            local_time.isoformat(),
            local_time.astimezone(UTC).isoformat(),
            f"{ingest_ts - 5:.0f}",
        ]
        corruptions["raw_time"] = [
            *_INVALID_TIMESTAMPS,
            *map(local_time.strftime, time_formats),
            *timestamps,
        ]
        corruptions["ingest_ts"].append(ingest_ts * 1000)
    return row | {
        column: rng.choice(values)
        for column, values in corruptions.items()
        if rng.random() < 0.05
    }


def _generate_responses(rng: random.Random, location_ids: list[int]) -> list[dict]:
    body_overrides = [
        {},
        {"temperature": NAN, "windspeed": "9 km/h"},
        {"temperature": "12.3", "weathercode": 3.0, "is_day": True},
        {"time": " padded ", "gusts": {"peak": 31}, "winddirection": 270},
        {"time": {"local": [1, "é"]}, "gusts": [1], "weathercode": 2**31},
        {"time": None, "peak": 3, "windspeed": 10**25},
        {"time": make_raw_time(hours=1), "windspeed": 0.9, "winddirection": 90},
        {
            "time": make_raw_time(hours=2),
            "windspeed": 7,
            "winddirection": 360,
            "gusts": {"peak": NAN},
        },
        {
            "time": make_raw_time(hours=3),
            "windspeed": 1,
            "winddirection": 22.5,
            "gusts": {"peak": 9.5},
        },
    ]
    rows = []
    durations = [-1, 2, 2, 2.000001, 60, 301.5]
    for response_id in rng.sample(range(10_000), 500):
        run_at = make_timestamp(hours=12 * rng.randrange(40))
        is_well_formed = rng.random() < 0.5
        rows.append(
            response(
                response_id,
                (
                    make_response_body(**rng.choice(body_overrides))
                    if is_well_formed
                    else rng.choice(_INVALID_RESPONSE_BODIES)
                ),
                rng.choice([200] * 6 + [None, 204, 503]),
                location_id=rng.choice(location_ids),
                run_at=run_at,
                attempt=rng.choice([1, 1, 2]),
                fetched_at=run_at + timedelta(seconds=rng.choice(durations)),
            )
        )
    return rows + rng.sample(rows, 40)


def _generate_messages(
    rng: random.Random, observations: list[dict], responses: list[dict]
) -> list[dict]:
    events = [(value, make_timestamp(days=1)) for value in _INVALID_MESSAGE_VALUES * 2]
    for row in rng.sample(observations, 1200):
        jittered_row = {
            **row,
            "ingest_ts": (row["ingest_ts"] or 0.0) + rng.choice([-1, 0, 0, 1]),
        }
        record = _corrupt_row(rng, jittered_row)
        record["timestamp"] = record.pop("ingest_ts")
        if rng.random() < 0.03:
            del record[rng.choice(list(record))]
        if rng.random() < 0.05:
            record[rng.choice(list(record))] = rng.choice(["3", 3.5, True, "NaN", [1]])
        payload = json.dumps(record) + rng.choice([""] * 9 + ['{"is_day": 0}'])
        events.append(
            (
                payload,
                make_timestamp(
                    hours=rng.randrange(600), milliseconds=rng.choice([0, 0, 1])
                ),
            )
        )
    for row in rng.sample(responses, 200):
        record = {
            "timestamp": row["fetched_at"].timestamp(),
            "raw_time": make_raw_time(minutes=rng.choice([0, 0, 0, 15, 90])),
            "temperature": rng.choice([12.3, 12.3, -1.0]),
            "location_id": rng.choice([row["location_id"]] * 3 + [None]),
        }
        delay = timedelta(
            seconds=rng.choice([-61, -60, -10, 0.25, 10, 10.001, 600, 601])
        )
        events.append((record, row["fetched_at"] + delay))
    events += rng.sample(events, 100)
    offsets = rng.sample(range(-70, len(events) + 50), len(events))
    topics = ["weather_data"] * 20 + ["Weather_Data", "trial/1"]
    return [
        make_message(
            offset, value, appended_at, rng.choice([0] * 9 + [5]), rng.choice(topics)
        )
        for offset, (value, appended_at) in zip(offsets, events)
    ]


def _generate_archive_files_and_commits() -> tuple[list[dict], list[dict]]:
    complete_csv = '1.75327200025E9,12.3,3,1,2025-07-23T09:00,5\n,,,,\n1.0,NaN,3.0,x,"a\\"b, é",6,extra\n'
    csv_by_name = {
        "a.csv": complete_csv,
        "B.csv": complete_csv,
        "stray.csv": complete_csv,
        "lone.csv": "1.0\n",
        "empty.csv": "",
        "stray-empty.csv": "",
        "header.csv": 'timestamp,temperature\n\n2.0,-999.0,,,""\n3.0,1.5,0,0,1969-12-31T23:45,5',
        "cut.csv": complete_csv + '4.0,2.5,0,1,"14/05/2025, 1',
    }
    files = [
        dict(file_name=name, modified_at=make_timestamp(), csv_text=text)
        for name, text in csv_by_name.items()
    ]
    sizes = {
        name: len(csv_by_name[name].encode())
        for name in ("a.csv", "B.csv", "empty.csv")
    }
    sizes |= {"header.csv": 9, "cut.csv": 999, "gone.csv": 5}
    commits = [
        dict(file_name=name, batch_id=size % 3, size_bytes=size)
        for name, size in sizes.items()
    ]
    return files, commits + commits[:2]
