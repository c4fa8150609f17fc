"""Tests for the ingest job, using a fake weather service mounted as an HTTP adapter."""

import io
import sys
import threading
import time
from urllib.parse import parse_qsl, urlencode, urlsplit

import pytest
import requests
from pyspark import cloudpickle

from skyledger.jobs.ingest import (
    fetch_replies,
    ingest_locations,
    ingest_replies,
    ingest_runs,
)
from skyledger.operators.messages import decode
from skyledger.sources.tables import read_table
from skyledger.sources.topics import open_topic
from skyledger.sources.weather_service import (
    FetchSettings,
    build_requests,
    open_http_session,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    make_response_body,
    response,
    make_raw_time,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERVICE_URL = "https://weather.example/v1/forecast"
VALID_RESPONSE_BODY = make_response_body()


class FakeWeatherService(requests.adapters.BaseAdapter):
    """HTTP adapter that uses the latitude parameter to select which scenario to simulate."""

    def __init__(self):
        self.lock = threading.Lock()
        self.open_requests = 0

    def send(self, request, timeout, **_):
        scenario = dict(parse_qsl(urlsplit(request.url).query))["latitude"]
        if scenario == "hang":
            raise requests.Timeout(f"gave up after {timeout} s")
        http_response = requests.Response()
        http_response.status_code, http_response.encoding = (
            503 if scenario == "busy" else 200
        ), "utf-8"
        body = {
            "good": VALID_RESPONSE_BODY,
            "count": str(self.count_open_requests()),
        }.get(scenario, "señal")
        http_response.raw = io.BytesIO(body.encode())
        return http_response

    def count_open_requests(self) -> int:
        with self.lock:
            self.open_requests += 1
        time.sleep(0.02)
        with self.lock:
            self.open_requests -= 1
            return self.open_requests + 1

    def close(self):
        pass


def open_made_up_session():
    session = open_http_session()
    session.mount("https://", FakeWeatherService())
    return session


def create_locations_df(spark, *latitudes):
    rows = [
        dict(location_id=i, latitude=lat, longitude="0")
        for i, lat in enumerate(latitudes)
    ]
    return create_df(spark, "locations", rows)


def test_request_url_encoding_matches_urlencode(spark):
    latitudes = [
        None,
        "",
        "-34.6",
        " a+b~*%7E&c=/",
        "−34° S 雲 😀",
        "".join(map(chr, range(128))),
    ]
    base_params = dict(
        longitude="0", current_weather=True, timezone="America/Argentina/Buenos_Aires"
    )
    expected = [
        (
            location_id,
            f"{SERVICE_URL}?{urlencode(base_params if lat is None else {'latitude': lat, **base_params})}",
        )
        for location_id, lat in enumerate(latitudes)
    ]
    assert_rows_equal(
        build_requests(create_locations_df(spark, *latitudes), SERVICE_URL), expected
    )


def test_publishes_successes_and_rejects_failures_with_cause(spark, tmp_path):
    fetch_settings = FetchSettings(
        2.5, open_session=open_made_up_session, clock=lambda: 1753272000.25
    )
    locations_df = create_locations_df(spark, "good", "hang", "busy", "junk")
    broker = f"{tmp_path}/broker"
    routed = ingest_locations(
        locations_df, SERVICE_URL, broker, "weather", f"{tmp_path}/run", fetch_settings
    )

    published_df = decode(open_topic(spark, broker, "weather").read(), keep=["msg_key"])
    assert_rows_equal(
        published_df, [(None, 1753272000.25, 12.3, 3, 1, make_raw_time(), 0)]
    )
    assert_rows_equal(
        routed.rejected.select("location_id", "outcome", "body", "error_text"),
        [
            (1, "network_error", None, "Timeout: gave up after 2.5 s"),
            (2, "http_error", "señal", None),
            (3, "invalid_json", "señal", None),
        ],
    )


def test_concurrent_requests_per_task_do_not_exceed_thread_count(spark, tmp_path):
    fetch_settings = FetchSettings(
        tasks=1, threads=3, open_session=open_made_up_session
    )
    responses_df = fetch_replies(
        create_locations_df(spark, *["count"] * 40),
        SERVICE_URL,
        str(tmp_path),
        fetch_settings,
    )
    assert 1 < max(int(row.body) for row in responses_df.collect()) <= 3


def test_retried_run_does_not_refetch_or_republish(spark, tmp_path):
    args = (
        create_locations_df(spark, "good"),
        SERVICE_URL,
        f"{tmp_path}/broker",
        "weather",
    )
    for run_id, timestamp in [("first", 1.0), ("first", 2.0), ("second", 3.0)]:
        fetch_settings = FetchSettings(
            open_session=open_made_up_session, clock=lambda now=timestamp: now
        )
        ingest_locations(*args, f"{tmp_path}/{run_id}", fetch_settings)
    published_df = open_topic(spark, f"{tmp_path}/broker", "weather").read()
    assert_rows_equal(decode(published_df, ["timestamp"]), [(1.0,), (3.0,)])


@pytest.mark.parametrize(
    "missing", ["service_url", "broker", "topic", "run_dir", "longitude"]
)
def test_missing_setting_or_column_fails_before_fetching(spark, tmp_path, missing):
    valid_settings = dict(
        service_url=SERVICE_URL,
        broker=f"{tmp_path}/b",
        topic="t",
        run_dir=f"{tmp_path}/r",
    )
    settings = {
        name: "" if name == missing else value for name, value in valid_settings.items()
    }
    with pytest.raises(ValueError):
        ingest_locations(create_locations_df(spark, "good").drop(missing), **settings)
    assert not list(tmp_path.iterdir())


def test_publish_failure_fails_job(spark, tmp_path):
    class FailingTopic:
        address = "nowhere"

        def publish(self, messages, publish_id):
            raise TimeoutError("no acknowledgement")

    responses_df = create_df(spark, "responses", [response(1, VALID_RESPONSE_BODY)])
    with pytest.raises(TimeoutError):
        ingest_replies(responses_df, FailingTopic(), str(tmp_path))


def test_each_logged_response_is_published_or_rejected_exactly_once(
    spark, odd_data, tmp_path
):
    responses_df = read_table(spark, str(odd_data), "responses")
    topic = open_topic(spark, f"{tmp_path}/broker")
    rejected_df = ingest_replies(responses_df, topic, str(tmp_path)).rejected
    assert topic.read().count() + rejected_df.count() == responses_df.distinct().count()
    assert rejected_df.select(responses_df.columns).subtract(responses_df).isEmpty()


def test_topic_receives_one_message_per_published_run(spark, odd_data, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/broker")
    runs_df = ingest_runs(
        read_table(spark, str(odd_data), "responses"), topic, str(tmp_path)
    )
    published_rows = (
        runs_df.filter("state = 'published'")
        .select("location_id", "timestamp")
        .collect()
    )
    assert_rows_equal(
        decode(topic.read(), ["location_id", "timestamp"]), published_rows
    )
    assert {"state=failed", "state=skipped"} < {
        path.name for path in (tmp_path / "runs").iterdir()
    }
