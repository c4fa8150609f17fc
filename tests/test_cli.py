"""Tests for the CLI, using the shared test SparkSession."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest

from skyledger import cli
from skyledger.sources.csv_archive import read_archive
from skyledger.sources.topics import open_topic
from skyledger.sources.weather_service import FetchSettings
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import START_TIME, assert_rows_equal, make_raw_time
from tests.test_ingest import SERVICE_URL, open_made_up_session


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    @dataclass(frozen=True)
    class OfflineSettings(FetchSettings):
        open_session: Callable = open_made_up_session

    monkeypatch.setattr(cli, "FetchSettings", OfflineSettings)
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    for name in ("WEATHER_SERVICE_URL", "KAFKA_BROKER", "TOPIC", "LAT", "LON"):
        monkeypatch.delenv(name, raising=False)


def run(command: str) -> None:
    cli.main(command.split())


def test_end_to_end_with_single_location_from_env(spark, tmp_path, monkeypatch, caplog):
    env_vars = {"LAT": "good", "LON": "0", "KAFKA_BROKER": f"{tmp_path}/broker"}
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)
    data_dir = f"{tmp_path}/tables"
    fetch_log_args = (
        f"--fetch-log {data_dir}/responses.parquet --run-at 2025-06-01T00:00"
    )
    run(f"ingest --service-url {SERVICE_URL} {fetch_log_args}")

    path_args = f"--output-path {tmp_path}/csv --checkpoint-path {tmp_path}/checkpoint"
    run(f"archive --kafka-broker {tmp_path}/broker {path_args} --time-limit 0.1")
    assert_rows_equal(
        read_archive(spark, f"{tmp_path}/csv").drop("timestamp"),
        [(12.3, 3, 1, make_raw_time())],
    )

    run(
        f"export --archive-path {tmp_path}/csv --broker {tmp_path}/broker --data-dir {data_dir}"
    )
    assert "no record has a location" in caplog.text
    for plan, column, value in [
        ("read_csv_archive", "temperature", 12.3),
        ("publish_loss_audit", "state", "published"),
        ("fetch_health_hourly", "run_hour", START_TIME),
    ]:
        run(f"run {plan} --data-dir {data_dir} --output {tmp_path}/{plan}")
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{plan}").select(column), [(value,)]
        )


def test_readme_walkthrough_produces_report(spark, tmp_path, monkeypatch):
    broker = f"{tmp_path}/broker"
    for longitude in ("1", "2"):
        env_vars = dict(
            LAT="good", LON=longitude, KAFKA_BROKER=broker, TOPIC="weather_data"
        )
        for name, value in env_vars.items():
            monkeypatch.setenv(name, value)
        run("ingest")

    readme = (Path(__file__).parents[1] / "README.md").read_text().replace("\\\n", "")
    readme = readme.replace("/shared", str(tmp_path)).replace("kafka:9092", broker)
    for subcommand, extra_args in [
        ("archive", " --drain"),
        ("export", ""),
        ("run daily_summary", ""),
    ]:
        run(re.search(f"python -m skyledger ({subcommand} .*)", readme)[1] + extra_args)
    assert (
        spark.read.parquet(f"{tmp_path}/out/daily")
        .select("location_id")
        .distinct()
        .count()
        == 2
    )


def test_rejects_default_local_paths_on_cluster(monkeypatch):
    monkeypatch.setattr(cli, "is_local", lambda spark: False)
    with pytest.raises(SystemExit):
        run("archive")


def test_follow_loads_lookup_tables_and_publishes_to_source_broker(spark, tmp_path):
    broker = write_tables(tmp_path, generate_edge_case_tables()) / "messages.parquet"
    path_args = f"--broker {broker} --data-dir {tmp_path} --work-dir {tmp_path}/work"
    run(f"follow severe_alerts {path_args} --time-limit 0.1")
    assert not open_topic(spark, str(broker), "weather_alerts").read().isEmpty()


def test_plans_are_listed_and_accept_parameters(odd_data, capsys):
    run("list")
    assert "missed_runs" in capsys.readouterr().out
    run(f"run build_requests --data-dir {odd_data} --set service_url=http://other")
    assert "http://other?" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "ingest --lat 1 --lon 2",
        f"ingest --service-url {SERVICE_URL} --broker kafka:9092 --lat 1",
        "export --data-dir anywhere",
        "follow sliding_cells --work-dir anywhere",
        "run daily_summary --data-dir anywhere --set colour=red",
    ],
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit):
        run(command)
