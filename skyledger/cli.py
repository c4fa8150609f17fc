"""Command-line interface. Each command runs once; scheduling and retries are left to the caller."""

import argparse
import hashlib
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.archive import ArchiveSettings, run_archive
from skyledger.jobs.ingest import ingest_locations, log_replies
from skyledger.jobs.upkeep import export_tables
from skyledger.plans import catalogue
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import build_session, is_local
from skyledger.sources.files import StoragePath
from skyledger.sources.tables import read_table, stream_table, table_path
from skyledger.sources.topics import DEFAULT_TOPIC, open_topic
from skyledger.sources.weather_service import DEFAULT_SERVICE_URL, FetchSettings
from skyledger.sources.workspace import resolve_work_dir
from skyledger.streaming import alerts, delivery, routing, sessions, summaries
from skyledger.streaming.runner import DEFAULT_INTERVAL

_LOG = logging.getLogger(__name__)

# Broker address, archive path and checkpoint path of a standard deployment.
DEFAULT_BROKER = "kafka:9092"
DEFAULT_OUTPUT_PATH = "/data/weather_csv"
DEFAULT_CHECKPOINT_PATH = "/data/checkpoint_weather"

_STREAM_JOBS = {
    job.__name__: job
    for job in (
        routing.preview,
        routing.fan_out,
        routing.quarantine,
        routing.route_by_delay,
        delivery.drop_resends,
        delivery.confirmations,
        summaries.current_conditions,
        summaries.hourly_conditions,
        summaries.sliding_cells,
        summaries.reading_ages,
        sessions.reporting_sessions,
        alerts.frost_alerts,
        alerts.severe_alerts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options = build_parser().parse_args(argv)
    options.command(options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, command, add_arguments in (
        ("ingest", _ingest, _ingest_arguments),
        ("archive", _archive, _archive_arguments),
        ("follow", _follow, _follow_arguments),
        ("export", _export, _export_arguments),
        ("run", _run, _run_arguments),
        ("list", _list, None),
    ):
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command, fail=subparser.error)
        if add_arguments:
            add_arguments(subparser)
    return parser


def _ingest_arguments(parser: argparse.ArgumentParser) -> None:
    add, env = parser.add_argument, os.environ.get
    service_url = env("WEATHER_SERVICE_URL", DEFAULT_SERVICE_URL)
    add("--service-url", default=service_url, help="or set WEATHER_SERVICE_URL")
    add(
        "--broker",
        default=env("KAFKA_BROKER"),
        help="host:port or a folder; or set KAFKA_BROKER",
    )
    add("--topic", default=env("TOPIC", DEFAULT_TOPIC), help="or set TOPIC")
    add("--locations", help="Parquet table of location_id, latitude and longitude")
    add("--lat", default=env("LAT"), help="poll this one place instead; or set LAT")
    add("--lon", default=env("LON"), help="or set LON")
    add(
        "--location-id",
        type=int,
        help="that place's id; by default derived from its coordinates",
    )
    add(
        "--run-dir",
        help="folder for replies and rejects; give it again to retry the run",
    )
    add("--fetch-log", help="table to append the replies to, for the audits")
    add(
        "--run-at",
        type=_instant,
        help="when the run was due, in UTC; by default when it starts",
    )
    add("--attempt", type=int, default=1, help="which try of that run this is")
    add(
        "--timeout",
        type=float,
        default=FetchSettings.timeout_seconds,
        help="seconds per request",
    )
    add(
        "--tasks", type=int, help="tasks that call the service; by default one per core"
    )
    add(
        "--threads",
        type=int,
        default=FetchSettings.threads,
        help="open requests per task",
    )
    _add_key_value_argument(parser, "--broker-option", "a kafka.* setting")


def _ingest(options: argparse.Namespace) -> None:
    """Fetch the current weather for every location and publish it."""
    if not options.broker:
        options.fail("give --broker or set KAFKA_BROKER")
    if not options.locations and not (options.lat and options.lon):
        options.fail("give either --locations or both --lat and --lon")
    run_at = options.run_at or datetime.now(UTC)
    spark = build_session("skyledger-ingest")
    if options.locations:
        locations = spark.read.parquet(options.locations)
    else:
        location_id = options.location_id
        coordinates = (options.lat, options.lon)
        location_row = (
            _derive_location_id(*coordinates) if location_id is None else location_id
        ), *coordinates
        locations = spark.createDataFrame([location_row], TABLE_SCHEMAS["locations"])
    run_dir = resolve_work_dir(spark, options.run_dir)
    routed = ingest_locations(
        locations,
        options.service_url,
        options.broker,
        options.topic,
        run_dir,
        FetchSettings(options.timeout, options.tasks, options.threads),
        dict(options.broker_option),
    )
    if options.fetch_log:
        log_replies(spark, run_dir, options.fetch_log, run_at, options.attempt)
    rejection_counts = dict(routed.rejected.groupBy("outcome").count().collect())
    _LOG.info(
        "published %d, rejected %s; see %s",
        routed.accepted.count(),
        rejection_counts or 0,
        run_dir,
    )


def _derive_location_id(latitude: str, longitude: str) -> int:
    """Hash the coordinate strings, exactly as given, into a deterministic non-negative ID."""
    return (
        int.from_bytes(hashlib.sha256(f"{latitude},{longitude}".encode()).digest()[:8])
        >> 1
    )


def _archive_arguments(parser: argparse.ArgumentParser) -> None:
    _add_stream_arguments(parser, time_limit=ArchiveSettings.time_limit)
    add = parser.add_argument
    add("--output-path", default=DEFAULT_OUTPUT_PATH, help="folder of the CSV archive")
    add(
        "--checkpoint-path",
        default=DEFAULT_CHECKPOINT_PATH,
        help="folder of its checkpoint",
    )
    add(
        "--with-location", action="store_true", help="add location_id as a sixth column"
    )
    add(
        "--strict",
        action="store_true",
        help="archive nulls for what is not standard JSON",
    )
    add("--quiet", action="store_true", help="do not print the batches")


def _archive(options: argparse.Namespace) -> None:
    """Append a topic to a CSV archive and print it to the console."""
    settings = ArchiveSettings(
        broker=options.broker,
        output_path=options.output_path,
        checkpoint_path=options.checkpoint_path,
        topic=options.topic,
        interval=options.interval,
        time_limit=options.time_limit or None,
        drain=options.drain,
        console=not options.quiet,
        strict=options.strict,
        with_location=options.with_location,
        source_options=dict(options.source_option),
    )
    spark = build_session("skyledger-archive")
    default_paths = {DEFAULT_OUTPUT_PATH, DEFAULT_CHECKPOINT_PATH}
    for path in default_paths & {options.output_path, options.checkpoint_path}:
        if not is_local(spark) and StoragePath(spark, path).is_on_local_disk():
            options.fail(
                f"{path} is on one machine's disk; name a path that executors share"
            )
    run_archive(spark, settings)


def _follow_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=_STREAM_JOBS, metavar="JOB", help=", ".join(_STREAM_JOBS)
    )
    _add_stream_arguments(parser, time_limit=0)
    parser.add_argument(
        "--work-dir", required=True, help="folder for output and checkpoint"
    )
    parser.add_argument(
        "--data-dir", help="folder of the other tables, if the job needs any"
    )
    parser.add_argument(
        "--alert-topic", default=alerts.ALERT_TOPIC, help="on the same broker"
    )
    parser.add_argument(
        "--only", choices=("archive", "mirror"), help="run one output of fan_out"
    )


def _follow(options: argparse.Namespace) -> None:
    """Run one of the streaming jobs on a topic."""
    build_job = _STREAM_JOBS[options.job]
    job_parameters = inspect.signature(build_job).parameters
    tables = [
        name for name in job_parameters if name in TABLE_SCHEMAS and name != "messages"
    ]
    if tables and not options.data_dir:
        options.fail(f"{options.job} needs --data-dir for {' and '.join(tables)}")
    spark = build_session(f"skyledger-{options.job}")
    open_broker_topic = partial(
        open_topic, spark, options.broker, options=dict(options.source_option)
    )
    inputs = {name: _read_side_input(spark, options.data_dir, name) for name in tables}
    if "alert_topic" in job_parameters:
        inputs["alert_topic"] = open_broker_topic(options.alert_topic)
    if "only" in job_parameters:
        inputs["only"] = options.only
    job = build_job(
        open_broker_topic(options.topic).stream(), work_dir=options.work_dir, **inputs
    )
    if options.drain:
        job.catch_up(options.time_limit or None)
    else:
        job.follow(options.interval, options.time_limit or None)


def _read_side_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the fetch log as a stream, since it keeps growing, and other tables as static lookups."""
    return (stream_table if name == "responses" else read_table)(spark, data_dir, name)


def _export_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data-dir", required=True, help="folder to put the tables in")
    parser.add_argument(
        "--archive-path", help="CSV archive to make the three archive tables from"
    )
    parser.add_argument("--broker", help="broker to make the messages table from")
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="topic to read")


def _export(options: argparse.Namespace) -> None:
    """Export a CSV archive or a topic to the tables that plans read."""
    if not options.archive_path and not options.broker:
        options.fail("give --archive-path, --broker or both")
    spark = build_session("skyledger-export")
    if options.archive_path:
        export_tables(spark, options.archive_path, options.data_dir)
    if options.broker:
        messages = open_topic(spark, options.broker, options.topic).read()
        messages.write.parquet(table_path(options.data_dir, "messages"))


def _run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "plan", choices=catalogue(), metavar="PLAN", help="see the list command"
    )
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result, which is otherwise shown"
    )
    _add_key_value_argument(
        parser, "--set", "a parameter of the plan, such as work_dir"
    )


def _run(options: argparse.Namespace) -> None:
    """Run a named plan on a data directory."""
    plan = catalogue()[options.plan]
    parameters = dict(options.set)
    allowed_parameters = list(inspect.signature(plan).parameters)[2:]
    if not parameters.keys() <= set(allowed_parameters):
        options.fail(
            f"{options.plan} takes {', '.join(allowed_parameters) or 'no parameters'}"
        )
    result = plan(
        build_session(f"skyledger-{options.plan}"), options.data_dir, **parameters
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: argparse.Namespace) -> None:
    """List the named plans."""
    for name, plan in catalogue().items():
        print(f"{name:31}{inspect.getdoc(plan).splitlines()[0]}")


def _add_stream_arguments(parser: argparse.ArgumentParser, time_limit: float) -> None:
    add = parser.add_argument
    add(
        "--broker",
        "--kafka-broker",
        default=DEFAULT_BROKER,
        help="host:port or a folder",
    )
    add("--topic", default=DEFAULT_TOPIC, help="topic to read")
    add(
        "--interval",
        "--processing-time-interval",
        default=DEFAULT_INTERVAL,
        help="per batch",
    )
    add(
        "--time-limit",
        type=float,
        default=time_limit,
        help="seconds to run for; 0 for no limit",
    )
    add("--drain", action="store_true", help="stop once the topic is caught up with")
    _add_key_value_argument(
        parser, "--source-option", "an option of Spark's source, such as minPartitions"
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )
