"""Plans for ingestion, from the location list and service responses through to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import ingest
from skyledger.operators import locations, messages, replies
from skyledger.schemas import RECORD_SCHEMA
from skyledger.sources import weather_service
from skyledger.sources.tables import read_table
from skyledger.sources.topics import open_topic
from skyledger.sources.workspace import materialise, resolve_work_dir
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.sinks import parquet_sink, read_parquet_sink

EXAMPLE_SERVICE_URL = "https://weather.example/v1/forecast"


def validate_locations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate locations before polling, and write valid and rejected rows separately."""
    validated = locations.with_validation_status(
        read_table(spark, data_dir, "locations")
    )
    route = F.when(F.col("status") == "ok", "usable").otherwise("refused")
    path = f"{resolve_work_dir(spark, work_dir)}/locations"
    return materialise(validated.withColumn("route", route), path, "route").drop(
        "route"
    )


def build_requests(
    spark: SparkSession, data_dir: str, service_url: str = EXAMPLE_SERVICE_URL
) -> DataFrame:
    """Build the request URL that the ingest job would call for each location."""
    return weather_service.build_requests(
        read_table(spark, data_dir, "locations"), service_url
    )


def response_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify logged responses, and write accepted and rejected rows separately."""
    responses = read_table(spark, data_dir, "responses")
    routed = ingest.route_replies(responses, resolve_work_dir(spark, work_dir))
    columns = ["response_id", "location_id", "status_code", "outcome"]
    return routed.accepted.select(columns).unionByName(routed.rejected.select(columns))


def ingest_responses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the ingest job on logged responses, and return the published records."""
    run_dir = resolve_work_dir(spark, work_dir)
    topic = open_topic(spark, f"{run_dir}/broker")
    ingest.ingest_replies(read_table(spark, data_dir, "responses"), topic, run_dir)
    return messages.decode(topic.read(), ("location_id", *RECORD_SCHEMA.names))


def ingest_with_retry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each scheduled run, retrying a crash once and publishing at most one message."""
    run_dir = resolve_work_dir(spark, work_dir)
    topic = open_topic(spark, f"{run_dir}/broker")
    runs = ingest.ingest_runs(read_table(spark, data_dir, "responses"), topic, run_dir)
    return runs.select(
        "location_id", "run_at", "attempt", "response_id", "outcome", "state"
    )


def recover_wind_fields(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reprocess accepted responses and write records with the wind fields that ingest drops."""
    columns = ("location_id", *RECORD_SCHEMA.names, *replies.WIND_COLUMNS)
    accepted_df = replies.get_distinct_accepted_responses(
        read_table(spark, data_dir, "responses"), *columns, with_wind=True
    )
    stored_df = materialise(
        accepted_df, f"{resolve_work_dir(spark, work_dir)}/observations_with_wind"
    )
    return stored_df.select(
        "response_id", "location_id", "temperature", *replies.WIND_COLUMNS
    )


def republish_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the archive to a new topic, and return the records a new consumer receives."""
    run_dir = resolve_work_dir(spark, work_dir)
    topic = open_topic(spark, f"{run_dir}/broker")
    ingest.republish(
        read_table(spark, data_dir, "observations"), topic, publish_id=run_dir
    )
    decoded_stream = messages.decode_with_keys(topic.stream())
    path = f"{run_dir}/received"
    sink = parquet_sink(decoded_stream, path, f"{run_dir}/checkpoint")
    return StreamJob(
        spark, [sink], lambda: read_parquet_sink(decoded_stream, path)
    ).drain()
