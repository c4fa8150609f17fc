"""Ingest job: query the weather service for every location and publish the readings.

Each run stores its tables in its own directory. Reusing that directory retries the run: completed
steps are skipped, so the service is not called twice and a completed publish is not repeated.
"""

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import require_columns
from skyledger.operators.messages import encode
from skyledger.operators.replies import (
    classify_responses,
    is_accepted,
    resolve_final_attempts,
)
from skyledger.schemas import LOCATED_RECORD_SCHEMA, RECORD_SCHEMA, TABLE_SCHEMAS
from skyledger.sources.files import StoragePath
from skyledger.sources.topics import Topic, open_topic
from skyledger.sources.weather_service import FetchSettings, build_requests, fetch
from skyledger.sources.workspace import materialise_if_absent

_REPLIES_DIR = "replies"


@dataclass(frozen=True)
class RoutedReplies:
    """Stored replies: accepted ones with their parsed record, rejected ones with body and reason."""

    accepted: DataFrame
    rejected: DataFrame


def ingest_locations(
    locations: DataFrame,
    service_url: str,
    broker: str,
    topic: str,
    run_dir: str,
    fetch_settings: FetchSettings | None = None,
    broker_options: dict[str, str] | None = None,
) -> RoutedReplies:
    """Send one request per location and publish one message per accepted reply.

    Invalid settings fail the run before any request is sent, and a publish error fails it
    afterwards. A failed fetch is only recorded as a rejected reply.
    """
    if not topic:
        raise ValueError("a topic is required")
    target_topic = open_topic(locations.sparkSession, broker, topic, broker_options)
    replies = fetch_replies(locations, service_url, run_dir, fetch_settings)
    return ingest_replies(replies, target_topic, run_dir)


def fetch_replies(
    locations: DataFrame,
    service_url: str,
    run_dir: str,
    fetch_settings: FetchSettings | None = None,
) -> DataFrame:
    """Call the service once for every location and return the stored replies."""
    if not service_url or not service_url.startswith(("http://", "https://")):
        raise ValueError(
            f"the service address must be an HTTP(S) URL, not {service_url!r}"
        )
    if not run_dir:
        raise ValueError("a folder for the run is required")
    require_columns(locations, *TABLE_SCHEMAS["locations"].names)
    replies = fetch(
        build_requests(locations, service_url), fetch_settings or FetchSettings()
    )
    return materialise_if_absent(replies, f"{run_dir}/{_REPLIES_DIR}")


def log_replies(
    spark: SparkSession, run_dir: str, log_path: str, run_at: datetime, attempt: int = 1
) -> None:
    """Append a run's replies to the fetch log, the ``responses`` table that audits read.

    ``response_id`` is deterministic, so rows from a run logged twice are deduplicated downstream.
    """
    replies = spark.read.parquet(f"{run_dir}/{_REPLIES_DIR}")
    log_rows = replies.withColumns(
        {"run_at": F.lit(run_at), "attempt": F.lit(attempt)}
    ).withColumn(
        "response_id", F.xxhash64("location_id", "run_at", "attempt", "fetched_at")
    )
    log_rows.select(TABLE_SCHEMAS["responses"].names).write.mode("append").parquet(
        log_path
    )


def ingest_replies(replies: DataFrame, topic: Topic, run_dir: str) -> RoutedReplies:
    """Publish one message per accepted reply, whether newly fetched or previously logged."""
    routed = route_replies(replies, run_dir)
    _publish_once(routed.accepted, topic, run_dir)
    return routed


def route_replies(replies: DataFrame, run_dir: str) -> RoutedReplies:
    """Write accepted and rejected replies to separate partitions, parsing each body once.

    Replies are deduplicated by ``response_id`` if present. Only rejected replies keep their body,
    so most of the text is neither shuffled nor written.
    """
    require_columns(replies, "location_id", "status_code", "body", "fetched_at")
    routing_cols = {
        "body": F.when(~is_accepted(), F.col("body")),
        "route": F.when(is_accepted(), "accepted").otherwise("rejected"),
    }
    classified = classify_responses(replies).withColumns(routing_cols)
    if "response_id" in classified.columns:
        classified = classified.dropDuplicates(["response_id"])
    stored = materialise_if_absent(classified, f"{run_dir}/routed", "route")
    return RoutedReplies(
        accepted=stored.filter(F.col("route") == "accepted").drop("route", "body"),
        rejected=stored.filter(F.col("route") == "rejected").drop(
            "route", *RECORD_SCHEMA.names
        ),
    )


def ingest_runs(responses: DataFrame, topic: Topic, run_dir: str) -> DataFrame:
    """Publish at most one message per location and scheduled run in a fetch log.

    Returns the runs, stored partitioned by ``state`` with the outcome that determined it.
    """
    runs = materialise_if_absent(
        resolve_final_attempts(classify_responses(responses)),
        f"{run_dir}/runs",
        "state",
    )
    _publish_once(runs.filter(F.col("state") == "published"), topic, run_dir)
    return runs


def republish(
    observations: DataFrame, topic: Topic, publish_id: str | None = None
) -> None:
    """Republish every archived row, including blanks and duplicates, for a consumer to replay."""
    publish_records(
        observations.withColumnRenamed("ingest_ts", "timestamp"), topic, publish_id
    )


def publish_records(
    records: DataFrame, topic: Topic, publish_id: str | None = None
) -> None:
    """Publish each record with its ``location_id``, which older consumers ignore."""
    topic.publish(encode(records.select(LOCATED_RECORD_SCHEMA.names)), publish_id)


def _publish_once(records: DataFrame, topic: Topic, run_dir: str) -> None:
    """Publish unless the run has a marker file for this topic, as Kafka cannot detect a repeat."""
    run_path = StoragePath(records.sparkSession, run_dir)
    marker_name = f"published-{hashlib.sha256(topic.address.encode()).hexdigest()[:16]}"
    if not (run_path / marker_name).exists():
        publish_records(records, topic, run_dir)
        run_path.add_text(marker_name, topic.address)
