"""The archive job: decode a topic and append it to a CSV directory and to the console."""

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from skyledger.jobs.ingest import ingest_replies
from skyledger.operators.messages import POSITION_COLUMNS, decode, decode_leniently
from skyledger.operators.skew import join_dimension
from skyledger.schemas import LOCATED_RECORD_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from skyledger.sources.csv_archive import last_batch_id, list_commits, read_archive
from skyledger.sources.topics import DEFAULT_TOPIC, Topic, open_topic
from skyledger.streaming.runner import DEFAULT_INTERVAL, is_idle, run_streams, running
from skyledger.streaming.sinks import console_sink, csv_sink


@dataclass(frozen=True)
class ArchiveSettings:
    """Source, sink and run duration settings for the archive job.

    A run writes a bounded micro-batch every ``interval`` for ``time_limit`` seconds, or
    indefinitely if that is None. With ``drain`` it stops early once it has caught up. Malformed
    messages are parsed on a best-effort basis unless ``strict`` is set. The location ID and the
    message's position in the topic are optional columns.
    """

    broker: str
    output_path: str
    checkpoint_path: str
    topic: str = DEFAULT_TOPIC
    interval: str = DEFAULT_INTERVAL
    time_limit: float | None = 60.0
    drain: bool = False
    console: bool = True
    strict: bool = False
    with_location: bool = False
    with_position: bool = False
    source_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.output_path or not self.checkpoint_path:
            raise ValueError("both an output path and a checkpoint path are required")

    @classmethod
    def under(
        cls, root: str, broker: str, topic: str = DEFAULT_TOPIC, **kwargs: Any
    ) -> Self:
        """Create settings whose paths are in a topic-specific directory under ``root``."""
        # The hash avoids collisions between names differing only in case or path-unsafe characters.
        digest = hashlib.sha256(topic.encode()).hexdigest()[:12]
        topic_dir = f"{root}/topic-{re.sub('[^A-Za-z0-9]', '_', topic)}-{digest}"
        return cls(
            broker, f"{topic_dir}/archive", f"{topic_dir}/checkpoint", topic, **kwargs
        )

    @property
    def schema(self) -> StructType:
        record_schema = LOCATED_RECORD_SCHEMA if self.with_location else RECORD_SCHEMA
        return StructType(
            [
                *record_schema,
                *(
                    MESSAGE_SCHEMA[name]
                    for name in POSITION_COLUMNS
                    if self.with_position
                ),
            ]
        )

    def open_topic(self, spark: SparkSession) -> Topic:
        return open_topic(spark, self.broker, self.topic, self.source_options)


def run_archive(spark: SparkSession, settings: ArchiveSettings) -> bool:
    """Run the job once; return whether it ended because it had drained the topic.

    The first run starts at the earliest offset and later ones at the checkpoint, so each message
    becomes exactly one line. No stream is left running, whether the job returns or raises.
    """
    topic = settings.open_topic(spark)
    last_checked = {}

    def is_drained(query: StreamingQuery) -> bool:
        progress = query.lastProgress
        if progress is None or last_checked.get(query) == progress["timestamp"]:
            return is_idle(query)
        last_checked[query] = progress["timestamp"]
        return topic.is_exhausted_by(progress) or is_idle(query)

    writers = _build_stream_writers(topic, settings)
    drained = run_streams(
        spark, writers, settings.time_limit, is_drained if settings.drain else None
    )
    return drained[0]


@contextmanager
def archiving(
    spark: SparkSession, settings: ArchiveSettings
) -> Iterator[Callable[[], None]]:
    """Run the job in the background during a ``with`` block, then stop it once it has caught up.

    Yields a function that blocks until all published messages have been archived.
    """
    with running(
        spark, _build_stream_writers(settings.open_topic(spark), settings)
    ) as queries:

        def wait_until_caught_up() -> None:
            for query in queries:
                query.processAllAvailable()

        yield wait_until_caught_up
        wait_until_caught_up()


def run_until_drained(spark: SparkSession, settings: ArchiveSettings) -> list[int]:
    """Repeat time-limited runs until the topic is drained; return the last batch ID after each."""
    drained, last_batch_ids = False, []
    while not drained:
        drained = run_archive(spark, replace(settings, drain=True))
        last_batch_ids.append(last_batch_id(spark, settings.output_path))
    return last_batch_ids


def catch_up(spark: SparkSession, settings: ArchiveSettings) -> DataFrame:
    """Drain the topic and return the archive."""
    run_until_drained(spark, settings)
    return read_archive(spark, settings.output_path, settings.schema)


def read_archive_with_lineage(
    spark: SparkSession, settings: ArchiveSettings, last_batch_ids: Sequence[int]
) -> DataFrame:
    """Read the archive with the 1-based ``run_number`` and ``batch_number`` that wrote each row.

    ``last_batch_ids`` holds the archive's last batch ID after each run.
    """
    batch_id = F.col("batch_id")
    num_earlier_runs = F.size(
        F.filter(F.lit(list(last_batch_ids)), lambda last_id: last_id < batch_id)
    )
    file_lineage = list_commits(spark, settings.output_path).select(
        "file_name",
        (num_earlier_runs + 1).alias("run_number"),
        (batch_id + 1).alias("batch_number"),
    )
    records = read_archive(spark, settings.output_path, settings.schema)
    records = records.select("*", "_metadata.file_name")
    return join_dimension(records, file_lineage, "file_name", F.col("timestamp")).drop(
        "file_name"
    )


def replay_fetch_log(
    responses: DataFrame, settings: ArchiveSettings, run_dir: str
) -> DataFrame:
    """Rebuild and return an archive by replaying logged responses through an unused topic.

    Raises ``RuntimeError`` unless every response is either archived or rejected.
    """
    spark = responses.sparkSession
    rejected = ingest_replies(responses, settings.open_topic(spark), run_dir).rejected
    archived = catch_up(spark, settings)
    processed_count = archived.select().union(rejected.select()).count()
    logged_count = responses.select("response_id").distinct().count()
    if processed_count != logged_count:
        raise RuntimeError(
            f"{logged_count} replies were logged but {processed_count} archived or rejected"
        )
    return archived


def _build_stream_writers(
    topic: Topic, settings: ArchiveSettings
) -> list[DataStreamWriter]:
    """Build the CSV writer (interval trigger) and the optional console writer (default trigger)."""
    position_columns = POSITION_COLUMNS if settings.with_position else ()
    fields = [name for name in settings.schema.names if name not in position_columns]
    decoded = (decode if settings.strict else decode_leniently)(
        topic.stream(), fields, position_columns
    )
    records = decoded.select(settings.schema.names)
    archive_writer = csv_sink(records, settings.output_path, settings.checkpoint_path)
    console_writers = [console_sink(records)] if settings.console else []
    return [archive_writer.trigger(processingTime=settings.interval), *console_writers]
