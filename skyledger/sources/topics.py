"""Topics: append-only message logs backed by Kafka or a directory.

Both backends return rows matching :data:`skyledger.schemas.MESSAGE_SCHEMA` and publish from a
``msg_value`` column.
"""

import hashlib
import json
import re
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from skyledger.operators.ranks import with_rank_range
from skyledger.schemas import MESSAGE_SCHEMA
from skyledger.sources.files import StoragePath
from skyledger.sources.tables import read_parquet, stream_parquet

DEFAULT_TOPIC = "weather_data"
ACK_TIMEOUT_SECONDS = 10

# Per-core micro-batch limits, about ten seconds of work. Any excess is left for later batches.
BATCH_MESSAGES_PER_CORE = 1_000_000
BATCH_BYTES_PER_CORE = 24 << 20

# Each row group is read by one task, so small row groups let a few large files use all cores.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(2 << 20)}

_KAFKA_FORMAT = "kafka"
_KAFKA_SERVER_PATTERN = r"(?:[A-Z_]+://)?[^/,\s]+:[0-9]+"


class Topic(Protocol):
    @property
    def address(self) -> str:
        """The broker and topic name, which together uniquely identify this topic."""

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream all retained messages and then new ones, in bounded micro-batches.

        An existing checkpoint overrides the starting position.
        """

    def is_exhausted_by(self, progress: StreamingQueryProgress) -> bool:
        """Return whether the micro-batch is known to have consumed the topic's entire backlog."""

    def publish(self, messages: DataFrame, publish_id: str | None = None) -> bool:
        """Append keyless messages, and raise if any is not acknowledged.

        ``publish_id`` is an idempotency key for this set of messages. A topic that detects a
        duplicate ID appends nothing and returns False.
        """


def open_topic(
    spark: SparkSession,
    broker: str,
    name: str = DEFAULT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic if ``broker`` is ``host:port[,host:port]``, else a directory-backed one.

    ``options`` are passed to the Spark source: ``maxOffsetsPerTrigger``, ``minPartitions`` and
    ``kafka.*`` for Kafka, ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` for a directory.
    """
    if not broker:
        raise ValueError("a broker is required")
    is_kafka = re.fullmatch(
        rf"{_KAFKA_SERVER_PATTERN}(?:,\s*{_KAFKA_SERVER_PATTERN})*", broker
    )
    return (KafkaTopic if is_kafka else FolderTopic)(
        spark, broker, name, dict(options or {})
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires ``spark-sql-kafka-0-10``."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def address(self) -> str:
        return f"{self.servers}/{self.name}"

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format=_KAFKA_FORMAT, **self.read_options())
        )

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format=_KAFKA_FORMAT, **self.stream_options())
        )

    def is_exhausted_by(self, progress: StreamingQueryProgress) -> bool:
        (source,) = json.loads(progress.json)["sources"]
        return source["endOffset"] == source["latestOffset"]

    def publish(self, messages: DataFrame, publish_id: str | None = None) -> bool:
        values = messages.select(F.col("msg_value").alias("value"))
        values.write.save(format=_KAFKA_FORMAT, mode="append", **self.write_options())
        return True

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        """Return options that cap batch size and use all cores, even for a single partition."""
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {
            "minPartitions": cores,
            "maxOffsetsPerTrigger": cores * BATCH_MESSAGES_PER_CORE,
        }
        return {
            name: str(value) for name, value in defaults.items()
        } | self.read_options()

    def write_options(self) -> dict[str, str]:
        """Return producer options. The delivery timeout covers retries and allows time for one."""
        timeout_ms = ACK_TIMEOUT_SECONDS * 1000
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.delivery.timeout.ms": str(timeout_ms),
            "kafka.request.timeout.ms": str(timeout_ms // 2),
            "kafka.max.block.ms": str(timeout_ms),
            **{
                key: value
                for key, value in self.options.items()
                if key.startswith("kafka.")
            },
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns, whose ``timestamp`` would clash with the record's own."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("appended_at"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files: an extract of a real broker, or a substitute for one.

    Each publish atomically writes a new topic partition and is idempotent on ``publish_id``.
    Micro-batches consist of whole files, so split an extract that is one very large file with
    :func:`write_segments` first.
    """

    spark: SparkSession
    path: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def address(self) -> str:
        return f"{self.path}/{self.name}"

    def read(self) -> DataFrame:
        return self._own(
            read_parquet(self.spark, self.path, MESSAGE_SCHEMA, self._read_options())
        )

    def stream(self) -> DataFrame:
        return self._own(
            stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, self.stream_options())
        )

    def is_exhausted_by(self, progress: StreamingQueryProgress) -> bool:
        # A batch that is replayed after a restart does not list new files.
        has_listed_files = "latestOffset" in progress["durationMs"]
        max_bytes = int(self.stream_options().get("maxBytesPerTrigger", -1))
        return (
            has_listed_files
            and StoragePath(self.spark, self.path).total_size() <= max_bytes
        )

    def stream_options(self) -> dict[str, str]:
        max_bytes = self.spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
        defaults = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": str(max_bytes)}
        )
        return defaults | self._read_options()

    def publish(self, messages: DataFrame, publish_id: str | None = None) -> bool:
        idempotency_key = f"{self.name}/{publish_id or uuid.uuid4()}"
        digest = hashlib.sha256(idempotency_key.encode()).hexdigest()[:15]
        records = messages.select(
            F.monotonically_increasing_id().alias("msg_offset"),
            F.lit(int(digest, 16)).cast("long").alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.current_timestamp().alias("appended_at"),
        )
        topic_dir = StoragePath(self.spark, self.path)
        return topic_dir.add_table(
            f"publish-{digest}", records, **_SPLITTABLE_WRITE_OPTIONS
        )

    def _read_options(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true", **self.options}

    def _own(self, records: DataFrame) -> DataFrame:
        return records.filter(F.col("topic") == self.name)


def write_segments(messages: DataFrame, path: str, segment_size: int) -> None:
    """Write an extract to a new directory as files of at most ``segment_size`` messages.

    The streaming file source reads files by modification time, so those times are set in offset
    order to preserve message order within each partition.
    """
    position = F.struct("msg_offset", "msg_partition", "topic")
    positioned = messages.withColumns({"position": position, "count": F.lit(1)})
    ranked = with_rank_range(positioned, [], "position", F.shiftright("msg_offset", 10))
    segmented = ranked.withColumn(
        "segment", F.floor((F.col("last_rank") - 1) / segment_size)
    )
    ordered = segmented.repartition("segment").sortWithinPartitions(
        "segment", "last_rank"
    )
    ordered.select("segment", *MESSAGE_SCHEMA.names).write.partitionBy(
        "segment"
    ).parquet(path)

    output_dir = StoragePath(messages.sparkSession, path)
    now = int(time.time())
    num_segments = sum(name.startswith("segment=") for name in output_dir.names())
    for segment_id in range(num_segments):
        segment_dir = output_dir / f"segment={segment_id}"
        for name in segment_dir.names():
            (segment_dir / name).set_modified((now - num_segments + segment_id) * 1000)
