"""Tests for folder and Kafka topics. Kafka tests use a fake connector instead of a real broker."""

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.archive import ArchiveSettings, run_archive
from skyledger.jobs.ingest import ingest_replies
from skyledger.operators.messages import decode
from skyledger.schemas import MESSAGE_SCHEMA
from skyledger.session import with_defaults
from skyledger.sources.csv_archive import read_archive
from skyledger.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from tests.fake_kafka import KAFKA_SCHEMA, FakeKafkaDataSource
from tests.support import (
    START_TIME,
    assert_rows_equal,
    create_df,
    make_response_body,
    response,
)


@pytest.mark.parametrize(
    ("broker", "kind"),
    [
        ("kafka:9092", KafkaTopic),
        ("a.example:9092, SSL://b.example:9093", KafkaTopic),
        ("/shared/broker", FolderTopic),
        ("hdfs://namenode:8020/broker", FolderTopic),
        ("file:/shared/broker", FolderTopic),
    ],
)
def test_open_topic_infers_type_from_broker_address(spark, broker, kind):
    assert isinstance(open_topic(spark, broker), kind)


def test_kafka_options_use_earliest_offsets_and_acks_all(spark):
    options = {"minPartitions": "64", "kafka.security.protocol": "SSL"}
    topic = open_topic(spark, "kafka:9092", options=options)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "kafka:9092",
        "subscribe": "weather_data",
        "startingOffsets": "earliest",
        **options,
    }
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "kafka:9092",
        "topic": "weather_data",
        "kafka.acks": "all",
        "kafka.delivery.timeout.ms": "10000",
        "kafka.request.timeout.ms": "5000",
        "kafka.max.block.ms": "10000",
        "kafka.security.protocol": "SSL",
    }


def test_stream_options_apply_default_rate_limits_unless_overridden(spark):
    cores = spark.sparkContext.defaultParallelism
    options = open_topic(spark, "kafka:9092").stream_options()
    assert (
        int(options["minPartitions"]) == cores
        and int(options["maxOffsetsPerTrigger"]) > 0
    )
    assert int(open_topic(spark, "/broker").stream_options()["maxBytesPerTrigger"]) > 0
    file_limited_topic = open_topic(
        spark, "/broker", options={"maxFilesPerTrigger": "1"}
    )
    assert "maxBytesPerTrigger" not in file_limited_topic.stream_options()


def test_broker_timestamp_is_kept_separate_from_payload_timestamp(spark):
    record = (None, b'{"timestamp": 1.5}', "weather_data", 2, 70, START_TIME, 0)
    messages = from_kafka(spark.createDataFrame([record], KAFKA_SCHEMA))
    assert messages.schema == MESSAGE_SCHEMA
    assert_rows_equal(
        decode(messages, ["timestamp"], keep=["appended_at"]), [(START_TIME, 1.5)]
    )


def test_kafka_ingest_and_archive_are_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "skyledger.sources.topics._KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    spark.dataSource.register(FakeKafkaDataSource)
    options = {"kafka.test.folder": str(tmp_path)}
    topic = open_topic(spark, "kafka:9092", options=options)
    settings = ArchiveSettings.under(
        str(tmp_path), "kafka:9092", drain=True, console=False, source_options=options
    )
    for run in (1, 2, 1):
        responses = create_df(
            spark, "responses", [response(run, make_response_body(weathercode=run))]
        )
        ingest_replies(responses, topic, f"{tmp_path}/run-{run}")
        assert run_archive(spark, settings)
    assert topic.read().count() == 2
    assert_rows_equal(
        read_archive(spark, settings.output_path).select("weathercode"), [(1,), (2,)]
    )


def test_folder_topics_are_isolated_and_skip_duplicate_publishes(spark, tmp_path):
    values = spark.createDataFrame([(b"a",), (b"a",), (None,)], "msg_value binary")
    lower, upper = (
        open_topic(spark, str(tmp_path), name) for name in ("weather", "Weather")
    )
    results = [
        lower.publish(values, "1"),
        lower.publish(values, "1"),
        lower.publish(values),
    ]
    assert results == [True, False, True]
    assert upper.publish(values, "1")
    assert (lower.read().count(), upper.read().count()) == (6, 3)
    assert lower.read().select("msg_partition", "msg_offset").distinct().count() == 6


def test_large_published_file_is_read_in_multiple_partitions(spark, tmp_path):
    value = F.sha2(F.col("id").cast("string"), 512).cast("binary").alias("msg_value")
    topic = open_topic(spark, str(tmp_path))
    topic.publish(spark.range(0, 160_000, numPartitions=1).select(value))
    with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        row_counts = dict(
            topic.read().groupBy(F.spark_partition_id()).count().collect()
        ).values()
    assert sum(row_counts) == 160_000 and max(row_counts) < 60_000
