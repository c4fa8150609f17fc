"""A file-backed fake of Spark's Kafka connector.

It uses the connector's options and schema, and stores topics under ``kafka.test.folder``.
"""

import sys
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return KAFKA_SCHEMA

    def reader(self, schema):
        return _Reader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<value:binary>" and not overwrite
        return _Writer(self.options)


def _read_records(options) -> list[tuple]:
    topic = options["subscribe"]
    sent_at = datetime(2025, 6, 1, tzinfo=UTC)
    files = sorted(Path(options["kafka.test.folder"]).glob(f"{topic}.*"))
    return [
        (None, file.read_bytes(), topic, 0, offset, sent_at, 0)
        for offset, file in enumerate(files)
    ]


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.options = options

    def read(self, partition):
        return iter(_read_records(self.options))


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.options = options

    def initialOffset(self):
        from_earliest = self.options.get("startingOffsets") == "earliest"
        return {"offset": 0 if from_earliest else len(_read_records(self.options))}

    def read(self, start):
        records = _read_records(self.options)
        return iter(records[start["offset"] :]), {"offset": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.options)[start["offset"] : end["offset"]])


class _Writer(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, rows):
        for row in rows:
            filename = f"{self.options['topic']}.{datetime.now(UTC):%Y%m%d%H%M%S%f}.{uuid.uuid4()}"
            Path(self.options["kafka.test.folder"], filename).write_bytes(row.value)
        return WriterCommitMessage()
