"""Streaming sinks. Each writer is returned unstarted and without a trigger."""

import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.csv_archive import last_batch_id
from skyledger.sources.files import StoragePath
from skyledger.sources.stored_tables import KeyedTable
from skyledger.sources.topics import Topic
from skyledger.sources.workspace import new_scratch_dir

PREVIEW_ROWS = 20

# Values may contain line breaks, so archive files are not splittable on read.
_RECORDS_PER_CSV_FILE = 2_000_000

BatchHandler = Callable[[DataFrame, int], None]


class CheckpointMismatch(ValueError):
    """Raised when a checkpoint does not match the batches committed to an output."""


def csv_sink(records: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append headerless CSV in column order, with exactly-once semantics."""
    sink = _file_sink(records, path, checkpoint).format("csv")
    return sink.options(lineSep="\n", maxRecordsPerFile=_RECORDS_PER_CSV_FILE)


def parquet_sink(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append rows losslessly as Parquet, with exactly-once semantics."""
    return _file_sink(rows, path, checkpoint).format("parquet")


def read_parquet_sink(rows: DataFrame, path: str) -> DataFrame:
    """Read the data that :func:`parquet_sink` has committed for the stream ``rows``."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print the first rows of a batch."""
    print(f"Batch {batch_id}")
    batch.show(PREVIEW_ROWS)
    sys.stdout.flush()


def console_sink(
    rows: DataFrame, batch_handler: BatchHandler = print_batch
) -> DataStreamWriter:
    """Print each batch. The checkpoint is never reused, so a restart replays the topic.

    Spark's built-in console sink collects the whole batch to the driver before printing a few
    rows, which runs out of memory on a large backlog.
    """
    checkpoint = new_scratch_dir(rows.sparkSession)
    return rows.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", checkpoint
    )


def table_sink(
    rows: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    merge_batch: BatchHandler | None = None,
) -> DataStreamWriter:
    """Write each batch of new or updated rows to a table, with exactly-once semantics.

    ``merge_batch`` replaces the default write and must end with ``table.write(..., batch_id)``.
    """
    _validate_checkpoint(
        rows.sparkSession, table.path, checkpoint, table.last_batch_id()
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch_id():
            (merge_batch or table.write)(batch, batch_id)
        else:
            _drain_batch(batch)

    sink = rows.writeStream.outputMode("update").foreachBatch(write_batch)
    return sink.option("checkpointLocation", checkpoint)


def topic_sink(messages: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """Publish each batch: exactly once to a file-backed topic, at least once to Kafka."""
    metadata_path = StoragePath(messages.sparkSession, checkpoint) / "metadata"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(metadata_path.read_text())["id"]
        if not topic.publish(batch, f"{query_id}/{batch_id}"):
            _drain_batch(batch)

    sink = messages.writeStream.outputMode("update").foreachBatch(publish_batch)
    return sink.option("checkpointLocation", checkpoint)


def _drain_batch(batch: DataFrame) -> None:
    """Evaluate a replayed batch with a no-op write so that the state store stays up to date."""
    batch.write.format("noop").mode("append").save()


def _file_sink(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    spark = rows.sparkSession
    _validate_checkpoint(spark, path, checkpoint, last_batch_id(spark, path))
    return rows.writeStream.outputMode("append").options(
        path=path, checkpointLocation=checkpoint
    )


def _validate_checkpoint(
    spark: SparkSession, output: str, checkpoint: str, last_written_id: int
) -> None:
    """Check that the checkpoint matches the output and that neither path contains the other.

    Sinks skip batch IDs they have already written, so a mismatched checkpoint would lose data.
    """
    output_dir = StoragePath(spark, output)
    checkpoint_dir = StoragePath(spark, checkpoint)
    if output_dir.contains(checkpoint_dir) or checkpoint_dir.contains(output_dir):
        raise ValueError(
            f"keep the checkpoint {checkpoint} apart from the output {output}"
        )
    last_committed_id = (checkpoint_dir / "commits").last_number()
    last_started_id = (checkpoint_dir / "offsets").last_number()
    if not last_committed_id <= last_written_id <= last_started_id:
        raise CheckpointMismatch(
            f"{output} holds {last_written_id + 1} batches but {checkpoint} has finished {last_committed_id + 1}; "
            "use the checkpoint that wrote this output, or start a new output as well"
        )
