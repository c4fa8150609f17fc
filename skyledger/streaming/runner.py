"""Lifecycle management for groups of streaming queries: startup, monitoring and shutdown."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import is_local, with_defaults

DEFAULT_INTERVAL = "10 seconds"

_POLL_SECONDS = 0.05

# These jobs never drop late data, so state is never evicted and must be stored on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Unstarted stream writers and a function that reads their committed output."""

    spark: SparkSession
    outputs: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def catch_up(self, time_limit: float | None = None) -> None:
        """Process all data available since the last checkpoint, then stop."""
        outputs = [output.trigger(availableNow=True) for output in self.outputs]
        run_streams(self.spark, outputs, time_limit)

    def drain(self) -> DataFrame:
        """Process all available data and return the stored result."""
        self.catch_up()
        return self.read()

    def follow(
        self, interval: str = DEFAULT_INTERVAL, time_limit: float | None = None
    ) -> None:
        """Trigger a batch every ``interval``, for ``time_limit`` seconds or indefinitely."""
        outputs = [output.trigger(processingTime=interval) for output in self.outputs]
        run_streams(self.spark, outputs, time_limit)


@contextmanager
def running(
    spark: SparkSession, outputs: Sequence[DataStreamWriter]
) -> Iterator[list[StreamingQuery]]:
    """Start one query per output and stop them all when the context exits."""
    with ExitStack() as cleanup:
        queries = []
        with with_defaults(spark, _get_state_store_defaults(spark)):
            for output in outputs:
                queries.append(output.start())
                cleanup.callback(queries[-1].stop)
        yield queries


def run_streams(
    spark: SparkSession,
    outputs: Sequence[DataStreamWriter],
    time_limit: float | None = None,
    is_done: Callable[[StreamingQuery], bool] | None = None,
) -> list[bool]:
    """Run queries until each has terminated or satisfied ``is_done`` at least once.

    Return a completion flag per query. The first failure stops the other queries and is raised.
    In-flight batches may finish after the time limit; otherwise, a batch that takes longer than
    the limit could never complete.
    """
    deadline = float("inf") if time_limit is None else time.monotonic() + time_limit
    with running(spark, outputs) as queries:
        completed = set()

        def is_pending(query: StreamingQuery) -> bool:
            if is_done and query not in completed and is_done(query):
                completed.add(query)
            return query not in completed

        active = _wait_while(
            queries, lambda q: is_pending(q) and time.monotonic() < deadline
        )
        progress_at_deadline = {
            query: _last_progress_timestamp(query) for query in active
        }
        active = _wait_while(
            active,
            lambda query: _is_busy(query)
            and _last_progress_timestamp(query) == progress_at_deadline[query],
        )
        return [query not in active or not is_pending(query) for query in queries]


def is_idle(query: StreamingQuery) -> bool:
    """Return whether the query's latest poll of its source found no new data."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def _wait_while(
    queries: list[StreamingQuery], condition: Callable[[StreamingQuery], bool]
) -> list[StreamingQuery]:
    """Block while any active query satisfies ``condition``; return the queries still active."""
    while True:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]
        if not any([condition(query) for query in queries]):
            return queries


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None


def _is_busy(query: StreamingQuery) -> bool:
    status = query.status
    return status["isTriggerActive"] or status["message"].startswith("Initializing")


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults, needed only at startup, when a query copies its config."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return _STATE_STORE_DEFAULTS | (
        {"spark.sql.shuffle.partitions": num_cores} if is_local(spark) else {}
    )
