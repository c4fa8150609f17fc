"""Weather service source that sends one HTTP request for each row of a location table."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_SECOND, WALL_CLOCK_ZONE
from skyledger.functions.text import build_query_string

# Public API endpoint, used unless another is configured.
DEFAULT_SERVICE_URL = "https://api.open-meteo.com/v1/forecast"

# Query parameters appended to every request after the coordinates.
_FIXED_PARAMETERS = {"current_weather": "True", "timezone": WALL_CLOCK_ZONE}

_MAX_DEFAULT_TASKS = 32

_RESPONSE_SCHEMA = (
    "location_id long, status_code int, body string, error_text string, fetched_at long"
)
_RESPONSE_ARROW_TYPES = {
    "status_code": pa.int32(),
    "body": pa.string(),
    "error_text": pa.string(),
    "fetched_at": pa.int64(),
}


def build_requests(locations: DataFrame, service_url: str) -> DataFrame:
    """Return ``location_id`` and ``url`` per location. Coordinates are sent as is, unless null."""
    coordinates = {
        name: F.col(name).cast("string") for name in ("latitude", "longitude")
    }
    fixed_params = {name: F.lit(value) for name, value in _FIXED_PARAMETERS.items()}
    query = build_query_string(coordinates | fixed_params)
    prefix = service_url + ("&" if "?" in service_url else "?")
    return locations.select(
        F.col("location_id").cast("long"), F.concat(F.lit(prefix), query).alias("url")
    )


def open_http_session() -> Any:
    """Create a ``requests`` session, which keeps its connections alive between calls."""
    try:
        import requests
    except ImportError as error:
        raise RuntimeError(
            "fetching over HTTP needs 'requests' on every executor"
        ) from error
    return requests.Session()


@dataclass(frozen=True)
class FetchSettings:
    """HTTP client settings. At most ``tasks * threads`` requests run concurrently.

    ``open_session`` returns any object with ``get(url, timeout=...)`` and ``close()``. ``tasks``
    defaults to the number of cores, capped so that a large cluster does not overload the service.
    """

    timeout_seconds: float = 10.0
    tasks: int | None = None
    threads: int = 8
    open_session: Callable[[], Any] = open_http_session
    clock: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        limits = (self.timeout_seconds, self.tasks, self.threads)
        if any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError(
                "the timeout and the numbers of tasks and threads must be positive"
            )


def fetch(requests: DataFrame, settings: FetchSettings) -> DataFrame:
    """Fetch one response per request. Connection failures get a null status and ``error_text``.

    Every action on the result calls the service again, so materialise it before use.
    """
    cores = requests.sparkSession.sparkContext.defaultParallelism
    num_tasks = settings.tasks or min(cores, _MAX_DEFAULT_TASKS)
    responses = requests.repartition(num_tasks).mapInArrow(
        partial(_fetch_batches, settings), _RESPONSE_SCHEMA
    )
    return responses.withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def _fetch_batches(
    settings: FetchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(settings.open_session()) as session, ThreadPoolExecutor(
        settings.threads
    ) as pool:
        for batch in batches:
            responses = pool.map(
                partial(_fetch_one, settings, session), batch["url"].to_pylist()
            )
            response_batch = pa.RecordBatch.from_pylist(
                list(responses), pa.schema(_RESPONSE_ARROW_TYPES)
            )
            yield response_batch.add_column(0, "location_id", batch["location_id"])


def _fetch_one(settings: FetchSettings, session: Any, url: str) -> dict[str, Any]:
    try:
        response = session.get(url, timeout=settings.timeout_seconds)
        result = {"status_code": response.status_code, "body": response.text}
    except (OSError, ValueError) as error:
        result = {"error_text": f"{type(error).__name__}: {error}"}
    return {**result, "fetched_at": round(settings.clock() * MICROS_PER_SECOND)}
