"""Helpers for building small test inputs and comparing results as multisets of rows."""

import json
import math
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 6, 1, tzinfo=UTC)


def make_timestamp(**offset) -> datetime:
    """Return the UTC timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(**offset)


def make_raw_time(**offset) -> str:
    """Return the ``raw_time`` string at the given offset from ``START_TIME``."""
    return make_timestamp(**offset).strftime("%Y-%m-%dT%H:%M")


def make_observation(
    location_id, temperature, weathercode=0, is_day=1, **offset
) -> dict:
    """Build an archive row ingested five seconds after its local (UTC-3) observation time."""
    return {
        "location_id": location_id,
        "ingest_ts": make_timestamp(**offset).timestamp() + 3 * 3600 + 5,
        "temperature": temperature,
        "weathercode": weathercode,
        "is_day": is_day,
        "raw_time": make_raw_time(**offset),
    }


def make_message(
    offset: int, value, appended_at=START_TIME, partition=0, topic="weather_data"
) -> dict:
    """Build a broker record. ``value`` may be bytes, a string or a dict to serialize as JSON."""
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": topic,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "appended_at": appended_at,
    }


def make_response_body(**overrides) -> str:
    weather = {
        "time": make_raw_time(),
        "temperature": 12.3,
        "is_day": 1,
        "weathercode": 3,
        **overrides,
    }
    return json.dumps({"elevation": 25.0, "current_weather": weather})


def response(response_id: int, body, status_code=200, **others) -> dict:
    defaults = {
        "location_id": 1,
        "run_at": START_TIME,
        "attempt": 1,
        "fetched_at": make_timestamp(seconds=2),
    }
    return (
        dict(response_id=response_id, status_code=status_code, body=body)
        | defaults
        | others
    )


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_rows(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_table_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to UTC."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = data_dir / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. NaN equals NaN, and floats use an absolute tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors do not change the row order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        float_values = [value for value in row if isinstance(value, float)]
        return exact_values, [
            (1, 0.0) if math.isnan(value) else (0, value) for value in float_values
        ]

    utc_rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    ]
    return sorted(utc_rows, key=sort_key)
