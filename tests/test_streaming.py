"""Tests that streaming results are independent of input order, batching, restarts and failures."""

import random

import pytest

from skyledger.plans import catalogue
from skyledger.plans.sql import load_statement
from skyledger.sources.csv_archive import read_archive
from skyledger.streaming.routing import fan_out
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    make_timestamp,
    make_message,
    make_raw_time,
)


def write_incremental_batches(data_dir, num_batches: int):
    """Write the static tables, then append shuffled streaming rows, yielding after each batch."""
    tables = generate_edge_case_tables(seed=1)
    streaming_tables = {name: tables.pop(name) for name in ("messages", "responses")}
    write_tables(data_dir, tables)
    for rows in streaming_tables.values():
        random.Random(5).shuffle(rows)
    for batch_index in range(num_batches):
        write_tables(
            data_dir,
            {
                name: rows[batch_index::num_batches]
                for name, rows in streaming_tables.items()
            },
        )
        yield batch_index


def inject_failure_after(
    monkeypatch: pytest.MonkeyPatch, target_class: type, method_name: str
) -> None:
    original = getattr(target_class, method_name)

    def write_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("power cut")

    monkeypatch.setattr(target_class, method_name, write_then_crash)


@pytest.mark.parametrize("name", ["upsert_readings"])
def test_incremental_run_does_not_read_earlier_date_partitions(spark, tmp_path, name):
    def publish(days):
        records = [
            dict(
                location_id=location_id,
                timestamp=1,
                raw_time=make_raw_time(days=day, hours=12),
                temperature=temperature,
            )
            for day in days
            for location_id, temperature in [(1, -1.0), (2, 5.0 if day % 2 else -1.0)]
        ]
        append_rows(
            tmp_path,
            "messages",
            [
                make_message(*offset_and_record)
                for offset_and_record in enumerate(records, 2 * days[0])
            ],
        )

    append_rows(
        tmp_path, "locations", [dict(location_id=1, latitude="0", longitude="0")]
    )
    append_rows(tmp_path, "observations", [])
    plan = catalogue()[name]
    args = (spark, str(tmp_path), f"{tmp_path}/work")
    publish(range(20))
    plan(*args)
    # Deliberately corrupt the existing partition files so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes()
        for path in tmp_path.glob("work/**/*=2025-06-*/*.parquet")
    }
    assert len(original_contents) >= 20
    for path in original_contents:
        path.write_text("unreadable")
    publish([21])
    plan(*args)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_matches_sql(plan(*args), tmp_path, load_statement(name))
