"""Tests for the archive job and archive maintenance. The malformed messages are synthetic."""

import itertools
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.jobs import upkeep
from skyledger.jobs.archive import (
    ArchiveSettings,
    catch_up,
    replay_fetch_log,
    run_archive,
    run_until_drained,
    read_archive_with_lineage,
)
from skyledger.jobs.archive import archiving as archiving_alongside
from skyledger.plans import archiving, monitoring
from skyledger.sources import csv_archive
from skyledger.sources.csv_archive import last_batch_id, read_archive
from skyledger.sources.tables import read_table
from skyledger.sources.topics import open_topic, write_segments
from skyledger.streaming.runner import run_streams
from skyledger.streaming.sinks import CheckpointMismatch, console_sink, csv_sink
from tests.support import (
    append_rows,
    assert_rows_equal,
    create_df,
    make_response_body,
    make_message,
    response,
    collect_sorted_rows,
)

SAMPLE_RECORD = dict(
    timestamp=1753272000.25, temperature=12.3, weathercode=3, is_day=1, raw_time="noon"
)


@pytest.fixture
def settings(tmp_path) -> ArchiveSettings:
    return ArchiveSettings.under(str(tmp_path), f"{tmp_path}/messages.parquet")


def publish(tmp_path: Path, *values) -> None:
    append_rows(
        tmp_path,
        "messages",
        [make_message(offset, value) for offset, value in enumerate(values)],
    )


def read_archive_files(settings: ArchiveSettings) -> dict[str, str]:
    return {
        path.name: path.read_text() for path in Path(settings.output_path).glob("*.csv")
    }


def test_default_settings(settings):
    defaults = settings.topic, settings.interval, settings.time_limit
    assert defaults == ("weather_data", "10 seconds", 60)


def test_csv_has_no_header_and_keeps_malformed_messages(spark, tmp_path, settings):
    publish(
        tmp_path, SAMPLE_RECORD, "not json", {"raw_time": ' a,"b '}, {"raw_time": ""}
    )
    catch_up(spark, settings)
    lines = "".join(read_archive_files(settings).values()).splitlines()
    assert lines == ["1.75327200025E9,12.3,3,1,noon", ",,,,", ',,,,"a,\\"b"', ',,,,""']


def test_strings_round_trip_except_for_trimming(spark, tmp_path, settings):
    alphabet = [
        "a",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\0",
        "#",
        " ",
        "雲",
        "\N{BYTE ORDER MARK}",
    ]
    texts = ["".join(chars) for chars in itertools.product(alphabet, repeat=4)] + [
        "x" * 50_000
    ]
    publish(
        tmp_path,
        *[{"raw_time": text, "location_id": n} for n, text in enumerate(texts)],
    )
    archive_df = catch_up(spark, replace(settings, with_location=True, console=False))
    expected = [(n, text.strip("\0\n\r ") or None) for n, text in enumerate(texts)]
    assert_rows_equal(archive_df.select("location_id", "raw_time"), expected)


def test_archives_records_exactly_once_across_restarts(spark, tmp_path, settings):
    publish(tmp_path, SAMPLE_RECORD, None)
    assert catch_up(spark, settings).count() == 2
    initial_files = read_archive_files(settings)
    assert catch_up(spark, settings).count() == 2
    publish(tmp_path, SAMPLE_RECORD)
    (Path(settings.output_path) / "part-stray.csv").write_text("1.0,,,,\n")
    assert catch_up(spark, settings).count() == 3
    assert initial_files.items() < read_archive_files(settings).items()


def test_console_sink_replays_topic_on_every_run(spark, tmp_path, settings, capsys):
    publish(tmp_path, SAMPLE_RECORD)
    for _ in range(2):
        catch_up(spark, settings)
        assert "noon" in capsys.readouterr().out


def test_rejects_mismatched_or_nested_checkpoint(spark, tmp_path, settings):
    publish(tmp_path, SAMPLE_RECORD)
    catch_up(spark, settings)
    for path_field in ("checkpoint_path", "output_path"):
        with pytest.raises(CheckpointMismatch):
            run_archive(spark, replace(settings, **{path_field: f"{tmp_path}/new"}))
    with pytest.raises(ValueError, match="apart"):
        run_archive(
            spark,
            replace(settings, checkpoint_path=f"{settings.output_path}/checkpoint"),
        )


def test_writes_one_batch_per_trigger_until_time_limit(spark, tmp_path, settings):
    for _ in range(3):
        publish(tmp_path, SAMPLE_RECORD)
    throttled_settings = replace(
        settings, console=False, source_options={"maxFilesPerTrigger": "1"}
    )
    assert not run_archive(
        spark, replace(throttled_settings, interval="365 days", time_limit=2)
    )
    assert not spark.streams.active
    assert read_archive(spark, settings.output_path).count() == 1
    while last_batch_id(spark, settings.output_path) < 2:
        run_archive(
            spark,
            replace(throttled_settings, interval="100 milliseconds", time_limit=1),
        )
    assert read_archive(spark, settings.output_path).count() == 3


def test_batch_exceeding_time_limit_still_completes(spark, tmp_path, settings):
    for _ in range(3):
        publish(tmp_path, SAMPLE_RECORD)
    zero_limit_settings = replace(
        settings, time_limit=0, source_options={"maxFilesPerTrigger": "1"}
    )
    assert catch_up(spark, zero_limit_settings).count() == 3


def test_backlog_from_time_limited_run_is_drained_in_order(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.topics.BATCH_BYTES_PER_CORE", 1)
    backlog = [
        make_message(700 * (n // 2), {"is_day": n}, partition=n % 2) for n in range(10)
    ]
    write_segments(create_df(spark, "messages", backlog[::-1]), settings.broker, 3)
    settings = replace(settings, with_position=True, interval="100 milliseconds")

    assert not run_archive(
        spark, replace(settings, drain=True, time_limit=0, interval="365 days")
    )
    assert read_archive(spark, settings.output_path).count() == 3
    lineage_df = read_archive_with_lineage(
        spark, settings, [0, *run_until_drained(spark, settings)]
    )
    expected = [(n, 700 * (n // 2), 1 + (n > 2), 1 + n // 3) for n in range(10)]
    assert_rows_equal(
        lineage_df.select("is_day", "msg_offset", "run_number", "batch_number"),
        expected,
    )


def test_drained_run_does_not_wait_for_next_trigger(spark, tmp_path, settings):
    publish(tmp_path, SAMPLE_RECORD)
    assert run_archive(
        spark, replace(settings, drain=True, interval="365 days", time_limit=None)
    )


def test_consumes_topic_created_after_job_starts(spark, settings):
    values_df = spark.createDataFrame([(b"{'is_day': 1}",)], "msg_value binary")
    with archiving_alongside(
        spark, replace(settings, interval="50 milliseconds")
    ) as wait:
        settings.open_topic(spark).publish(values_df)
        wait()
        assert_rows_equal(
            read_archive(spark, settings.output_path).select("is_day"), [(1,)]
        )
        settings.open_topic(spark).publish(values_df)
    assert (
        read_archive(spark, settings.output_path).count() == 2
        and not spark.streams.active
    )


def test_sink_failure_stops_all_queries_and_propagates(spark, tmp_path, settings):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("the screen is gone")

    publish(tmp_path, SAMPLE_RECORD)
    stream_df = open_topic(spark, settings.broker).stream().select("msg_offset")
    archive_sink = csv_sink(stream_df, settings.output_path, settings.checkpoint_path)
    start_time = time.monotonic()
    with pytest.raises(StreamingQueryException, match="the screen is gone"):
        run_streams(
            spark, [archive_sink, console_sink(stream_df, fail_batch)], time_limit=120
        )
    assert time.monotonic() - start_time < 100 and not spark.streams.active


def test_replay_raises_on_row_count_mismatch(spark, tmp_path, settings):
    publish(tmp_path, SAMPLE_RECORD)
    responses_df = create_df(
        spark, "responses", [response(1, make_response_body()), response(2, None)]
    )
    with pytest.raises(RuntimeError, match="2 replies were logged but 3"):
        replay_fetch_log(responses_df, settings, f"{tmp_path}/run")


def test_exported_archive_can_be_read_and_audited(spark, tmp_path, settings):
    publish(tmp_path, SAMPLE_RECORD)
    catch_up(spark, settings)
    ((file_name, csv_text),) = read_archive_files(settings).items()
    (Path(settings.output_path) / "stray.csv").write_text(csv_text)
    data_dir = f"{tmp_path}/tables"
    upkeep.export_tables(spark, settings.output_path, data_dir)

    assert_rows_equal(
        read_table(spark, data_dir, "observations"), [(None, *SAMPLE_RECORD.values())]
    )
    assert_rows_equal(
        archiving.read_csv_archive(spark, data_dir),
        [(file_name, *SAMPLE_RECORD.values(), None)],
    )
    audit_df = monitoring.archive_file_audit(spark, data_dir)
    expected = [
        (file_name, "ok", 0, None),
        ("stray.csv", "uncommitted", None, file_name),
    ]
    assert_rows_equal(
        audit_df.select("file_name", "status", "batch_id", "copy_of"), expected
    )


def test_export_and_compaction_preserve_multiline_records(spark, tmp_path, settings):
    texts = ["a\nb", '",\n1,2,3,4,"x"\n,', "plain"]
    publish(
        tmp_path,
        *[SAMPLE_RECORD | {"raw_time": text, "location_id": 7} for text in texts],
    )
    catch_up(spark, replace(settings, with_location=True))
    upkeep.export_tables(spark, settings.output_path, f"{tmp_path}/tables")
    records_df = archiving.read_csv_archive(spark, f"{tmp_path}/tables")
    assert_rows_equal(
        records_df.select("raw_time", "location_id"), [(text, 7) for text in texts]
    )
    assert_rows_equal(
        archiving.compact_archive(spark, f"{tmp_path}/tables").select("records"), [(3,)]
    )


def test_repartitioning_large_files_preserves_records(spark, odd_data, monkeypatch):
    expected = collect_sorted_rows(archiving.read_csv_archive(spark, str(odd_data)))
    monkeypatch.setattr(csv_archive, "LARGE_FILE_BYTES", 50)
    assert_rows_equal(archiving.read_csv_archive(spark, str(odd_data)), expected)


def test_ignores_any_number_of_extra_csv_fields(spark):
    text = 'a,"b' * 9_000
    line = '1.5,,3,1,"' + text.replace('"', '\\"') + '",7' + ",x" * 30_000
    lines_df = spark.createDataFrame([("wide.csv", line)], ["file_name", "line"])
    assert_rows_equal(
        csv_archive.parse_lines(lines_df), [("wide.csv", 1.5, None, 3, 1, text, 7)]
    )


def test_compaction_writes_one_file_per_date_and_is_idempotent(
    spark, odd_data, tmp_path
):
    first_run_rows = collect_sorted_rows(
        archiving.compact_archive(spark, str(odd_data), str(tmp_path))
    )
    assert len(list(tmp_path.rglob("obs_date=*/*.parquet"))) == len(first_run_rows)
    assert_rows_equal(
        archiving.compact_archive(spark, str(odd_data), str(tmp_path)), first_run_rows
    )


def test_compaction_is_not_committed_on_row_loss(
    spark, odd_data, tmp_path, monkeypatch
):
    original_parse_lines = csv_archive.parse_lines
    monkeypatch.setattr(
        csv_archive,
        "parse_lines",
        lambda df: original_parse_lines(df).filter("is_day = 1"),
    )
    with pytest.raises(RuntimeError, match="but wrote"):
        archiving.compact_archive(spark, str(odd_data), str(tmp_path))
    assert not list(tmp_path.rglob("_commits"))


def test_backfill_is_idempotent(spark, odd_data, tmp_path):
    assert not archiving.backfill_archive(spark, str(odd_data), str(tmp_path)).isEmpty()
    assert archiving.backfill_archive(spark, str(odd_data), str(tmp_path)).isEmpty()
