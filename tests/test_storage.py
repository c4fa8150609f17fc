"""Tests for table storage and the shared workspace."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.history import TieredArchive
from skyledger.plans.derived import (
    collapse_repeated_polls,
    expire_old_observations,
    refresh_daily_summary,
)
from skyledger.sources.files import StoragePath
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import (
    materialize,
    get_shared_root,
    materialise_if_absent,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    make_observation,
)

KEY_VALUE_SCHEMA = "key int, value int"


def test_existing_file_is_not_overwritten(spark, tmp_path):
    directory = StoragePath(spark, str(tmp_path))
    directory.add_text("note", "first")
    with pytest.raises(FileExistsError):
        directory.add_text("note", "second")
    with pytest.raises(FileExistsError):
        materialise_if_absent(spark.range(1), str(tmp_path))
    assert (directory / "note").read_text() == "first"


def test_expire_deletes_only_expired_partitions(spark, tmp_path):
    rows = [make_observation(1, 5.0, days=13), make_observation(1, 7.0, days=14), {}]
    archive = TieredArchive(create_df(spark, "observations", rows), str(tmp_path))
    original_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        archive.expire(date(2025, 7, 15))
        assert [path.parent.name for path in original_files if not path.exists()] == [
            "obs_date=2025-06-14"
        ]
        assert len(list(tmp_path.rglob("*.parquet"))) == 3
    expected = [("summary", 5.0), ("raw", 7.0), ("raw", None)]
    assert_rows_equal(archive.describe().select("tier", "mean_temperature"), expected)


def test_collapsed_poll_counts_reconcile_with_source(spark, odd_data, tmp_path):
    usable_count_df = collapse_repeated_polls(spark, str(odd_data), str(tmp_path)).agg(
        F.sum("records")
    )
    unusable_count = spark.read.parquet(f"{tmp_path}/unusable").count()
    assert (
        usable_count_df.first()[0] + unusable_count
        == read_table(spark, str(odd_data), "observations").count()
    )


def test_intermediate_tables_are_written_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
