"""Directories for job output and intermediate tables, on storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local
from skyledger.sources.files import StoragePath


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if provided, otherwise a unique path under the shared root."""
    return work_dir or f"{get_shared_root(spark)}/skyledger/runs/{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path for temporary data needed only until this Spark application ends."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/skyledger/scratch/{app_id}/{uuid.uuid4().hex}"


def materialise(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return _read_back(rows, path)


def materialise_if_absent(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Like :func:`materialise`, but reuse an existing complete table so that retries are safe."""
    parent, _, name = path.rstrip("/").rpartition("/")
    parent_dir = StoragePath(rows.sparkSession, parent or ".")
    is_new = parent_dir.add_table(name, rows, *partition_by)
    if not is_new and not (parent_dir / name / "_SUCCESS").exists():
        raise FileExistsError(f"{path} exists, but is not a finished table")
    return _read_back(rows, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage via a scratch table under the shared root.

    Unlike a checkpoint, a table gives downstream joins accurate size statistics and allows column
    pruning.
    """
    return materialise(rows, new_scratch_dir(rows.sparkSession))


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in rows.columns]
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(quoted_columns)
    )
