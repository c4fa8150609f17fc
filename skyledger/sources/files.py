"""Metadata operations on Spark's configured file system. Bulk data I/O is left to Spark."""

import uuid
from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A path on HDFS, an object store or a local disk. Writes never overwrite existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def total_size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def is_on_local_disk(self) -> bool:
        return self._qualified().startswith("file:")

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        statuses = self._fs.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not paths:
            return []
        # Fetch all paths as one "{a,b}" string: thousands of separate Py4J calls take seconds.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]

    def last_number(self) -> int:
        """Return the highest number among entry names such as 7 or 9.compact, or -1 if none."""
        stems = [name.partition(".")[0] for name in self.names()]
        return max((int(stem) for stem in stems if stem.isdigit()), default=-1)

    def contains(self, other: "StoragePath") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other._qualified()}/".startswith(f"{self._qualified()}/")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a text file to this directory. Fail if it already exists."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_path._move_to(self / name)

    def add_table(
        self, name: str, df: DataFrame, *partition_by: str, **options: str
    ) -> bool:
        """Atomically write a Parquet table to this directory. Return False if it already exists."""
        target = self / name
        if target.exists():
            return False
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        df.write.options(**options).partitionBy(*partition_by).parquet(
            str(staging_path)
        )
        staging_path._move_to(target)
        return True

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def _move_to(self, target: "StoragePath") -> None:
        if target.exists():
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def _qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString()


class ManagedFolder(StoragePath):
    """A directory with a new random name. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def delete(self, names_to_delete: Container[str]) -> None:
        """Recursively delete the entries of this directory that are in ``names_to_delete``."""
        for name in self.names():
            if name in names_to_delete:
                self._fs.delete((self / name)._path, True)


def to_glob_pattern(path: str) -> str:
    """Return a glob pattern that matches only ``path``.

    This bypasses Spark's special handling of plain paths: a streaming read requires an existing
    directory, and a batch read sees only the files listed in its commit log, if it has one.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
