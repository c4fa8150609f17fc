"""General helpers for validating DataFrames and controlling their query plans."""

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Built = TypeVar("Built")


def require_columns(rows: DataFrame, *columns: str) -> None:
    """Fail fast with ``ValueError`` if any required column is missing."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoise a function whose column expression is large and slow to build.

    Expressions live in the JVM, so they are cached per Spark application.
    """
    cached_build = cache(lambda app_id, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate().applicationId, *args)

    return wrapper


def with_fields(rows: DataFrame, struct: Column, **steps: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it only once per row.

    Catalyst pushes a filter through a projection by inlining the expressions it references, so
    three predicates on parsed JSON would parse it four times. A generator blocks this pushdown.
    ``steps`` are intermediate columns visible only to the struct.
    """
    staged = rows.withColumns(steps).withColumn("_fields", struct)
    return staged.select(*rows.columns, F.inline(F.array("_fields")))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Partitions on lost executors are recomputed.

    The cache is populated eagerly so that joins are planned with accurate size statistics.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
