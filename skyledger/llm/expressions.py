"""Helpers for operators implemented with built-in Spark functions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.logic import let


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array.

    Uses recursive doubling, because appending one element at a time takes quadratic time.
    """

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def inclusive_scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(powers, values, add_shifted)

    return let(numbers, inclusive_scan)


def map_span_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(start, count)`` (1-based) to each gap around sorted, disjoint spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def create_parameter_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a DataFrame of job parameters without starting a Python worker on an executor."""
    json_df = spark.range(1, numPartitions=1).select(
        F.explode(F.array(F.lit(json.dumps(list(rows))))).alias("rows")
    )
    return json_df.select(F.inline(F.from_json("rows", f"array<struct<{schema}>>")))
