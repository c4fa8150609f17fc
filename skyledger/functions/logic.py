"""Helpers for combining predicates, null-safe negation and expression binding."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_not_true(condition: Column) -> Column:
    """Return whether a condition is false or null. Plain negation would propagate the null."""
    return ~condition.eqNullSafe(True)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced.

    Spark skips code generation for the inner expression, so this is best for rare or large rows.
    """
    return F.transform(F.array(value), func)[0]
