"""Named jobs over a data directory. Each is a ``plan(spark, data_dir)`` returning a DataFrame.

Plans only wire tables and paths to the transformations defined elsewhere in the package. Those
that write data take a ``work_dir``, by default a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans import (
    archiving,
    derived,
    geography,
    ingestion,
    modelling,
    monitoring,
    recovery,
    weather,
)

_PLAN_MODULES = (
    ingestion,
    archiving,
    derived,
    monitoring,
    recovery,
    weather,
    geography,
    modelling,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans (the public functions of this package's modules), keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
