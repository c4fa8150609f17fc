"""Earliest-deadline-first scheduling of single-slot jobs, without a sequential pass over time.

This follows Dekel and Sahni, "Binary Trees and Parallel Scheduling Algorithms", 1983. At level
``k``, time is divided into *spans* of ``2 ** k`` slots.

In the bottom-up pass, a job displaced from its span by earlier deadlines becomes ready in the next.
Two spans can then be merged into one, which runs its ready jobs in deadline order. In the top-down
pass, the first half of a span takes the earliest-deadline jobs that are ready by then, and the
second half takes the rest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.workspace import materialize

_LEVELS_PER_SHUFFLE = 6


def schedule_earliest_deadline_first(jobs: DataFrame, horizon: int) -> DataFrame:
    """Assign each job a ``slot`` from its ``release`` and ``deadline``, breaking ties by ``lane``.

    It must be feasible to meet all deadlines and to finish within ``horizon`` slots.
    """
    initial_jobs = jobs.withColumns(
        {_ready_column_name(0): F.col("release"), "size": F.lit(1).cast("long")}
    )
    return _assign_spans(initial_jobs, 0, horizon.bit_length()).select(
        *jobs.columns, "slot"
    )


def _assign_spans(jobs: DataFrame, low: int, root_level: int) -> DataFrame:
    """Add a ``slot`` column with the span at level ``low`` in which each job is scheduled."""
    high = min(low + _LEVELS_PER_SHUFFLE, root_level)
    jobs = jobs.withColumn(
        "group", F.shiftright(_ready_column_name(low), high - low)
    ).repartition("group")
    for level in range(low, high):
        ready_span = F.col(_ready_column_name(level))
        is_deferred = _cumulative_load(F.col("size"), ready_span) > 2**level
        parent_span = F.shiftright(ready_span + is_deferred.cast("long"), 1)
        jobs = jobs.withColumn(_ready_column_name(level + 1), parent_span)

    if high == root_level:
        jobs = jobs.withColumn("slot", F.col("group"))
    else:
        # Aggregate jobs that are ready and due in the same span into one row before recursing. This
        # limits a span to one more row than there are lanes, regardless of its length.
        jobs = materialize(jobs)
        is_resolved = (
            F.col("deadline") <= (F.col(_ready_column_name(high)) + 1) * 2**high
        )
        resolved_jobs = jobs.filter(is_resolved)
        span_totals = resolved_jobs.groupBy(_ready_column_name(high)).agg(
            F.sum("size").alias("size"), F.max("deadline").alias("deadline")
        )
        coarse_jobs = jobs.filter(~is_resolved).unionByName(
            span_totals, allowMissingColumns=True
        )
        remaining_jobs = _assign_spans(coarse_jobs, high, root_level).filter(
            F.col(_ready_column_name(low)).isNotNull()
        )
        jobs = remaining_jobs.unionByName(
            resolved_jobs.withColumn("slot", F.col(_ready_column_name(high)))
        )
        jobs = jobs.withColumn("group", F.col("slot")).repartition("group")

    for level in reversed(range(low, high)):
        first_half = 2 * F.col("slot")
        is_ready = F.col(_ready_column_name(level)) <= first_half
        fits_first_half = is_ready & (
            _cumulative_load(F.when(is_ready, F.col("size")), F.col("slot")) <= 2**level
        )
        jobs = jobs.withColumn("slot", first_half + (~fits_first_half).cast("long"))
    return jobs.drop(*[_ready_column_name(level) for level in range(low + 1, high + 1)])


def _cumulative_load(size: Column, span: Column) -> Column:
    """Return the running total of slots used within each span, ordered by deadline and lane."""
    deadline_window = Window.partitionBy("group", span).orderBy("deadline", "lane")
    return F.sum(size).over(
        deadline_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _ready_column_name(level: int) -> str:
    return f"ready_{level}"
