"""Estimate each location's temperature offset relative to its one-degree grid cell.

Locations report at different times, so their raw means are not comparable. Each temperature is
modelled as the location's *offset* plus a *level* for its cell and minute, minimising the squared
errors plus the squared offsets. Eliminating the levels leaves one linear system per cell::

    offset + (sum over its readings of: offset - mean offset at that minute) = excess

where ``excess`` is the same sum over temperatures. The conjugate gradient method solves it without
building the matrix, which would pair all locations in a cell. The matrix is diagonally dominant by
a margin of one, so the largest residual bounds the error of every offset.

A cell's locations are hash-partitioned into *blocks* of bounded size for block Jacobi
preconditioning. In each iteration, every block solves its own subsystem in one task with the other
blocks held fixed, and the combined solutions determine the cell's search direction. Cells with
fewer blocks converge in fewer iterations.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import cached
from skyledger.operators.locations import assign_grid_cells
from skyledger.operators.skew import repartition_for_compute
from skyledger.sources.workspace import materialize

TOLERANCE_DEGREES = 0.005
MAX_READINGS_PER_TASK = 2_000_000

_MAX_ITERATIONS = 1_000
_BLOCK_KEY = ["cell", "block"]
_CELL_MINUTE_KEY = ["cell", "minute"]


def estimate_offsets(
    readings: DataFrame,
    locations: DataFrame,
    max_readings_per_task: int = MAX_READINGS_PER_TASK,
) -> DataFrame:
    """Estimate ``offset_degrees`` for locations that share a cell and minute with another."""
    cell = (F.col("cell_lat") * 1000 + F.col("cell_lon")).alias("cell")
    cell_readings = readings.join(assign_grid_cells(locations), "location_id")
    cell_readings = materialize(
        cell_readings.select(cell, "location_id", "minute", "temperature")
    )

    with cached(
        repartition_for_compute(
            _get_concurrent_readings(cell_readings, max_readings_per_task), *_BLOCK_KEY
        )
    ) as concurrent_readings:
        agg_exprs = F.count("*").alias("readings"), F.sum("excess").alias("residual")
        state = materialize(
            concurrent_readings.groupBy(*_BLOCK_KEY, "location_id").agg(*agg_exprs)
        )
        initial_values = dict.fromkeys(
            ["offset_degrees", "direction", "image"], F.lit(0.0)
        )
        state = state.withColumns(initial_values)
        for _ in range(_MAX_ITERATIONS):
            if state.filter(F.abs("residual") > TOLERANCE_DEGREES).isEmpty():
                return state.select("location_id", "readings", "offset_degrees")
            state = _conjugate_gradient_step(
                _with_cross_block_effect(
                    _apply_block_preconditioner(state, concurrent_readings),
                    concurrent_readings,
                )
            )
    raise RuntimeError(f"the offsets did not settle within {_MAX_ITERATIONS} steps")


def _get_concurrent_readings(
    cell_readings: DataFrame, max_readings_per_task: int
) -> DataFrame:
    """Return readings that share their cell and minute with at least one other reading.

    Adds the group size (``crowd``), deviation from the group mean (``excess``) and ``block``.
    """
    minute_stats = cell_readings.groupBy(_CELL_MINUTE_KEY).agg(
        F.count("*").alias("crowd"), F.avg("temperature").alias("level")
    )
    # There are at most 65,341 grid cells, so every per-cell table here is safe to broadcast.
    num_blocks = F.ceil(F.count("*") / max_readings_per_task)
    block_counts = cell_readings.groupBy("cell").agg(num_blocks.alias("blocks"))
    return (
        cell_readings.join(minute_stats.filter("crowd > 1"), _CELL_MINUTE_KEY)
        .join(F.broadcast(block_counts), "cell")
        .withColumn("block", F.pmod(F.xxhash64("location_id"), "blocks"))
        .withColumn("excess", F.col("temperature") - F.col("level"))
        .drop("temperature", "level")
    )


def _apply_block_preconditioner(
    state: DataFrame, concurrent_readings: DataFrame
) -> DataFrame:
    """Add the preconditioned residual (``guess``) and its in-block matrix product (``effect``)."""
    reports = concurrent_readings.select(*_BLOCK_KEY, "location_id", "minute", "crowd")
    cogrouped = state.groupBy(_BLOCK_KEY).cogroup(reports.groupBy(_BLOCK_KEY))
    schema = f"{state.schema.toNullable().toDDL()}, guess double, effect double"
    return materialize(cogrouped.applyInArrow(_precondition_block, schema))


def _precondition_block(state: pa.Table, reports: pa.Table) -> pa.Table:
    state = state.sort_by("location_id")
    location_idx = (
        state["location_id"].to_numpy().searchsorted(reports["location_id"].to_numpy())
    )
    _, minute_idx = np.unique(reports["minute"].to_numpy(), return_inverse=True)
    weights = 1 / reports["crowd"].to_numpy()

    def matvec(offsets: np.ndarray) -> np.ndarray:
        levels = np.bincount(minute_idx, offsets[location_idx] * weights)
        return offsets + np.bincount(
            location_idx, offsets[location_idx] - levels[minute_idx]
        )

    solution = _solve(
        matvec, 1 + np.bincount(location_idx, 1 - weights), state["residual"].to_numpy()
    )
    return state.append_column("guess", [solution]).append_column(
        "effect", [matvec(solution)]
    )


def _solve(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    solution = np.zeros(len(residual))
    direction = residual / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.abs(residual).max() < TOLERANCE_DEGREES / 1_000:
            break
        product = matvec(direction)
        curvature = direction @ product
        step_size = residual @ direction / curvature
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            - (residual / diagonal) @ product / curvature * direction
        )
    return solution


def _with_cross_block_effect(
    state: DataFrame, concurrent_readings: DataFrame
) -> DataFrame:
    """Update ``effect`` with the contribution of the cell's other blocks to its levels."""
    multi_block_readings = concurrent_readings.filter("blocks > 1").select(
        *_BLOCK_KEY, "location_id", "minute", "crowd"
    )
    with_solutions = multi_block_readings.join(
        state.select("location_id", "guess"), "location_id"
    )
    block_contribution = F.sum(F.col("guess") / F.col("crowd")).alias("own")
    block_sums = with_solutions.groupBy(*_CELL_MINUTE_KEY, "block").agg(
        block_contribution
    )
    levels = block_sums.join(
        block_sums.groupBy(_CELL_MINUTE_KEY).agg(F.sum("own").alias("level")),
        _CELL_MINUTE_KEY,
    )
    cross_terms = multi_block_readings.join(
        levels, [*_CELL_MINUTE_KEY, "block"]
    ).groupBy("location_id")
    cross_terms = cross_terms.agg(F.sum(F.col("level") - F.col("own")).alias("pull"))
    joined_state = state.join(cross_terms, "location_id", "left")
    total_effect = F.col("effect") - F.zeroifnull("pull")
    return materialize(joined_state.withColumn("effect", total_effect).drop("pull"))


def _conjugate_gradient_step(state: DataFrame) -> DataFrame:
    """Compute the next conjugate search direction and take the optimal step along it.

    A cell's offsets sum to zero. Centring every direction on zero roughly halves the iterations.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("image")
    curvature = F.nullif(F.sum(direction * product), F.lit(0.0))
    coefficients = state.groupBy("cell").agg(
        F.zeroifnull(F.sum(F.col("guess") * product) / curvature).alias("turn"),
        F.avg("guess").alias("drift"),
    )
    with_direction = state.join(F.broadcast(coefficients), "cell").withColumns(
        {
            "direction": F.col("guess") - F.col("drift") - F.col("turn") * direction,
            "image": F.col("effect") - F.col("drift") - F.col("turn") * product,
        }
    )
    step_size = F.zeroifnull(F.sum(residual * direction) / curvature).alias("step")
    next_state = with_direction.join(
        F.broadcast(with_direction.groupBy("cell").agg(step_size)), "cell"
    ).withColumns(
        {
            "offset_degrees": F.col("offset_degrees") + F.col("step") * direction,
            "residual": residual - F.col("step") * product,
        }
    )
    return next_state.drop("guess", "effect", "turn", "drift", "step")
