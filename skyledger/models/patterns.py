"""Principal components of day-to-day temperature variation across locations.

The components are the right singular vectors of a matrix X with one row per location and one
column per date. X stays distributed: each pass multiplies its Gram matrix by a few vectors, with
each task summing over its own rows. Only these vectors, whose length is bounded by the number of
dates, are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.readings import daily_temperatures
from skyledger.sources.workspace import materialize

MAX_SINGLE_PASS_DATES = 512

_OVERSAMPLING_VECTORS = 29
_MAX_PASSES = 500
_RESIDUAL_RTOL = 1e-8
_ZERO_RTOL = 1e-12
_ENTRIES_PER_BLOCK = 4_000_000


def compute_principal_components(
    readings: DataFrame,
    num_components: int = 3,
    max_single_pass_dates: int = MAX_SINGLE_PASS_DATES,
) -> DataFrame:
    """Return each ``component``'s ``weight`` per date and its explained variance ratio.

    Each entry of X is a location's daily mean minus its mean over all dates, or 0 if missing.
    With few dates, one pass computes the full Gram matrix; otherwise subspace iteration is used.
    """
    matrix_rows = materialize(_build_matrix_rows(readings))
    column_stats = (
        matrix_rows.select(F.inline(F.arrays_zip("days", "values")))
        .groupBy("days")
        .agg(F.sum(F.pow("values", 2)).alias("squares"))
        .toArrow()
    )
    days = np.sort(column_stats["days"].to_numpy())
    sum_of_squares = column_stats["squares"].to_numpy().sum()

    subspace_dim = (
        len(days)
        if len(days) <= max_single_pass_dates
        else num_components + _OVERSAMPLING_VECTORS
    )
    eigenvalues, eigenvectors = _compute_top_eigenpairs(
        matrix_rows, days, subspace_dim, num_components
    )
    nonzero_idx = np.flatnonzero(eigenvalues > _ZERO_RTOL * max(sum_of_squares, 1.0))
    output_columns = {
        "component": pa.array(np.repeat(nonzero_idx + 1, len(days)), pa.int32()),
        "obs_date": pa.array(np.tile(days, len(nonzero_idx)), pa.date32()),
        "weight": eigenvectors[:, nonzero_idx].T.ravel(),
        "explained_share": np.repeat(
            eigenvalues[nonzero_idx] / sum_of_squares, len(days)
        ),
    }
    return readings.sparkSession.createDataFrame(pa.table(output_columns))


def _build_matrix_rows(readings: DataFrame) -> DataFrame:
    """Build each location's sparse row of X as arrays of epoch ``days`` and their ``values``."""
    entry = F.struct(
        F.unix_date("obs_date").alias("day"), F.col("mean_temperature").alias("mean")
    )
    return (
        daily_temperatures(readings)
        .groupBy("location_id")
        .agg(
            F.collect_list(entry).alias("entries"),
            F.avg("mean_temperature").alias("usual"),
        )
        .select(
            F.col("entries.day").alias("days"),
            F.transform("entries.mean", lambda mean: mean - F.col("usual")).alias(
                "values"
            ),
        )
    )


def _compute_top_eigenpairs(
    matrix_rows: DataFrame, days: np.ndarray, subspace_dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues and eigenvectors of the Gram matrix.

    Signs are normalised so that each eigenvector's largest-magnitude entry is positive.
    """
    if not len(days):
        return np.zeros(0), np.zeros((0, 0))
    product = np.random.default_rng(0).standard_normal((len(days), subspace_dim))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(product).Q
        product = _multiply_gram_matrix(matrix_rows, days, basis)
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:k]
        coefficients = coefficients[:, ::-1][:, :k]
        eigenvectors = basis @ coefficients
        if (
            np.abs(product @ coefficients - eigenvectors * eigenvalues).max()
            <= _RESIDUAL_RTOL * eigenvalues[0]
        ):
            largest_entries = np.take_along_axis(
                eigenvectors, np.abs(eigenvectors).argmax(0, keepdims=True), 0
            )
            return eigenvalues, eigenvectors * np.sign(largest_entries)
    raise RuntimeError(f"the patterns did not settle within {_MAX_PASSES} passes")


def _multiply_gram_matrix(
    matrix_rows: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    partial_products = matrix_rows.mapInArrow(
        partial(_partial_gram_product, days, basis), "entry long, value double"
    )
    sums = (
        partial_products.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    return sums.sort_by("entry")["value"].to_numpy().reshape(basis.shape)


def _partial_gram_product(
    days: np.ndarray, basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_sum = np.zeros(basis.shape)
    rows_per_block = max(1, _ENTRIES_PER_BLOCK // len(days))
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            chunk = batch.slice(start, rows_per_block)
            block = np.zeros((len(chunk), len(days)))
            row_idx = pc.list_parent_indices(chunk["days"]).to_numpy()
            col_idx = np.searchsorted(days, chunk["days"].flatten().to_numpy())
            block[row_idx, col_idx] = chunk["values"].flatten().to_numpy()
            partial_sum += block.T @ (block @ basis)
    yield pa.record_batch(
        {"entry": np.arange(partial_sum.size), "value": partial_sum.ravel()}
    )
