"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The MCD estimate is the mean and covariance of a group's most concentrated subset, which prevents
outliers from being masked by an inflated covariance. It is approximated with concentration steps
(C-steps) starting from the group median: compute all distances, keep the nearest rows, and refit.

Each step is one aggregation over all rows. It sums moments by group and narrow distance bin, so a
task receives on the order of hundreds of sums per group, regardless of the row count. Rows in the
bin containing the support cutoff are treated as ties and share the remaining weight.
"""

import math
from functools import partial, reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.placement import broadcast_if_small
from skyledger.sources.workspace import materialize

_BINS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 1e-3
_MODEL_SCHEMA = "group long, centre array<double>, precision array<double>, log_det double, done boolean"


def with_robust_distance(df: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Add the Mahalanobis ``distance`` of each ``vector`` from the MCD estimate of its ``group``.

    ``df`` should be materialized. ``support`` is the fraction of each group used for the estimate.
    Vectors must be scaled so that 1 is the smallest meaningful spread: the covariance is
    regularized by adding the identity matrix, which keeps it invertible for small groups and
    constant features. Null vectors are excluded from the fit and get a null distance.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("support must be from 0.5 to 1")
    vectors = df.select("group", "vector").filter(F.col("vector").isNotNull())
    models = broadcast_if_small(fit_mcd_by_group(vectors, dimensions, support))
    joined = df.join(models, "group", "left")
    return joined.select(
        *df.columns, F.sqrt(_squared_distance(dimensions)).alias("distance")
    )


def fit_mcd_by_group(vectors: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Fit each group's ``centre`` and ``precision`` (the flattened inverse covariance matrix).

    A group converges when a step no longer reduces its log-determinant by more than the tolerance.
    The determinant is bounded below by 1, so every group converges.
    """
    distance_bin = F.floor(
        F.log2(_squared_distance(dimensions) + 1e-6) * _BINS_PER_DOUBLING
    )
    factors = ["1D", *(f"vector[{k}]" for k in range(dimensions))]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    run_c_step = partial(
        _run_concentration_step,
        dimensions,
        support,
        _consistency_factor(dimensions, support),
    )

    unconverged = materialize(_init_models_from_medians(vectors, dimensions))
    converged = []
    while not converged or not unconverged.isEmpty():
        binned = vectors.join(broadcast_if_small(unconverged), "group")
        binned = binned.groupBy("group", "log_det", distance_bin.alias("ring"))
        moments = binned.agg(F.expr(f"array({sums})").alias("moments")).groupBy("group")
        models = materialize(
            moments.applyInArrow(lambda table: run_c_step(table), _MODEL_SCHEMA)
        )
        converged.append(models.filter("done"))
        unconverged = models.filter("not done")
    return reduce(DataFrame.union, converged).select("group", "centre", "precision")


def _init_models_from_medians(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Build the initial models. Rounding limits the distinct values the exact median must track."""
    medians = [F.median(F.round(F.col("vector")[k], 1)) for k in range(dimensions)]
    return vectors.groupBy("group").agg(
        F.array(medians).alias("centre"),
        F.lit(np.eye(dimensions).ravel().tolist()).alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )


def _squared_distance(dimensions: int) -> Column:
    terms = [
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.abs(F.expr(" + ".join(terms)))


def _run_concentration_step(
    dimensions: int, support: float, consistency: float, rings: pa.Table
) -> pa.Table:
    """Refit a group's model from its nearest distance bins. ``rings`` has one row per bin."""
    rings = rings.sort_by("ring")
    moments = np.stack(rings["moments"].to_numpy())
    counts = moments[:, 0]
    support_size = math.ceil(support * counts.sum() - 1e-9)
    weights = np.clip((support_size - (counts.cumsum() - counts)) / counts, 0, 1)

    moment_matrix = np.zeros((dimensions + 1, dimensions + 1))
    upper = np.triu_indices(dimensions + 1)
    moment_matrix[upper] = moment_matrix.T[upper] = weights @ moments / support_size
    centre = moment_matrix[0, 1:]
    covariance = consistency * (
        moment_matrix[1:, 1:] - np.outer(centre, centre)
    ) + np.eye(dimensions)
    log_det = np.linalg.slogdet(covariance).logabsdet
    return pa.table(
        {
            "group": rings["group"][:1],
            "centre": [centre],
            "precision": [np.linalg.inv(covariance).ravel()],
            "log_det": [log_det],
            "done": [
                not log_det < rings["log_det"][0].as_py() - _CONVERGENCE_TOLERANCE
            ],
        }
    )


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the factor that corrects the covariance for trimming, assuming normal data."""
    low, high = 0.0, 10.0 * dimensions + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dimensions) < support
            else (low, middle)
        )
    return support / _chi_square_cdf(high, dimensions + 2)


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half = value / 2
    powers = [dof / 2 + k for k in range(400)]
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)
