"""Train a model on graded texts and select documents by their probability of a good grade.

The model is an ordinal regression with a cumulative logit link. All grades share one weight vector
over hashed text features, and differ only in their threshold::

    P(grade >= k-th grade) = sigmoid(weights . features - thresholds[k - 1])

The thresholds are increasing, so these tail probabilities can never cross. The model is fitted on
a bounded sample of the rated documents, and scoring is a single pass without a shuffle.

Texts are scored in full and row by row, so identical texts get the same score regardless of id.
Empty input gives empty output. Other columns pass through unless an added column has the same name.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.words import (
    hash_ranges,
    ascii_lower,
    mix64,
    slice_batches,
    sorted_unique_per_row,
    split_words,
    hash_ngrams,
)
from skyledger.operators.frames import require_columns
from skyledger.sources.workspace import materialize

MAX_TRAINING_DOCS = 10_000
MAX_TRAINING_FEATURES = 8_000_000
FEATURE_BITS = 18

_TRAINING_STEPS = 200
_LEARNING_RATE = 1.0
_L1_PENALTY = 0.1
_L2_PENALTY = 1e-3
_SUMMARY_FEATURE_VALUE = 0.2
_STEM_BYTES = 5


class OrdinalModel(NamedTuple):
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        table = pa.table({name: [values] for name, values in self._asdict().items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalModel":
        row = spark.read.parquet(path).first()
        return cls(*(np.array(row[name]) for name in cls._fields))


class _SparseFeatures(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def fit_grading_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_training_features: int = MAX_TRAINING_FEATURES,
) -> OrdinalModel:
    """Fit the model to ``ratings`` with a ``doc_id`` and an integer ``grade`` (higher is better).

    Whole rated documents are sampled in id hash order, up to ``max_training_docs`` documents and
    ``max_training_features`` features in total. A text has about one feature per distinct word and
    stem, so the feature limit bounds memory use for long texts.

    Ratings with a null or without a matching document are ignored. An id with several ratings uses
    the lowest grade, and an id with several texts uses the last in sort order. A model trained on
    a single grade always predicts that grade, and a model trained on no ratings predicts null.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(ratings, "doc_id", "grade")
    labels = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("long").alias("grade"))
        .dropna()
    )
    labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    # Pre-filter on the sample key so that only likely candidates reach the single top-k task.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labels.filter(
        sample_key * labels.count() < 2 * max_training_docs + 100
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(max_training_docs)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    schema = (
        examples.drop("text").schema.toDDL()
        + ", buckets array<int>, values array<float>"
    )
    examples = materialize(examples.mapInArrow(_featurize_batches, schema))
    running_size = F.sum(F.size("buckets")).over(Window.orderBy(sample_key, "doc_id"))
    limit_flags = examples.select(
        "doc_id", (running_size <= max_training_features).alias("fits")
    )
    examples = examples.join(
        F.broadcast(limit_flags.filter("fits")), "doc_id", "left_semi"
    )
    examples = examples.toArrow().sort_by("doc_id")

    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(2**FEATURE_BITS))
    features = _SparseFeatures(
        pc.list_parent_indices(examples["buckets"]).to_numpy(),
        pc.list_flatten(examples["buckets"]).to_numpy(),
        pc.list_flatten(examples["values"]).to_numpy(),
    )
    return OrdinalModel(grades, *_maximise_likelihood(features, levels))


def grade_documents(
    docs: DataFrame, model: OrdinalModel, least_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add the columns ``score``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is the probability of ``least_grade`` or better, and ``kept`` is true if it
    is at least ``min_probability``. Null text is scored as empty text. If the model has no grades,
    ``kept`` is always false.
    """
    require_columns(docs, "text")
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        scores = [
            _compute_scores(_extract_features(s["text"]), weights.value, len(s))
            for s in slices
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    grades = model.grades.tolist()
    expected = tail = F.lit(None).cast("double")
    if grades:
        tail_probs = [
            1 / (1 + F.exp(t - F.col("score"))) for t in model.thresholds.tolist()
        ]
        increments = [
            (high - low) * p for low, high, p in zip(grades, grades[1:], tail_probs)
        ]
        expected = sum(increments, F.lit(float(grades[0])))
        tail = [F.lit(1.0), *tail_probs, F.lit(0.0)][
            np.searchsorted(grades, least_grade)
        ]
    kept = F.coalesce(tail >= min_probability, F.lit(False))
    scored = docs.withColumn("score", score(text_or_empty()))
    return scored.withColumns(
        {"expected_grade": expected, "tail_probability": tail, "kept": kept}
    )


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Extract square-root term frequencies and three summary features for length and diversity.

    Tokens are lowercased words and runs of punctuation. A long word is also counted under its stem
    (its first few bytes), so that the model generalises across forms of the same word.
    """
    words = split_words(texts, fold_case=True, punctuation_apart=True)
    tokens = words.hashes
    is_long = words.ends - words.starts > _STEM_BYTES
    starts = words.starts[is_long]
    stems = hash_ranges(ascii_lower(words.data), starts, starts + _STEM_BYTES)
    token_rows = np.concatenate([tokens.rows, tokens.rows[is_long]])
    keys = token_rows << FEATURE_BITS | _hash_to_bucket(
        np.concatenate([tokens.values, stems])
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows = keys >> FEATURE_BITS
    sizes = np.maximum(tokens.sizes, 1)
    ngrams = hash_ngrams(tokens, 4, keep_short=True)
    summaries = [
        np.log2(tokens.sizes + 1),
        100 + 10 * sorted_unique_per_row(tokens).sizes // sizes,
        200 + 10 * sorted_unique_per_row(ngrams).sizes // np.maximum(ngrams.sizes, 1),
    ]
    summary_hashes = mix64(np.concatenate(summaries).astype(np.uint64) + np.uint64(1))
    return _SparseFeatures(
        np.concatenate([rows, np.tile(np.arange(len(texts)), len(summaries))]),
        np.concatenate([keys % 2**FEATURE_BITS, _hash_to_bucket(summary_hashes)]),
        np.pad(
            np.sqrt(counts / sizes[rows]),
            (0, len(summary_hashes)),
            constant_values=_SUMMARY_FEATURE_VALUE,
        ),
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, buckets, values = _extract_features(batch["text"])
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        feature_columns = {
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets[order].astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, values[order].astype(np.float32)
            ),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "grade": batch["grade"]} | feature_columns
        )


def _compute_scores(
    features: _SparseFeatures, weights: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.bincount(
        features.rows, weights[features.buckets] * features.values, n_rows
    )


def _maximise_likelihood(
    features: _SparseFeatures, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights using full-batch Adam with a proximal step for the L1 penalty.

    Thresholds are parameterised as the lowest threshold and the log gaps, which keeps them ordered.
    The penalty makes the weights sparse; zero weights are re-evaluated only every tenth step.
    """
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    n_thresholds = len(cdf)
    gaps = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
    is_used = np.bincount(features.buckets) > 0
    used = np.flatnonzero(is_used)
    features = features._replace(buckets=(np.cumsum(is_used) - 1)[features.buckets])
    parameters = np.concatenate([gaps, np.zeros(len(used))])
    gaps = parameters[:n_thresholds]
    weights = parameters[n_thresholds:]
    base_lr = _LEARNING_RATE * np.concatenate(
        [np.full(n_thresholds, 0.1), np.ones(len(used))]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)

    for step in range(_TRAINING_STEPS):
        if step % 10 == 0:
            active = features
        elif step % 10 == 1:
            is_nonzero = weights[features.buckets] != 0
            active = _SparseFeatures(*(field[is_nonzero] for field in features))
        score_grad, threshold_grad = _compute_gradients(
            _compute_scores(active, weights, len(levels)), thresholds, levels
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], np.exp(gaps[1:])]
        )
        weight_grad = np.bincount(
            active.buckets, score_grad[active.rows] * active.values, len(used)
        )
        gradient = np.concatenate([gap_grad, weight_grad + _L2_PENALTY * weights])

        first_moment += (gradient - first_moment) / min(step + 1, 5)
        second_moment += (gradient**2 - second_moment) / min(step + 1, 20)
        lr = base_lr * (1 - step / _TRAINING_STEPS) / (np.sqrt(second_moment) + 1e-8)
        parameters -= lr * first_moment
        weights -= np.clip(
            weights, -_L1_PENALTY * lr[n_thresholds:], _L1_PENALTY * lr[n_thresholds:]
        )
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
    return thresholds, np.bincount(used, weights, 2**FEATURE_BITS)


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = (1 + np.tanh((edges[levels] - scores) / 2)) / 2
    upper_cdf = (1 + np.tanh((edges[levels + 1] - scores) / 2)) / 2
    gap_term = 1 / np.expm1(np.minimum(np.diff(edges), 700))[levels]
    edge_grad = np.bincount(levels, lower_cdf + gap_term, len(edges))
    edge_grad += np.bincount(levels + 1, upper_cdf - 1 - gap_term, len(edges))
    return 1 - lower_cdf - upper_cdf, edge_grad[1:-1]
