"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Two base rules apply to all documents. Those that pass are represented by six ratio features, and
a robust estimate of their distribution is fitted per (``lang``, ``source``) group, using all of
its documents. Documents whose Mahalanobis distance exceeds a threshold are also rejected.

A null language or source is treated as a regular group value. Null or empty texts fail the base
rules. Duplicate rows are counted separately. The only document in a group has distance 0.

Long texts are not truncated, ids do not affect the result, and identical texts in a group get the
same result. Empty input returns no rows, and other columns are ignored regardless of name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import select_keyed_texts, exclude_documents
from skyledger.llm.robust_fit import with_robust_distance
from skyledger.llm.text_statistics import STATISTICS, text_statistics
from skyledger.operators.frames import require_columns
from skyledger.sources.workspace import materialize


@dataclass(frozen=True)
class QualityRules:
    least_words: int = 20
    most_repeated_percent: int = 30
    # Fraction of each group assumed to be inliers.
    support: float = 0.6
    # With normally distributed features, three in a million documents exceed this distance.
    max_distance: float = 6.0


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` per document.

    ``distance`` is null for documents that fail the base rules.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`judge_quality`, unchanged."""
    return exclude_documents(docs, _apply_quality_rules(docs, rules).filter("not kept"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    require_columns(docs, "lang", "source")
    group_key = F.xxhash64(F.to_json(F.struct("lang", "source")))
    stats = materialize(text_statistics(select_keyed_texts(docs, group=group_key)))

    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > rules.most_repeated_percent * F.col("n_words")
    base_failed = (F.col("n_words") < max(rules.least_words, 1)) | too_repetitive
    features = _quality_features()
    features_df = stats.withColumns(
        {"base_failed": base_failed, "vector": F.when(~base_failed, F.array(features))}
    )
    scored_df = with_robust_distance(features_df, len(features), rules.support)
    return scored_df.withColumn(
        "kept", ~base_failed & (F.col("distance") <= rules.max_distance)
    )


def _quality_features() -> list[Column]:
    """Return ratio features, log- or square-root-transformed to be closer to normally distributed.

    Each is scaled by a tolerated difference. Most prose has no symbols or repetition, so without
    this scale a single asterisk or repeated heading would be an infinitely distant outlier.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(F.col(numerator), F.col(denominator))

    return [
        F.log(ratio("word_chars", "n_words")) / 0.06,
        F.sqrt(ratio("n_symbols", "word_chars")) / 0.03,
        F.sqrt(ratio("n_capitals", "word_chars")) / 0.05,
        F.sqrt(ratio("n_stutters", "n_words")) / 0.07,
        F.sqrt(ratio("n_dup_lines", "n_lines")) / 0.15,
        F.sqrt(ratio("n_repeat_words", "n_words")) / 0.15,
    ]
