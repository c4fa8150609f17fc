"""Tests for quality rules (against pure Python and brute-force MCD) and grading on held-out data."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm import plans
from skyledger.llm.grading import OrdinalModel, fit_grading_model, grade_documents
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.robust_fit import fit_mcd_by_group
from skyledger.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def reference_quality_stats(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(
            {
                i + step
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for step in range(8)
            }
        ),
        len(lines),
        len(re.findall("[A-Z]", text)),
        sum(a == b for a, b in itertools.pairwise(words)),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [*"aA  \n\n\r\x0b\x1c\0", "a b c d ", "😀é", "<#>", "z" * 9]
    texts = [
        "".join(rng.choices(fragments, k=n % 31)) * (1 + n % 3) for n in range(2_000)
    ]
    texts += EDGE_CASE_TEXTS
    texts += [generate_text("long", 200_000) + "\n" + generate_text("long", 9)]
    result_df = text_statistics(
        create_documents_df(spark, texts).select("doc_id", "text")
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *reference_quality_stats(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def fit_and_collect_groups(
    spark, groups: list[np.ndarray], support_fraction: float
) -> list:
    table = pa.table(
        {
            "group": np.repeat(np.arange(len(groups)), list(map(len, groups))),
            "vector": np.concatenate(groups).tolist(),
        }
    )
    return sorted(
        fit_mcd_by_group(spark.createDataFrame(table), 2, support_fraction).collect()
    )


def test_mcd_selects_subset_with_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(1)
    outliers = rng.normal(300, 90, (5, 3, 2))
    groups = [
        np.vstack([rng.normal(0, 20, (9, 2)), group_outliers])
        for group_outliers in outliers
    ]
    for points, model in zip(groups, fit_and_collect_groups(spark, groups, 0.75)):
        subsets = map(np.array, itertools.combinations(points, 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        assert np.allclose(model.centre, best_subset.mean(axis=0))


def test_mcd_recovers_normal_distribution_and_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[900, 500], [500, 400]])
    clean = rng.multivariate_normal([10, -10], covariance, 20_000)
    contaminated = np.vstack([clean, rng.normal([80, -90], 3, (10_000, 2))])
    clean_model, contaminated_model = fit_and_collect_groups(
        spark, [clean, contaminated], 0.6
    )
    assert np.allclose(
        np.linalg.inv(np.reshape(clean_model.precision, (2, 2))), covariance, rtol=0.1
    )
    assert np.allclose(contaminated_model.centre, [10, -10], atol=2)


def test_outliers_are_detected_per_language_and_source(spark):
    def generate_markup_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", " <b> ")

    rows = [(n, generate_text(n, 200), "en", None) for n in range(30)]
    rows += [(n, generate_markup_text(n), None, "en") for n in range(30, 60)]
    rows += [
        (60, generate_markup_text(60), "en", None),
        (61, generate_text(61, 200), None, "en"),
    ]
    rows += [
        (62, generate_text(62, 200).upper(), "en", None),
        (63, generate_markup_text(63), "alone", None),
    ]
    rows += [
        (64, generate_text(64, 19), "en", None),
        (65, generate_text(65, 20), "en", None),
        (66, None),
    ]
    rows += [
        (
            67 + n,
            f"{generate_text(0, 15)} {generate_text(1, 69 + n)} {generate_text(0, 15)}",
            f"{n}",
        )
        for n in (0, 1)
    ]
    rejected_df = judge_quality(create_documents_df(spark, rows)).filter("not kept")
    expected = [
        (60, False),
        (61, False),
        (62, False),
        (64, True),
        (66, True),
        (67, True),
    ]
    assert_rows_equal(rejected_df.select("doc_id", "base_failed"), expected)


def test_quality_rules_match_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    quality_df = plans.quality_verdicts(spark, data_dir).filter("not base_failed")
    labelled_df = quality_df.join(
        plans.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.995


def test_predicts_grades_for_held_out_documents(spark, sample_data, tmp_path):
    docs = plans.read_corpus_table(spark, f"{sample_data}/sf0.1")
    labels = plans.read_corpus_table(spark, f"{sample_data}/sf0.1", "labels")
    ratings = plans.derive_quality_grades(labels)
    fit_grading_model(docs, ratings.filter("doc_id % 3 > 0"), 2_500).save(
        spark, f"{tmp_path}/model"
    )
    model = OrdinalModel.load(spark, f"{tmp_path}/model")
    assert (
        model.grades.tolist() == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    )

    graded_df = grade_documents(docs, model, plans.GOOD)
    held_out = graded_df.join(ratings.filter("doc_id % 3 = 0"), "doc_id").groupBy(
        "grade"
    )
    grade_stats_df = held_out.agg(
        F.avg(F.col("kept").cast("int")), F.avg("expected_grade")
    )
    grades, pass_rates, mean_predictions = zip(*sorted(grade_stats_df.collect()))
    assert pass_rates[0] < 0.1 and pass_rates[1] < 0.05 and pass_rates[2] > 0.98
    assert np.allclose(mean_predictions, grades, atol=0.4)


def test_max_training_features_limits_sample_of_long_texts(spark):
    texts = [" ".join(f"{letter}{n}" for n in range(1_000)) for letter in "abcdef"]
    docs = create_documents_df(spark, texts)
    ratings = docs.select("doc_id", F.col("doc_id").alias("grade"))
    assert len(fit_grading_model(docs, ratings).grades) == 6
    assert (
        len(fit_grading_model(docs, ratings, max_training_features=3_500).grades) == 3
    )


def test_grading_handles_invalid_tied_or_insufficient_ratings(spark):
    docs = create_documents_df(spark, ["good text", "bad text", None])

    def fit_and_grade(rows, **options):
        model = fit_grading_model(
            docs, spark.createDataFrame(rows, "doc_id long, grade int"), **options
        )
        graded_df = grade_documents(docs, model, least_grade=3)
        return model, graded_df.select("expected_grade", "tail_probability", "kept")

    assert_rows_equal(
        fit_and_grade([(0, None), (None, 1), (9, 1)])[1], [(None, None, False)] * 3
    )
    assert_rows_equal(
        fit_and_grade([(0, 5), (0, 4), (1, 4)])[1], [(4.0, 1.0, True)] * 3
    )
    assert len(fit_and_grade([(0, 5), (1, 1)], max_training_docs=1)[0].grades) == 1
    _, graded_df = fit_and_grade([(0, 5), (1, 1), (2, 1)])
    assert [row.kept for row in graded_df.collect()] == [True, False, False]
