"""Contract tests for operators and pipeline stages: empty tables, edge-case rows and extra columns."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger import llm
from skyledger.llm.decontamination import cut_contamination, find_contamination
from skyledger.llm.grading import fit_grading_model, grade_documents
from skyledger.llm.jaccard import jaccard_components
from skyledger.llm.licence_scan import scan_licences
from skyledger.llm.mixing import compute_damped_weights, schedule_sources
from skyledger.llm.passages import cut_repeated_passages
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.resharding import reshard
from skyledger.llm.secret_scan import scan_secrets
from skyledger.llm.token_counts import length_histogram, with_token_counts
from skyledger.session import with_defaults
from skyledger.sources.workspace import materialize, new_scratch_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_benchmark_df,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

BENCHMARK_TEXT = generate_text("item", 30)


def items(docs):
    return create_benchmark_df(docs.sparkSession, [BENCHMARK_TEXT, None, (None, "one")])


def graded(docs):
    ratings = docs.select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    return grade_documents(docs, fit_grading_model(docs, ratings), least_grade=1)


ROW_PRESERVING_TRANSFORMS = {
    "contamination": lambda docs: find_contamination(docs, items(docs)),
    "cut_contamination": lambda docs: cut_contamination(docs, items(docs)),
    "passages": cut_repeated_passages,
    "secrets": scan_secrets,
    "licences": scan_licences,
    "shards": lambda docs: reshard(
        docs, [1, 2], new_scratch_dir(docs.sparkSession)
    ).docs,
    "grades": graded,
    "mix": lambda docs: schedule_sources(docs, compute_damped_weights(docs)),
    "jaccard": jaccard_components,
    "quality": judge_quality,
    "tokens": with_token_counts,
}
UDF_FREE_TRANSFORMS = [
    "contamination",
    "cut_contamination",
    "secrets",
    "licences",
    "mix",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Edge-case documents with extra columns whose names collide with those the operators create."""
    valid_text = generate_text("good", 80)
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, valid_text),
        (20, valid_text),
        (20, generate_text("other", 70)),
        (None, valid_text),
        (None, None),
    ]
    rows += [
        (None, generate_text("nameless", 60), "en"),
        (21, generate_text("long", 150_000)),
        (22, BENCHMARK_TEXT),
    ]
    source_code = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    column_names = set(re.findall(r'(?:alias|withColumn)\("(\w+)"', source_code)) - {
        "doc_id",
        "text",
        "source",
    }
    column_names = sorted(
        column_names - {"rank"}
        | {"text_hash", "score", "shard", "RANK", "a.b", "_metadata"}
    )
    return materialize(
        create_documents_df(spark, rows).select(
            "*", *[F.lit("own").alias(n) for n in column_names]
        )
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_TRANSFORMS)
def test_preserves_rows_with_edge_cases_and_column_name_collisions(odd_docs, name):
    result_df = ROW_PRESERVING_TRANSFORMS[name](odd_docs)
    ids = result_df.toArrow()["doc_id"].sort()
    assert ids.equals(odd_docs.select("doc_id").toArrow()["doc_id"].sort())
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    plan = get_physical_plan(result_df)
    assert not re.search("Cartesian|NestedLoop", plan)
    assert name not in UDF_FREE_TRANSFORMS or not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("name", ["contamination", "licences", "quality", "shards"])
def test_results_are_unchanged_with_broadcast_disabled(odd_docs, monkeypatch, name):
    expected = collect_sorted_rows(ROW_PRESERVING_TRANSFORMS[name](odd_docs))
    monkeypatch.setattr("skyledger.llm.placement.BROADCAST_BYTES", -1)
    with with_defaults(
        odd_docs.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows_equal(ROW_PRESERVING_TRANSFORMS[name](odd_docs), expected)


@pytest.mark.parametrize(
    "operator", [*ROW_PRESERVING_TRANSFORMS.values(), length_histogram]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 7),
        ("jaccard_join", 14),
        ("decontamination", 14),
        ("mixing", 17),
    ],
)
def test_stage_preserves_schema_and_values_of_retained_rows(
    spark, odd_docs, tmp_path, name, kept
):
    items(odd_docs).write.parquet(f"{tmp_path}/benchmark.parquet")
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, odd_docs, str(tmp_path)
    )
    assert result_df.dtypes == odd_docs.dtypes
    rows = result_df.collect()
    assert len(rows) == kept and set(rows) <= set(odd_docs.collect())


def test_shard_stage_assigns_every_row_a_unique_position(spark, odd_docs, tmp_path):
    assignments = (
        corpus_pipeline.shard(spark, odd_docs, str(tmp_path))
        .select("shard", "slot")
        .collect()
    )
    assert len(set(assignments)) == odd_docs.count()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_benchmark_df(spark, []).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
