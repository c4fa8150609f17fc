"""End-to-end pipeline test on a corpus that exercises every stage."""

import math
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    create_benchmark_df,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def test_applies_every_stage_and_preserves_mix_order_in_shards(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    sources = ["hot"] * 360 + ["a"] * 40 + ["b"] * 40
    rows = [
        (doc_id, generate_text(doc_id, 150), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    texts_to_drop = [
        generate_text("junk", 150).replace(" ", "### "),
        "too short",
        rows[400][1],
        replace_random_words(rows[401][1], "near", 1),
        f"{generate_text('leak', 120)} {benchmark_text}",
    ]
    rows += [(1_000 + i, text, "en", "a") for i, text in enumerate(texts_to_drop)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_benchmark_df(spark, [benchmark_text]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    run_args = spark, str(tmp_path), f"{tmp_path}/work"
    output_rows = corpus_pipeline.run(*run_args).orderBy("shard", "slot").collect()
    assert max(row.doc_id for row in output_rows) < 1_000
    assert {row.shard for row in output_rows} == set(range(16))
    source_counts = Counter()
    hot_quota = math.ceil(math.sqrt(360 * 440 / 3))
    for row in output_rows:
        source_counts[sources[row.doc_id]] += 1
        assert (
            abs(
                source_counts["hot"]
                - hot_quota / (hot_quota + 80) * source_counts.total()
            )
            < 1
        )
    assert source_counts["a"] == source_counts["b"] == 40

    written_paths = set(tmp_path.rglob("*"))
    assert set(corpus_pipeline.run(*run_args).collect()) == set(output_rows)
    assert set(tmp_path.rglob("*")) == written_paths
