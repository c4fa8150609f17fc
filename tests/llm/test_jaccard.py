"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import graphs, jaccard_tiles, plans
from skyledger.llm.divide_skip import InvertedIndex
from skyledger.llm.jaccard import drop_near_duplicates, jaccard_components
from skyledger.llm.statements import NEAR_DUPLICATES_SQL
from skyledger.llm.words import RaggedArray, sizes_to_bounds
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_overlapping_texts,
    create_documents_df,
    replace_random_words,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_clusters(rows: list[tuple], percent: int) -> list[tuple]:
    tokenized = [split_words(text, fold_case=True) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} - {()}
        for w in tokenized
    ]
    labels, n_links = list(range(len(rows))), Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if left and 100 * overlap >= percent * (len(left) + len(right) - overlap):
                n_links.update((i, j))
                if labels[i] != labels[j]:
                    labels = [
                        labels[j] if label == labels[i] else label for label in labels
                    ]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_ids = dict(sorted(labelled_ids, reverse=True))
    return [
        (row[0], len(shingle_sets[i]), min_ids.get(labels[i]), n_links[i])
        for i, row in enumerate(rows)
    ]


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate near-duplicates of varying similarity, chains, boilerplate, templates and edge cases."""
    rng = random.Random(1)
    base_text = generate_text("crowd", 120)
    chain = generate_text("chain", 400).split()
    footer = generate_text("footer", 60)
    texts = EDGE_CASE_TEXTS + [
        "one two three four",
        "one two three four five",
        "One  two three four",
    ]
    texts += [
        replace_random_words(base_text, n, rng.choice([0, 1, 1, 1, 2, 3, 5]))
        for n in range(450)
    ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 340, 5)]
    texts += [f"{generate_text(n, rng.randint(3, 40))} {footer}" for n in range(80)]
    for n_fields, include_template in [(5, False), (12, False), (12, True)]:
        template = generate_text(("form", n_fields, include_template), 70)
        for _ in range(20):
            texts.append(
                template
                + "".join(f" {len(texts)}-{field}" for field in range(n_fields))
            )
        texts += [texts[-1]] + [template] * include_template
    for size in range(5, 60):
        words = generate_text(("edge", size), size).split()
        texts += [" ".join(words), " ".join(words[: size - (size - 4) // 5 - size % 2])]
    ids = rng.sample(range(-50, 2**40), len(texts))
    edge_case_rows = [
        (ids[40], texts[40]),
        (ids[41], generate_text("other", 30)),
        (None, texts[-1]),
        (None, "alone"),
    ]
    return [*zip(ids, texts), *edge_case_rows]


@pytest.mark.parametrize(
    ("percent", "chunk_load"), [(80, 150_000), (80, 9_000), (45, 9_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, percent, chunk_load
):
    monkeypatch.setattr(jaccard_tiles, "CHUNK_LOAD", chunk_load)
    rows = generate_near_duplicate_rows()
    result_df = jaccard_components(create_documents_df(spark, rows), percent)
    assert_rows_equal(result_df, brute_force_jaccard_clusters(rows, percent))


def test_randomly_overlapping_texts_match_brute_force(spark):
    texts = generate_overlapping_texts(
        "dense", "ab", 1_200, range(45)
    ) + generate_overlapping_texts("sparse", "aabc", 500, range(14))
    rows = list(enumerate(texts))
    assert_rows_equal(
        jaccard_components(create_documents_df(spark, rows)),
        brute_force_jaccard_clusters(rows, 80),
    )


def test_deduplication_keeps_one_row_with_min_id_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "CHUNK_LOAD", 9_000)
    rows = generate_near_duplicate_rows()
    expected = [
        (doc_id,)
        for doc_id, _, min_id, _ in brute_force_jaccard_clusters(rows, 80)
        if doc_id == min_id
    ]
    duplicate_rows = [(7, generate_text("twice", 20))] * 2
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows + duplicate_rows)
    )
    assert_rows_equal(deduplicated_df.select("doc_id"), [*expected, (7,)])


def test_long_texts_are_compared_without_truncation(spark):
    words = [f"w{i}" for i in range(200_004)]
    rows = list(
        enumerate(" ".join(words[:size]) for size in (200_004, 160_004, 128_003))
    )
    expected = [(0, 200_000, 0, 1), (1, 160_000, 0, 1), (2, 127_999, 2, 0)]
    assert_rows_equal(jaccard_components(create_documents_df(spark, rows)), expected)


def test_md5_collision_does_not_merge_distinct_texts(spark):
    # A published MD5 collision pair.
    text = "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    colliding_text = text.replace("4hAc", "4hEc")
    assert (
        hashlib.md5(text.encode()).digest()
        == hashlib.md5(colliding_text.encode()).digest()
    )
    result_df = jaccard_components(
        create_documents_df(spark, [text, text, colliding_text])
    )
    assert_rows_equal(result_df, [(0, 1, 0, 1), (1, 1, 0, 1), (2, 1, 2, 0)])


def test_near_duplicates_plan_matches_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_rows_equal(
        plans.near_duplicates(spark, str(data_dir)),
        run_sql(data_dir, NEAR_DUPLICATES_SQL),
    )


def test_index_search_returns_exactly_the_sets_meeting_min_overlap():
    rng = random.Random(2)
    token_sets = [
        {t for t in range(60) if rng.random() < (t / 60) ** 2} | {60, 61}
        for _ in range(80)
    ]
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)], np.uint64
    )
    index = InvertedIndex(
        RaggedArray(
            tokens, sizes_to_bounds([len(token_set) for token_set in token_sets])
        )
    )
    for query, query_tokens in enumerate(token_sets):
        min_overlap, candidates = rng.randint(1, len(query_tokens)), range(
            query + 1, 75
        )
        matches = zip(
            *index.search(query, candidates, min_overlap, lambda record: record % 7)
        )
        overlaps = [
            (record, len(query_tokens & token_sets[record]))
            for record in candidates
            if record % 7
        ]
        assert list(matches) == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_contraction_converges_on_long_paths_without_single_task_fallback(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_FOR_ONE_TASK", 0)
    edges = spark.range(60).filter("id % 30 != 29").selectExpr("id as a", "id + 1 as b")
    labelled = graphs.with_connected_components(
        spark.range(61).toDF("node"), edges
    ).collect()
    assert len({(row.node // 30, row.component) for row in labelled}) == 3
    assert len({row.component for row in labelled}) == 3
