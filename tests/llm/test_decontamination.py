"""Tests that compare decontamination with a brute-force n-gram search."""

import random
import re

import pytest

from skyledger.llm import decontamination, plans
from skyledger.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from skyledger.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_overlapping_texts,
    create_benchmark_df,
    create_documents_df,
    generate_text,
    run_sql,
)
from tests.support import assert_rows_equal


def normalise_and_tokenise(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def search(text: str | None, items: list[tuple]) -> tuple:
    words = normalise_and_tokenise(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = normalise_and_tokenise(item)
        size = min(13, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("windows_per_broadcast", [1_000_000, 40])
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, windows_per_broadcast
):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_BROADCAST", windows_per_broadcast)
    rng = random.Random(1)
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([1, 2, 5, 12, 13, 14, 40, 60], start=7)
    ]
    items += [(100, items[6][1]), (7, "É É"), (None, "one"), (3, None), (4, "?!")]
    texts = list(EDGE_CASE_TEXTS)
    for index in range(150):
        item_words = rng.choice(items[:8])[1].split()
        start = rng.choice([0, rng.randrange(len(item_words))])
        excerpt = rng.choice([" ", ", ", "_"]).join(
            item_words[start : start + rng.randint(10, 40)]
        )
        prefix = generate_text(
            f"before{index}", rng.choice([0, 30, 500, 505, 511, 1020])
        )
        suffix = generate_text(f"after{index}", rng.choice([0, 5]))
        texts.append(
            f"{prefix} {rng.choice([excerpt, excerpt.upper(), excerpt * 2])}.{suffix}"
        )
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]

    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    assert_rows_equal(
        result.select(columns),
        [(doc_id, *search(text, items)) for doc_id, text in rows],
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text("item", 13)
    docs = create_documents_df(
        spark,
        [f"{item} {generate_text('rest', num_words)}" for num_words in (247, 248)],
    )
    assert_rows_equal(
        drop_contaminated(docs, create_benchmark_df(spark, [item])).select("doc_id"),
        [(1,)],
    )
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == 2


def test_trailing_short_item_does_not_match_longer_item_with_same_prefix(spark):
    short_item = "what is the capital"
    items = [(1, short_item), (2, f"{short_item} of the largest country")]
    texts = [
        f"{generate_text('before', 100)} {short_item}",
        short_item,
        f"{short_item} of the",
    ]
    result = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    expected = [(doc_id, *search(text, items)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_random_overlaps_match_brute_force(spark):
    items = list(enumerate(generate_overlapping_texts("items", "ab", 30, range(6, 20))))
    texts = generate_overlapping_texts(
        "short", "abA", 500, range(40)
    ) + generate_overlapping_texts("long", "ab", 40, range(505, 530))
    result = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    expected = [(doc_id, *search(text, items)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_cut_contamination_removes_only_matched_words(spark):
    texts = [
        " (Ask: What is, LOVE? é) what is love",
        "what is love",
        "what is it?",
        None,
    ]
    result = cut_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, ["What is love?"])
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        enumerate([" (Ask: é) ", "", "what is it?", None]),
    )


def test_plan_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    expected = run_sql(data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert any(row[-1] for row in expected)
    assert_rows_equal(plans.benchmark_contamination(spark, str(data_dir)), expected)
