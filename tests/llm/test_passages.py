"""Tests for compact window invariants and for passage deduplication against a naive search."""

import re

import numpy as np

from skyledger.llm import passages
from skyledger.llm.compact_windows import build_compact_windows, select_rarest_tokens
from skyledger.llm.passages import MatchSettings, cut_repeated_passages
from skyledger.llm.words import RaggedArray, sizes_to_bounds
from tests.llm.support import (
    generate_overlapping_texts,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, read_table_rows


def test_each_long_subsequence_maps_to_one_window_with_its_min_hash():
    sizes = np.array([0, 3, 4, 60, 25, 5])
    min_length = 4
    values = np.random.default_rng(1).integers(0, 9, sizes.sum(), np.uint64)
    hashes = RaggedArray(values, sizes_to_bounds(sizes))
    covered = [
        (start, end)
        for left, centre, right in zip(*build_compact_windows(hashes, min_length))
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + min_length), right + 1)
        if hashes.values[start:end].min() == hashes.values[centre]
    ]
    assert sorted(covered) == [
        (start, end)
        for low, high in zip(hashes.bounds, hashes.bounds[1:])
        for start in range(low, high)
        for end in range(start + min_length, high + 1)
    ]


def test_removes_only_later_duplicates_of_at_least_fifty_words(spark):
    passage = generate_text("fifty", 50)
    short_passage = generate_text("fewer", 49)
    self_repeated = generate_text("own", 60)
    rows = [
        (None, f"{passage} last"),
        (5, f"ñ 😀 {passage.replace('k', 'K')}\nend"),
        (2, f"first {passage} {short_passage}"),
        (3, f"{generate_text('x', 30)} {short_passage} {generate_text('y', 30)}"),
        (4, f"{self_repeated} {self_repeated}"),
        (4, f"{self_repeated} {self_repeated}"),
        (6, None),
    ]
    result_df = cut_repeated_passages(create_documents_df(spark, rows))
    unchanged_rows = [(doc_id, text, 0, [], doc_id == 2) for doc_id, text in rows[2:]]
    assert_rows_equal(
        result_df.select(
            "doc_id", "text", "n_cut_words", "source_ids", "shares_passage"
        ),
        [
            (None, " last", 50, [2], True),
            (5, "ñ 😀 \nend", 50, [2], True),
            *unchanged_rows,
        ],
    )


def test_removes_near_duplicate_and_high_frequency_passages(spark):
    boilerplate = generate_text("common", 55)
    passage = generate_text("passage", 200)
    texts = [
        passage,
        *(
            f"{generate_text(n, 20)} own{n} {replace_random_words(passage, n, 2)}"
            for n in range(1, 40)
        ),
    ]
    texts += [replace_random_words(passage, "rewritten", 60)]
    texts += [f"before{n} {boilerplate} after{n}" for n in range(41, 1_200)]
    rows_by_id = {
        row.doc_id: row
        for row in cut_repeated_passages(create_documents_df(spark, texts)).collect()
    }
    removed_counts = [rows_by_id[n].n_cut_words for n in range(1, 40)]
    assert (
        min(removed_counts) >= 150
        and np.median(removed_counts) == max(removed_counts) == 200
    )
    assert [rows_by_id[n].n_cut_words for n in (0, 40, 41)] == [0, 0, 0]
    assert all(rows_by_id[n].text == f"before{n}  after{n}" for n in range(42, 1_200))


def test_finds_exact_duplicate_when_earlier_fragments_share_all_signatures(spark):
    words = generate_text("passage", 52).split()
    fragments = [" ".join(words[start : start + 12]) for start in range(0, 41, 2)]
    texts = [
        f"{generate_text(n, 50)} {fragment} {generate_text(~n, 50)}"
        for n, fragment in enumerate(fragments * 3)
    ]
    texts += [f"a {' '.join(words)} b", f"c {' '.join(words)} d"]
    result_df = cut_repeated_passages(create_documents_df(spark, texts)).filter(
        "n_cut_words > 0"
    )
    assert_rows_equal(
        result_df.select("text", "source_ids"), [("c  d", [len(texts) - 2])]
    )


def test_finds_near_duplicate_despite_earlier_variants_and_fragments(spark):
    def replace_words_at(
        words: list[str], positions: tuple[int, ...], prefix: str
    ) -> str:
        return " ".join(
            f"{prefix}x{i}" if i in positions else word for i, word in enumerate(words)
        )

    distractors, pairs = [], []
    for n in range(45):
        words = generate_text(f"passage{n}", 60).split()
        if n < 20:
            fragments = [
                " ".join(words[start : start + 12]) for start in range(0, 49, 2)
            ]
            distractors += [
                f"{generate_text((n, fragment), 50)} {fragment} {generate_text((fragment, n), 50)}"
                for fragment in fragments
            ]
        else:
            distractors += [
                replace_words_at(words, (15, 44), f"draft{k}")
                for k in range(1 if n < 40 else 60)
            ]
        pairs += [
            (10_000 + n, " ".join(words)),
            (20_000 + n, replace_words_at(words, (30,), "near")),
        ]

    def find_near_duplicates(rows: list) -> dict:
        result_df = cut_repeated_passages(create_documents_df(spark, rows))
        return {
            r.doc_id: r
            for r in result_df.filter("doc_id >= 20000 AND n_cut_words > 0").collect()
        }

    baseline = find_near_duplicates(pairs)
    with_distractors = find_near_duplicates(distractors + pairs)
    assert len(baseline) >= 40 and baseline.keys() - with_distractors.keys() == set()
    assert all(
        with_distractors[doc_id].n_cut_words >= row.n_cut_words
        for doc_id, row in baseline.items()
    )
    assert all(
        row.source_ids == [doc_id - 10_000] for doc_id, row in with_distractors.items()
    )


def test_every_similar_window_contains_a_probe_token():
    rng = np.random.default_rng(2)
    length = 12
    n_matches = 0
    for _ in range(2_000):
        window = rng.integers(0, rng.integers(1, 30), length)
        source = np.where(rng.random(length) < 0.2, rng.integers(0, 30, length), window)
        window_set, source_set = set(window), set(source)
        if {window[0], window[-1]} <= source_set and 100 * len(
            window_set & source_set
        ) >= 80 * len(window_set | source_set):
            frequencies = rng.integers(0, 3, 30) + 5 * np.isin(np.arange(30), source)
            frequencies[window[[0, -1]]] = rng.choice([1, 1_000])
            start = np.array([0])
            slack = np.array([length - len(source_set)])
            _, probes = select_rarest_tokens(
                window, frequencies[window], start, slack, length, 80
            )
            assert source_set & set(probes.values)
            n_matches += 1
    assert n_matches > 500


def test_avoids_all_pairs_comparison_when_texts_share_only_frequent_ngrams(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_verify = passages._verify

    def verify_and_count(settings, batches):
        for batch in batches:
            comparison_count.add(len(batch))
            yield from original_verify(settings, [batch])

    monkeypatch.setattr(passages, "_verify", verify_and_count)
    # Synthetic texts: two runs of a repeated word, separated by a word unique to each document.
    texts = [f"{'ho ' * 27}own{n}{' hum' * 27}" for n in range(400)]
    result_df = cut_repeated_passages(
        create_documents_df(spark, texts), MatchSettings(hashes=16)
    )
    assert result_df.filter("n_cut_words > 0").isEmpty()
    assert comparison_count.value < 40 * len(texts)


def test_removes_all_duplicate_windows_from_random_and_periodic_texts(spark):
    texts = generate_overlapping_texts("plain", "abc", 300, range(60))
    texts += [
        " ".join([part] * 9)
        for part in generate_overlapping_texts("periodic", "abc", 60, range(1, 6))
    ]
    result_df = cut_repeated_passages(
        create_documents_df(spark, texts), MatchSettings(window_words=9)
    )
    spans_by_id = dict(result_df.select("doc_id", "passages").collect())
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        windows = {
            offset: text[offset : offset + 17] for offset in range(0, len(text) - 16, 2)
        }
        for offset in (
            offset for offset, window in windows.items() if window in seen_windows
        ):
            assert any(
                span.start <= offset and offset + 17 <= span.end
                for span in spans_by_id[doc_id]
            )
        seen_windows.update(windows.values())
    assert 100 < sum(map(bool, spans_by_id.values())) < len(texts)


def test_removes_all_exact_duplicates_and_only_shared_passages_from_sample(
    spark, sample_data
):
    rows = sorted(
        (r["doc_id"], r["text"])
        for r in read_table_rows(sample_data / "sf0.01", "documents")
    )
    spans_by_id = dict(
        cut_repeated_passages(create_documents_df(spark, rows))
        .select("doc_id", "passages")
        .collect()
    )
    seen_hashes, seen_shingles = set(), set()
    for doc_id, text in rows:
        words = split_words(text, fold_case=True)
        word_offsets = [match.start() for match in re.finditer(rb"\S+", text.encode())]
        spans = [
            [i for i, offset in enumerate(word_offsets) if s.start <= offset < s.end]
            for s in spans_by_id[doc_id]
        ]
        window_hashes = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        duplicate_positions = {
            i + step
            for i, h in enumerate(window_hashes)
            if h in seen_hashes
            for step in range(50)
        }
        assert duplicate_positions <= {i for span in spans for i in span}
        for span in spans:
            is_seen = [tuple(words[i : i + 5]) in seen_shingles for i in span[:-4]]
            assert len(span) >= 50 and np.mean(is_seen) >= 0.8
        seen_hashes.update(window_hashes)
        seen_shingles.update(tuple(words[i : i + 5]) for i in range(len(words)))
    assert sum(map(bool, spans_by_id.values())) > 100
