"""Check token counts against reference tokenizers, and suffix sums against raw document lengths."""

import math
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_token_counts,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows_equal

TEXTS = EDGE_CASE_TEXTS + [
    "<|endoftext|>",
    *(f"a{gap * n}b" for gap in " \n" for n in (256, 257, 600)),
]
TEXTS += [generate_text(n, n * n) for n in range(70)] * 2


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def lengths() -> list[int]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]


def test_histogram_statistics_match_raw_lengths(spark, lengths):
    histogram_df = length_histogram(create_documents_df(spark, TEXTS))
    expected = [
        (
            n,
            lengths.count(n),
            sum(m >= n for m in lengths),
            sum(m for m in lengths if m >= n),
            len(lengths),
            sum(lengths),
            sum(min(m, n) for m in lengths),
            sum(m <= n for m in lengths) / len(lengths),
        )
        for n in set(lengths)
    ]
    assert_rows_equal(histogram_df, expected)

    limits = [0, 1, 2, 100, 4_096, max(lengths) - 1, max(lengths), 10**6]
    expected_totals = [
        (k, sum(min(n, k) for n in lengths), sum(n > k for n in lengths))
        for k in limits
    ]
    assert_rows_equal(truncated_totals(histogram_df, limits), expected_totals)
    probabilities = [0.01, 0.5, 0.99, 1.0]
    expected_quantiles = [
        (q, sorted(lengths)[math.ceil(q * len(lengths)) - 1]) for q in probabilities
    ]
    assert_rows_equal(length_quantiles(histogram_df, probabilities), expected_quantiles)


def test_supports_hugging_face_and_sentencepiece_vocabularies(spark, lengths):
    sp_tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    for name, expected in {
        "byte_bpe_50k.json": lengths,
        "piece_bpe_32k.model": [len(sp_tokenizer.encode(text or "")) for text in TEXTS],
    }.items():
        counts_df = with_token_counts(
            create_documents_df(spark, TEXTS), get_vocabulary_path(name)
        )
        assert_rows_equal(counts_df.select("doc_id", "n_tokens"), enumerate(expected))


def test_counts_tokens_in_long_runs_of_repeated_characters(spark):
    counts_df = with_token_counts(
        create_documents_df(spark, [" " * 2_000_000 + "a", "a" * 2_000_000])
    )
    assert_rows_equal(counts_df.select("n_tokens"), [(2_000_000,), (500_000,)])
