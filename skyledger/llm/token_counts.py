"""Compute exact token counts and derive length statistics without rescanning the corpus.

Documents are aggregated by token count. Suffix sums over that histogram give the totals, any
quantile, and the tokens remaining after truncation at any context limit.
A null or empty text has no tokens, and no special tokens are added or recognised.

Long texts are encoded in full. Duplicate rows are counted separately, and documents of equal length
share a histogram row. Empty input produces empty output. Other columns pass through, unless an
output column of the same name overwrites them.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import PurePath

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.placement import with_running_totals
from skyledger.operators.frames import require_columns
from skyledger.sources.workspace import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for byte-level BPE. The atomic group does not change the splits; it prevents
# a stack overflow in the regex engine on runs of around a million whitespace characters.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{256})*\s+(?!\S)|\s+"


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text.

    ``vocabulary`` is a ``.tiktoken`` rank file, a Hugging Face tokenizers ``.json`` file or a
    SentencePiece ``.model``. It defaults to :data:`DEFAULT_VOCABULARY` in ``TOKENIZER_DIR``.
    The file is read on the driver and broadcast to the executors.
    """
    require_columns(docs, "text")
    path = PurePath(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.suffix not in _COUNTER_LOADERS:
        raise ValueError(f"unknown kind of vocabulary: {path.name}")
    load_counter = _COUNTER_LOADERS[path.suffix]
    with open(path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter(content.value)
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens(F.make_valid_utf8(text_or_empty())))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per token count ``n_tokens``, with its number of documents in ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` are the suffix sums over this and all greater lengths.
    ``truncated_tokens`` is how many of ``total_tokens`` remain after truncating to this length, and
    ``quantile`` is the fraction of ``total_docs`` that fit without truncation.
    """
    counts = with_token_counts(docs.select("text"), vocabulary).groupBy("n_tokens")
    counts = materialize(counts.agg(F.count("*").alias("n_docs")))
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    suffix_sums = with_running_totals(
        counts.withColumn("bucket", -F.shiftright(length, 12)),
        group=[],
        order=[length.desc()],
        amounts={"docs": n_docs, "tokens": length * n_docs},
    )
    histogram = suffix_sums.select(
        length,
        n_docs,
        F.col("docs").alias("docs_at_least"),
        F.col("tokens").alias("tokens_at_least"),
        F.col("docs_total").alias("total_docs"),
        F.col("tokens_total").alias("total_tokens"),
    )
    return histogram.withColumns(
        {
            "truncated_tokens": _tokens_after_truncation(length),
            "quantile": _cumulative_doc_count() / F.col("total_docs"),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation totals for each ``context_limit``.

    ``truncated_tokens`` counts the tokens that remain after truncation, and ``truncated_docs``
    counts the documents that exceed the limit.
    """
    limit = F.col("context_limit")
    exceeds_limit = F.col("n_tokens") > limit
    # The suffix sums at the shortest length above the limit cover exactly the truncated documents.
    remaining_tokens = F.min_by(
        _tokens_after_truncation(limit), F.when(exceeds_limit, F.col("n_tokens"))
    )
    exploded = histogram.withColumn(
        "context_limit", F.explode(_distinct_array_literal(limits, "long"))
    )
    return exploded.groupBy(limit).agg(
        F.coalesce(remaining_tokens, F.max("total_tokens")).alias("truncated_tokens"),
        F.max(F.when(exceeds_limit, F.col("docs_at_least")).otherwise(0)).alias(
            "truncated_docs"
        ),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(_distinct_array_literal(probabilities, "double"))
    )
    candidates = exploded.filter(F.col("quantile") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def _tokens_after_truncation(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )


def _cumulative_doc_count() -> Column:
    return F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")


def _distinct_array_literal(values: Sequence[float], element_type: str) -> Column:
    return F.lit(sorted(set(values))).cast(f"array<{element_type}>")


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(t): int(rank)
        for t, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _load_huggingface_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}
