"""Find benchmark passages in training documents, and remove the passages or the documents.

Text is tokenised into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased.
A *window* is 13 consecutive words of a benchmark item, or the whole of a shorter item. Window hashes
are broadcast and the corpus is scanned against them, so only candidate matches are shuffled. Each
candidate is then verified against the actual words, which are broadcast only if small enough.

Items without words match nothing. Items with the same ``item_id`` are treated as one, and a null id
is reported as the empty string.

Null or empty text has no words and no matches, and long text is never truncated. Duplicate rows and
rows with a null id each get the result for their text. Empty input produces no rows. Other columns
pass through, unless overwritten by an added column of the same name.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import let
from skyledger.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    with_findings,
    exclude_documents,
)
from skyledger.llm.expressions import map_span_gaps
from skyledger.llm.placement import broadcast_if_small
from skyledger.operators.frames import require_columns
from skyledger.sources.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# Each window is broadcast as two hashes and a length, regardless of its text size or item count.
WINDOWS_PER_BROADCAST = 1_000_000

# All non-alphanumeric ASCII. Java matches a list of characters much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_PREFIX_WORDS = 4
_POSITIONS_PER_CHUNK = 512


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    ``n_hit`` of its ``n_words`` fall inside a matching window, ``hit_spans`` gives their word offsets
    (zero-based, end exclusive), and ``item_ids`` lists the matched items, sorted as strings. It is
    ``contaminated`` if at least ``percent`` percent of its words, and at least one, are matched.
    """

    def build_columns(finding: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(finding["n_hit"], F.lit(0)),
            "hit_spans": F.coalesce(finding["hit_spans"], F.array()),
            "item_ids": F.coalesce(finding["item_ids"], F.array()),
            "contaminated": F.coalesce(finding["contaminated"], F.lit(False)),
        }

    findings = _find_benchmark_matches(docs, benchmark, window_words, percent)
    docs_with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    )
    return with_findings(docs_with_counts, findings, build_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, leaving the rest unchanged."""
    return exclude_documents(
        docs,
        _find_benchmark_matches(docs, benchmark, window_words, percent).filter(
            "contaminated"
        ),
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all documents."""

    def build_columns(finding: Column) -> dict[str, Column]:
        def concat_unmatched(tokens: Column) -> Column:
            segments = map_span_gaps(
                finding["hit_spans"],
                F.size(tokens),
                lambda start, count: F.slice(tokens, start, count),
            )
            return F.array_join(F.flatten(segments), "")

        leading_separators = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
        tokens = F.regexp_extract_all(
            "text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        cleaned_text = F.concat(leading_separators, let(tokens, concat_unmatched))
        return {"text": F.when(finding.isNull(), F.col("text")).otherwise(cleaned_text)}

    return with_findings(
        docs, _find_benchmark_matches(docs, benchmark, window_words, 0), build_columns
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, percent: int
) -> DataFrame:
    """Return materialised findings with one row per document that matches the benchmark.

    A benchmark too large for one broadcast is matched in batches, with one corpus scan per batch.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    n_windows, min_length = windows.select(F.count("*"), F.min("length")).first()
    prefix_words = min(_PREFIX_WORDS, min_length or 1)
    n_batches = max(1, math.ceil(n_windows / WINDOWS_PER_BROADCAST))
    window_batch = F.pmod(F.xxhash64("words"), F.lit(n_batches))
    window_lookup = broadcast_if_small(windows.drop("length"))
    matches = []
    for batch in range(n_batches):
        candidates = _find_candidate_matches(
            docs, windows.filter(window_batch == batch), prefix_words
        )
        matches.append(
            materialize(candidates.join(window_lookup, "words").drop("words"))
        )

    matches_by_doc = reduce(DataFrame.union, matches).groupBy(*DOC_KEY, "n_words")
    matches_by_doc = matches_by_doc.agg(
        _collect_array_union(
            F.sequence("start", F.col("start") + F.col("length") - 1)
        ).alias("hit"),
        _collect_array_union(F.col("item_ids")).alias("item_ids"),
    )
    n_hit = F.size("hit").cast("long")
    findings = matches_by_doc.select(
        *DOC_KEY,
        n_hit.alias("n_hit"),
        _positions_to_spans(F.col("hit")).alias("hit_spans"),
        "item_ids",
        (100 * n_hit >= percent * F.col("n_words").cast("long")).alias("contaminated"),
    )
    return materialize(findings)


def _tokenize() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's ``words``, ``length`` and the ``item_ids`` that contain it."""
    require_columns(benchmark, "item_id", "text")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), _tokenize().alias("item"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("item") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("item", start, window_words))
    return (
        items.select("item_id", F.explode(windows).alias("words"))
        .groupBy("words", F.size("words").alias("length"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .filter("length > 0")
    )


def _find_candidate_matches(
    docs: DataFrame, windows: DataFrame, prefix_words: int
) -> DataFrame:
    """Return each n-gram of ``words`` matching a window's hash, with its ``start`` and ``length``.

    Positions are first joined on a prefix hash, which prunes nearly all of them and gives the
    window lengths to try. Words are split into overlapping chunks, so that the exploded row for
    a position does not reference the whole document.
    """
    overlap = windows.select(F.max("length")).first()[0] or 0
    doc_words = select_keyed_texts(docs).select(*DOC_KEY, _tokenize().alias("all"))
    chunk_starts = F.sequence(F.lit(0), F.size("all"), F.lit(_POSITIONS_PER_CHUNK))
    chunks = F.transform(
        chunk_starts,
        lambda pos: F.slice("all", pos + 1, _POSITIONS_PER_CHUNK + overlap),
    )
    chunked = doc_words.select(
        *DOC_KEY,
        F.size("all").alias("n_words"),
        F.posexplode(chunks).alias("number", "chunk"),
    )
    last_pos = F.least(F.size("chunk"), F.lit(_POSITIONS_PER_CHUNK - 1))
    positions = chunked.withColumn("at", F.explode(F.sequence(F.lit(0), last_pos)))

    def hash_prefix(words_col: str, pos: Column) -> Column:
        return F.xxhash64(
            *[F.get(words_col, pos + offset) for offset in range(prefix_words)]
        )

    prefixes = windows.select(
        hash_prefix("words", F.lit(0)).alias("opening"), "length"
    ).distinct()
    window_hashes = windows.select(F.xxhash64("words").alias("hash"))
    start = F.col("number") * _POSITIONS_PER_CHUNK + F.col("at")
    return (
        positions.join(
            F.broadcast(prefixes), hash_prefix("chunk", F.col("at")) == F.col("opening")
        )
        .filter(F.col("at") + F.col("length") <= F.size("chunk"))
        .withColumn("words", F.slice("chunk", F.col("at") + 1, F.col("length")))
        .join(
            F.broadcast(window_hashes),
            F.xxhash64("words") == F.col("hash"),
            "left_semi",
        )
        .select(*DOC_KEY, "n_words", start.alias("start"), "length", "words")
    )


def _collect_array_union(arrays: Column) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans with an exclusive end."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
