"""Per-document text statistics for quality filtering."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.llm.words import (
    RaggedArray,
    TokenizedTexts,
    count_per_row,
    hash_ranges,
    in_ascii_range,
    isin_sorted,
    mix64,
    positions_within_rows,
    slice_batches,
    sorted_unique_per_row,
    split_words,
    hash_ngrams,
)

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
]

_REPEAT_WINDOW = 8
_SYMBOL_LOOKUP = np.array([chr(byte) in "#*$%&|<>" for byte in range(256)])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the following statistics.

    - ``n_words`` and ``word_chars``: words, and the total code points in them
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and in A-Z, respectively
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text
    - ``n_stutters``: words identical to the preceding word
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = _compute_counts(split_words(batch["text"], fold_case=False))
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(
                passthrough | {name: counts[name] for name in STATISTICS}
            )

    fields = [
        *docs.drop("text").schema,
        *(StructField(name, LongType()) for name in STATISTICS),
    ]
    return docs.mapInArrow(process_batches, StructType(fields))


def _compute_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    data, hashes = words.data, words.hashes
    row_ids, n_rows = hashes.rows, len(hashes.sizes)
    word_bytes = np.bincount(row_ids, words.ends - words.starts, n_rows).astype(
        np.int64
    )
    continuation_bytes = count_per_row((data & 0xC0) == 0x80, words.text_bounds)
    repeats_previous = (hashes.values[1:] == hashes.values[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    lines = _hash_lines(words)
    return {
        "n_words": hashes.sizes,
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": count_per_row(_SYMBOL_LOOKUP[data], words.text_bounds),
        "n_dup_lines": lines.sizes - sorted_unique_per_row(lines).sizes,
        "n_repeat_words": count_per_row(_is_repeated(hashes), hashes.bounds),
        "n_lines": lines.sizes,
        "n_capitals": count_per_row(in_ascii_range(data, "A", "Z"), words.text_bounds),
        "n_stutters": np.bincount(row_ids[1:][repeats_previous], minlength=n_rows),
    }


def _hash_lines(words: TokenizedTexts) -> RaggedArray:
    """Hash each line that contains at least one word."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_bounds[1:], newlines]))
    has_word = words.starts.searchsorted(starts) < words.starts.searchsorted(ends)
    starts, ends = starts[has_word], ends[has_word]
    return RaggedArray(
        hash_ranges(words.data, starts, ends), starts.searchsorted(words.text_bounds)
    )


def _is_repeated(words: RaggedArray) -> np.ndarray:
    ngrams = hash_ngrams(words, _REPEAT_WINDOW)
    row_ngram_keys = ngrams.values ^ mix64(ngrams.rows.astype(np.uint64))
    sorted_keys = np.sort(row_ngram_keys)
    is_duplicate = isin_sorted(
        row_ngram_keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    )
    starts = (words.bounds[ngrams.rows] + positions_within_rows(ngrams.sizes))[
        is_duplicate
    ]
    repeated = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WINDOW):
        repeated[starts + offset] = True
    return repeated
