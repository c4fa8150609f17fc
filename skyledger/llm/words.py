"""Vectorized tokenization and 64-bit hashing of words and n-grams over Arrow batches.

Words are delimited by ASCII whitespace. Two distinct words or n-grams collide with probability
1 in 2**64; the operators accept this risk and compare hashes only.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_LOOKUP = np.array([chr(byte) in string.punctuation for byte in range(256)])


class RaggedArray(NamedTuple):
    """A list of values per row: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]


class TokenizedTexts(NamedTuple):
    """Word spans and hashes for a batch of texts. Positions are UTF-8 byte offsets in ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_columns: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MB of text to bound memory usage."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in text_columns
        )
        _, starts = np.unique(
            sizes_to_bounds(lengths)[:-1] // _SLICE_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def split_words(
    texts: pa.Array, fold_case: bool, punctuation_apart: bool = False
) -> TokenizedTexts:
    """Tokenize each text into words and hash them.

    ``fold_case`` lowercases ASCII letters before hashing. ``punctuation_apart`` treats each run of
    ASCII punctuation as a separate word.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    text_bounds = offsets - offsets[0]

    in_word = (data != ord(" ")) & ~in_ascii_range(data, "\t", "\r")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    if punctuation_apart:
        continues_word[1:-1] &= ~np.diff(_PUNCTUATION_LOOKUP[data])
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    normalized = ascii_lower(data) if fold_case else data
    hashes = RaggedArray(
        hash_ranges(normalized, starts, ends), np.searchsorted(starts, text_bounds)
    )
    return TokenizedTexts(data, text_bounds, starts, ends, hashes)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_chunks)
    offsets = 8 * (positions_within_rows(n_extra_chunks) + 1)
    chunks = (
        uint64_view[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, range_ids, mix64(chunks + offsets.astype(np.uint64) * _HASH_MULTIPLIER)
    )
    return mix64(hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)


def hash_ngrams(
    words: RaggedArray, length: int, keep_short: bool = False
) -> RaggedArray:
    """Hash every n-gram of ``length`` words in each row, in order.

    With ``keep_short``, a non-empty row with fewer words yields a single n-gram of all its words.
    """
    padded = np.concatenate([words.values, np.zeros(length, np.uint64)])
    sizes, starts = words.sizes, words.bounds[:-1]
    counts = np.maximum(sizes - length + 1, (sizes > 0) & keep_short)
    rolling = np.zeros(len(words.values), np.uint64)
    for offset in range(length):
        rolling *= _HASH_MULTIPLIER
        rolling += padded[offset : offset + len(rolling)]
        # A short row's n-gram must not include words from the next row.
        short_row_starts = starts[(counts > 0) & (sizes <= offset)]
        rolling[short_row_starts] -= padded[short_row_starts + offset]
    return RaggedArray(
        mix64(rolling[np.repeat(starts, counts) + positions_within_rows(counts)]),
        sizes_to_bounds(counts),
    )


def sorted_unique_per_row(ragged: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    values = ragged.values.copy()
    bounds = ragged.bounds
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return RaggedArray(values[unique_indices], np.searchsorted(unique_indices, bounds))


def shingle_sets(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct five-word shingle hashes, ignoring ASCII case.

    A text with one to four words yields a single shingle.
    """
    words = split_words(texts, fold_case=True).hashes
    return sorted_unique_per_row(hash_ngrams(words, SHINGLE_WORDS, keep_short=True))


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in a sorted array using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def count_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each row delimited by ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + in_ascii_range(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_rows(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its row, given the row sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
