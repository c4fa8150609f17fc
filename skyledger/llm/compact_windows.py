"""NumPy routines for :mod:`.passages`: compact window generation and candidate verification.

Compact windows follow Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large
Language Model Memorization Evaluation", SIGMOD 2023. Tokens are five-word shingles.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.words import RaggedArray, sizes_to_bounds, positions_within_rows

_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_WINDOW_BATCH_SIZE = 10_000


def build_compact_windows(
    hashes: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes of each row's Cartesian tree that span at least ``length`` tokens.

    A node is ``(left, centre, right)``, as positions in ``hashes.values`` with ``right`` exclusive:
    every subsequence within that span which covers the centre has the centre's hash as its
    min-hash. Trees are built top-down, one level at a time across all rows. Ties are broken by
    hashed position, which keeps the tree shallow even for repetitive text.
    """
    position_hashes = positions_within_rows(hashes.sizes).astype(np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = np.append(hashes.values << np.uint64(32) | position_hashes, np.uint64(0))
    spans = np.stack(
        [hashes.bounds[:-1], hashes.bounds[1:], hashes.bounds[:-1]], axis=1
    )
    levels = [np.zeros((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= length]):
        left, right, row_start = spans.T
        min_keys = np.minimum.reduceat(keys, spans[:, :2].ravel())[::2]
        centre = row_start + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.stack([left, centre, right]))
        spans = np.stack(
            [left, centre, row_start, centre + 1, right, row_start], axis=1
        ).reshape(-1, 3)
    return tuple(np.concatenate(levels, axis=1))


def find_similar_windows(
    tokens: np.ndarray,
    source: np.ndarray,
    is_pending: np.ndarray,
    length: int,
    percent: int,
) -> np.ndarray:
    """Return a mask of the pending ``length``-token windows with a near-duplicate in the source.

    A window matches if its first and last tokens occur in the source, and it has at least
    ``percent`` percent Jaccard similarity to the source window aligned on either of those tokens.
    """
    is_similar = np.zeros(len(is_pending), bool)
    if len(source) < length or not is_pending.any():
        return is_similar
    order = np.argsort(source, kind="stable")
    source_positions = order.take(source[order].searchsorted(tokens), mode="clip")
    is_shared = source[source_positions] == tokens
    shared_cumsum = sizes_to_bounds(is_shared)
    has_min_overlap = (
        100 * (shared_cumsum[length:] - shared_cumsum[:-length]) >= percent * length
    )
    is_candidate = (
        is_pending
        & has_min_overlap
        & is_shared[: len(is_similar)]
        & is_shared[length - 1 :]
    )

    for offset in (0, length - 1):
        starts = np.flatnonzero(is_candidate & ~is_similar)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            source_starts = np.clip(
                source_positions[batch + offset] - offset, 0, len(source) - length
            )
            query_windows = sliding_window_view(tokens, length)[batch]
            source_windows = sliding_window_view(source, length)[source_starts]
            union = _count_distinct_tokens(np.hstack([query_windows, source_windows]))
            intersection = (
                _count_distinct_tokens(query_windows)
                + _count_distinct_tokens(source_windows)
                - union
            )
            is_similar[batch] = 100 * intersection >= percent * union
    return is_similar


def find_repeated_tokens(
    tokens: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of repeated tokens and the number of repeats near each position.

    A token is a repeat if an equal one precedes it by fewer than ``length`` positions in its row.
    Counts cover that same distance in both directions. A window of ``length`` tokens has at least
    as many distinct tokens as non-repeats.
    """
    rows = tokens.rows
    positions = np.arange(len(tokens.values))
    order = np.argsort(tokens.values, kind="stable")
    previous, current = order[:-1], order[1:]
    is_repeat = np.zeros(len(order), bool)
    is_near = (rows[previous] == rows[current]) & (current - previous < length)
    is_repeat[current] = is_near & (tokens.values[previous] == tokens.values[current])
    repeat_cumsum = sizes_to_bounds(is_repeat)
    start = np.maximum(positions - length + 1, tokens.bounds[rows])
    end = np.minimum(positions + length, tokens.bounds[rows + 1])
    return is_repeat, repeat_cumsum[end] - repeat_cumsum[start]


def find_candidate_starts(
    tokens: RaggedArray,
    is_seen: np.ndarray,
    slack: np.ndarray,
    length: int,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and slack of each window with enough previously seen tokens to match.

    Each unseen token is missing from the intersection and adds to the union. The source window
    contributes its full length to the union, minus its repeats: at most the ``slack`` at either end.
    """
    starts = np.flatnonzero(
        positions_within_rows(tokens.sizes) + length <= tokens.sizes[tokens.rows]
    )
    starts = starts[is_seen[starts] & is_seen[starts + length - 1]]
    unseen_cumsum = sizes_to_bounds(~is_seen & ~find_repeated_tokens(tokens, length)[0])
    n_unseen = unseen_cumsum[starts + length] - unseen_cumsum[starts]
    slack = np.maximum(slack[starts], slack[starts + length - 1])
    is_candidate = 100 * (length - n_unseen) >= percent * (
        n_unseen + length - np.minimum(n_unseen, slack)
    )
    return starts[is_candidate], slack[is_candidate]


def select_rarest_tokens(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    starts: np.ndarray,
    slack: np.ndarray,
    length: int,
    percent: int,
) -> tuple[np.ndarray, RaggedArray]:
    """Return each window's anchor (the position of its rarer endpoint) and prefix-filter tokens.

    A source that lacks at most n of a window's distinct tokens must contain one of the n + 1
    rarest. Tokens with a document frequency of zero are omitted. If the anchor's frequency is no
    higher than the total for the selected tokens, the anchor token replaces them.
    """
    ends = starts + length - 1
    is_tie = doc_freqs[starts] == doc_freqs[ends]
    is_start_rarer = np.where(
        is_tie, tokens[starts] < tokens[ends], doc_freqs[starts] < doc_freqs[ends]
    )
    anchors = np.where(is_start_rarer, starts, ends)

    prefix_tokens = [tokens[:0]]
    sizes = np.zeros(len(starts), np.int64)
    offsets = np.arange(length)
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        positions = starts[batch, None] + np.argsort(
            tokens[starts[batch, None] + offsets]
        )
        is_repeat = np.zeros(positions.shape, bool)
        is_repeat[:, 1:] = np.diff(tokens[positions]) == 0
        positions = np.take_along_axis(
            positions, np.lexsort([doc_freqs[positions], is_repeat]), axis=1
        )

        n_distinct = length - is_repeat.sum(axis=1)
        combined_size = n_distinct + length - slack[batch]
        min_overlap = -np.minimum(
            -percent * n_distinct // 100, -percent * combined_size // (100 + percent)
        )
        in_prefix = (offsets <= (n_distinct - min_overlap)[:, None]) & (
            doc_freqs[positions] > 0
        )
        use_anchor = (doc_freqs[positions] * in_prefix).sum(axis=1) >= doc_freqs[
            anchors[batch]
        ]
        positions[use_anchor, 0], in_prefix[use_anchor] = (
            anchors[batch][use_anchor],
            offsets == 0,
        )
        prefix_tokens.append(tokens[positions[in_prefix]])
        sizes[batch] = in_prefix.sum(axis=1)
    return anchors, RaggedArray(np.concatenate(prefix_tokens), sizes_to_bounds(sizes))


def iter_flag_runs(
    flags: np.ndarray, max_distance: int = 1
) -> Iterator[tuple[int, int]]:
    """Return the first and last position of each run of set flags at most ``max_distance`` apart."""
    positions = np.flatnonzero(flags)
    breaks = np.flatnonzero(np.diff(positions) > max_distance)
    run_starts = np.concatenate([positions[:1], positions[breaks + 1]])
    run_ends = np.concatenate([positions[breaks], positions[-1:]])
    return zip(run_starts.tolist(), run_ends.tolist())


def _count_distinct_tokens(windows: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(windows, axis=1)
    return 1 + np.count_nonzero(sorted_tokens[:, 1:] != sorted_tokens[:, :-1], axis=1)
