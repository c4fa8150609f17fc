"""T-occurrence search with DivideSkip: find records in at least T of a query's posting lists.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches", ICDE 2008. Runs within a single task, on one bounded tile of the join in :mod:`.jaccard`.
"""

import heapq
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from skyledger.llm.words import RaggedArray, isin_sorted, mix64

# Posting lists up to this length are faster to merge than to probe.
_SHORT_LIST_THRESHOLD = 8


class _PostingList(NamedTuple):
    """Record ids stored both as a list (faster heap merge) and as an array (faster probing)."""

    records: list[int]
    array: np.ndarray
    weight: int


class InvertedIndex:
    """Posting lists of sorted set indices for each token that occurs in at least two sets.

    Tokens that occur in exactly the same sets share one posting list, weighted by the number of
    such tokens. Near-duplicates have long spans in common, so they produce few lists.
    """

    def __init__(self, sets: RaggedArray):
        order = np.argsort(sets.values, kind="stable")
        tokens = sets.values[order]
        records = sets.rows[order]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        lengths = np.diff(starts, append=len(tokens))
        list_hashes = np.add.reduceat(
            mix64(records.astype(np.uint64) + np.uint64(1)), starts
        )
        shared = np.flatnonzero(lengths > 1)
        _, distinct, weights = np.unique(
            list_hashes[shared], return_index=True, return_counts=True
        )

        self._lists_of = [[] for _ in sets.sizes]
        spans = zip(
            lengths[shared[distinct]].tolist(),
            starts[shared[distinct]],
            weights.tolist(),
        )
        for length, start, weight in sorted(spans):
            record_ids = records[start : start + length]
            posting_list = _PostingList(record_ids.tolist(), record_ids, weight)
            for record in posting_list.records:
                self._lists_of[record].append(posting_list)

    def search(
        self,
        query: int,
        record_range: range,
        min_overlap: int,
        predicate: Callable[[int], bool],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return records sharing at least ``min_overlap`` tokens with the query, and their overlaps.

        Only records in ``record_range`` that satisfy ``predicate`` are returned. The longest lists,
        with a combined weight below ``min_overlap``, are excluded from the merge. Candidates must
        reach the remaining overlap on the merged short lists; the long lists are only probed.
        """
        short = list(self._lists_of[query])
        long = []
        unprobed_weight = 0
        while short and len(short[-1].records) > _SHORT_LIST_THRESHOLD:
            if unprobed_weight + short[-1].weight >= min_overlap:
                break
            long.append(short.pop())
            unprobed_weight += long[-1].weight
        lists = [entry.records for entry in short]
        weights = [entry.weight for entry in short]
        merged = merge_skip(lists, weights, record_range, min_overlap - unprobed_weight)
        candidates = [candidate for candidate in merged if predicate(candidate[0])]
        records, overlaps = np.array(candidates, np.int64).reshape(-1, 2).T

        for n_probed, (_, record_ids, weight) in enumerate(reversed(long), 1):
            if not len(records):
                break
            overlaps = overlaps + weight * isin_sorted(records, record_ids)
            unprobed_weight -= weight
            if n_probed % 16 == 0 or not unprobed_weight:
                can_qualify = overlaps + unprobed_weight >= min_overlap
                records = records[can_qualify]
                overlaps = overlaps[can_qualify]
        return records, overlaps


def merge_skip(
    lists: Sequence[list[int]],
    weights: Sequence[int],
    record_range: range,
    min_weight: int,
) -> Iterator[tuple[int, int]]:
    """Yield ``(record, weight)`` for records whose total list weight is at least ``min_weight``.

    A heap holds the head of each list. Heads are popped while their combined weight stays below
    the threshold. No record before the next head can qualify, so the popped lists skip ahead to it.
    """
    heap = []
    popped = range(len(lists))
    target = record_range.start
    while True:
        for list_idx in popped:
            record_ids = lists[list_idx]
            pos = bisect_left(record_ids, target)
            if pos < len(record_ids):
                heapq.heappush(heap, (record_ids[pos], list_idx))
        if not heap or heap[0][0] >= record_range.stop:
            return
        record, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == record or weight + weights[heap[0][1]] < min_weight
        ):
            popped.append(heapq.heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= min_weight:
            yield record, weight
            target = record + 1
        elif heap:
            target = heap[0][0]
        else:
            return
