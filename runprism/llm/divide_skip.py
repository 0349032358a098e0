"""Set similarity join within one block, as a T-occurrence search using DivideSkip (Li, Lu and Lu, 2008).

A set that shares T elements with a query appears in T of the query's posting lists, and so in at least T - L
of them once the L longest are excluded. Only these short lists are merged; the long lists are
probed for the few candidates that the merge produces.

Texts from the same template share whole passages, whose shingles have identical posting lists, so these lists are
deduplicated and weighted. The heap advances in pages of consecutive sets, each counted in one vectorized step.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from runprism.llm.ragged import (
    lengths_to_bounds,
    row_indices,
    concat_ranges,
    reduce_rows,
    run_bounds,
)
from runprism.llm.words import mix64

# Short-list weight exceeds the slack (the weight a match may miss) by this multiple of it, leaving few sets to probe.
_MERGED_SURPLUS = 1
# Among near-duplicates the first match eliminates all other candidates, so pages start small and then grow.
_FIRST_PAGE = 4
_PAGE_GROWTH = 12
_LARGEST_PAGE = 512


class BlockMember(NamedTuple):
    """A document in a block. It shares at most `max_overlap` shingles with any match this block must find."""

    doc_id: int
    shingles: np.ndarray
    max_overlap: int
    component: int


def merge_skip(
    entries: np.ndarray,
    lists: list[list[int]],
    min_weight: int,
    candidate_mask: bytearray,
    page_size: int = _FIRST_PAGE,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the values whose total weight across `lists` is at least `min_weight`, along with those totals.

    Each list is a sorted slice of `entries`, given as (start, end, weight). Pages without a candidate are skipped,
    and the caller may clear flags in `candidate_mask` during iteration.
    """
    values = memoryview(entries)
    heap = [(values[start], start, end, weight) for start, end, weight in lists]
    heapify(heap)
    while heap:
        popped, weight = [], 0
        while heap and weight + heap[0][3] < min_weight:
            popped.append(heappop(heap))
            weight += popped[-1][3]
        # The popped lists alone cannot reach `min_weight`, so no value below the heap minimum can qualify.
        if not heap or (page_start := candidate_mask.find(1, heap[0][0])) < 0:
            return
        while heap and heap[0][0] < page_start + page_size:
            popped.append(heappop(heap))
        segments = []
        for _, pos, end, weight in popped:
            pos = bisect_left(values, page_start, pos, end)
            next_pos = bisect_left(values, page_start + page_size, pos, end)
            segments.append((pos, next_pos - pos, weight))
            if next_pos < end:
                heappush(heap, (values[next_pos], next_pos, end, weight))
        starts, lengths, weights = np.array(segments).T
        sums = np.bincount(
            entries[concat_ranges(starts, lengths)] - page_start,
            np.repeat(weights, lengths),
        )
        match_offsets = np.flatnonzero(sums >= min_weight)
        yield match_offsets + page_start, sums[match_offsets].astype(np.int64)
        page_size = min(page_size * _PAGE_GROWTH, _LARGEST_PAGE)


def _build_posting_lists(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct posting lists with two or more sets, their offsets, and how many elements share each."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    lengths = np.diff(run_bounds(elements[order]))
    set_ids = row_indices(lengths_to_bounds(list(map(len, sets))))[
        order[np.repeat(lengths > 1, lengths)]
    ]
    lengths = lengths[lengths > 1]
    bounds = lengths_to_bounds(lengths)

    hashes = reduce_rows(
        np.add, mix64(set_ids.astype(np.uint64) + np.uint64(1)), bounds
    )
    _, first_ids, hash_groups = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    list_ids = np.arange(len(lengths))
    canonical_ids = np.where(
        lengths[first_ids[hash_groups]] == lengths, first_ids[hash_groups], list_ids
    )
    is_collision = reduce_rows(
        np.logical_or,
        set_ids != set_ids[concat_ranges(bounds[canonical_ids], lengths)],
        bounds,
    )
    weights = np.bincount(
        np.where(is_collision, list_ids, canonical_ids), minlength=len(list_ids)
    )
    return (
        set_ids[np.repeat(weights > 0, lengths)],
        lengths_to_bounds(lengths[weights > 0]),
        weights[weights > 0],
    )


class _InvertedIndex:
    """Posting lists concatenated into one sorted array, encoded as `list id * number of sets + set id`."""

    def __init__(self, sets: Sequence[np.ndarray], is_indexed: np.ndarray):
        set_ids, bounds, self.weights = _build_posting_lists(sets)
        self.own_lists = row_indices(bounds)[np.argsort(set_ids, kind="stable")]
        self.own_bounds = lengths_to_bounds(np.bincount(set_ids, minlength=len(sets)))
        self.postings = (row_indices(bounds) * len(sets) + set_ids)[is_indexed[set_ids]]
        self.entries = set_ids[is_indexed[set_ids]]

    def search(
        self, query: int, id_range: range, min_overlap: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for candidates in `id_range` sharing at least `min_overlap` elements with `query`."""
        list_ids = self.own_lists[self.own_bounds[query] : self.own_bounds[query + 1]]
        keys = list_ids * len(candidate_mask)
        weights = self.weights[list_ids]
        starts = self.postings.searchsorted(keys + id_range.start)
        ends = self.postings.searchsorted(keys + id_range.stop)
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        cum_weights = lengths_to_bounds(weights[longest_first])
        if cum_weights[-1] < min_overlap:
            return
        max_long_weight = max(
            min_overlap - 1 - _MERGED_SURPLUS * (cum_weights[-1] - min_overlap), 0
        )
        long, short = np.split(
            longest_first, [cum_weights.searchsorted(max_long_weight, side="right") - 1]
        )

        lists = np.column_stack([starts, ends, weights])[short].tolist()
        is_candidate = np.frombuffer(candidate_mask, bool)
        for set_ids, overlaps in merge_skip(
            self.entries, lists, min_overlap - cum_weights[len(long)], candidate_mask
        ):
            set_ids, overlaps = (
                set_ids[is_candidate[set_ids]],
                overlaps[is_candidate[set_ids]],
            )
            probes = keys[long, None] + set_ids
            overlaps += weights[long] @ (
                self.postings.take(self.postings.searchsorted(probes), mode="clip")
                == probes
            )
            matches = np.column_stack([set_ids, overlaps])[
                overlaps >= min_overlap
            ].tolist()
            yield from (match for match in matches if candidate_mask[match[0]])


def find_similar_pairs(
    members: Sequence[BlockMember], threshold: Fraction, spanning: bool
) -> Iterator[tuple[BlockMember, BlockMember, int]]:
    """Yield the pairs whose Jaccard similarity is at least `threshold`, with the size of their intersection.

    Each set is queried against the smaller ones. With `spanning`, sets already in the same connected component are
    skipped, so a group of n near-duplicates produces n - 1 edges instead of all pairs.
    """
    members = sorted(members, key=lambda member: (len(member.shingles), member.doc_id))
    sizes = [len(member.shingles) for member in members]
    # Two sets are similar if their overlap is at least `numerator / denominator` of their summed sizes.
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    is_indexed = np.array(
        [
            member.max_overlap * denominator >= 2 * len(member.shingles) * numerator
            for member in members
        ]
    )
    index = _InvertedIndex([member.shingles for member in members], is_indexed)
    components = np.array([member.component for member in members])
    for query, (member, size) in enumerate(zip(members, sizes, strict=True)):
        min_size = -(-size * numerator // threshold.denominator)
        max_size = member.max_overlap * denominator // numerator - size
        id_range = range(
            bisect_left(sizes, min_size), bisect_right(sizes, max_size, hi=query)
        )
        candidate_mask = bytearray(is_indexed & (components != components[query]))
        if (first := candidate_mask.find(1, id_range.start, id_range.stop)) < 0:
            continue
        for other, overlap in index.search(
            query,
            id_range,
            -(-(size + sizes[first]) * numerator // denominator),
            candidate_mask,
        ):
            if overlap * denominator >= (size + sizes[other]) * numerator:
                yield member, members[other], overlap
                if spanning:
                    components[components == components[other]] = components[query]
                    candidate_mask[:] = bytearray(
                        is_indexed & (components != components[query])
                    )
