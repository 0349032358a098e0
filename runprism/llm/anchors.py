"""Anchor selection by winnowing (Schleimer, Wilkerson and Aiken, 2003) and match extension from shared anchors.

Each sliding window of words selects its minimum-hash n-gram as its anchor. The selection depends only on the
window's words, so identical windows have the same anchor at the same offset. Adjacent windows usually select
the same anchor, and the span they cover together is its context. In periodic text, nearly every window has its
own anchor but the contexts are identical, so consecutive duplicates are collapsed into the first occurrence.
"""

from typing import NamedTuple

import numpy as np

from runprism.llm.ragged import (
    lengths_to_bounds,
    concat_ranges,
    reduce_rows,
    run_bounds,
    stretches,
)
from runprism.llm.words import doubling_steps, window_hashes, window_starts

_POSITION_MASK = np.uint64((1 << 32) - 1)
_COMPARISON_BATCH_SIZE = 1 << 19


class Anchors(NamedTuple):
    """Anchors and their contexts, with positions given as word offsets across all texts in a batch.

    `echo` is the number of words by which collapsed duplicates extend past the end of a context.
    """

    hashes: np.ndarray
    text_no: np.ndarray
    position: np.ndarray
    context_start: np.ndarray
    context_words: np.ndarray
    echo: np.ndarray


class Contexts(NamedTuple):
    """Word hashes split into contexts by `bounds`. `lead` is the anchor's word offset within each context."""

    words: np.ndarray
    bounds: np.ndarray
    lead: np.ndarray

    @property
    def anchor_at(self) -> np.ndarray:
        return self.bounds[:-1] + self.lead


def winnow(
    word_hashes: np.ndarray, bounds: np.ndarray, anchor_words: int, window_words: int
) -> Anchors:
    """Select anchors from texts given as word hashes. Ties within a window go to the leftmost n-gram."""
    ngram_hashes = window_hashes(word_hashes, anchor_words)
    min_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    for step in doubling_steps(window_words - anchor_words + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    starts, start_bounds = window_starts(bounds, window_words)
    positions = (min_keys[starts] & _POSITION_MASK).view(np.int64)
    group_bounds = run_bounds(positions)
    first = group_bounds[:-1]
    text_idx = np.searchsorted(start_bounds, first, side="right") - 1
    lengths = np.diff(group_bounds) + window_words - 1
    anchors = Anchors(
        ngram_hashes[positions[first]].view(np.int64),
        text_idx,
        positions[first],
        starts[first],
        lengths,
        0 * lengths,
    )
    return _collapse_repeats(anchors, word_hashes)


def _collapse_repeats(anchors: Anchors, word_hashes: np.ndarray) -> Anchors:
    starts = anchors.context_start
    lengths = anchors.context_words
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[
        run_bounds(anchors.hashes, anchors.text_no, anchors.position - starts, lengths)
    ] = True
    candidates = np.flatnonzero(~is_boundary)
    for batch in map(
        candidates.__getitem__, stretches(lengths[candidates], _COMPARISON_BATCH_SIZE)
    ):
        current, previous = (
            word_hashes[concat_ranges(starts[idx], lengths[batch])]
            for idx in (batch, batch - 1)
        )
        is_boundary[batch] = reduce_rows(
            np.logical_or, current != previous, lengths_to_bounds(lengths[batch])
        )
    bounds = np.flatnonzero(is_boundary)
    return Anchors(
        *(column[bounds[:-1]] for column in anchors[:-1]),
        echo=starts[bounds[1:] - 1] - starts[bounds[:-1]]
    )


def extend(left: Contexts, right: Contexts) -> tuple[np.ndarray, np.ndarray]:
    """Align context pairs on their anchors and return match lengths in words, before the anchor and starting at it."""
    max_backward = np.minimum(left.lead, right.lead)
    max_forward = np.minimum(
        left.bounds[1:] - left.anchor_at, right.bounds[1:] - right.anchor_at
    )
    left_words, right_words = (
        side.words[
            concat_ranges(side.anchor_at - max_backward, max_backward + max_forward)
        ]
        for side in (left, right)
    )
    mismatches = np.concatenate(
        [[-1], np.flatnonzero(left_words != right_words), [len(left_words)]]
    )
    anchor_positions = lengths_to_bounds(max_backward + max_forward)[:-1] + max_backward
    next_mismatch_idx = np.searchsorted(mismatches, anchor_positions)
    return (
        np.minimum(
            max_backward, anchor_positions - mismatches[next_mismatch_idx - 1] - 1
        ),
        np.minimum(max_forward, mismatches[next_mismatch_idx] - anchor_positions),
    )
