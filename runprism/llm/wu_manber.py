"""Wu-Manber multi-pattern search for equal-length sequences of word IDs.

A window slides over the text. Its suffix block is looked up in the shift table, which gives the distance the
window can advance before that block could be part of any pattern. When the shift is zero, the block's bucket holds
the patterns that end with it. These candidates are filtered by prefix hash and then verified word by word.

The text is split into lanes whose windows advance in lockstep, so each step is one vectorized operation. Lanes
only partition the window end positions, so matches that cross a lane boundary need no special handling.
"""

from dataclasses import dataclass

import numpy as np

from runprism.llm.ragged import concat_ranges
from runprism.llm.words import mix64

_BLOCK_WORDS = 3
_LANE_WORDS = 128
# Oversize the shift table so that hash collisions between text blocks and pattern blocks are rare.
_SPARE_BITS = 3
_MAX_TABLE_BITS = 26
_MAX_SHIFT = np.iinfo(np.uint8).max


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + words[starts + offset] + np.uint64(1))
    return hashes


def _block_length(width: int) -> int:
    return min(_BLOCK_WORDS, (width + 1) // 2)


def _keys(
    words: np.ndarray, starts: np.ndarray, width: int, table_bits: int
) -> np.ndarray:
    """Build each window's key, with the suffix bucket in the upper `table_bits` and the prefix hash in the rest."""
    prefix_length = width - _block_length(width)
    buckets = _hash_windows(words, starts + prefix_length, width - prefix_length) >> (
        64 - table_bits
    )
    return (
        buckets << (64 - table_bits)
        | _hash_windows(words, starts, prefix_length) >> table_bits
    )


@dataclass(frozen=True)
class Patterns:
    """An index of the patterns `words[start:start + width]`, sorted by `keys` and therefore grouped by bucket."""

    words: np.ndarray
    width: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, starts: np.ndarray, width: int) -> "Patterns":
        block_length = _block_length(width)
        max_shift = min(width - block_length + 1, _MAX_SHIFT)
        table_bits = min(
            (min(len(starts) * max_shift, len(words))).bit_length() + _SPARE_BITS,
            _MAX_TABLE_BITS,
        )
        shifts = np.full(1 << table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            shifts[
                _hash_windows(
                    words, starts + width - block_length - shift, block_length
                )
                >> (64 - table_bits)
            ] = shift
        keys = _keys(words, starts, width, table_bits)
        order = np.argsort(keys, kind="stable")
        return cls(words, width, shifts, keys[order], starts[order])

    @property
    def _bits(self) -> int:
        return len(self.shifts).bit_length() - 1

    def halts(self, text: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the start offsets of the candidate (zero-shift) windows and the number of windows scanned."""
        block_length = _block_length(self.width)
        num_windows = len(text) - self.width + 1
        windows = np.arange(0, num_windows, _LANE_WORDS)
        lane_ends = np.minimum(windows + _LANE_WORDS, num_windows)
        candidates, num_scanned = [windows[:0]], 0
        while len(windows):
            shifts = self.shifts[
                _hash_windows(text, windows + self.width - block_length, block_length)
                >> (64 - self._bits)
            ]
            candidates.append(windows[shifts == 0])
            num_scanned += len(windows)
            windows = windows + np.maximum(shifts, 1)
            windows, lane_ends = (
                windows[windows < lane_ends],
                lane_ends[windows < lane_ends],
            )
        return np.concatenate(candidates), num_scanned

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start offset in `text` and its pattern's start offset in `words`."""
        candidates, _ = self.halts(text)
        keys = _keys(text, candidates, self.width, self._bits)
        lower_bounds = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - lower_bounds
        text_starts = np.repeat(candidates, counts)
        pattern_starts = self.starts[concat_ranges(lower_bounds, counts)]
        for offset in range(self.width):
            is_match = text[text_starts + offset] == self.words[pattern_starts + offset]
            text_starts = text_starts[is_match]
            pattern_starts = pattern_starts[is_match]
        return text_starts, pattern_starts
