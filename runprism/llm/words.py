"""Vectorized tokenization and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from runprism.llm.ragged import lengths_to_bounds, pack, concat_ranges, unpack

# For use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word i is `data[starts[i]:ends[i]]`.

    `text_bounds` holds the text boundaries as byte offsets, and `bounds` holds them as word offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_bounds = unpack(texts)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def hashes(self) -> np.ndarray:
        """Return the XXH3 hash of each word, hashing each distinct word only once."""
        words = pack(
            self.data[_is_word_byte(self.data)],
            lengths_to_bounds(self.ends - self.starts),
        ).dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )
        return distinct_hashes[words.indices.to_numpy()]


def doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a window from 1 to `width`, at most doubling it at each step."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return sliding-window hashes, where element i is a hash of `hashes[i:i + width]`."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
    return hashes


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the `width`-word windows that fit within one text, and their per-text bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_bounds(counts)
