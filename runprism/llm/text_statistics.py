"""Language-agnostic text quality statistics, computed over whole texts."""

import string

import numpy as np
import pyarrow as pa

from runprism.llm.ragged import distinct_per_row, row_indices, reduce_rows, run_bounds
from runprism.llm.words import Words, mix64, window_hashes, window_starts

# The fraction of a text's bytes in each class is a statistic. Unlisted bytes form one additional class.
_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                index
                for index, members in enumerate(_BYTE_CLASSES.values())
                if byte in members
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

STATISTIC_NAMES = (
    "bytes",
    "words",
    "mean_word_bytes",
    "word_bytes_variance",
    "longest_word_bytes",
    "words_per_line",
    "repeated_lines",
    "doubled_words",
    "repeated_words",
    "repeated_word_triples",
    *_BYTE_CLASSES,
    "other_bytes",
)


def _divide_by_row_length(totals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(bounds), 1)


def _mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _divide_by_row_length(reduce_rows(np.add, values, bounds), bounds)


def _duplicate_fraction(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    _, distinct_bounds = distinct_per_row(values, bounds)
    return _divide_by_row_length(np.diff(bounds - distinct_bounds), bounds)


def _line_hashes(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of the words in each non-blank line, and the line bounds of each text."""
    breaks = np.sort(
        np.append(
            np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A)),
            words.bounds,
        )
    )
    breaks = breaks[run_bounds(breaks)[:-1]]
    positions = np.arange(len(hashes)) - breaks[row_indices(breaks)]
    return reduce_rows(
        np.add, mix64(hashes + positions.view(np.uint64)), breaks
    ), np.searchsorted(breaks, words.bounds)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per entry in `STATISTIC_NAMES`. Null and empty texts get all zeros."""
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    mean_length = _mean(lengths, words.bounds)
    lines, line_bounds = _line_hashes(words, hashes)
    bigram_starts, bigram_bounds = window_starts(words.bounds, 2)
    trigram_starts, trigram_bounds = window_starts(words.bounds, 3)
    classes = np.split(_CLASS_OF_BYTE[words.data], words.text_bounds[1:-1])
    class_counts = np.array(
        [np.bincount(text, minlength=len(_BYTE_CLASSES) + 1) for text in classes]
    )
    columns = [
        np.diff(words.text_bounds),
        np.diff(words.bounds),
        mean_length,
        _mean(lengths * lengths, words.bounds) - mean_length**2,
        reduce_rows(np.maximum, lengths, words.bounds),
        _divide_by_row_length(np.diff(words.bounds), line_bounds),
        _duplicate_fraction(lines, line_bounds),
        _mean(hashes[bigram_starts] == hashes[bigram_starts + 1], bigram_bounds),
        _duplicate_fraction(hashes, words.bounds),
        _duplicate_fraction(window_hashes(hashes, 3)[trigram_starts], trigram_bounds),
        *_divide_by_row_length(class_counts.T, words.text_bounds),
    ]
    return np.column_stack(columns)
