"""Vectorized byte-pair encoding (BPE) that applies merges to all distinct words of a corpus shard at once."""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runprism.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    row_indices,
    concat_ranges,
    run_bounds,
    unpack,
)

# Means "no token" as a token id and "no merge" as a rank.
_SENTINEL = (1 << 31) - 1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary where each token id is also its merge rank. The lowest-ranked adjacent pair merges first."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs all 256 bytes, but {len(missing)} are missing"
            )
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs[_SENTINEL << 32 | _SENTINEL] = _SENTINEL
        keys = sorted(pairs)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        return cls(
            tokens=pa.array(
                [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pair_keys=np.array(keys),
            pair_ranks=np.array([pairs[key] for key in keys], np.int32),
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or `_SENTINEL` if the pair cannot be merged."""
        keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _SENTINEL
        )


class _MergeReplayer:
    """Stores words as linked lists of tokens, with an inverted index from each mergeable pair to its positions.

    The index is keyed by merge rank and invalidated lazily: entries remain when a neighbour changes, and are
    valid only while they match `rank_at`. The last position is a sentinel that terminates every word.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary):
        sentinel_index = len(tokens)
        self.vocabulary = vocabulary
        self.word = row_indices(bounds).astype(np.int32)
        self.tokens = np.append(tokens, np.int32(_SENTINEL))
        self.after = np.arange(1, sentinel_index + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel_index, dtype=np.int32)
        self.after[bounds - 1] = self.before[bounds] = sentinel_index
        self.rank_at = np.full(sentinel_index + 1, _SENTINEL, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.pending_ranks: list[int] = []
        self._index_pairs(np.arange(sentinel_index, dtype=np.int32))

    def _index_pairs(self, positions: np.ndarray) -> None:
        self.rank_at[positions] = ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        order = ranks.argsort()[: np.count_nonzero(ranks != _SENTINEL)]
        positions, ranks = positions[order], ranks[order]
        bounds = run_bounds(ranks)
        for rank, start, end in zip(
            ranks[bounds[:-1]].tolist(),
            bounds[:-1].tolist(),
            bounds[1:].tolist(),
            strict=True,
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.pending_ranks, rank)
            self.positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as `aaaa`, keep every other pair, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _until_outranked(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Truncate after the first merge that creates a lower-ranked pair, which must precede the word's other merges.

        This cannot happen in a vocabulary as originally trained, but it can in one that was extended later.
        """
        if not len(
            non_final := np.flatnonzero(
                self.word[positions[:-1]] == self.word[positions[1:]]
            )
        ):
            return positions
        before_pair = self.before[positions[non_final]]
        after_pair = self.after[self.after[positions[non_final]]]
        left_tokens = np.where(
            before_pair == self.after[positions[non_final - 1]],
            rank,
            self.tokens[before_pair],
        )
        new_ranks = np.minimum(
            self.vocabulary.merged(left_tokens, rank),
            self.vocabulary.merged(rank, self.tokens[after_pair]),
        )
        outranked = non_final[new_ranks < rank]
        return positions[: outranked[0] + 1] if len(outranked) else positions

    def run(self) -> np.ndarray:
        """Apply every merge in rank order. Positions merged into their left neighbour are set to `_SENTINEL`."""
        while self.pending_ranks:
            rank = heapq.heappop(self.pending_ranks)
            candidates = np.concatenate(self.positions.pop(rank))
            candidates = np.sort(candidates[self.rank_at[candidates] == rank])
            if not len(candidates):
                continue
            candidates = candidates[run_bounds(candidates)[:-1]]
            positions = self._until_outranked(self._without_overlaps(candidates), rank)
            right_positions = self.after[positions]
            self.tokens[positions] = rank
            self.tokens[right_positions] = self.rank_at[right_positions] = _SENTINEL
            self.after[positions] = self.after[right_positions]
            self.before[self.after[positions]] = positions
            self._index_pairs(
                np.concatenate(
                    [
                        self.before[positions],
                        positions,
                        candidates[candidates > positions[-1]],
                    ]
                )
            )
        return self.tokens[:-1]


def encode_words(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each word as token ids. Words must be non-empty, and those already in the vocabulary skip merging."""
    data, byte_bounds = unpack(words)
    whole_word_ids = (
        pc.index_in(words, vocabulary.tokens).fill_null(_SENTINEL).to_numpy()
    )
    is_token = whole_word_ids != _SENTINEL
    lengths = np.where(is_token, 1, np.diff(byte_bounds))
    bounds = lengths_to_bounds(lengths)
    tokens = vocabulary.byte_ids[data[concat_ranges(byte_bounds[:-1], lengths)]]
    tokens[bounds[:-1][is_token]] = whole_word_ids[is_token]
    tokens = _MergeReplayer(tokens, bounds, vocabulary).run()
    token_positions = np.flatnonzero(tokens != _SENTINEL)
    return to_list_array(
        tokens[token_positions], np.searchsorted(token_positions, bounds)
    )
