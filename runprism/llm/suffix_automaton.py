"""Suffix automaton construction and vectorized cross-parsing of texts.

Cross-parsing (Ziv and Merhav, 1993) splits a text into phrases, each the longest prefix of the remaining text
that occurs anywhere in a sample. The more similar the two are, the longer the matches and the fewer the phrases.
"""

from dataclasses import dataclass

import numpy as np

from runprism.llm.ragged import lengths_to_bounds, concat_ranges, reduce_rows

# Texts are parsed in parallel lanes of this many bytes. Phrases can span lanes, so this does not affect the counts.
LANE_BYTES = 256
# Pads the last lane of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

EDGE_DTYPE = np.dtype([("state", "<i4"), ("byte", "u1"), ("target", "<i4")])


def build_edges(sample: bytes) -> np.ndarray:
    """Build the suffix automaton of `sample`, rooted at state 0, and return its edges (at most 3 per byte)."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, max_len, last = [-1], [0], 0

    def add_state(length: int, link: int, outgoing: dict[int, int]) -> int:
        edges.append(outgoing)
        suffix_link.append(link)
        max_len.append(length)
        return len(edges) - 1

    for byte in sample:
        state, last = last, add_state(max_len[last] + 1, 0, {})
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][byte]
        if max_len[target] > max_len[state] + 1:
            clone = add_state(
                max_len[state] + 1, suffix_link[target], dict(edges[target])
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ],
        EDGE_DTYPE,
    )


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened state-by-symbol transition table and the byte-to-symbol mapping.

    Each entry is twice the row offset of the next state, plus 1 if the transition starts a phrase. Missing
    transitions fall back to those of state 0. Symbol 0 is any byte absent from the sample, and 1 is padding.
    """
    alphabet = np.flatnonzero(np.bincount(edges["byte"]))
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet], symbols[PADDING] = np.arange(2, len(alphabet) + 2), 1
    width = len(alphabet) + 2
    symbol = symbols[edges["byte"]]
    transition = edges["target"] * (2 * width)
    from_root = edges["state"] == 0
    fallback = np.zeros(width, np.int32)
    fallback[0], fallback[symbol[from_root]] = 1, transition[from_root] + 1
    table = np.tile(fallback, (edges["target"].max() + 1, 1))
    table[edges["state"], symbol] = transition + from_root
    return table.ravel(), symbols


@dataclass(frozen=True)
class Lanes:
    """Texts split into lanes. Row i of `columns` is byte i of every lane; `bounds` holds each text's lane offsets."""

    columns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_bounds: np.ndarray) -> "Lanes":
        counts = -(-np.diff(text_bounds) // LANE_BYTES)
        starts = concat_ranges(text_bounds[:-1], counts, step=LANE_BYTES)
        padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
        lanes = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[starts]
        lanes[
            np.arange(LANE_BYTES)
            >= (np.repeat(text_bounds[1:], counts) - starts)[:, None]
        ] = PADDING
        return cls(np.ascontiguousarray(lanes.T), lengths_to_bounds(counts))

    def count_phrases(self, edges: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. A byte absent from the sample counts as its own phrase.

        All lanes are first parsed speculatively from state 0, then corrected using the previous lane's exit state.
        """
        table, symbols = _build_transition_table(edges)
        transitions, phrase_counts = np.zeros((2, self.columns.shape[1]), np.int32)
        for column in self.columns:
            transitions = table.take((transitions >> 1) + symbols.take(column))
            phrase_counts += transitions & 1
        is_continuation = np.ones(len(transitions) + 1, bool)
        is_continuation[self.bounds] = False
        exit_states = transitions >> 1
        entry_states = np.where(is_continuation[:-1], np.roll(exit_states, 1), 0)

        # Two parses of a lane converge once they reach the same state, usually within a phrase or two.
        pending = np.flatnonzero(entry_states)
        corrected = entry_states[pending]
        speculative = np.zeros(len(pending), np.int32)
        for column in self.columns:
            if not len(pending):
                break
            symbol = symbols.take(column.take(pending))
            corrected = table.take(corrected + symbol)
            speculative = table.take(speculative + symbol)
            phrase_counts[pending] += (corrected & 1) - (speculative & 1)
            diverged = np.flatnonzero(corrected >> 1 != speculative >> 1)
            pending = pending[diverged]
            corrected = corrected[diverged] >> 1
            speculative = speculative[diverged] >> 1
        exit_states[pending] = corrected

        # In periodic text the parses may never converge. Reparse the following lanes sequentially, each at most once.
        table_view = memoryview(table)
        for lane in (pending + 1).tolist():
            while is_continuation[lane] and entry_states[lane] != exit_states[lane - 1]:
                entry_states[lane] = row_offset = int(exit_states[lane - 1])
                count = 0
                for symbol in symbols.take(self.columns[:, lane]).tobytes():
                    transition = table_view[row_offset + symbol]
                    row_offset = transition >> 1
                    count = count + (transition & 1)
                exit_states[lane], phrase_counts[lane] = row_offset, count
                lane += 1
        return reduce_rows(np.add, phrase_counts, self.bounds)
