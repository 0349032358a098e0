"""Find the minimum-cost edits that make a sequence of turns match `(system? (user assistant)+)?`.

The pattern is a four-state automaton. Each turn is encoded as a two-character symbol (role initial and fault code),
and each symbol maps to a min-plus matrix: the minimum cost of each state transition that consumes the turn.
Consecutive identical symbols form a run, which is processed by binary exponentiation of its matrix.
"""

import math
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import product
from operator import add
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATE_PAIRS = list(product(STATES, STATES))

SOUND, BLANK, DUPLICATE, TRUNCATED = "-BDT"

# Indexed by state: the expected role and the state it transitions to.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# Indexed by state: the number of missing turns if the conversation ends there.
_MISSING_TURNS = (0, 2, 1, 0)

_RUN_PATTERN = re.compile(r"(..)\1*+")
_CACHE_SIZE = 1 << 14

Vector = tuple[float, ...]


class EditCosts(NamedTuple):
    """Cost of each edit; keeping a turn is free. `truncated` is a penalty for a truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _min_plus_product(matrix: Sequence[Vector], vector: Vector) -> Vector:
    return tuple(min(map(add, row, vector)) for row in matrix)


def _state_after_keep(role_initial: str, state: int) -> int | None:
    if role_initial == _EXPECTED_ROLE[state][0]:
        return _NEXT_STATE[state]
    return AFTER_SYSTEM if (role_initial, state) == ("s", START) else None


class RunPlanner:
    """Computes minimum-cost edit scripts (audits), with one letter per edit: Delete, Insert, Keep, Rerole.

    Ties go to the lexicographically smallest script. A `suffix_costs` vector holds the remaining cost from each state.
    Only its relative costs affect a choice, and few such patterns exist, so most blocks soon hit the cache.
    """

    def __init__(self, edit_costs: EditCosts):
        self._prices = edit_costs
        self._closing = tuple(count * edit_costs.insert for count in _MISSING_TURNS)
        for name in ("_power", "_advance", "_unroll", "plan"):
            setattr(self, name, lru_cache(_CACHE_SIZE)(getattr(self, name)))

    def plan(
        self, symbols: str, start_state: int = START, end_state: int | None = None
    ) -> tuple[int, str]:
        """Return the cost and edit script from `start_state` to `end_state`, or to the conversation's end if None."""
        suffix_costs = (
            self._closing
            if end_state is None
            else tuple(0 if state == end_state else math.inf for state in STATES)
        )
        blocks, cost = [], 0
        for run in reversed(list(_RUN_PATTERN.finditer(symbols))):
            length = len(run[0]) // 2
            for level in range(length.bit_length()):
                if length >> level & 1:
                    blocks.append((run[1], level, suffix_costs))
                    min_cost, suffix_costs = self._advance(run[1], level, suffix_costs)
                    cost += min_cost
        if suffix_costs[start_state] == math.inf:
            return math.inf, ""
        scripts, state = [], start_state
        for block in reversed(blocks):
            script, state = self._unroll(*block, state)
            scripts.append(script)
        return cost + suffix_costs[start_state], "".join(scripts) + (
            "I" * _MISSING_TURNS[state] if end_state is None else ""
        )

    def crossing(self, symbols: str) -> dict[str, list]:
        """Summarize a segment for merging with others: the cost and edit script rank for each of `STATE_PAIRS`."""
        costs, scripts = zip(
            *(self.plan(symbols, *state_pair) for state_pair in STATE_PAIRS),
            strict=True,
        )
        return {
            "costs": list(costs),
            "ranks": list(map(sorted(scripts).index, scripts)),
        }

    def borders(self, summaries: Sequence[dict]) -> list[int | None]:
        """Return the `start_state` of each segment of a conversation, followed by the `end_state` of the last (None).

        A conversation's closing inserts follow all other edits, so the ranks also order the last segment's state pairs.
        """
        suffix_vectors = [self._closing]
        for summary in summaries[:0:-1]:
            rows = [
                summary["costs"][STATE_PAIRS.index((start_state, START)) :]
                for start_state in STATES
            ]
            suffix_vectors.append(_min_plus_product(rows, suffix_vectors[-1]))
        states = [START]
        for summary, suffix_costs in zip(
            summaries[:-1], reversed(suffix_vectors), strict=False
        ):
            pair_indices = {end: STATE_PAIRS.index((states[-1], end)) for end in STATES}
            candidates = [
                (summary["costs"][i] + suffix_costs[end], summary["ranks"][i], end)
                for end, i in pair_indices.items()
            ]
            states.append(min(candidates)[-1])
        return [*states, None]

    def _moves(self, symbol: str, state: int) -> list[tuple[int, str, int]]:
        """List the cost, edit script and next state of each way to consume a turn. A third insert would only cycle."""
        role_initial, fault = symbol
        edit_costs, transitions = self._prices, []
        for n_inserts in range(3):
            prefix = "I" * n_inserts
            cost = n_inserts * edit_costs.insert
            transitions.append((cost + edit_costs.delete, f"{prefix}D", state))
            if fault in (SOUND, TRUNCATED):
                cost += edit_costs.truncated * (fault == TRUNCATED)
                transitions.append(
                    (cost + edit_costs.rerole, f"{prefix}R", _NEXT_STATE[state])
                )
                if (next_state := _state_after_keep(role_initial, state)) is not None:
                    transitions.append((cost, f"{prefix}K", next_state))
            state = _NEXT_STATE[state]
        return transitions

    def _power(self, symbol: str, level: int) -> list[Vector]:
        """Return the transition cost matrix for 2 ** level identical turns."""
        if level:
            half = self._power(symbol, level - 1)
            return [
                _min_plus_product(list(zip(*half, strict=True)), row) for row in half
            ]
        matrix = [[math.inf] * len(STATES) for _ in STATES]
        for state in STATES:
            for cost, _, next_state in self._moves(symbol, state):
                matrix[state][next_state] = min(matrix[state][next_state], cost)
        return list(map(tuple, matrix))

    def _advance(
        self, symbol: str, level: int, suffix_costs: Vector
    ) -> tuple[int, Vector]:
        """Propagate costs backwards through a block, returning their minimum and the costs relative to it."""
        costs = _min_plus_product(self._power(symbol, level), suffix_costs)
        return min(costs), tuple(cost - min(costs) for cost in costs)

    def _unroll(
        self, symbol: str, level: int, suffix_costs: Vector, state: int
    ) -> tuple[str, int]:
        """Return the edit script and end state for a block that starts in `state`."""
        if not level:
            return min(
                (cost + suffix_costs[end], script, end)
                for cost, script, end in self._moves(symbol, state)
            )[1:]
        first_half, state = self._unroll(
            symbol, level - 1, self._advance(symbol, level - 1, suffix_costs)[1], state
        )
        second_half, state = self._unroll(symbol, level - 1, suffix_costs, state)
        return first_half + second_half, state


def steps(
    symbols: str, script: str, state: int
) -> list[tuple[str, int | None, str | None]]:
    """Expand an edit script into (edit code, index of the consumed turn, assigned role) tuples."""
    result, turn_index = [], 0
    for edit in script:
        result.append(
            (
                edit,
                None if edit == "I" else turn_index,
                _EXPECTED_ROLE[state] if edit in "IR" else None,
            )
        )
        if edit != "D":
            state = (
                _state_after_keep(symbols[2 * turn_index], state)
                if edit == "K"
                else _NEXT_STATE[state]
            )
        turn_index += edit != "I"
    return result
