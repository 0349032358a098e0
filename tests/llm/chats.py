"""Pure-Python reference implementation of conversation repair, working turn by turn without matrices."""

import hashlib
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        if not text.strip(WHITESPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    rows: list[tuple], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Return the minimum-cost repair as (cost, audit, lines), using dynamic programming.

    Tracks the best path per state, where a state is the initial of the last role and `^` is the start state.
    """

    def extend_paths(
        paths: list[tuple], edit: str, edit_cost: int, role: str, text: str
    ) -> list[tuple]:
        return [
            (cost + edit_cost, audit + edit, (*lines, f"{role}:{text}"), role[0])
            for cost, audit, lines, state in paths
            if state + role[:1] in ("^s", "^u", "su", "ua", "au")
        ]

    def expand_with_inserts(paths: list[tuple]) -> list[tuple]:
        for _ in range(3):
            paths = list(
                {
                    *paths,
                    *(
                        path
                        for role in ROLES.values()
                        for path in extend_paths(paths, "I", 5, role, "")
                    ),
                }
            )
        return paths

    paths = [(0, "", (), "^")]
    for (_, role, text), fault in zip(rows, faults, strict=True):
        paths = expand_with_inserts(paths)
        candidates = [
            (cost + 2, audit + "D", lines, state) for cost, audit, lines, state in paths
        ]
        if fault in (None, "truncated"):
            penalty = 5 if fault else 0
            candidates += extend_paths(paths, "K", penalty, role, text)
            candidates += [
                path
                for new_role in ROLES.values()
                for path in extend_paths(paths, "R", 1 + penalty, new_role, text)
            ]
        paths = list(
            {path[-1]: path for path in sorted(candidates, reverse=True)}.values()
        )
    return min(path for path in expand_with_inserts(paths) if path[-1] in "^a")[:3]


def report(rows: list[tuple]) -> tuple:
    """Compute the expected `audit_conversations` row, excluding `conv_id`, from (turn, role, text) rows."""
    filled_rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows = sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    turns = {turn for turn, _, _ in rows if turn is not None}
    faults = find_faults(rows)
    cost, audit, lines = find_min_cost_repair(rows, faults)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
