"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from runprism.llm.conversation_repair import (
    ConversationRepair,
    audit_conversations,
    compute_transcript_digests,
)
from runprism.llm.role_runs import EditCosts, RunPlanner
from runprism.llm.tables import SCHEMAS
from tests.llm import chats
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SYMBOLS = [initial + fault for initial in "suax" for fault in "-TB"]


def make_conversations_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(3)


def expected_reports(rows):
    by_conversation = defaultdict(list)
    for conv_id, *row in rows:
        by_conversation[conv_id].append(row)
    return {conv_id: chats.report(turns) for conv_id, turns in by_conversation.items()}


def collect_by_key(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def enumerate_edit_scripts(symbols, max_inserts):
    """Yield (cost, audit, role initials) for every edit script, valid or not, with at most `max_inserts` inserts."""
    if max_inserts:
        for (cost, audit, roles), role in product(
            enumerate_edit_scripts(symbols, max_inserts - 1), "ua"
        ):
            yield cost + 5, f"I{audit}", role + roles
    if not symbols:
        yield 0, "", ""
        return
    (initial, fault), *rest = symbols
    penalty = 5 * (fault == "T")
    edits = [(2, "D", "")] + [
        (penalty, "K", initial),
        (1 + penalty, "R", "u"),
        (1 + penalty, "R", "a"),
    ] * (fault != "B")
    for (cost, audit, roles), (edit_cost, edit, role) in product(
        enumerate_edit_scripts(rest, max_inserts), edits
    ):
        yield cost + edit_cost, edit + audit, role + roles


def test_plan_matches_brute_force_optimum():
    rng = random.Random(1)
    planner = RunPlanner(EditCosts())
    short_sequences = [
        list(symbols)
        for length in range(3)
        for symbols in product(SYMBOLS, repeat=length)
    ]
    for symbols in short_sequences + [rng.choices(SYMBOLS, k=4) for _ in range(60)]:
        valid_scripts = (
            script[:2]
            for script in enumerate_edit_scripts(symbols, 2)
            if re.fullmatch("(s?(ua)+)?", script[2])
        )
        assert planner.plan("".join(symbols)) == min(valid_scripts)


@pytest.mark.parametrize(
    "prices",
    [
        EditCosts(),
        EditCosts(rerole=4, delete=3, insert=1, truncated=2),
        EditCosts(2, 2, 1, 0),
    ],
)
def test_segmented_plan_matches_unsegmented_plan(prices):
    rng = random.Random(2)
    planner = RunPlanner(prices)
    for _ in range(300):
        runs = [rng.choice(SYMBOLS) * rng.choice([1, 1, 2, 7]) for _ in range(6)]
        segments = ["".join(runs[:3]), "".join(runs[3:5]), runs[5]][
            :: rng.choice([1, -1])
        ]
        boundary_states = planner.borders(
            [planner.crossing(segment) for segment in segments]
        )
        plans = [
            planner.plan(segment, *boundary_states[index : index + 2])
            for index, segment in enumerate(segments)
        ]
        assert (
            sum(cost for cost, _ in plans),
            "".join(audit for _, audit in plans),
        ) == planner.plan("".join(segments))


def test_plans_long_run_in_logarithmic_steps():
    planner = RunPlanner(EditCosts())
    assert planner.plan("u-" * 1_000_001) == (500_002, "D" + "KR" * 500_000)
    assert planner._power.cache_info().currsize == 20
    assert planner._unroll.cache_info().misses < 200


def test_edits_and_repaired_turns(spark):
    """With these edit costs, the suffixes IKR and RKI tie, and IKR is chosen because it sorts first."""
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi?"),
        (7, 1, "user", "Hi?"),
        (7, 4, "user", "Hello."),
    ]
    rows += [(7, 5, "user", "Bye.")]
    repair = ConversationRepair.of(
        make_conversations_df(spark, rows),
        EditCosts(rerole=1, delete=3, insert=2),
        segment_turns=2,
    )
    assert sorted(
        map(
            tuple,
            repair.edits()
            .select("step", "edit", "turn", "fault", "new_role")
            .collect(),
        )
    ) == [
        (0, "K", 0, None, None),
        (1, "K", 1, None, None),
        (2, "D", 1, "duplicate", None),
        (3, "I", None, None, "assistant"),
        (4, "K", 4, None, None),
        (5, "R", 5, None, "assistant"),
    ]
    lines = [
        f"{row.role}:{row.text}" for row in repair.repaired().orderBy("step").collect()
    ]
    assert lines == [
        "system:Be brief.",
        "user:Hi?",
        "assistant:",
        "user:Hello.",
        "assistant:Bye.",
    ]


def make_edge_case_rows():
    rng = random.Random(3)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Cut off",
        "Why? \n",
        *(f"Turn {index}." for index in range(25)),
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn // 2, 3 * turn, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(80)]
        for turn in range(rng.randint(1, 12))
    ]
    rows += [
        (100, turn, rng.choice(roles[:8]), f"Line {rng.randrange(400)}.")
        for turn in range(300)
    ]
    rows += [(101, None, "user", "Again.")] * 60 + [
        (102, 0, "user", "long " * 200_000),
        (102, 1, "assistant", "Ok."),
    ]
    return rows + rows[:20]


def test_segmented_repair_matches_python_reference(spark, like_a_cluster):
    rows = make_edge_case_rows()
    repair = ConversationRepair.of(
        with_conflicting_columns(make_conversations_df(spark, rows)), segment_turns=7
    )
    digests = collect_by_key(compute_transcript_digests(repair.repaired()))
    expected = expected_reports(rows)
    assert collect_by_key(repair.report()) == {
        conv_id: report[:-1] for conv_id, report in expected.items()
    }
    assert digests == {
        conv_id: report[-1:]
        for conv_id, report in expected.items()
        if set(report[-2]) != {"D"}
    }
    assert max(len(row.symbols) // 2 for row in repair.plans.collect()) == 7


def test_reports_requested_conversations_without_turns(spark):
    rows = make_edge_case_rows()
    requested_df = make_conversations_df(spark, [*rows, (999, 0, "user", "Lost.")])
    assert collect_by_key(
        audit_conversations(make_conversations_df(spark, rows), requested_df)
    ) == expected_reports(rows) | {999: chats.report([])}


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert audit_conversations(make_conversations_df(spark, [])).collect() == []
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    assert audit_conversations(make_conversations_df(spark, rows)).select(
        "gaps", "audit"
    ).collect() == [(None, "KK")]
    with pytest.raises(ValueError, match="insert"):
        ConversationRepair.of(make_conversations_df(spark, rows), EditCosts(insert=0))
