import json
from itertools import pairwise

import pytest

from runprism.plans import export, graph, offload, text
from runprism.plans.formatted import with_inline_details
from tests.builders import node, plan, rows, telemetry

ROWS, SIZE = graph.OUTPUT_ROWS, graph.DATA_SIZE

ADAPTIVE_PLAN = """== Physical Plan ==
+- == Final Plan ==
   *(2) BroadcastHashJoin [a], [b]
   :- AQEShuffleRead local
      +- == Initial Plan ==
+- == Current Plan ==
+- == Initial Plan ==
   SortMergeJoin [a], [b]
   :- Exchange hashpartitioning(a)
   +- ReusedExchange [b]
==Final Plan==
"""


def make_executions_df(spark, *records: dict):
    return telemetry(spark, sql_executions=list(records)).sql_executions


def executions_from_plans(spark, *plan_texts: str | None):
    return make_executions_df(
        spark, *({"plan_description": value} for value in plan_texts)
    )


def test_section_markers_match_only_at_line_start(spark):
    executions_df = executions_from_plans(
        spark, ADAPTIVE_PLAN, "Scan", None, "== final plan ==\n==\nFinal Plan =="
    )
    assert rows(text.sections(executions_df), "kind", "ordinal", "line_count") == [
        ("final", 1, 5),
        ("final", 2, 2),
        ("initial", 1, 4),
    ]
    assert rows(
        text.sections(executions_df, nested=True).filter("kind = 'initial'"),
        "ordinal",
        "line_count",
    ) == [
        (1, 2),
        (2, 4),
    ]


def test_views_fall_back_to_full_plan_text(spark):
    repeated_final_plan = "top\n== Final Plan ==\na\n== Final Plan ==\nb\n"
    views_df = text.views(
        executions_from_plans(spark, repeated_final_plan, None), ["final", "INITIAL"]
    )
    assert rows(views_df, "execution_id", "plan_view", "plan_text", "is_adaptive") == [
        (0, "final", "== Final Plan ==\na\n\n== Final Plan ==\nb\n", True),
        (0, "initial", repeated_final_plan, True),
        (1, "final", "", False),
        (1, "initial", "", False),
    ]
    with pytest.raises(ValueError, match="unknown view"):
        text.views(executions_from_plans(spark), ["current"])


def test_adaptive_changes(spark):
    changes_df = text.adaptive_changes(
        executions_from_plans(spark, ADAPTIVE_PLAN, "== Final Plan ==\nExchange")
    )
    columns = (
        "initial_merge_joins",
        "final_broadcast_joins",
        "initial_exchanges",
        "adaptive_reads",
        "join_switched",
    )
    assert rows(changes_df, *columns) == [(1, 1, 1, 1, True)]


def test_join_sides_use_the_nearest_descendant_with_metrics(spark):
    nodes = [
        node(0, "SortMergeJoin"),
        node(5, "Union", {ROWS: "n/a"}),
        node(7, "Filter", {ROWS: 70}),
        node(6, "Filter", {ROWS: 60}),
        node(2, "Scan", {ROWS: 20, graph.BYTES_READ: "1.0 KiB"}),
        node(1, "Sort"),
        node(1, "Repeated", {ROWS: 1}),
        node(None, "Join without id"),
        None,
    ]
    edges = [(5, 0), (1, 0), (1, 0), (7, 5), (6, 5), (2, 7), (99, 0), (1, 1)]
    join_sides_df = graph.join_sides(
        make_executions_df(
            spark, plan(nodes, edges), plan([node(0, "CartesianProduct")]), {}
        )
    )
    assert rows(join_sides_df, "side_no", "child_id", "input_rows", "input_bytes") == [
        (1, 1, None, None),
        (2, 5, 60, 1024),
    ]


def test_join_side_traversal_has_no_depth_limit(spark):
    chain = [
        node(0, "BroadcastHashJoin"),
        *(node(node_id, "Project") for node_id in range(1, 600)),
        node(600, "Scan", {SIZE: 9}),
    ]
    deep_plan = plan(chain, [(child, parent) for parent, child in pairwise(range(601))])
    assert rows(
        graph.join_sides(make_executions_df(spark, deep_plan)), "input_bytes"
    ) == [9]


def test_deeply_nested_joins_resolve_metrics_from_a_single_scan(spark):
    chain = [
        *(node(node_id, "SortMergeJoin") for node_id in range(4000)),
        node(4000, "Scan", {SIZE: 9}),
    ]
    deep_plan = plan(
        chain, [(child, parent) for parent, child in pairwise(range(4001))]
    )
    assert (
        rows(graph.join_sides(make_executions_df(spark, deep_plan)), "input_bytes")
        == [9] * 4000
    )


def test_native_segments_end_at_fallbacks(spark):
    names = [
        "SortExecTransformer",
        "ColumnarExchange",
        "ScanTransformer parquet",
        "Window",
        "AQEShuffleRead",
        "Sort",
    ]
    nodes = [
        *(node(node_id, name) for node_id, name in enumerate(names)),
        node(6, "FilterExecTransformer"),
        node(7, None),
    ]
    executions_df = make_executions_df(
        spark,
        plan(nodes, [(2, 1), (6, 5), (1, 0), (3, 2), (4, 3), (5, 4), (7, 6)]),
        plan([node(0, "Scan Transformer")]),
        plan([node(0, "Sort")], app_id="plain"),
    )
    segments_df = offload.segments(executions_df)
    assert rows(
        segments_df, "segment_id", "node_count", "native_nodes", "boundary_edges"
    ) == [(0, 3, 2, 1), (6, 1, 1, 2)]
    assert rows(offload.coverage(executions_df), "execution_id", "coverage") == [
        (0, 3 / 8),
        (1, 0),
    ]


def test_native_segments_handle_deep_plans_with_cycles_and_dangling_edges(spark):
    chain = [
        node(node_id, "Window" if node_id == 6000 else "ProjectExecTransformer")
        for node_id in range(10_000)
    ]
    invalid_edges = [(3, 3), (0, 5999), (6000, 5999), (5999, 6000), (7, -1), (None, 7)]
    deep_plan = plan(
        chain,
        [
            *((child, parent) for parent, child in pairwise(range(10_000))),
            *invalid_edges,
        ],
    )
    segments_df = offload.segments(
        make_executions_df(spark, deep_plan, {"nodes": [node(4, "ScanTransformer")]})
    )
    assert rows(segments_df, "segment_id", "node_count", "boundary_edges") == [
        (0, 6000, 2),
        (4, 1, 0),
        (6001, 3999, 1),
    ]


def test_dot_export_preserves_order_and_drops_duplicate_and_dangling_edges(spark):
    plan_graph = plan(
        [node(1, "A"), node(2, "B"), node(None, "C")],
        [(2, 1), (1, 9), (None, 1), (1, 2), (2, 1), (8, 2)],
    )
    executions_df = make_executions_df(
        spark, plan_graph, {"edges": plan_graph["edges"]}
    )
    documents = rows(export.dot_documents(executions_df), "execution_id", "dot_text")
    edge_lines = [
        [line.strip() for line in document.split("\n") if "->" in line]
        for _, document in documents
    ]
    assert edge_lines == [["n2 -> n1;", "n1 -> n2;"], []]


@pytest.mark.parametrize("numbers", [[1, 2, 3], [3, 1, 2], [1, 7, 99_999_999_999]])
def test_formatted_details_are_matched_by_operator_id(spark, numbers):
    tree = "\n".join(
        f"+- Filter ({operator_id})" for operator_id in [*sorted(numbers), 5]
    )
    formatted_plan = "\n\n".join(
        [
            tree,
            *(
                f"({operator_id}) Filter\nCondition : c{operator_id}"
                for operator_id in numbers
            ),
        ]
    )
    inlined = rows(
        spark.createDataFrame([(formatted_plan,)], "text string"),
        with_inline_details("text"),
    )
    assert inlined == [
        "\n".join(
            [
                *(f"+- Filter c{operator_id}" for operator_id in sorted(numbers)),
                "+- Filter ",
            ]
        )
    ]


def test_dot_labels_are_escaped_before_truncation(spark):
    nodes = [node(2, 'Scan "t"'), node(1, '"' + "x" * 79), node(3, None)]
    (document,) = rows(
        export.dot_documents(make_executions_df(spark, plan(nodes, [(1, 2), (1, 9)]))),
        "dot_text",
    )
    lines = document.split("\n")
    assert lines[0] == 'digraph "SQL 0" {'
    assert lines[4:] == [
        "",
        '  n2 [label="Scan \\"t\\" (#2)"];',
        f'  n1 [label="\\"{"x" * 75}... (#1)"];',
        '  n3 [label="node_3 (#3)"];',
        "",
        "  n1 -> n2;",
        "}",
    ]


def test_json_export_includes_sections_only_in_the_full_view(spark, tmp_path):
    export.write_json(
        executions_from_plans(spark, "== Final Plan ==\nScan"), str(tmp_path)
    )
    lines = [
        line
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    documents = {document["view"]: document for document in map(json.loads, lines)}
    assert documents["full"]["sections"] == [
        {"kind": "final", "ordinal": 1, "text": "== Final Plan ==\nScan"}
    ]
    assert "sections" not in documents["final"]
    assert [
        documents["final"][key] for key in ("executionId", "isAdaptive", "sectionCount")
    ] == [0, True, 1]
