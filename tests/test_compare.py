import re

import pytest

from runprism import sql_definitions
from runprism.compare import (
    benchmark,
    causes,
    config,
    drilldown,
    pairs,
    queries,
    report,
)
from runprism.functions.units import HOUR
from tests.builders import environment, node, plan, rows, table, task, telemetry
from tests.comparing import run_sql

APPLICATIONS = [{"app_id": "old"}, {"app_id": "new"}]
OPERATORS = ["BroadcastHashJoin", "SortExecTransformer"]


def make_execution_record(
    app_id: str,
    description: str | None,
    seconds: float,
    status: str = "COMPLETED",
    **fields,
) -> dict:
    return {
        "app_id": app_id,
        "description": description,
        "duration": int(seconds * 1000),
        "status": status,
        **fields,
    }


def make_comparison_requests(spark, *app_pairs: tuple):
    return table(
        spark,
        "comparison_requests",
        [{"baseline_app_id": old, "candidate_app_id": new} for old, new in app_pairs],
    )


def test_query_names_match_on_word_boundaries(spark):
    names = [
        "Delta: Query - Q14a",
        "q1 [i:1] q2",
        "faq12 seq_q3 q100 q7c q8",
        "éq9é",
        "no name",
        None,
    ]
    times_df = benchmark.get_query_times(
        telemetry(
            spark,
            sql_executions=[make_execution_record("app", name, 1) for name in names],
        )
    )
    assert rows(times_df, "first_execution_id", "query_name") == [
        (0, "q14a"),
        (1, "q1"),
        (2, "q8"),
        (3, "q9"),
    ]


def test_queries_are_matched_by_name_and_ordered_by_signed_delta(spark):
    timings = {"q67": (72, 85), "q1": (61, 45), "q2": (105, 100), "q3": (95, 100)}
    executions = [
        make_execution_record("old", "q1", 1, "FAILED"),
        make_execution_record("old", "q1", 0),
        make_execution_record("old", "q9", 5),
    ]
    executions += [
        make_execution_record(app, name, durations[side])
        for name, durations in timings.items()
        for side, app in enumerate(["old", "new"])
    ]
    data = telemetry(
        spark,
        applications=APPLICATIONS,
        sql_executions=[*executions, make_execution_record("new", "q67", 36)],
    )
    requests_df = make_comparison_requests(
        spark, ("old", "new"), ("old", None), ("old", "unknown")
    )

    first_iteration_df = benchmark.compare_query_times(data, requests_df)
    assert rows(
        first_iteration_df,
        "row_no",
        "query_name",
        "delta_seconds",
        "round(speedup, 2)",
        "status",
    ) == [
        (1, "q67", 13, 0.85, "REGRESSED"),
        (2, "q3", 5, 0.95, "NEUTRAL"),
        (3, "q2", -5, 1.05, "NEUTRAL"),
        (4, "q1", -16, 1.36, "IMPROVED"),
    ]
    fastest_iteration_df = benchmark.compare_query_times(
        data, requests_df.drop("request_id"), iteration="fastest"
    )
    assert rows(
        benchmark.get_top_changes(fastest_iteration_df, 1),
        "request_id",
        "query_name",
        "speedup",
    ) == [("old vs new", "q67", 2)]

    totals_df = benchmark.totals(
        benchmark.compare_query_times(
            data,
            make_comparison_requests(
                spark, ("old", "new"), ("new", "old"), ("old", "old")
            ),
        )
    )
    forward, reverse, same_run = (
        speedups
        for _, *speedups in rows(
            totals_df, "request_id", "overall_speedup", "geomean_speedup"
        )
    )
    assert reverse == pytest.approx([1 / speedup for speedup in forward])
    assert same_run == [1, 1]


def test_reruns_are_paired_across_days(spark):
    def make_run(
        app_id: str, start_hour: int, name: str | None = "etl", **attempt
    ) -> dict:
        return {
            "app_id": app_id,
            "app_name": name,
            "attempts": [{"start_time_epoch": start_hour * HOUR, **attempt}],
        }

    unpaired_runs = [
        make_run("x", 2, "ETL"),
        make_run("y", 2, None),
        make_run("z", 3, None),
        make_run("live", 50, completed=False),
    ]
    data = telemetry(
        spark,
        applications=[
            make_run("b", 1, duration=10),
            make_run("a", 1),
            make_run("c", 100, duration=5),
            *unpaired_runs,
        ],
    )
    assert rows(
        pairs.pair_consecutive_runs(data),
        "baseline_app_id",
        "candidate_app_id",
        "speedup",
    ) == [
        ("a", "b", None),
        ("b", "c", 2),
    ]


def test_config_values_are_compared_without_normalization(spark):
    data = telemetry(
        spark,
        applications=[*APPLICATIONS, {"app_id": "bare"}],
        environments=[
            environment(
                {"executor.memory": "8g", "app.name": "x", "master": "yarn"},
                app_id="old",
            ),
            environment(
                {"executor.memory": "8G", "sql.adaptive.enabled": "", "master": "yarn"},
                app_id="new",
            ),
        ],
    )
    requests_df = make_comparison_requests(
        spark, ("old", "new"), ("new", "new"), ("bare", None)
    )
    assert rows(
        config.get_config_changes(data, requests_df),
        "property_key",
        "change_kind",
        "relevant",
    ) == [
        ("spark.app.name", "removed", False),
        ("spark.executor.memory", "changed", True),
        ("spark.sql.adaptive.enabled", "added", True),
    ]
    assert rows(
        config.get_settings_symmetric_diff(data, requests_df),
        "side",
        "property_key",
        "property_value",
    ) == [
        ("baseline", "spark.app.name", "x"),
        ("baseline", "spark.executor.memory", "8g"),
        ("candidate", "spark.executor.memory", "8G"),
        ("candidate", "spark.sql.adaptive.enabled", ""),
    ]
    assert rows(
        config.compare_workloads(data, requests_df),
        "request_id",
        "found",
        "job_count",
        "own_settings",
    ) == [
        *[(0, True, 0, 2)] * 2,
        *[(1, True, 0, 0)] * 2,
        (2, False, None, None),
        (2, True, 0, None),
    ]


def make_regressed_runs(spark, changes: list[dict], **extra_tables):
    """Build telemetry for two runs with one query per change, each taking twice as long in the candidate run."""
    baseline_metrics = {
        "executor_run_time": 1000,
        "jvm_gc_time": 10,
        "input_bytes": 100,
        "shuffle_read_bytes": 50,
    }
    tables = {"sql_executions": [], "jobs": [], "stages": [], "tasks": []}
    for query_id, change in enumerate(changes):
        for app_id, seconds, overrides in (("old", 10, {}), ("new", 20, change)):
            nodes = [
                node(node_id, name)
                for node_id, name in enumerate(overrides.get("operators", OPERATORS))
            ]
            stage_key = {"app_id": app_id, "stage_id": query_id}
            tables["sql_executions"].append(
                make_execution_record(
                    app_id,
                    f"q{query_id}",
                    seconds,
                    success_job_ids=[query_id],
                    **plan(nodes),
                )
            )
            tables["jobs"].append(
                {"app_id": app_id, "job_id": query_id, "stage_ids": [query_id]}
            )
            tables["stages"].append(
                {**stage_key, "status": "COMPLETE", **baseline_metrics, **overrides}
            )
            tables["stages"] += [
                {**stage_key, "stage_attempt_id": 1, "status": "FAILED"}
            ] * overrides.get("retries", 0)
            tables["tasks"] += [
                task(ms, **stage_key)
                for ms in (90, 90, overrides.get("slowest_task", 99))
            ]
    return telemetry(spark, applications=APPLICATIONS, **tables, **extra_tables)


def test_each_injected_cause_is_detected_in_both_directions(spark):
    changes_by_cause = {
        "join_strategy": {"operators": ["SortMergeJoin", "SortExecTransformer"]},
        "native_offload": {"operators": ["BroadcastHashJoin", "Sort"]},
        "data_volume": {"input_bytes": 200, "shuffle_read_bytes": 100},
        "garbage_collection": {"executor_run_time": 2000, "jvm_gc_time": 1000},
        "task_skew": {"slowest_task": 900},
        "stage_retries": {"retries": 1},
        "spill": {"disk_bytes_spilled": 10**9},
        "shuffle_volume": {"shuffle_read_bytes": 500},
        "exchanges": {"operators": [*OPERATORS, "Exchange", "SortExecTransformer"]},
        "unexplained": {},
    }
    data = make_regressed_runs(spark, list(changes_by_cause.values()))
    causes_df = causes.explain(
        data,
        make_comparison_requests(spark, ("old", "new"), ("new", "old")),
        count=len(changes_by_cause),
    )
    assert rows(
        causes_df.filter("evidence != '' AND recommendation != ''"),
        "status",
        "query_name",
        "cause",
    ) == [
        (status, f"q{query_id}", cause)
        for status in ("IMPROVED", "REGRESSED")
        for query_id, cause in enumerate(changes_by_cause)
    ]


def test_causes_are_ranked_by_weight_and_config_change_applies_to_all_queries(spark):
    """Input growth of 20% and 90% explains 0.26 and 0.93 of a 2x slowdown. Spill has weight 0.6, the config change 0.63."""
    changes = [
        {},
        {"input_bytes": 120, "disk_bytes_spilled": 1},
        {"input_bytes": 190, "retries": 1},
    ]
    environments = [
        environment({"executor.memory": size}, app_id=app)
        for app, size in (("old", "8g"), ("new", "4g"))
    ]
    causes_df = causes.explain(
        make_regressed_runs(spark, changes, environments=environments),
        make_comparison_requests(spark, ("old", "new")),
    )
    assert rows(
        causes_df, "query_name", "cause", "round(weight, 2)", "other_causes"
    ) == [
        ("q0", "configuration", 0.63, []),
        ("q1", "configuration", 0.63, ["spill", "data_volume"]),
        ("q2", "data_volume", 0.93, ["stage_retries", "configuration"]),
    ]


def test_regression_drilldown_compares_plans_and_slowest_stages(spark):
    change = {
        "operators": [
            "SortMergeJoin",
            "Sort",
            "Sort x",
            "WholeStageCodegen (1)",
            "SortExecTransformer",
        ]
    }
    data = make_regressed_runs(
        spark, [{**change, "jvm_gc_time": 70, "slowest_task": 450}]
    )
    top_changes_df = benchmark.get_top_changes(
        benchmark.compare_query_times(
            data, make_comparison_requests(spark, ("old", "new"))
        ),
        1,
    )
    assert rows(
        drilldown.get_plan_changes(data, top_changes_df),
        "operator_name",
        "baseline_count",
        "count_change",
    ) == [
        ("BroadcastHashJoin", 1, -1),
        ("Sort", 0, 2),
        ("SortMergeJoin", 0, 1),
    ]
    assert rows(
        drilldown.get_slowest_stages(data, top_changes_df),
        "side",
        "run_ms",
        "gc_ms",
        "skew_ratio",
    ) == [
        ("baseline", 1000, 10, 1.1),
        ("candidate", 1000, 70, 5),
    ]


def test_each_run_is_compared_with_the_previous_run(spark, tmp_path):
    timings = {"first": (8, 8), "second": (2, 8), "third": (8, 32)}
    runs = [
        {"app_id": app, "app_name": "b", "attempts": [{"start_time_epoch": start_time}]}
        for start_time, app in enumerate(timings)
    ]
    executions = [
        make_execution_record(app, f"q{query_id}", seconds)
        for app, durations in timings.items()
        for query_id, seconds in enumerate(durations)
    ]
    for name, records in (("applications", runs), ("sql_executions", executions)):
        table(spark, name, records).write.parquet(str(tmp_path / f"{name}.parquet"))
    comparison_df = queries.compare_consecutive_runs(spark, str(tmp_path))
    assert rows(
        comparison_df, "baseline_app_id", "overall_speedup", "round(geomean_speedup, 9)"
    ) == [
        ("first", 1.6, 2),
        ("second", 0.25, 0.25),
    ]


@pytest.fixture(scope="module")
def defined(sample):
    """Return a function that looks up a SQL definition's result rows, filtered by column values."""
    results = {
        name: run_sql(sql_definitions.build_statement(name), sample).to_pylist()
        for name in (
            "compare_totals",
            "compare_benchmark_runs",
            "top_query_changes",
            "compare_config",
            "compare_plans",
        )
    }
    return lambda name, **filters: sorted(
        (row for row in results[name] if filters.items() <= row.items()),
        key=lambda row: row.get("row_no", 0),
    )
