"""Boundary tests for every scorecard band, with values on both sides of each threshold."""

import pytest

from runprism.functions.units import GB, MB
from runprism.plans import graph
from runprism.rules import scorecards
from runprism.rules.profiles import REPLACE_METRICS
from tests.builders import environment, node, plan, rows, task, telemetry

ONE_SIDED_GRADES = ["OK", "Warning", "Warning", "Critical"]
TWO_SIDED_GRADES = [
    "Critical",
    "Warning",
    "Warning",
    "OK",
    "OK",
    "Warning",
    "Warning",
    "Critical",
]
ONE_SECOND_LIFETIME = {
    "add_time": "2026-03-05T12:00:00.000GMT",
    "remove_time": "2026-03-05T12:00:01.000GMT",
}


def make_stage_tables(*tasks: dict, **stage_metrics) -> dict:
    return {
        "stages": [{"stage_id": 0, "status": "COMPLETE", **stage_metrics}],
        "tasks": list(tasks),
    }


def make_heap_tables(executor_id: str, role: str, peak_mb: int) -> dict:
    executor = {
        "executor_id": executor_id,
        "peak_memory_metrics": {"jvm_heap_memory": peak_mb * MB},
    }
    return {
        "executors": [executor],
        "environments": [environment({f"{role}.memory": "100m"})],
    }


def nodes(*nodes: dict, edges=()) -> dict:
    return {"sql_executions": [plan(list(nodes), edges)]}


def cross_join(pairs: int) -> dict:
    scans = [
        node(node_id, "Scan", {graph.OUTPUT_ROWS: count})
        for node_id, count in ((1, pairs), (2, 1))
    ]
    return nodes(node(0, "CartesianProduct"), *scans, edges=[(1, 0), (2, 0)])


def replacement(percent: int) -> dict:
    file_metrics = {
        REPLACE_METRICS["removed_files"]: percent,
        REPLACE_METRICS["total_files"]: 100,
    }
    return nodes(node(0, "ReplaceData", file_metrics))


# Maps each metric to (function that builds a run's tables from a value, test values, expected grades).
BAND_CASES = {
    "task_skew": (
        lambda ms: make_stage_tables(task(100), task(100), task(ms)),
        [199, 200, 500, 501],
        ONE_SIDED_GRADES,
    ),
    "memory_spill": (
        lambda size: make_stage_tables(memory_bytes_spilled=size, input_bytes=1000),
        [0, 1, 100, 101],
        ONE_SIDED_GRADES,
    ),
    "disk_spill": (
        lambda size: make_stage_tables(disk_bytes_spilled=size),
        [0, 1, GB, GB + 1],
        ONE_SIDED_GRADES,
    ),
    "shuffle_ratio": (
        lambda size: make_stage_tables(
            input_bytes=100, shuffle_read_bytes=size - 9, shuffle_write_bytes=9
        ),
        [99, 100, 300, 301],
        ONE_SIDED_GRADES,
    ),
    "partition_size": (
        lambda size: make_stage_tables(shuffle_read_bytes=2 * size, num_tasks=2),
        [
            16 * MB - 1,
            16 * MB,
            64 * MB - 1,
            64 * MB,
            256 * MB,
            256 * MB + 1,
            GB,
            GB + 1,
        ],
        TWO_SIDED_GRADES,
    ),
    "max_partition": (
        lambda size: make_stage_tables(
            task(1, "FAILED", {"output_metrics": {"bytes_written": size}})
        ),
        [2 * GB - 1, 2 * GB, 5 * GB, 5 * GB + 1],
        ONE_SIDED_GRADES,
    ),
    "gc_ratio": (
        lambda ms: {
            "executors": [
                {"executor_id": "1", "total_gc_time": ms, "total_duration": 100}
            ]
        },
        [4, 5, 15, 16],
        ONE_SIDED_GRADES,
    ),
    "memory_per_core": (
        lambda mb: {
            "environments": [
                environment({"executor.memory": str(2 * mb), "executor.cores": "2"})
            ]
        },
        [2047, 2048, 4095, 4096, 8192, 8193, 16384, 16385],
        TWO_SIDED_GRADES,
    ),
    "idle_cores": (
        lambda ms: {
            "executors": [
                {
                    "executor_id": "1",
                    "total_cores": 1,
                    "total_duration": ms,
                    **ONE_SECOND_LIFETIME,
                }
            ]
        },
        [801, 799, 500, 499],
        ONE_SIDED_GRADES,
    ),
    "executor_memory": (
        lambda mb: make_heap_tables("1", "executor", mb),
        [49, 50, 69, 70, 90, 91, 95, 96],
        TWO_SIDED_GRADES,
    ),
    "driver_heap": (
        lambda mb: make_heap_tables("driver", "driver", mb),
        [79, 80, 95, 96],
        ONE_SIDED_GRADES,
    ),
    "file_size": (
        lambda size: nodes(
            node(0, "Scan", {graph.FILES_READ: 2, graph.BYTES_READ: f"{2 * size} B"})
        ),
        [64 * MB + 1, 64 * MB, 3 * MB, 3 * MB - 1],
        ONE_SIDED_GRADES,
    ),
    "broadcast_size": (
        lambda size: nodes(
            node(0, "BroadcastExchange", {graph.DATA_SIZE: f"{size} B"})
        ),
        [256 * MB - 1, 256 * MB, GB, GB + 1],
        ONE_SIDED_GRADES,
    ),
    "cross_join_rows": (
        cross_join,
        [10**9 - 1, 10**9, 10**10, 10**10 + 1],
        ONE_SIDED_GRADES,
    ),
    "filter_length": (
        lambda length: {
            "sql_executions": [
                {"plan_description": f"Filter short\n+- Filter {'x' * length}"}
            ]
        },
        [499, 500, 1000, 1001],
        ONE_SIDED_GRADES,
    ),
    "files_replaced": (replacement, [29, 30, 60, 61], ONE_SIDED_GRADES),
}


@pytest.fixture(scope="module")
def grades(spark) -> dict[tuple[str, str], str]:
    tables = {}
    for metric, (build_tables, values, _) in BAND_CASES.items():
        for value in values:
            for name, records in build_tables(value).items():
                tables.setdefault(name, []).extend(
                    {**record, "app_id": f"{metric} {value}"} for record in records
                )
    data = telemetry(spark, **tables)
    scorecard_dfs = (
        scorecard(data)
        for scorecard in (
            scorecards.of_stages,
            scorecards.of_runs,
            scorecards.of_executions,
        )
    )
    return {
        (app_id, metric): grade
        for df in scorecard_dfs
        for app_id, metric, grade in rows(df, "app_id", "metric", "grade")
    }


def test_cases_cover_all_bands():
    assert list(BAND_CASES) == [
        *scorecards.STAGE_BANDS,
        *scorecards.RUN_BANDS,
        *scorecards.EXECUTION_BANDS,
    ]


@pytest.mark.parametrize("metric", BAND_CASES)
def test_grades_at_band_boundaries(grades, metric):
    _, values, expected = BAND_CASES[metric]
    assert [grades[f"{metric} {value}", metric] for value in values] == expected
