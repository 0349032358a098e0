"""Each rule triggers just beyond its threshold, but not at the threshold or on missing data."""

from dataclasses import replace

import pytest

from runprism.functions.units import GB, MB, TB
from runprism.plans import graph
from runprism.rules import (
    executions,
    profiles,
    resources,
    scorecards,
    stages,
    stragglers,
)
from runprism.rules.thresholds import DEFAULT_THRESHOLDS
from tests.builders import NOON_MS, environment, node, plan, rows, task, telemetry
from tests.comparing import assert_same_rows
from tests.sessions import plan_text


def make_join_plan(name: str, metric: str, *values: int | None) -> dict:
    children = [
        node(node_id, "Exchange", {metric: value})
        for node_id, value in enumerate(values, 1)
    ]
    return plan(
        [node(0, name), *children], [(child["node_id"], 0) for child in children]
    )


def test_task_skew(spark):
    durations = [
        (100, 100, 300),
        (100, 100, 301),
        (100, 100, 1000),
        (100, 100, 1001),
        (0, 0, 9),
    ]
    tasks = [
        task(ms, stage_id=stage_id)
        for stage_id, stage_durations in enumerate(durations)
        for ms in stage_durations
    ]
    data = telemetry(spark, tasks=[*tasks, task(10**6, "FAILED")])
    assert rows(stages.task_skew(data), "stage_id", "level") == [
        (1, "moderate"),
        (2, "moderate"),
        (3, "severe"),
    ]
    assert rows(
        stages.task_skew(data, replace(DEFAULT_THRESHOLDS, skew=10)), "stage_id"
    ) == [3]


def test_straggler_causes_and_hosts(spark):
    def make_task(
        host: str | None, gc_ms: int = 0, bytes_read: int = 10, ms: int = 1000
    ) -> dict:
        return task(
            ms,
            metrics={"jvm_gc_time": gc_ms, "input_metrics": {"bytes_read": bytes_read}},
            host=host,
        )

    baseline_tasks = [make_task("calm", ms=100)] * 8 + [
        make_task("calm", ms=500),
        task(1, "FAILED", host="a"),
        task(1, "FAILED", host="z"),
    ]
    straggler_tasks = [
        make_task("a", gc_ms=900, bytes_read=31),
        make_task("b", gc_ms=201, bytes_read=30),
        make_task("a", gc_ms=200),
        make_task("c"),
        make_task(None),
    ]
    data = telemetry(spark, tasks=straggler_tasks + baseline_tasks)
    assert rows(
        stragglers.with_causes(data), "task_id", "cause", "host_stragglers"
    ) == [
        (0, "data_skew", 2),
        (1, "gc", 1),
        (2, "host", 2),
        (3, "unknown", 1),
        (4, "unknown", None),
    ]
    assert rows(
        stragglers.rank_straggler_hosts(data),
        "row_no",
        "host",
        "straggler_count",
        "failed_count",
    ) == [
        (1, "a", 2, 1),
        (2, "b", 1, 0),
        (3, "c", 1, 0),
        (4, "calm", 0, 0),
    ]


def test_garbage_collection_and_fetch_wait(spark):
    timings = [
        (100, 1000),
        (101, 1000),
        (200, 1000),
        (201, 1000),
        (5, 0),
        (None, 10),
        (10, None),
    ]
    data = telemetry(
        spark,
        stages=[
            {"jvm_gc_time": overhead_ms, "executor_run_time": total_ms}
            for overhead_ms, total_ms in timings
        ],
        executors=[
            {
                "executor_id": str(executor_id),
                "total_gc_time": overhead_ms,
                "total_duration": total_ms,
            }
            for executor_id, (overhead_ms, total_ms) in enumerate(timings)
        ],
        tasks=[
            task(
                1,
                "FAILED",
                {
                    "executor_run_time": total_ms,
                    "shuffle_read_metrics": {"fetch_wait_time": overhead_ms},
                },
                stage_id=stage_id,
            )
            for stage_id, (overhead_ms, total_ms) in enumerate(timings)
        ],
    )
    expected = [(1, "concern"), (2, "concern"), (3, "severe")]
    assert (
        rows(
            stages.compute_gc_distribution(data).filter("gc_p50_ms IS NULL"),
            "stage_id",
            "level",
        )
        == expected
    )
    assert rows(resources.gc_pressure(data), "int(executor_id)", "level") == expected
    assert rows(stages.fetch_wait(data), "stage_id") == [1, 2, 3]


def test_shuffle_heavy(spark):
    volumes = [(10, 10, 10), (10, 11, 10), (0, 1, 0), (0, 0, 0), (1, None, 99)]
    columns = ("input_bytes", "shuffle_read_bytes", "shuffle_write_bytes")
    data = telemetry(
        spark, stages=[dict(zip(columns, volume, strict=True)) for volume in volumes]
    )
    assert rows(stages.shuffle_heavy(data), "stage_id", "shuffle_ratio") == [
        (1, 2.1),
        (2, None),
    ]


def test_spill(spark):
    spills = [(0, 0), (1, None), (None, 1), (None, None)]
    data = telemetry(
        spark,
        stages=[
            {"memory_bytes_spilled": memory, "disk_bytes_spilled": disk}
            for memory, disk in spills
        ],
    )
    assert rows(stages.spill(data), "stage_id", "level") == [
        (1, "pressure"),
        (2, "severe"),
    ]


def test_large_partitions_use_max_io_metric_instead_of_sum(spark):
    at_limit = {
        "input_metrics": {"bytes_read": 5 * GB},
        "output_metrics": {"bytes_written": 5 * GB},
    }
    tied = {
        "shuffle_read_metrics": {
            "local_bytes_read": 3 * GB,
            "remote_bytes_read": 3 * GB,
        },
        "shuffle_write_metrics": {"bytes_written": 6 * GB},
    }
    data = telemetry(
        spark,
        tasks=[
            task(1, metrics=at_limit),
            task(1, "FAILED", tied),
            task(1, metrics=tied),
            task(1),
        ],
    )
    assert rows(stages.large_partitions(data), "large_tasks", "task_id", "flow") == [
        (2, 1, "shuffle_read")
    ]


@pytest.mark.parametrize("limit", [DEFAULT_THRESHOLDS.huge_partition_bytes, GB, 6 * GB])
def test_large_partitions_match_when_using_stored_profiles(spark, limit):
    def make_input_task(size: int | None, **fields) -> dict:
        return task(None, "FAILED", {"input_metrics": {"bytes_read": size}}, **fields)

    tasks = [
        make_input_task(2 * GB),
        *[make_input_task(7 * GB, task_id=9)] * 2,
        make_input_task(7 * GB),
        make_input_task(6 * GB),
        make_input_task(None),
    ]
    data = telemetry(
        spark, tasks=[*tasks, make_input_task(5 * GB, stage_id=1), task(1, stage_id=2)]
    )
    thresholds = replace(DEFAULT_THRESHOLDS, huge_partition_bytes=limit)
    stored = profiles.stored(data, [profiles.stage_profiles])
    assert_same_rows(
        stages.large_partitions(stored, thresholds),
        stages.large_partitions(data, thresholds),
    )
    assert ("Join" in plan_text(stages.large_partitions(stored, thresholds))) == (
        thresholds != DEFAULT_THRESHOLDS
    )


def test_partition_count(spark):
    cases = [
        (512 * MB, 2),
        (512 * MB + 1, 2),
        (128 * MB, 2),
        (128 * MB - 1, 2),
        (1, 1),
        (GB, 0),
    ]
    shuffle_stages = [
        {"status": "COMPLETE", "shuffle_read_bytes": size, "num_tasks": count}
        for size, count in cases
    ]
    data = telemetry(
        spark,
        stages=[
            *shuffle_stages,
            {**shuffle_stages[1], "app_id": "auto"},
            {**shuffle_stages[1], "app_id": "unknown"},
        ],
        environments=[
            {},
            environment({"sql.shuffle.partitions": "auto"}, app_id="auto"),
        ],
    )
    assert rows(
        stages.partition_count(data),
        "stage_id",
        "level",
        "suggested_partitions",
        "configured_partitions",
    ) == [
        (1, "too_few", 5, 200),
        (3, "too_many", 1, 200),
        (6, "too_few", 5, None),
        (7, "too_few", 5, None),
    ]


def test_executor_sizing(spark):
    sizes = {
        "a": ("8g", "2"),
        "b": ("8191", "2"),
        "c": ("16g", "1"),
        "d": ("17G ", "1"),
        "e": ("8g", "0"),
        "f": ("x", "1"),
    }
    environments = [
        environment({"executor.memory": memory, "executor.cores": cores}, app_id=app_id)
        for app_id, (memory, cores) in sizes.items()
    ]
    data = telemetry(
        spark,
        environments=[*environments, environment({"executor.cores": "1"})],
        executors=[
            {"executor_id": executor_id} for executor_id in ("driver", "1", "2")
        ],
    )
    assert rows(
        resources.executor_sizing(data), "app_id", "level", "cluster_memory_bytes"
    ) == [
        ("app", "pressure", 2 * GB),
        ("b", "pressure", 0),
        ("d", "waste", 0),
    ]


def test_serializer(spark):
    serializers = {
        "a": "x.JavaSerializer",
        "b": "JavaSerializer",
        "c": "x.MyJavaSerializer",
        "d": "x.KryoSerializer",
    }
    data = telemetry(
        spark,
        environments=[
            {},
            *(
                environment({"serializer": name}, app_id=app_id)
                for app_id, name in serializers.items()
            ),
        ],
    )
    assert rows(resources.java_serializer(data), "app_id", "is_default") == [
        ("a", False),
        ("app", True),
        ("b", False),
    ]


def test_idle_executors(spark):
    task_counts = {"half": [0, 5], "most": [0, 0, 5, None, None], "unknown": [0]}
    executors = [
        {"app_id": app_id, "executor_id": str(executor_id), "total_tasks": count}
        for app_id, counts in task_counts.items()
        for executor_id, count in enumerate(counts)
    ]
    data = telemetry(
        spark,
        executors=[
            *executors,
            {"app_id": "half", "executor_id": "driver", "total_tasks": 0},
        ],
        environments=[
            environment({"dynamicAllocation.enabled": " TRUE"}, app_id="most")
        ],
    )
    assert rows(resources.idle_executors(data), "app_id", "dynamic_allocation") == [
        ("most", True),
        ("unknown", None),
    ]


def test_cores_are_allocated_until_executor_removal_or_last_update(spark):
    base_executor = {
        "add_time": "2026-03-05T12:00:00.000GMT",
        "total_cores": 2,
        "total_duration": 1000,
    }
    data = telemetry(
        spark,
        applications=[
            {"attempts": [{"end_time_epoch": -1, "last_updated_epoch": NOON_MS + 4000}]}
        ],
        executors=[
            {**base_executor, "executor_id": "1"},
            {
                **base_executor,
                "executor_id": "2",
                "remove_time": "2026-03-05T12:00:01.000GMT",
            },
            {**base_executor, "executor_id": "3", "add_time": "soon"},
            {**base_executor, "executor_id": "1", "app_id": "unlisted"},
        ],
    )
    assert rows(
        resources.wasted_cores(data), "core_ms", "busy_ms", "idle_rate", "allocation"
    ) == [(10_000, 2000, 0.8, "static")]


def test_heap_sizes(spark):
    peaks = [0, 699, 700, 950, 951]
    data = telemetry(
        spark,
        executors=[
            {
                "app_id": str(peak),
                "executor_id": executor_id,
                "peak_memory_metrics": {"jvm_heap_memory": peak},
            }
            for peak in peaks
            for executor_id in ("driver", "1")
        ],
        environments=[
            environment(
                {"executor.memory": "1000b", "driver.memory": "1000b"}, app_id=str(peak)
            )
            for peak in peaks
        ],
    )
    assert rows(
        resources.executor_memory(data), "peak_bytes", "level", "suggested_bytes"
    ) == [
        (699, "over_provisioned", pytest.approx(838.8)),
        (951, "under_provisioned", 1200),
    ]
    assert rows(resources.driver_memory(data), "peak_bytes") == [951]
    grades_df = scorecards.of_runs(data).filter("metric = 'executor_memory'")
    assert rows(grades_df, "measure", "grade") == [
        (0.699, "Warning"),
        (0.7, "OK"),
        (0.95, "Warning"),
        (0.951, "Critical"),
    ]


def test_adaptive_opportunities(spark):
    cases = [(101, 101 * 16 * MB - 1), (101, 101 * 16 * MB), (100, 1), (500, 0)]
    data = telemetry(
        spark,
        environments=[
            environment({"sql.adaptive.enabled": "False"}),
            {"app_id": "default"},
        ],
        sql_executions=[
            make_join_plan("SortMergeJoin", graph.DATA_SIZE, *sizes)
            for sizes in [(1, 2), (1, None), (10 * MB, GB)]
        ],
        stages=[
            {"status": "COMPLETE", "num_tasks": count, "shuffle_read_bytes": size}
            for count, size in cases
        ],
    )
    assert rows(resources.adaptive_opportunities(data), "reason", "case_count") == [
        ("disabled", 1),
        ("small_join_side", 2),
        ("small_partitions", 1),
    ]


def test_small_files(spark):
    def make_file_metrics(count: int, size: int | None, partitions: int) -> dict:
        read_metrics = {graph.FILES_READ: count, graph.BYTES_READ: size}
        return {
            **read_metrics,
            graph.FILES_WRITTEN: count,
            graph.BYTES_WRITTEN: size,
            graph.PARTITIONS_WRITTEN: partitions,
        }

    cases = [
        (100, 1, 0),
        (101, 303 * MB, 0),
        (101, 303 * MB - 1, 0),
        (200, 0, 8),
        (200, None, 0),
        (0, 0, 0),
    ]
    data = telemetry(
        spark,
        sql_executions=[
            plan(
                [
                    node(node_id, "Scan", make_file_metrics(*case))
                    for node_id, case in enumerate(cases)
                ]
            )
        ],
    )
    assert rows(executions.small_files_read(data), "node_id") == [2, 3]
    assert rows(
        executions.small_files_written(data),
        "node_id",
        "files_per_partition",
        "remedy",
        "suggested_files",
    ) == [
        (2, None, "repartition_to_count", 3),
        (3, 25, "repartition_by_key", 1),
    ]


def test_large_broadcasts(spark):
    exchanges = [
        ("BroadcastExchange", "1.0 GiB"),
        ("ColumnarBroadcastExchange", "1.1 GiB"),
        ("Exchange", "9.0 GiB"),
    ]
    nodes = [
        node(node_id, name, {graph.DATA_SIZE: size})
        for node_id, (name, size) in enumerate(exchanges)
    ]
    assert rows(
        executions.large_broadcasts(telemetry(spark, sql_executions=[plan(nodes)])),
        "node_id",
    ) == [1]


def test_broadcast_tiers(spark):
    eligible_sizes = [
        (10 * MB - 1, MB),
        (10 * GB + 1, 10 * MB),
        (100 * MB, 301 * GB),
        (GB, TB + 1),
    ]
    ineligible_sizes = [(10 * MB, 10 * GB), (5 * GB, 9 * TB), (1, None), (1, 2, 3)]
    joins = [
        make_join_plan("SortMergeJoin", graph.DATA_SIZE, *sizes)
        for sizes in eligible_sizes + ineligible_sizes
    ]
    findings_df = executions.broadcast_candidates(
        telemetry(spark, sql_executions=joins)
    )
    assert rows(findings_df, "execution_id", "tier") == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_cross_join_row_count_does_not_overflow_int64(spark):
    joins = [
        make_join_plan("CartesianProduct", graph.OUTPUT_ROWS, *counts)
        for counts in [(10**5, 10**5), (2**40, 2**41)]
    ]
    findings_df = executions.large_cross_joins(telemetry(spark, sql_executions=joins))
    assert rows(findings_df, "left_rows", "scanned_rows") == [(2**40, 2.0**81)]


def test_long_filters_count_distinct_conditions_in_final_plan(spark):
    long_filter = f"   +- *(1) Filter {'🙂' * 1001}"
    descriptions = [
        f"Filter {'🙂' * 1000}",
        f"{long_filter}\n{long_filter}\nFiltered {'x' * 2000}",
        f"== Final Plan ==\n== Initial Plan ==\n{long_filter}",
    ]
    data = telemetry(
        spark,
        sql_executions=[
            {"plan_description": description} for description in descriptions
        ],
    )
    assert rows(
        executions.long_filters(data), "execution_id", "long_conditions", "max_chars"
    ) == [(1, 1, 1001)]


def test_full_scans_and_missing_statistics(spark):
    def make_scan(name: str, data_filter: str = "", partition_filter: str = "") -> dict:
        filters = f"DataFilters: [{data_filter}], Location: [day#1], PartitionFilters: [{partition_filter}]"
        return {
            "plan_description": f"+- FileScan parquet {name}[day#1] Batched: true, {filters}"
        }

    scans = [
        make_scan("t", partition_filter="(DAY#1 = 3)"),
        make_scan("t", "(birthday#2 = day)"),
        make_scan("T"),
        make_scan(""),
        make_scan("u"),
    ]
    layouts = [
        {
            "table_name": "t",
            "partition_columns": ["Day", None],
            "zorder_columns": [],
            "has_statistics": False,
        },
        {"table_name": "u", "clustering_columns": [None]},
    ]
    data = telemetry(spark, sql_executions=scans, table_layouts=layouts)
    assert rows(executions.full_scans(data), "execution_id", "layout_kind") == [
        (1, "partition")
    ]
    assert rows(
        executions.missing_statistics(data), "table_name", "execution_count"
    ) == [("t", 2)]


def test_table_replacements(spark):
    commits = [
        (30, 100, 1, 100),
        (31, 100, 29, 100),
        (60, 100, 30, 100),
        (61, 100, 1, 0),
        (5, 0, 1, 100),
    ]
    nodes = [
        node(
            node_id,
            "ReplaceData",
            dict(zip(profiles.REPLACE_METRICS.values(), counts, strict=True)),
        )
        for node_id, counts in enumerate(commits)
    ]
    findings_df = executions.wasteful_replacements(
        telemetry(spark, sql_executions=[plan(nodes)])
    )
    assert rows(findings_df, "node_id", "inefficient", "bulk") == [
        (1, True, False),
        (3, False, True),
    ]


def test_fallbacks_are_reported_only_for_accelerated_runs(spark):
    names = [
        "Sort",
        "Window ",
        "VeloxColumnarToRow",
        "WholeStageCodegen (1)",
        "AQEShuffleRead",
        None,
    ]
    jvm_nodes = [node(node_id, name) for node_id, name in enumerate(names)]
    data = telemetry(
        spark,
        sql_executions=[
            plan(jvm_nodes),
            plan([node(0, "SortExecTransformer")]),
            plan(jvm_nodes, app_id="b"),
        ],
    )
    assert rows(executions.offload_fallbacks(data), "node_name", "expected_native") == [
        ("Sort", "SortExecTransformer"),
        ("Window ", None),
    ]


def test_memory_spill_is_graded_relative_to_input_size(spark):
    spills = [(0, 0), (10, 100), (11, 100), (1, 0), (1, None)]
    records = [
        {"status": "COMPLETE", "memory_bytes_spilled": spilled, "input_bytes": read}
        for spilled, read in spills
    ]
    grades_df = scorecards.of_stages(telemetry(spark, stages=records))
    assert rows(grades_df, "stage_id", "grade") == [
        (0, "OK"),
        (1, "Warning"),
        (2, "Critical"),
        (3, "Critical"),
    ]
