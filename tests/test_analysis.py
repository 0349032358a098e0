from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from runprism import Telemetry
from runprism.analysis import (
    applications,
    links,
    queries,
    settings,
    stages,
    summaries,
    tasks,
)
from runprism.functions.units import HOUR, MB
from runprism.listings import runs, work
from runprism.telemetry import LATEST
from tests.builders import (
    NOON_MS,
    environment,
    minutes_after_noon,
    rows,
    task,
    telemetry,
)


def test_deduplicates_to_latest_record_and_defaults_attempt_id_to_empty(spark):
    latest = {"job_id": 1, "status": "SUCCEEDED", "fetched_at": minutes_after_noon(5)}
    snapshots = [
        latest,
        {"job_id": 1, "attempt_id": "", "status": "RUNNING", "job_name": "old"},
        latest,
    ]
    jobs_df = telemetry(spark, jobs=[*snapshots, {"job_id": 1, "attempt_id": "2"}]).jobs
    assert rows(jobs_df, "attempt_id", "status", "job_name") == [
        ("", "SUCCEEDED", None),
        ("2", None, None),
    ]


def test_ignores_null_and_duplicate_attempts(spark):
    attempts = [
        None,
        {"attempt_id": "2", "completed": False},
        {"attempt_id": "2"},
        {},
        {"attempt_id": ""},
    ]
    data = telemetry(
        spark, applications=[{"app_id": "a", "attempts": attempts}, {"app_id": "b"}]
    )
    assert rows(data.attempts, "list_position", "attempt_id") == [(1, "2"), (2, "")]
    assert rows(
        runs.applications(data), "app_id", "status_label", "started", "attempt_count"
    ) == [
        ("a", "▶ RUNNING", "N/A", 2),
        ("b", "✓ COMPLETED", "N/A", 0),
    ]
    assert rows(runs.attempts(data.only("a"), attempt_id=""), "list_position") == [2]


def test_filters_telemetry_by_attempt(spark):
    data = telemetry(
        spark,
        applications=[
            {"attempts": [{"attempt_id": "2"}, {"attempt_id": "1"}]},
            {"app_id": "local"},
        ],
        jobs=[
            {"attempt_id": "1"},
            {"attempt_id": "2"},
            {"app_id": "local"},
            {"app_id": "unlisted"},
        ],
    )
    assert rows(data.only("app", "1").jobs, "job_id") == [0]
    assert rows(data.only("local", "").jobs, "job_id") == [2]
    assert rows(data.only(None, LATEST).jobs, "job_id") == [1, 2]


def test_search_bounds_are_optional_and_inclusive(spark):
    completed = {
        "attempt_id": "1",
        "start_time_epoch": NOON_MS,
        "end_time_epoch": NOON_MS + 12 * HOUR,
    }
    running = {
        "attempt_id": "2",
        "start_time_epoch": NOON_MS + 1,
        "end_time_epoch": -1,
        "completed": False,
    }
    attempts_by_app = {
        "done": [completed],
        "live": [running],
        "retry": [running, completed],
        "bare": None,
    }
    data = telemetry(
        spark,
        applications=[
            {"app_id": key, "attempts": value} for key, value in attempts_by_app.items()
        ],
    )

    def search_app_ids(**filters) -> list[str]:
        return rows(applications.search(data, **filters), "app_id")

    assert search_app_ids() == ["bare", "done", "live", "retry"]
    assert search_app_ids(status="Running") == ["live", "retry"]
    assert search_app_ids(max_start="2026-03-05T12:00:00.000GMT") == ["done", "retry"]
    assert search_app_ids(max_end="2026-03-06") == ["done", "retry"]
    assert search_app_ids(status="completed", min_end="2026-03-06T00:00:00.001") == []
    with pytest.raises(ValueError, match="unknown status"):
        search_app_ids(status="failed")


def test_workload_labels(spark):
    data = telemetry(
        spark,
        applications=[{}],
        jobs=[
            {"status": status, "num_tasks": 4}
            for status in ("FAILED", "SUCCEEDED", None, "SUCCEEDED")
        ],
        stages=[{"status": "ACTIVE"}],
    )
    assert rows(
        summaries.summarize_applications(data),
        "jobs_label",
        "stages_label",
        "sql_label",
        "total_tasks",
        "master",
    ) == [("4 (2 succeeded, 1 failed, 1 unknown)", "1", "0", 16, "N/A")]


def test_duplicate_property_keys_use_last_valid_pair(spark):
    pairs = [
        ["spark.serializer", "a.First"],
        ["spark.serializer", "b.Last"],
        ["spark.serializer"],
        [None, "x"],
        None,
        [],
    ]
    data = telemetry(
        spark,
        environments=[
            {
                "spark_properties": pairs,
                "hadoop_properties": [["Key", ""], ["key", "1"]],
            }
        ],
    )
    assert rows(
        summaries.summarize_resources(data),
        "serializer",
        "shuffle_partitions",
        "total_executors",
    ) == [("Last", "200", 0)]
    assert rows(
        settings.get_properties(data, ["spark", "Hadoop"]),
        "property_key",
        "property_value",
    ) == [
        ("Key", ""),
        ("key", "1"),
        ("spark.serializer", "b.Last"),
    ]
    with pytest.raises(ValueError, match="unknown section"):
        runs.environments(data, ["yarn"])


def test_listed_values_are_truncated_by_code_point(spark):
    data = telemetry(spark, environments=[environment({"note": "🙂" * 81})])
    assert rows(runs.environments(data, ["spark"]), "value_text") == ["🙂" * 80]


def test_executions_join_only_jobs_from_same_run(spark):
    execution = {
        "success_job_ids": [1, 2],
        "failed_job_ids": [2, 3, None],
        "running_job_ids": [9],
    }
    jobs = [
        {"job_id": 2},
        {"job_id": 8},
        {"job_id": 3, "stage_ids": [0, 0]},
        {"job_id": 1, "attempt_id": "2"},
    ]
    data = telemetry(
        spark,
        sql_executions=[execution, {}, {"failed_job_ids": [7]}],
        jobs=jobs,
        stages=[{}],
    )
    assert rows(links.job_ids(data.sql_executions), "job_ids") == [
        [],
        [1, 2, 3, 9],
        [7],
    ]
    assert rows(
        links.join_execution_jobs(data.sql_executions, data.jobs), "job_id"
    ) == [2, 3]
    coverage_df = links.compute_link_coverage(data).filter(
        "kind = 'sql' OR parent_id = 3"
    )
    assert rows(coverage_df, "parent_id", "missing_ids", "coverage") == [
        (0, [1, 9], "partial"),
        (1, [], "none_referenced"),
        (2, [7], "none_found"),
        (3, [], "complete"),
    ]


def test_stage_shared_by_two_jobs_counts_once_per_execution(spark):
    data = telemetry(
        spark,
        sql_executions=[{"success_job_ids": [0, 1]}, {}],
        jobs=[{"stage_ids": [0]}, {"stage_ids": [1, 0, 2, 77]}],
        stages=[
            {"status": status, "executor_run_time": ms}
            for status, ms in [("COMPLETE", 5)] * 2 + [("FAILED", 90)]
        ],
    )
    totals_df = stages.aggregate_execution_metrics(data, data.sql_executions)
    assert rows(
        totals_df,
        "execution_id",
        "job_count",
        "stage_count",
        "run_ms",
        "slowest.stage_id",
    ) == [
        (0, 2, 3, 100, 0),
        (1, 0, 0, 0, None),
    ]


def test_failed_stages_include_all_tasks_and_first_error(spark):
    data = telemetry(
        spark,
        stages=[
            {"status": "FAILED"},
            {"status": "FAILED"},
            {"stage_id": 0, "stage_attempt_id": 1},
        ],
        tasks=[
            task(1, "KILLED", error_message="killed"),
            task(None, "FAILED"),
            task(3, "FAILED", error_message="first"),
            task(4, "FAILED", error_message="second"),
        ],
    )
    assert rows(
        stages.get_stages_with_tasks(data, "failed"),
        "stage_id",
        "task_list.duration",
        "first_error",
        "retried",
    ) == [
        (0, [1, None, 3, 4], "first", True),
        (1, [], None, False),
    ]


def test_time_breakdown_breaks_ties_by_stage_id_and_handles_zero_run_time(spark):
    run_times = {9000: 0, 3: 0, 2: 30, 1: 10}
    timed_tasks = [
        task(1, metrics={"executor_run_time": ms, "jvm_gc_time": 20}, stage_id=key)
        for key, ms in run_times.items()
    ]
    breakdown_df = stages.compute_time_breakdown(
        telemetry(spark, tasks=[*timed_tasks, task(1, app_id="idle")])
    )
    assert rows(
        breakdown_df, "app_id", "row_no", "stage_id", "run_share", "other_ms"
    ) == [
        ("app", 1, 2, 0.75, 10),
        ("app", 2, 1, 0.25, 0),
        ("app", 3, 3, 0, 0),
        ("app", 4, 9000, 0, 0),
        ("idle", 1, 0, None, 0),
    ]


def test_task_quantiles_are_configurable_and_not_interpolated(spark):
    tasks_df = telemetry(
        spark, tasks=[*map(task, range(1, 21)), task(999, "FAILED"), task(None)]
    ).tasks
    default_df = tasks.unpivot_metrics(tasks.compute_metric_distributions(tasks_df))
    assert rows(
        default_df, "metric", "value_count", "p5", "p25", "p50", "p75", "p95"
    ) == [("duration", 20, 2, 6, 11, 16, 20)]
    custom_df = tasks.unpivot_metrics(
        tasks.compute_metric_distributions(tasks_df, [0.999, 0, 0.99])
    )
    assert rows(custom_df, "p0", "p99", "p99_9") == [(1, 20, 20)]


def test_task_summaries_omit_io_metrics_with_zero_bytes(spark):
    metrics = {
        "input_metrics": {"bytes_read": 0, "records_read": 7},
        "shuffle_read_metrics": {"remote_bytes_read": 2048, "records_read": 3},
        "disk_bytes_spilled": 0,
    }
    summary_df = work.format_task_summaries(
        telemetry(spark, tasks=[task(None, metrics=metrics)]).tasks
    )
    assert rows(summary_df, "metric", "p50") == [
        ("disk_bytes_spilled", "0 B"),
        ("shuffle_read_bytes", "2.0 KB"),
        ("shuffle_read_records", "3"),
    ]


def test_approximate_quantile_rank_error_is_within_one_percent(spark, sample):
    durations = defaultdict(list)
    for *run_key, duration in rows(
        Telemetry.read(spark, sample).tasks.filter(tasks.IS_MEASURED),
        "app_id",
        "attempt_id",
        "duration",
    ):
        durations[tuple(run_key)].append(duration)
    result = queries.approx_run_task_quantiles(spark, sample).collect()
    assert len(result) == len(durations)
    for app_id, attempt_id, count, max_duration, *quantiles in result:
        values = durations[app_id, attempt_id]
        assert (count, max_duration, quantiles) == (
            len(values),
            values[-1],
            sorted(quantiles),
        )
        for level, value in zip(tasks.DEFAULT_QUANTILES, quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * count <= max_rank + tolerance
            )


def test_duration_regression_recovers_coefficients_and_skips_degenerate_stages(spark):
    def make_tasks(stage_id: int, points: list[tuple[int, int]]) -> list[dict]:
        return [
            task(
                ms,
                metrics={"input_metrics": {"bytes_read": mb * MB}},
                stage_id=stage_id,
            )
            for mb, ms in points
        ]

    linear_points = [(10**6 + mb, 40 + 3 * (10**6 + mb)) for mb in range(10)]
    degenerate_tasks = (
        make_tasks(1, linear_points[:9])
        + make_tasks(2, [(5, ms) for ms in range(10)])
        + make_tasks(3, [(mb, 5) for mb in range(10)])
    )
    fits_df = tasks.fit_duration_by_size(
        telemetry(spark, tasks=make_tasks(0, linear_points) + degenerate_tasks).tasks
    )
    assert rows(fits_df, "stage_id", "ms_per_mb", "intercept_ms", "r_squared") == [
        pytest.approx((0, 3, 40, 1), abs=1e-3)
    ]


def test_listing_filters(spark):
    data = telemetry(
        spark,
        jobs=[
            {
                "status": "FAILED",
                "job_name": "",
                "description": "why",
                "stage_ids": [3, None, 1],
            },
            {},
        ],
        stages=[{"status": "ACTIVE"}, {"status": "COMPLETE", "jvm_gc_time": 1500}],
        executors=[{"executor_id": "1", "is_active": True}, {"executor_id": "2"}],
    )
    assert rows(
        work.jobs(data, status="failed"), "title", "stage_list", "tasks_text"
    ) == [("why", "3, 1", "0/0")]
    assert rows(
        work.jobs(data, status="Unknown", detail=True), "job_id", "stage_states"
    ) == [(1, "0/0/0/0")]
    assert rows(work.jobs(data, job_id=5), "job_id") == []
    assert rows(work.stages(data, status="active"), "status_label") == ["● ACTIVE"]
    assert rows(
        work.stages(data, stage_id=1, stage_attempt_id=0, detail=True), "gc_text"
    ) == ["1.5s"]
    assert rows(
        runs.executors(data, active_only=True), "executor_id", "memory_text"
    ) == [("1", "N/A/N/A")]
    for listing in (work.jobs, work.stages):
        with pytest.raises(ValueError, match="unknown status"):
            listing(data, status="skipped")


def test_task_pagination(spark):
    tasks_df = telemetry(
        spark,
        tasks=[task(1, metrics={"executor_run_time": ms}) for ms in (5, None, 9, 5)],
    ).tasks
    for order, expected in {
        "-runtime": [2, 0, 3, 1],
        "runtime": [0, 3, 2, 1],
        "ID": [0, 1, 2, 3],
    }.items():
        page_df = work.paginate_tasks(tasks_df, order, offset=1, page_length=2)
        assert rows(page_df, "row_no", "task_id") == [
            (2, expected[1]),
            (3, expected[2]),
        ]
    with pytest.raises(ValueError, match="unknown order"):
        work.paginate_tasks(tasks_df, "duration")
    with pytest.raises(ValueError, match="offset"):
        work.paginate_tasks(tasks_df, offset=-1)


def test_sql_execution_pagination(spark):
    data = telemetry(
        spark, sql_executions=[{"execution_id": 1000 * i} for i in range(45)]
    )
    assert rows(
        work.sql_executions(data).groupBy("page_no").count(), "page_no", "count"
    ) == [(1, 20), (2, 20), (3, 5)]
    assert rows(
        work.sql_executions(data, offset=40, page_length=2), "execution_id"
    ) == [40_000, 41_000]
    execution_df = work.sql_executions(
        data, execution_id=20_000, plan_graph=True, plan_text=True
    )
    assert rows(
        execution_df, "page_no", "failed_jobs", "nodes", "plan_description"
    ) == [(2, "None", None, None)]


def test_search_without_filters_returns_all_applications(spark, sample):
    assert (
        queries.find_applications(spark, sample).count()
        == Telemetry.read(spark, sample).applications.count()
    )


def test_recent_applications_break_start_time_ties_by_id(spark):
    start_times = {"c": 9, "b": 9, "a": 1, "d": 10, "undated": None}
    records = [
        {"app_id": app_id, "attempts": [{"start_time_epoch": start}]}
        for app_id, start in start_times.items()
    ]
    recent_df = applications.get_recent_applications(
        telemetry(spark, applications=records), count=2
    )
    assert rows(recent_df, "row_no", "app_id") == [(1, "d"), (2, "b")]


def test_executor_load_excludes_driver_and_breaks_ties_by_id(spark):
    loads = [
        ("driver", 900, True),
        ("2", 60, False),
        ("10", 60, True),
        ("3", None, None),
    ]
    executors = [
        {"executor_id": key, "total_duration": ms, "is_active": active}
        for key, ms, active in loads
    ]
    load_df = summaries.summarize_executor_load(
        telemetry(spark, executors=[*executors, {"app_id": "idle", "executor_id": "1"}])
    )
    assert rows(
        load_df,
        "added_count",
        "removed_count",
        "busiest_executor_id",
        "mean_ms",
        "load_skew",
    ) == [
        (1, 0, "1", 0, None),
        (3, 1, "10", 40, 1.5),
    ]


def test_slowest_stage_is_first_completed_stage_with_max_run_time(spark):
    run_times = [
        ("FAILED", 9000),
        ("COMPLETE", None),
        ("COMPLETE", 2500),
        ("COMPLETE", 2500),
    ]
    records = [
        {"status": status, "executor_run_time": ms, "input_bytes": 3 * MB}
        for status, ms in run_times
    ]
    slowest_df = stages.slowest(telemetry(spark, stages=records))
    assert rows(
        slowest_df, "stage_id", "stage_name", "executor_seconds", "input_mb"
    ) == [(2, "N/A", 2.5, 3)]


def test_failures_are_counted_by_partition_and_by_host(spark):
    task_specs = [
        ("FAILED", 0, "a"),
        ("FAILED", 0, "b"),
        ("SUCCESS", 1, "a"),
        ("KILLED", 2, "A"),
        ("FAILED", None, None),
    ]
    stage_tasks = [
        task(1, status, task_index=index, host=host)
        for status, index, host in task_specs
    ]
    data = telemetry(
        spark,
        stages=[{"status": "FAILED"}, {}],
        tasks=[*stage_tasks, {**stage_tasks[0], "stage_id": 1}],
    )
    result = rows(
        stages.get_failed_stage_tasks(data), "row_no", "index_failures", "host_failures"
    )
    assert result == [(1, 2, 1), (2, 2, 1), (3, 0, 1), (4, 0, 0), (5, None, None)]
