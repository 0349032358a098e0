"""Stage-level timing and failure analysis for runs and SQL executions."""

from pyspark.sql import DataFrame

from runprism.analysis import links
from runprism.analysis.tasks import compute_duration_spread
from runprism.functions.columns import named_exprs, sum_or_zero, with_columns
from runprism.functions.units import MB
from runprism.operators.fence import optimizer_barrier
from runprism.operators.filters import filter_by_values, validate_choice
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import log_bucket, number_rows, top_rows
from runprism.store.folders import materialize
from runprism.tables import EXECUTION_KEY, RUN_KEY, STAGE_KEY, TASK_KEY
from runprism.telemetry import Telemetry

STAGE_STATUSES = ("ACTIVE", "COMPLETE", "PENDING", "FAILED")

SLOWEST_FIRST = "-coalesce(executor_run_time, 0), stage_id, stage_attempt_id"

_IDS_PER_BUCKET = 4096
_TASK_BUCKET = f"task_id DIV {_IDS_PER_BUCKET}"


def slowest(telemetry: Telemetry, count: int = 1) -> DataFrame:
    """Return the top `count` completed stage attempts per run by executor run time."""
    return top_rows(
        telemetry.stages.filter("status = 'COMPLETE'"), RUN_KEY, SLOWEST_FIRST, count
    ).select(
        *STAGE_KEY,
        *named_exprs(
            stage_name="coalesce(left(stage_name, 80), 'N/A')",
            executor_seconds="coalesce(executor_run_time, 0) / 1000",
            complete_tasks="coalesce(num_complete_tasks, 0L)",
            input_mb=f"coalesce(input_bytes, 0) / {MB}",
            shuffle_read_mb=f"coalesce(shuffle_read_bytes, 0) / {MB}",
            shuffle_write_mb=f"coalesce(shuffle_write_bytes, 0) / {MB}",
        ),
    )


def get_stages_with_tasks(
    telemetry: Telemetry,
    status: str | None = None,
    stage_id: int | None = None,
    stage_attempt_id: int | None = None,
) -> DataFrame:
    """Return matching stage attempts with an array of their tasks, their first error and whether they were retried.

    Tasks are sorted in id buckets, but each row still holds four small fields per task, so row size grows with the
    stage. `get_failed_stage_tasks` does not have this limitation.
    """
    stages = telemetry.stages
    selected_stages = filter_by_values(
        stages,
        status=validate_choice(status, STAGE_STATUSES, "status"),
        stage_id=stage_id,
        stage_attempt_id=stage_attempt_id,
    )
    sorted_tasks_expr = (
        "sort_array(collect_list(struct(task_id, status, executor_id, duration)))"
    )
    first_error_expr = "min(struct(task_id, error_message)) FILTER (WHERE status = 'FAILED' AND error_message IS NOT NULL)"
    tasks_by_stage = (
        telemetry.tasks_of(selected_stages)
        .groupBy(*STAGE_KEY, *named_exprs(band=_TASK_BUCKET))
        .agg(*named_exprs(tasks=sorted_tasks_expr, error=first_error_expr))
        .groupBy(*STAGE_KEY)
        .agg(
            *named_exprs(
                task_list="flatten(sort_array(collect_list(struct(band, tasks))).tasks)",
                first_error="min(error).error_message",
            )
        )
    )
    last_attempts = stages.groupBy(*RUN_KEY, "stage_id").agg(
        *named_exprs(last_attempt_id="max(stage_attempt_id)")
    )
    return (
        skew_safe_join(selected_stages, last_attempts, [*RUN_KEY, "stage_id"])
        .join(tasks_by_stage, list(STAGE_KEY), "left")
        .select(
            *STAGE_KEY,
            "stage_name",
            "num_tasks",
            *named_exprs(task_list="coalesce(task_list, array())"),
            "first_error",
            *named_exprs(retried="last_attempt_id > stage_attempt_id"),
        )
    )


def get_failed_stage_tasks(telemetry: Telemetry) -> DataFrame:
    """Return all tasks of each failed stage attempt, with that attempt's failure counts per partition and per host."""
    columns = [
        "task_index",
        "status",
        "executor_id",
        "host",
        "duration AS duration_ms",
        "error_message",
    ]
    tasks = materialize(
        telemetry.tasks_of(telemetry.stages.filter("status = 'FAILED'")).selectExpr(
            *TASK_KEY, *columns
        )
    )
    result = number_rows(tasks, STAGE_KEY, "task_id", _TASK_BUCKET).select(
        *TASK_KEY, "row_no", *tasks.drop(*TASK_KEY).columns
    )
    for count_col, group_col in (
        ("index_failures", "task_index"),
        ("host_failures", "host"),
    ):
        failure_counts = (
            tasks.filter("status = 'FAILED'")
            .groupBy(*STAGE_KEY, group_col)
            .agg(*named_exprs(**{count_col: "count(*)"}))
        )
        joined = skew_safe_join(result, failure_counts, [*STAGE_KEY, group_col], "left")
        result = with_columns(
            joined,
            **{count_col: f"IF({group_col} IS NULL, NULL, coalesce({count_col}, 0))"},
        )
    return result


def compute_time_breakdown(telemetry: Telemetry) -> DataFrame:
    """Compute each stage attempt's share of its run's executor time, split into GC, fetch wait and other time."""
    agg_exprs = named_exprs(
        run_ms=sum_or_zero("executor_run_time"),
        gc_ms=sum_or_zero("jvm_gc_time"),
        fetch_wait_ms=sum_or_zero("fetch_wait_time"),
    )
    stage_times = optimizer_barrier(telemetry.tasks.groupBy(*STAGE_KEY).agg(*agg_exprs))
    run_totals = stage_times.groupBy(*RUN_KEY).agg(
        *named_exprs(run_total_ms="sum(run_ms)")
    )
    bucket_expr = f"struct({log_bucket('-run_ms')}, IF(run_ms = 0, stage_id DIV {_IDS_PER_BUCKET}, 0))"
    ranked = number_rows(
        stage_times, RUN_KEY, "run_ms DESC, stage_id, stage_attempt_id", bucket_expr
    )
    return skew_safe_join(ranked, run_totals, RUN_KEY).select(
        *stage_times.columns,
        *named_exprs(
            other_ms="greatest(run_ms - gc_ms - fetch_wait_ms, 0)",
            run_share="try_divide(run_ms, run_total_ms)",
        ),
        "row_no",
    )


def aggregate_execution_metrics(
    telemetry: Telemetry, executions: DataFrame, execution_jobs: DataFrame | None = None
) -> DataFrame:
    """Aggregate stage metrics for each of `executions` and identify its slowest stage.

    `slowest` is a struct with the ids and metrics of the slowest completed stage attempt, or null if there is none.
    Pass `execution_jobs` to reuse an existing `links.join_execution_jobs` result for these executions.
    """
    if execution_jobs is None:
        execution_jobs = links.join_execution_jobs(executions, telemetry.jobs)
    jobs = optimizer_barrier(
        execution_jobs.select(*EXECUTION_KEY, "job_id", "stage_ids")
    )
    combined = (
        links.join_job_stages(jobs, telemetry.stages, owner="execution_id")
        .unionByName(jobs.drop("stage_ids"), allowMissingColumns=True)
        .unionByName(executions.select(*EXECUTION_KEY), allowMissingColumns=True)
    )
    return combined.groupBy(*EXECUTION_KEY).agg(
        *named_exprs(
            job_count="count(job_id)",
            stage_count="count(stage_id)",
            failed_stages="count_if(status = 'FAILED')",
            run_ms=sum_or_zero("executor_run_time"),
            gc_ms=sum_or_zero("jvm_gc_time"),
            input_bytes=sum_or_zero("input_bytes"),
            shuffle_bytes=f"{sum_or_zero('shuffle_read_bytes')} + {sum_or_zero('shuffle_write_bytes')}",
            disk_spill_bytes=sum_or_zero("disk_bytes_spilled"),
            slowest=f"""min(struct({SLOWEST_FIRST}, executor_run_time, jvm_gc_time, shuffle_read_bytes,
                                   shuffle_write_bytes)) FILTER (WHERE status = 'COMPLETE')""",
        )
    )


def with_slowest_spread(
    execution_metrics: DataFrame, telemetry: Telemetry
) -> DataFrame:
    """Add each slowest stage attempt's ids and task duration spread to the output of `aggregate_execution_metrics`.

    The slowest stages are materialized first, so that only their tasks are shuffled.
    """
    with_stage_ids = materialize(
        execution_metrics.select("*", "slowest.stage_id", "slowest.stage_attempt_id")
    )
    return skew_safe_join(
        with_stage_ids,
        compute_duration_spread(
            telemetry.tasks_of(with_stage_ids), telemetry.task_polls
        ),
        STAGE_KEY,
        "left",
    )
