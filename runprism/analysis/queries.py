"""Entry points that run the analyses on a folder of telemetry tables, for all applications or for `app_id`.

Pass `attempt_id` to filter to one attempt, or set it to `latest` for each application's latest attempt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runprism.analysis import (
    applications,
    failures,
    links,
    settings,
    stages,
    summaries,
    tasks,
)
from runprism.analysis.applications import TimeLike
from runprism.operators.filters import filter_by_values
from runprism.tables import EXECUTION_KEY, JOB, RUN_KEY
from runprism.telemetry import Telemetry


def find_applications(
    spark: SparkSession,
    folder: str,
    status: str | None = None,
    min_start: TimeLike | None = None,
    max_start: TimeLike | None = None,
    min_end: TimeLike | None = None,
    max_end: TimeLike | None = None,
) -> DataFrame:
    """Search applications by status, start time and end time. Return all of them if no filter is given."""
    return applications.search(
        Telemetry.read(spark, folder), status, min_start, max_start, min_end, max_end
    )


def recent_applications(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """List the most recently started completed applications, as candidates for diagnosis or comparison."""
    return applications.get_recent_applications(Telemetry.read(spark, folder), count)


def application_attempts(
    spark: SparkSession, folder: str, app_id: str | None = None
) -> DataFrame:
    """List each application with an array of its attempts, latest first."""
    return applications.get_applications_with_attempts(
        Telemetry.read(spark, folder, app_id)
    )


def application_summary(
    spark: SparkSession, folder: str, app_id: str | None = None
) -> DataFrame:
    """Summarize the metadata, status, executors and workload of each application's latest attempt."""
    return summaries.summarize_applications(Telemetry.read(spark, folder, app_id))


def status_counts(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Count jobs, stage attempts and SQL executions by run and status."""
    counts = summaries.count_by_status(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )
    return counts.select(*RUN_KEY, "entity", "status", "row_count")


def resource_summary(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Summarize each run's memory and core settings, runtime versions and executor counts."""
    return summaries.summarize_resources(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def run_properties(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    sections: Sequence[str] = tuple(settings.SECTIONS),
) -> DataFrame:
    """List each run's configuration properties by section, without truncation."""
    return settings.get_properties(
        Telemetry.read(spark, folder, app_id, attempt_id), sections
    )


def executor_balance(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Summarize executor churn and load skew for each run."""
    return summaries.summarize_executor_load(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def job_stages(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    job_id: int | None = None,
) -> DataFrame:
    """List all stage attempts of each job."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id)
    return links.join_job_stages(
        filter_by_values(telemetry.jobs, job_id=job_id), telemetry.stages
    ).selectExpr(
        *JOB,
        "stage_id",
        "stage_attempt_id",
        "stage_name",
        "status AS stage_status",
        "num_tasks",
        "executor_run_time",
        "input_bytes",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
    )


def sql_job_ids(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """List the ids of all jobs started by each SQL execution, regardless of job status."""
    return links.job_ids(
        Telemetry.read(spark, folder, app_id, attempt_id).sql_executions
    )


def sql_jobs(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    execution_id: int | None = None,
) -> DataFrame:
    """List the jobs of each SQL execution."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id)
    executions = filter_by_values(telemetry.sql_executions, execution_id=execution_id)
    return links.join_execution_jobs(executions, telemetry.jobs).selectExpr(
        *EXECUTION_KEY,
        "job_id",
        "job_name",
        "status AS job_status",
        "num_tasks",
        "num_completed_tasks",
    )


def link_coverage(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Report which jobs and SQL executions reference stages or jobs that the server no longer retains."""
    return links.compute_link_coverage(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def slowest_stage(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    count: int = 1,
) -> DataFrame:
    """Find the `count` completed stages with the highest executor run time in each run."""
    return stages.slowest(Telemetry.read(spark, folder, app_id, attempt_id), count)


def failed_stage_details(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    status: str | None = "failed",
    stage_id: int | None = None,
) -> DataFrame:
    """List stage attempts with the given status (failed by default), with their nested tasks and first error."""
    return stages.get_stages_with_tasks(
        Telemetry.read(spark, folder, app_id, attempt_id), status, stage_id
    )


def failed_stage_tasks(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """List all tasks of failed stage attempts, showing whether failures cluster on one partition or host."""
    return stages.get_failed_stage_tasks(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def time_breakdown(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Break down each run's executor time by stage into garbage collection, shuffle fetch wait and other work."""
    return stages.compute_time_breakdown(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def sql_drilldown(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    execution_id: int | None = None,
) -> DataFrame:
    """Summarize each SQL execution's jobs and stages, with task duration quantiles for its slowest stage."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id)
    execution_metrics = stages.aggregate_execution_metrics(
        telemetry, filter_by_values(telemetry.sql_executions, execution_id=execution_id)
    )
    return stages.with_slowest_spread(execution_metrics, telemetry).selectExpr(
        *EXECUTION_KEY,
        "job_count",
        "stage_count",
        "run_ms",
        "gc_ms",
        "shuffle_bytes",
        "disk_spill_bytes",
        "stage_id AS slowest_stage_id",
        "stage_attempt_id AS slowest_stage_attempt_id",
        "p50_ms",
        "p95_ms",
        "max_ms",
    )


def task_quantiles(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    quantiles: Sequence[float] = tasks.DEFAULT_QUANTILES,
) -> DataFrame:
    """Compute exact quantiles of 17 task metrics for each stage attempt."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id)
    return tasks.unpivot_metrics(
        tasks.compute_metric_distributions(
            telemetry.tasks, quantiles, telemetry.task_polls
        )
    )


def approx_run_task_quantiles(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Compute approximate task duration quantiles per run, for screening a fleet in one pass."""
    return tasks.approximate_run_quantiles(
        Telemetry.read(spark, folder, app_id, attempt_id).tasks
    )


def task_time_fit(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Regress task duration on data read for each stage, to distinguish data skew from other causes of slowness."""
    return tasks.fit_duration_by_size(
        Telemetry.read(spark, folder, app_id, attempt_id).tasks
    )


def trace_job_failures(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """List failed jobs with their SQL executions, failed stages, last task error and job count for that error type."""
    return failures.get_job_failures(Telemetry.read(spark, folder, app_id, attempt_id))
