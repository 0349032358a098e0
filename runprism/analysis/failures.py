"""Trace failed jobs to their parent SQL executions and their last task error."""

from pyspark.sql import DataFrame

from runprism.analysis import links
from runprism.functions.columns import literal, named_exprs, sum_or_zero, with_columns
from runprism.operators.joins import skew_safe_join
from runprism.store.folders import materialize
from runprism.tables import JOB, RUN_KEY, STAGE_KEY
from runprism.telemetry import Telemetry

_ERROR_COLUMNS = (
    "stage_id",
    "stage_attempt_id",
    "task_id",
    "executor_id",
    "host",
    "error_message",
)
# An error message starts with the exception class name or the task end reason.
_ERROR_TYPE_PATTERN = literal(r"\A([A-Za-z0-9._$]*)")


def _aggregate_stage_failures(telemetry: Telemetry) -> DataFrame:
    """Aggregate failed attempts and their failed tasks per stage, to limit join fan-out when jobs share a stage."""
    failed_stages = materialize(
        telemetry.stages.filter("status = 'FAILED'").select(*STAGE_KEY)
    )
    error_expr = f"IF(error_message IS NULL, NULL, struct(task_id AS rank, {', '.join(_ERROR_COLUMNS)}))"
    failed_tasks = (
        telemetry.tasks_of(failed_stages)
        .filter("status = 'FAILED'")
        .select(*STAGE_KEY, "task_id", *named_exprs(error=error_expr))
    )
    agg_exprs = named_exprs(
        failed_stages="count_if(task_id IS NULL)",
        failed_tasks="count(task_id)",
        error="max(error)",
    )
    return (
        failed_tasks.unionByName(failed_stages, allowMissingColumns=True)
        .groupBy(*RUN_KEY, "stage_id")
        .agg(*agg_exprs)
    )


def get_job_failures(telemetry: Telemetry) -> DataFrame:
    """Return one row per failed job with its SQL executions, failed stage attempt and task counts, and last error.

    The last error comes from the highest-id failed task with an error message. `same_kind_jobs` counts the jobs
    across all runs whose last error has the same `error_kind`.
    """
    failed_jobs = materialize(
        telemetry.jobs.filter("status = 'FAILED'").select(*JOB, "stage_ids")
    )
    combined = (
        links.join_job_stages(failed_jobs, _aggregate_stage_failures(telemetry))
        .unionByName(
            links.join_execution_jobs(
                telemetry.sql_executions, failed_jobs.select(*JOB)
            ),
            allowMissingColumns=True,
        )
        .unionByName(failed_jobs.select(*JOB), allowMissingColumns=True)
    )
    agg_exprs = {
        "execution_ids": "sort_array(collect_list(execution_id))",
        "failed_stages": sum_or_zero("failed_stages"),
        "failed_tasks": sum_or_zero("failed_tasks"),
    }
    per_job = combined.groupBy(*JOB).agg(*named_exprs(**agg_exprs, error="max(error)"))
    flattened = per_job.select(
        *JOB, *agg_exprs, *(f"error.{name}" for name in _ERROR_COLUMNS)
    )
    classified = materialize(
        with_columns(
            flattened,
            error_kind=f"regexp_extract(error_message, {_ERROR_TYPE_PATTERN})",
        )
    )
    error_kind_counts = (
        classified.filter("error_kind IS NOT NULL")
        .groupBy("error_kind")
        .agg(*named_exprs(same_kind_jobs="count(*)"))
    )
    return skew_safe_join(classified, error_kind_counts, ["error_kind"], "left")
