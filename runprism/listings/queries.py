"""Report entry points that read a folder of telemetry tables, optionally filtered by `app_id`.

`attempt_id` filters a report to that attempt. Pass `latest` to select each application's latest attempt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runprism.analysis.tasks import DEFAULT_QUANTILES
from runprism.listings import runs, work
from runprism.operators.filters import filter_by_values
from runprism.sources import responses
from runprism.telemetry import Telemetry


def application_report(
    spark: SparkSession, folder: str, app_id: str | None = None
) -> DataFrame:
    """List the latest attempt of each application."""
    return runs.applications(Telemetry.read(spark, folder, app_id))


def attempt_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """List all attempts of each application."""
    return runs.attempts(Telemetry.read(spark, folder, app_id), attempt_id)


def executor_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    active_only: bool = False,
) -> DataFrame:
    """List executors with their cores, task counts and storage usage. Removed executors are included by default."""
    return runs.executors(
        Telemetry.read(spark, folder, app_id, attempt_id), active_only
    )


def environment_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """List each run's runtime versions and Spark properties, or only the given configuration `section`."""
    sections = ["runtime", "spark"] if section is None else [section]
    return runs.environments(
        Telemetry.read(spark, folder, app_id, attempt_id), sections
    )


def rdd_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    rdd_id: int | None = None,
) -> DataFrame:
    """List cached RDDs from recorded storage API responses."""
    rdds_df = responses.build_entity_table(
        responses.read_recorded_responses(spark, folder), "rdds"
    )
    return runs.list_cached_rdds(filter_by_values(rdds_df, app_id=app_id), rdd_id)


def process_report(
    spark: SparkSession, folder: str, app_id: str | None = None
) -> DataFrame:
    """List auxiliary processes, such as application masters, from recorded API responses."""
    processes_df = responses.build_entity_table(
        responses.read_recorded_responses(spark, folder), "processes"
    )
    return runs.list_auxiliary_processes(filter_by_values(processes_df, app_id=app_id))


def job_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    status: str | None = None,
    job_id: int | None = None,
    detail: bool = False,
) -> DataFrame:
    """List jobs with their status and their stage and task progress."""
    return work.jobs(
        Telemetry.read(spark, folder, app_id, attempt_id), status, job_id, detail
    )


def stage_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    status: str | None = None,
    stage_id: int | None = None,
    stage_attempt_id: int | None = None,
    detail: bool = False,
) -> DataFrame:
    """List stage attempts with their progress, data volumes and run time."""
    return work.stages(
        Telemetry.read(spark, folder, app_id, attempt_id),
        status,
        stage_id,
        stage_attempt_id,
        detail,
    )


def slowest_tasks_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    stage_id: int | None = None,
    stage_attempt_id: int | None = None,
    sort_by: str = "-runtime",
    offset: int = 0,
    length: int = work.PAGE_LENGTH,
    detail: bool = False,
) -> DataFrame:
    """List one page of tasks per stage attempt, starting with the longest-running tasks by default."""
    tasks_df = Telemetry.read(spark, folder, app_id, attempt_id).tasks
    filtered_df = filter_by_values(
        tasks_df, stage_id=stage_id, stage_attempt_id=stage_attempt_id
    )
    return work.paginate_tasks(filtered_df, sort_by, offset, length, detail)


def task_summary_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    stage_id: int | None = None,
    stage_attempt_id: int | None = None,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
) -> DataFrame:
    """List task metric quantiles per stage attempt, omitting I/O metrics with no data."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id)
    df, dedup_fn = (
        (telemetry.tasks, None)
        if telemetry.is_current
        else (telemetry.task_polls, telemetry.tasks_among)
    )
    filtered_df = filter_by_values(
        df, stage_id=stage_id, stage_attempt_id=stage_attempt_id
    )
    return work.format_task_summaries(filtered_df, quantiles, dedup_fn)


def sql_report(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    execution_id: int | None = None,
    offset: int = 0,
    length: int | None = None,
    detail: bool = False,
    plan_graph: bool = False,
    plan_text: bool = False,
) -> DataFrame:
    """List each run's SQL executions with pagination."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id)
    return work.sql_executions(
        telemetry, execution_id, offset, length, detail, plan_graph, plan_text
    )
