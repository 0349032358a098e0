"""Join SQL executions to jobs, and jobs to stages, through their id arrays."""

from pyspark.sql import DataFrame

from runprism.functions.arrays import id_set
from runprism.functions.columns import named_exprs, with_columns
from runprism.operators.joins import skew_safe_join
from runprism.store.folders import materialize
from runprism.tables import EXECUTION_KEY, JOB, RUN_KEY
from runprism.telemetry import Telemetry

_JOB_IDS = id_set("success_job_ids", "failed_job_ids", "running_job_ids")
_STAGE_IDS = id_set("stage_ids")


def job_ids(executions: DataFrame) -> DataFrame:
    """Return the sorted distinct union of each execution's succeeded, failed and running job ids."""
    return executions.select(*EXECUTION_KEY, *named_exprs(job_ids=_JOB_IDS))


def join_execution_jobs(executions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per execution and referenced job, with the job's columns. Unmatched job ids are dropped."""
    return executions.selectExpr(*EXECUTION_KEY, f"explode({_JOB_IDS}) AS job_id").join(
        jobs, list(JOB)
    )


def join_job_stages(
    jobs: DataFrame, stages: DataFrame, owner: str = "job_id"
) -> DataFrame:
    """Return one row per `owner` column value and stage attempt its jobs reference, deduplicating the references."""
    stage_refs = jobs.selectExpr(
        *RUN_KEY, owner, f"explode({_STAGE_IDS}) AS stage_id"
    ).distinct()
    return stage_refs.join(stages, [*RUN_KEY, "stage_id"])


def filter_to_executions(telemetry: Telemetry, executions: DataFrame) -> Telemetry:
    """Filter telemetry to the given executions and their runs, keeping only those executions' stages and tasks."""
    execution_keys = materialize(executions.select(*EXECUTION_KEY).distinct())
    filtered = telemetry.only_those(execution_keys.select(*RUN_KEY)).only_those(
        execution_keys
    )
    stage_refs = join_execution_jobs(filtered.sql_executions, filtered.jobs).selectExpr(
        *RUN_KEY, f"explode({_STAGE_IDS}) AS stage_id"
    )
    return filtered.only_those(materialize(stage_refs.distinct()))


def compute_link_coverage(telemetry: Telemetry) -> DataFrame:
    """Check referential integrity: report which child ids of each job and execution exist and which are missing."""
    jobs = telemetry.jobs
    executions = telemetry.sql_executions
    parents = jobs.select(
        *RUN_KEY, *named_exprs(kind="'job'", parent_id="job_id", children=_STAGE_IDS)
    ).union(
        executions.select(
            *RUN_KEY,
            *named_exprs(kind="'sql'", parent_id="execution_id", children=_JOB_IDS),
        )
    )
    existing_children = (
        telemetry.stages.select(
            *RUN_KEY, *named_exprs(kind="'job'", child_id="stage_id", found="true")
        )
        .distinct()
        .union(
            jobs.select(
                *RUN_KEY, *named_exprs(kind="'sql'", child_id="job_id", found="true")
            )
        )
    )
    references = parents.selectExpr(
        *RUN_KEY, "kind", "parent_id", "explode_outer(children) AS child_id"
    )
    per_parent = (
        skew_safe_join(
            references, existing_children, [*RUN_KEY, "kind", "child_id"], "left"
        )
        .groupBy(*RUN_KEY, "kind", "parent_id")
        .agg(
            *named_exprs(
                child_ids="sort_array(collect_list(child_id))",
                found_count="count(found)",
                missing_ids="sort_array(collect_list(IF(found, NULL, child_id)))",
            )
        )
    )
    return with_columns(
        per_parent,
        coverage="""CASE WHEN size(child_ids) = 0 THEN 'none_referenced'
                         WHEN found_count = 0 THEN 'none_found'
                         WHEN size(missing_ids) = 0 THEN 'complete'
                         ELSE 'partial' END""",
    )
