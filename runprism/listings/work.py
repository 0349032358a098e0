"""Human-readable reports on jobs, stages, tasks and SQL executions. `detail` adds less commonly used columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.analysis import tasks as task_analysis
from runprism.analysis.stages import STAGE_STATUSES
from runprism.functions.arrays import length
from runprism.functions.columns import named_exprs, with_columns
from runprism.functions.display import (
    format_cell,
    format_counts,
    format_duration,
    format_short_time,
    size_text,
    join_with_slash,
    status_label,
)
from runprism.operators.filters import filter_by_values, validate_choice
from runprism.operators.ranking import RowPruner, amount_band, number_rows, top_rows
from runprism.tables import EXECUTION_KEY, JOB, RUN_KEY, STAGE_KEY, TASK_KEY
from runprism.telemetry import Telemetry

PAGE_LENGTH = 20

JOB_STATUSES = ("RUNNING", "SUCCEEDED", "FAILED", "UNKNOWN")

_IDS_PER_BUCKET = 4096

# Maps each sort option to (sort expression, bucket expression). Range buckets split a stage's sort for large offsets.
TASK_SORT_ORDERS = {
    "ID": ("task_id", f"task_id DIV {_IDS_PER_BUCKET}"),
    "runtime": (
        "executor_run_time ASC NULLS LAST, task_id",
        amount_band("executor_run_time", "task_id"),
    ),
    "-runtime": (
        "executor_run_time DESC NULLS LAST, task_id",
        amount_band("-executor_run_time", "task_id"),
    ),
}


def _validate_pagination(offset: int, page_length: int | None) -> None:
    if offset < 0 or (page_length is not None and page_length < 1):
        raise ValueError(
            f"expected offset >= 0 and length >= 1, got {offset} and {page_length}"
        )


def _or_none(text: str) -> str:
    return f"coalesce(nullif({text}, ''), 'None')"


def _format_id_list(ids: str) -> str:
    return f"concat_ws(', ', CAST({ids} AS array<string>))"


def jobs(
    telemetry: Telemetry,
    status: str | None = None,
    job_id: int | None = None,
    detail: bool = False,
) -> DataFrame:
    jobs_df = with_columns(telemetry.jobs, status="coalesce(status, 'UNKNOWN')")
    filtered_df = filter_by_values(
        jobs_df, status=validate_choice(status, JOB_STATUSES, "status"), job_id=job_id
    )
    stage_count_cols = [
        "num_active_stages",
        "num_completed_stages",
        "num_failed_stages",
        "num_skipped_stages",
    ]
    detail_cols = named_exprs(
        description=format_cell("description"),
        stage_states=format_counts(*stage_count_cols),
    )
    return filtered_df.select(
        *JOB,
        *named_exprs(
            title=format_cell("coalesce(nullif(job_name, ''), description)", 50),
            status_label=status_label("status"),
            stages_text=format_counts(
                "num_completed_stages",
                " + ".join(f"coalesce({column}, 0L)" for column in stage_count_cols),
            ),
            tasks_text=format_counts("num_completed_tasks", "num_tasks"),
            task_states=format_counts(
                "num_active_tasks",
                "num_completed_tasks",
                "num_failed_tasks",
                "num_killed_tasks",
            ),
            submitted=format_short_time("submission_time"),
            completed=format_short_time("completion_time"),
            stage_list=_format_id_list("stage_ids"),
        ),
        *(detail_cols if detail else []),
    )


def stages(
    telemetry: Telemetry,
    status: str | None = None,
    stage_id: int | None = None,
    stage_attempt_id: int | None = None,
    detail: bool = False,
) -> DataFrame:
    filtered_df = filter_by_values(
        telemetry.stages,
        status=validate_choice(status, STAGE_STATUSES, "status"),
        stage_id=stage_id,
        stage_attempt_id=stage_attempt_id,
    )
    detail_cols = named_exprs(
        task_states=format_counts(
            "num_active_tasks",
            "num_complete_tasks",
            "num_failed_tasks",
            "num_killed_tasks",
        ),
        gc_text=format_duration("jvm_gc_time"),
        memory_spill_text=size_text("memory_bytes_spilled"),
    )
    return filtered_df.select(
        *STAGE_KEY,
        *named_exprs(
            title=format_cell("stage_name", 35),
            status_label=status_label("status"),
            tasks_text=format_counts("num_complete_tasks", "num_tasks"),
            input_text=size_text("input_bytes"),
            output_text=size_text("output_bytes"),
            shuffle_text=join_with_slash(
                size_text("shuffle_read_bytes"), size_text("shuffle_write_bytes")
            ),
            disk_spill_text=size_text("disk_bytes_spilled"),
            run_time_text=format_duration("executor_run_time"),
        ),
        *(detail_cols if detail else []),
    )


def paginate_tasks(
    tasks_df: DataFrame,
    sort_by: str = "-runtime",
    offset: int = 0,
    page_length: int = PAGE_LENGTH,
    detail: bool = False,
) -> DataFrame:
    """Return one page of tasks per stage attempt. Sorting by runtime uses executor run time, not task duration."""
    _validate_pagination(offset, page_length)
    order_by, bucket_expr = TASK_SORT_ORDERS[
        validate_choice(sort_by, TASK_SORT_ORDERS, "order")
    ]
    page_df = top_rows(
        tasks_df, STAGE_KEY, order_by, offset + page_length, bucket_expr
    ).filter(f"row_no > {offset:d}")
    return page_df.select(
        *TASK_KEY,
        "row_no",
        *named_exprs(
            status=format_cell("status"),
            executor_id=format_cell("executor_id"),
            host=format_cell("host", 20),
            duration_text=format_duration("duration"),
            gc_text=format_duration("jvm_gc_time"),
            input_text=size_text("input_bytes"),
            shuffle_text=join_with_slash(
                size_text("coalesce(shuffle_read_bytes, 0)"),
                size_text("coalesce(shuffle_write_bytes, 0)"),
            ),
        ),
        *(["task_index", "task_attempt"] if detail else []),
    )


def format_task_summaries(
    df: DataFrame,
    quantiles: Sequence[float] = task_analysis.DEFAULT_QUANTILES,
    current: RowPruner | None = None,
) -> DataFrame:
    """Format task metric quantiles for display, omitting I/O types with no byte quantile above 0.

    `df` may contain multiple polled snapshots per task if `current` selects the latest one for each task.
    """
    quantile_cols = task_analysis.quantile_column_names(quantiles)
    io_exprs = {
        f"{io_type}_{unit}": f"IF({io_type}_bytes.{max(quantile_cols, key=quantile_cols.get)} > 0, {io_type}_{unit}, NULL)"
        for io_type in task_analysis.DATA_FLOWS
        for unit in ("bytes", "records")
    }
    quantiles_df = with_columns(
        task_analysis.compute_metric_distributions(df, quantiles, current=current),
        **io_exprs,
    )
    is_size_metric = "contains(metric, 'bytes') OR metric IN ('result_size', 'peak_execution_memory')"
    format_exprs = {
        column: f"IF({is_size_metric}, {size_text(column)}, string({column}))"
        for column in quantile_cols
    }
    return task_analysis.unpivot_metrics(quantiles_df).select(
        *STAGE_KEY, "metric", *named_exprs(**format_exprs)
    )


def sql_executions(
    telemetry: Telemetry,
    execution_id: int | None = None,
    offset: int = 0,
    page_length: int | None = None,
    detail: bool = False,
    plan_graph: bool = False,
    plan_text: bool = False,
) -> DataFrame:
    """Paginate each run's SQL executions by execution ID, starting at `offset`.

    Return up to `page_length` executions per run or, if it is None, all remaining executions in pages of 20.
    """
    _validate_pagination(offset, page_length)
    detail_cols = named_exprs(
        submitted=format_short_time("submission_time"),
        running_jobs=_or_none(_format_id_list("running_job_ids")),
        succeeded_jobs=_or_none(_format_id_list("success_job_ids")),
    )
    formatted_df = telemetry.sql_executions.select(
        *EXECUTION_KEY,
        *named_exprs(
            status=format_cell("status"),
            title=format_cell("description", 50),
            duration_text=format_duration("duration"),
            jobs_text=format_counts(
                *map(length, ("success_job_ids", "failed_job_ids", "running_job_ids"))
            ),
            failed_jobs=_or_none(_format_id_list("failed_job_ids")),
            error_text=_or_none("error_message"),
        ),
        *(detail_cols if detail else []),
        *(["nodes", "edges"] if plan_graph else []),
        *(["plan_description"] if plan_text else []),
    )
    numbered_df = number_rows(
        formatted_df,
        RUN_KEY,
        "execution_id",
        band=f"execution_id DIV {_IDS_PER_BUCKET}",
    )
    page_df = numbered_df.filter(f"row_no > {offset:d}")
    if page_length:
        page_df = page_df.filter(f"row_no <= {offset + page_length:d}")
    return filter_by_values(page_df, execution_id=execution_id).select(
        *EXECUTION_KEY,
        *named_exprs(page_no=f"(row_no - 1) DIV {page_length or PAGE_LENGTH:d} + 1"),
        *formatted_df.columns[len(EXECUTION_KEY) :],
    )
