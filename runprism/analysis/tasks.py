"""Task metric distributions within stages and runs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from runprism.functions.columns import literals, named_exprs
from runprism.functions.units import MB
from runprism.operators.quantiles import group_quantiles
from runprism.operators.ranking import RowPruner
from runprism.tables import RUN_KEY, STAGE_KEY, TASK_KEY

DEFAULT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

DATA_FLOWS = ("input", "output", "shuffle_read", "shuffle_write")

TASK_METRICS = (
    "duration",
    "scheduler_delay",
    "executor_deserialize_time",
    "executor_run_time",
    "jvm_gc_time",
    "result_size",
    "peak_execution_memory",
    "memory_bytes_spilled",
    "disk_bytes_spilled",
    *(f"{flow}_{unit}" for flow in DATA_FLOWS for unit in ("bytes", "records")),
)

IS_MEASURED = "status = 'SUCCESS' AND duration IS NOT NULL"
BYTES_READ = "coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0)"

DURATION_QUANTILES = {"p50": 0.5, "p95": 0.95, "max": 1}
DURATION_SPREAD = {
    "task_count": "duration.count",
    "p50_ms": "duration.p50",
    "p95_ms": "duration.p95",
    "max_ms": "duration.max",
    "skew_ratio": "IF(duration.p50 > 0, duration.p95 / duration.p50, NULL)",
}


def quantile_column_names(quantiles: Sequence[float]) -> dict[str, float]:
    """Map column names to quantiles, e.g. `p95` to 0.95 and `p99_9` to 0.999."""
    return {
        f"p{(Decimal(str(q)) * 100).normalize():f}".replace(".", "_"): q
        for q in sorted(quantiles)
    }


def compute_metric_distributions(
    tasks: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    task_polls: DataFrame | None = None,
    sizes: DataFrame | None = None,
    current: RowPruner | None = None,
) -> DataFrame:
    """Return one row per stage attempt, with a struct of exact quantiles for each metric of its successful tasks.

    Passing the source `task_polls` or the stage `sizes` makes it cheaper to detect very large stages.
    `tasks` may be the raw polls if `current` selects the latest poll per task. Deduplication and aggregation then
    share one shuffle.
    """

    def filter_latest_successful(
        df: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        return current(df, within).filter("succeeded")

    is_success = "status = 'SUCCESS'"
    if current:
        # A poll with a non-success status can still supersede an older one, so keep the row but null its metrics.
        metric_exprs = {
            metric: f"IF({is_success}, {metric}, NULL)" for metric in TASK_METRICS
        }
        task_metrics = tasks.select(
            *TASK_KEY, "fetched_at", *named_exprs(succeeded=is_success, **metric_exprs)
        )
        pruner = filter_latest_successful
    else:
        task_metrics = tasks.filter(is_success).select(*TASK_KEY, *TASK_METRICS)
        pruner = None
    named_quantiles = quantile_column_names(quantiles)
    return group_quantiles(
        task_metrics,
        STAGE_KEY,
        "task_id",
        TASK_METRICS,
        named_quantiles,
        sized_by=task_polls,
        sizes=sizes,
        thin=pruner,
    )


def unpivot_metrics(distributions: DataFrame) -> DataFrame:
    """Unpivot the output of `compute_metric_distributions` to long format, dropping metrics with no values."""
    stack_args = ", ".join(f"'{metric}', {metric}" for metric in TASK_METRICS)
    return (
        distributions.selectExpr(
            *STAGE_KEY,
            f"stack({len(TASK_METRICS)}, {stack_args}) AS (metric, distribution)",
        )
        .filter("distribution.count > 0")
        .select(*STAGE_KEY, "metric", "distribution.*")
        .withColumnRenamed("count", "value_count")
    )


def compute_duration_spread(
    tasks: DataFrame, task_polls: DataFrame | None = None
) -> DataFrame:
    """Compute the median, p95 and maximum duration of each stage attempt's successful tasks."""
    durations = tasks.filter(IS_MEASURED).select(*TASK_KEY, "duration")
    spread = group_quantiles(
        durations,
        STAGE_KEY,
        "task_id",
        ["duration"],
        DURATION_QUANTILES,
        sized_by=task_polls,
    )
    return spread.select(*STAGE_KEY, *named_exprs(**DURATION_SPREAD))


def approximate_run_quantiles(
    tasks: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate task duration quantiles per run using a mergeable sketch. The rank error is at most n / `accuracy`."""
    named_quantiles = quantile_column_names(quantiles)
    percentiles_expr = f"percentile_approx(duration, array({literals(map(float, named_quantiles.values()))}), {accuracy:d})"
    return (
        tasks.filter(IS_MEASURED)
        .groupBy(*RUN_KEY)
        .agg(
            *named_exprs(task_count="count(*)", max_ms="max(duration)"),
            *named_exprs(
                **{
                    f"{name}_ms": f"{percentiles_expr}[{index}]"
                    for index, name in enumerate(named_quantiles)
                }
            ),
        )
    )


def fit_duration_by_size(tasks: DataFrame, min_tasks: int = 10) -> DataFrame:
    """Fit a least-squares linear regression of task duration on megabytes read, per stage attempt.

    A high `r_squared` means data skew explains the slow tasks; a low value suggests another cause.
    """
    points = tasks.filter(f"{IS_MEASURED} AND has_metrics").select(
        *STAGE_KEY, "duration", *named_exprs(mb=f"({BYTES_READ}) / {MB}")
    )
    fits = points.groupBy(*STAGE_KEY).agg(
        *named_exprs(
            task_count="count(*)",
            ms_per_mb="regr_slope(duration, mb)",
            intercept_ms="regr_intercept(duration, mb)",
            r_squared="least(regr_r2(duration, mb), 1D)",
            varies="min(mb) < max(mb) AND min(duration) < max(duration)",
        )
    )
    return fits.filter(f"varies AND task_count >= {min_tasks:d}").drop("varies")
