"""Detect straggler tasks, which run far longer than their stage's median, and rank the hosts they run on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from runprism.analysis.tasks import BYTES_READ, IS_MEASURED
from runprism.functions.columns import named_exprs, with_columns
from runprism.operators.fence import optimizer_barrier, repartition_for_reuse
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import number_table
from runprism.rules.profiles import stage_profiles
from runprism.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from runprism.store.folders import materialize
from runprism.tables import RUN_KEY, STAGE_KEY, TASK_KEY
from runprism.telemetry import Telemetry


def _is_straggler_expr(limits: Thresholds, duration_col: str = "duration") -> str:
    return f"p50_ms > 0 AND {duration_col} > {limits.straggler} * p50_ms"


def with_causes(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each straggler with its likely cause: data skew, GC, a host with multiple stragglers, or unknown.

    Tasks are only checked in stages whose longest task is a straggler.
    """
    affected_stages = stage_profiles(telemetry).filter(
        _is_straggler_expr(limits, "max_ms")
    )
    stage_medians = materialize(
        affected_stages.select(*STAGE_KEY, "p50_ms", "median_bytes")
    )
    measured_tasks = with_columns(
        telemetry.tasks_with(stage_medians).filter(IS_MEASURED), bytes=BYTES_READ
    )
    flagged_tasks = measured_tasks.filter(_is_straggler_expr(limits)).select(
        *TASK_KEY,
        "executor_id",
        "host",
        *named_exprs(
            duration_ms="duration",
            median_ms="p50_ms",
            slowdown="duration / p50_ms",
            more_input=f"bytes > {limits.straggler_input} * median_bytes",
            high_gc=f"coalesce(jvm_gc_time, 0) / duration > {limits.severe_gc}",
        ),
    )
    stragglers = repartition_for_reuse(flagged_tasks, TASK_KEY)
    host_counts = (
        stragglers.filter("host IS NOT NULL")
        .groupBy(*RUN_KEY, "host")
        .agg(*named_exprs(host_stragglers="count(*)"))
    )
    return with_columns(
        skew_safe_join(stragglers, host_counts, [*RUN_KEY, "host"], "left"),
        cause=f"""CASE WHEN more_input THEN 'data_skew'
                       WHEN high_gc THEN 'gc'
                       WHEN host_stragglers >= {limits.stragglers_per_bad_host} THEN 'host'
                       ELSE 'unknown' END""",
    )


def rank_straggler_hosts(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank hosts across all runs by the fraction of their successful tasks that are stragglers."""
    tasks = telemetry.tasks.filter(f"({IS_MEASURED}) OR status = 'FAILED'").select(
        *TASK_KEY,
        "host",
        *named_exprs(duration="IF(status = 'SUCCESS', duration, NULL)"),
    )
    host_run_counts = (
        skew_safe_join(
            tasks, stage_profiles(telemetry).select(*STAGE_KEY, "p50_ms"), STAGE_KEY
        )
        .groupBy("host", *RUN_KEY)
        .agg(
            *named_exprs(
                measured="count(duration)",
                slow=f"count_if({_is_straggler_expr(limits)})",
                failed="count_if(duration IS NULL)",
            )
        )
    )
    host_stats = (
        optimizer_barrier(host_run_counts)
        .groupBy("host")
        .agg(
            *named_exprs(
                task_count="sum(measured)",
                straggler_count="sum(slow)",
                affected_runs="count_if(slow > 0)",
                failed_count="sum(failed)",
                straggler_rate="try_divide(sum(slow), sum(measured))",
            )
        )
        .filter("host IS NOT NULL AND task_count > 0")
    )
    return number_table(host_stats, desc("straggler_rate"), asc("host"))
