"""Rules for run configuration and executor utilization.

The `compute_*` functions return per-run metrics without applying `limits`; the scorecard grades the same metrics.
"""

from pyspark.sql import DataFrame

from runprism.analysis.settings import spark_property
from runprism.functions.columns import literal, lookup, named_exprs, with_columns
from runprism.functions.units import (
    GB,
    parse_count,
    parse_flag,
    parse_memory,
    parse_time,
)
from runprism.operators.joins import skew_safe_join
from runprism.rules import advice
from runprism.rules.advice import build_recommendation
from runprism.rules.executions import IS_MERGE_JOIN
from runprism.rules.profiles import join_flows
from runprism.rules.stages import get_shuffle_read_stages
from runprism.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from runprism.tables import EXECUTOR_KEY, RUN_KEY
from runprism.telemetry import Telemetry

_DEFAULT_MEMORY = "1g"
_IS_EXECUTOR = "executor_id != 'driver'"


def _downsize_advice_expr(is_dynamic: str) -> str:
    return f"IF({is_dynamic}, {build_recommendation(advice.TUNE_ALLOCATION)}, {build_recommendation(advice.SMALLER_CLUSTER)})"


def _with_dynamic_allocation(runs: DataFrame, telemetry: Telemetry) -> DataFrame:
    """Add `dynamic_allocation`, which is null for runs whose configuration is unknown."""
    flags = telemetry.environments.select(
        *RUN_KEY, *named_exprs(flag=spark_property("spark.dynamicAllocation.enabled"))
    )
    parsed_flags = flags.select(
        *RUN_KEY,
        *named_exprs(dynamic_allocation=f"coalesce({parse_flag('flag')}, false)"),
    )
    return runs.join(parsed_flags, list(RUN_KEY), "left")


def gc_pressure(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find executors with a high ratio of GC time to task time."""
    gc_ratios = telemetry.executors.filter("total_duration > 0").select(
        *EXECUTOR_KEY,
        *named_exprs(
            gc_ms="total_gc_time",
            duration_ms="total_duration",
            gc_ratio="try_divide(total_gc_time, total_duration)",
        ),
    )
    return with_columns(
        gc_ratios.filter(f"gc_ratio > {limits.gc}"),
        level=f"IF(gc_ratio > {limits.severe_gc}, 'severe', 'concern')",
        recommendation=build_recommendation(
            advice.MORE_EXECUTOR_MEMORY, advice.FEWER_CORES
        ),
    )


def memory_per_core(telemetry: Telemetry) -> DataFrame:
    raw_config = telemetry.environments.select(
        *RUN_KEY,
        *named_exprs(
            memory=spark_property("spark.executor.memory", _DEFAULT_MEMORY),
            cores=spark_property("spark.executor.cores"),
        ),
    )
    config = raw_config.select(
        *RUN_KEY,
        *named_exprs(memory_bytes=parse_memory("memory"), cores=parse_count("cores")),
    )
    return with_columns(config, gb_per_core=f"try_divide(memory_bytes, cores) / {GB}")


def executor_sizing(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find runs with too little or too much executor memory per core."""
    is_undersized = f"gb_per_core < {limits.min_gb_per_core}"
    flagged = memory_per_core(telemetry).filter(
        f"{is_undersized} OR gb_per_core > {limits.max_gb_per_core}"
    )
    executor_counts = telemetry.executors.filter(_IS_EXECUTOR).groupBy(*RUN_KEY).count()
    return flagged.join(executor_counts, list(RUN_KEY), "left").select(
        *flagged.columns,
        *named_exprs(
            level=f"IF({is_undersized}, 'pressure', 'waste')",
            cluster_memory_bytes="try_multiply(memory_bytes, coalesce(count, 0))",
            recommendation=build_recommendation(advice.BALANCE_MEMORY_AND_CORES),
        ),
    )


def java_serializer(telemetry: Telemetry) -> DataFrame:
    """Find runs that use the Java serializer, either explicitly or by default."""
    return (
        telemetry.environments.select(
            *RUN_KEY, *named_exprs(serializer=spark_property("spark.serializer"))
        )
        .filter(
            "serializer IS NULL OR substring_index(serializer, '.', -1) = 'JavaSerializer'"
        )
        .select(
            *RUN_KEY,
            *named_exprs(
                is_default="serializer IS NULL",
                recommendation=build_recommendation(advice.USE_KRYO),
            ),
        )
    )


def idle_executors(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find runs in which a large fraction of executors never ran a task."""
    idle_stats = (
        telemetry.executors.filter(f"{_IS_EXECUTOR} AND total_tasks IS NOT NULL")
        .groupBy(*RUN_KEY)
        .agg(
            *named_exprs(
                executor_count="count(*)",
                idle_count="count_if(total_tasks = 0)",
                idle_share="count_if(total_tasks = 0) / count(*)",
            )
        )
    )
    flagged = _with_dynamic_allocation(
        idle_stats.filter(f"idle_share > {limits.idle_executors}"), telemetry
    )
    return with_columns(
        flagged,
        recommendation=f"concat({build_recommendation(advice.MATCH_EXECUTORS_TO_TASKS)}, ' ', {_downsize_advice_expr('dynamic_allocation')})",
    )


def compute_core_utilization(telemetry: Telemetry) -> DataFrame:
    """Compare allocated core time with task time per run. Executors never removed are counted until the run ends."""
    run_ends = telemetry.attempts.select(
        *RUN_KEY,
        *named_exprs(
            run_end="IF(end_time_epoch > 0, end_time_epoch, last_updated_epoch)"
        ),
    )
    added_ms, removed_ms = (
        f"unix_millis({parse_time(column)})" for column in ("add_time", "remove_time")
    )
    executor_lifetimes = with_columns(
        skew_safe_join(telemetry.executors, run_ends, RUN_KEY, "left"),
        lifetime=f"coalesce({removed_ms}, run_end) - {added_ms}",
    )
    run_totals = (
        executor_lifetimes.filter(
            "total_cores > 0 AND lifetime > 0 AND total_duration IS NOT NULL"
        )
        .groupBy(*RUN_KEY)
        .agg(
            *named_exprs(
                core_ms="sum(total_cores * lifetime)", busy_ms="sum(total_duration)"
            )
        )
    )
    return with_columns(run_totals, idle_rate="1 - busy_ms / core_ms")


def wasted_cores(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find runs whose cores were idle for a large fraction of their allocated time."""
    flagged = compute_core_utilization(telemetry).filter(
        f"idle_rate > {limits.idle_cores}"
    )
    return _with_dynamic_allocation(flagged, telemetry).select(
        *flagged.columns,
        *named_exprs(
            allocation="IF(dynamic_allocation, 'dynamic', 'static')",
            recommendation=_downsize_advice_expr("dynamic_allocation"),
        ),
    )


def compute_heap_utilization(telemetry: Telemetry, role: str) -> DataFrame:
    """Compare each run's peak heap usage with the configured size for `role` ('driver' or 'executor').

    The executor peak is the maximum across all executors. Spark reports a peak of 0 when it never sampled
    the heap, so 0 is treated as unknown.
    """
    heap_peaks = (
        telemetry.executors.filter(
            _IS_EXECUTOR if role == "executor" else f"NOT ({_IS_EXECUTOR})"
        )
        .groupBy(*RUN_KEY)
        .agg(*named_exprs(peak_bytes="max(peak_memory_metrics.jvm_heap_memory)"))
    )
    heap_sizes = telemetry.environments.select(
        *RUN_KEY,
        *named_exprs(memory=spark_property(f"spark.{role}.memory", _DEFAULT_MEMORY)),
    ).select(*RUN_KEY, *named_exprs(memory_bytes=parse_memory("memory")))
    heap_usage = heap_peaks.join(heap_sizes, list(RUN_KEY)).filter(
        "peak_bytes > 0 AND memory_bytes > 0"
    )
    return with_columns(heap_usage, usage_ratio="try_divide(peak_bytes, memory_bytes)")


def executor_memory(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find runs with an over- or under-provisioned executor heap and suggest a size."""
    is_oversized = f"usage_ratio < {limits.low_heap_use}"
    return with_columns(
        compute_heap_utilization(telemetry, "executor").filter(
            f"{is_oversized} OR usage_ratio > {limits.high_heap_use}"
        ),
        level=f"IF({is_oversized}, 'over_provisioned', 'under_provisioned')",
        suggested_bytes=f"IF({is_oversized}, peak_bytes, memory_bytes) * {literal(float(limits.heap_headroom))}",
    )


def driver_memory(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find runs whose driver nearly ran out of heap memory."""
    return with_columns(
        compute_heap_utilization(telemetry, "driver").filter(
            f"usage_ratio > {limits.high_heap_use}"
        ),
        recommendation=build_recommendation(
            advice.MORE_DRIVER_MEMORY, advice.COLLECT_LESS
        ),
    )


def adaptive_opportunities(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count missed adaptive query execution (AQE) optimizations per run and reason.

    The reasons are disabled AQE, a small join side that was not broadcast, and uncoalesced small partitions.
    """
    flags = telemetry.environments.select(
        *RUN_KEY, *named_exprs(flag=spark_property("spark.sql.adaptive.enabled"))
    )
    aqe_disabled_runs = flags.filter(f"NOT {parse_flag('flag')}")
    broadcast_candidates = join_flows(telemetry).filter(
        f"{IS_MERGE_JOIN} AND array_min(sides.input_bytes) < {limits.tiny_join_side_bytes}"
    )
    coalesce_candidates = get_shuffle_read_stages(telemetry).filter(
        f"num_tasks > {limits.many_partitions} AND mean_bytes < {limits.tiny_partition_bytes}"
    )
    opportunities = (
        aqe_disabled_runs.select(*RUN_KEY, *named_exprs(reason="'disabled'"))
        .union(
            broadcast_candidates.select(
                *RUN_KEY, *named_exprs(reason="'small_join_side'")
            )
        )
        .union(
            coalesce_candidates.select(
                *RUN_KEY, *named_exprs(reason="'small_partitions'")
            )
        )
    )
    recommendations = {
        "disabled": advice.ENABLE_ADAPTIVE,
        "small_join_side": advice.BROADCAST_MORE,
        "small_partitions": advice.COALESCE_PARTITIONS,
    }
    return opportunities.groupBy(*RUN_KEY, "reason").agg(
        *named_exprs(
            case_count="count(*)", recommendation=lookup("reason", recommendations)
        )
    )
