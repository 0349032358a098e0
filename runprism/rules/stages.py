"""Stage-level and task-level diagnostic rules."""

from pyspark.sql import DataFrame

from runprism.analysis.settings import spark_property
from runprism.analysis.tasks import DURATION_SPREAD
from runprism.functions.columns import named_exprs, with_columns
from runprism.functions.units import parse_count
from runprism.operators.joins import skew_safe_join
from runprism.operators.quantiles import group_quantiles
from runprism.rules import advice
from runprism.rules.advice import build_recommendation
from runprism.rules.profiles import (
    LARGEST_FLOW,
    LARGEST_FLOW_NAME,
    WAIT_TOTALS,
    is_materialized,
    stage_profiles,
)
from runprism.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from runprism.store.folders import materialize
from runprism.tables import RUN_KEY, STAGE_KEY, TASK_KEY
from runprism.telemetry import Telemetry


def task_skew(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find stage attempts whose ratio of p95 to median task duration exceeds the skew threshold."""
    return with_columns(
        stage_profiles(telemetry)
        .filter(f"skew_ratio > {limits.skew}")
        .select(*STAGE_KEY, *DURATION_SPREAD),
        max_ratio="max_ms / p50_ms",
        level=f"IF(skew_ratio > {limits.severe_skew}, 'severe', 'moderate')",
        recommendation=build_recommendation(
            advice.SPLIT_SKEWED_JOINS, advice.MORE_PARTITIONS, advice.SALT_KEYS
        ),
    )


def gc_heavy(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find stage attempts whose ratio of GC time to executor run time exceeds the threshold."""
    gc_ratios = telemetry.stages.filter("executor_run_time > 0").select(
        *STAGE_KEY, *named_exprs(gc_ratio="try_divide(jvm_gc_time, executor_run_time)")
    )
    return with_columns(
        gc_ratios.filter(f"gc_ratio > {limits.gc}"),
        level=f"IF(gc_ratio > {limits.severe_gc}, 'severe', 'concern')",
        recommendation=build_recommendation(
            advice.FEWER_CORES, advice.MORE_EXECUTOR_MEMORY, advice.MORE_PARTITIONS
        ),
    )


def compute_gc_distribution(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the `gc_heavy` stage attempts with their p50 and p95 task GC times. Other stages' tasks are skipped."""
    gc_heavy_stages = materialize(gc_heavy(telemetry, limits))
    task_gc_times = (
        telemetry.tasks_of(gc_heavy_stages)
        .filter("status = 'SUCCESS'")
        .select(*TASK_KEY, "jvm_gc_time")
    )
    probabilities = {"p50": 0.5, "p95": 0.95}
    gc_quantiles = group_quantiles(
        task_gc_times,
        STAGE_KEY,
        "task_id",
        ["jvm_gc_time"],
        probabilities,
        sized_by=telemetry.task_polls,
    )
    return gc_heavy_stages.join(gc_quantiles, list(STAGE_KEY), "left").select(
        *STAGE_KEY,
        "gc_ratio",
        "level",
        *named_exprs(gc_p50_ms="jvm_gc_time.p50", gc_p95_ms="jvm_gc_time.p95"),
        "recommendation",
    )


def shuffle_heavy(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find stage attempts with high shuffle volume relative to input. The ratio is null when there is no input."""
    volumes = telemetry.stages.select(
        *STAGE_KEY,
        "input_bytes",
        *named_exprs(shuffle_bytes="shuffle_read_bytes + shuffle_write_bytes"),
    )
    return with_columns(
        volumes.filter(f"shuffle_bytes > {limits.shuffle_to_input} * input_bytes"),
        shuffle_ratio="try_divide(shuffle_bytes, input_bytes)",
        recommendation=build_recommendation(
            advice.ENABLE_ADAPTIVE, advice.COALESCE_PARTITIONS, advice.BROADCAST_MORE
        ),
    )


def fetch_wait(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find stage attempts whose ratio of shuffle fetch wait time to task run time exceeds the threshold."""
    if is_materialized(telemetry, stage_profiles):
        stage_totals = stage_profiles(telemetry).select(*STAGE_KEY, *WAIT_TOTALS)
    else:
        stage_totals = telemetry.tasks.groupBy(*STAGE_KEY).agg(
            *named_exprs(**WAIT_TOTALS)
        )
    wait_ratios = with_columns(
        stage_totals,
        wait_ratio="try_divide(fetch_wait_ms, run_ms)",
        recommendation=build_recommendation(advice.SHUFFLE_LESS, advice.BROADCAST_MORE),
    )
    return wait_ratios.filter(f"run_ms > 0 AND wait_ratio > {limits.fetch_wait}")


def spill(telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Find stage attempts whose memory or disk spill exceeds the threshold. Disk spill is classified as severe."""
    has_disk_spill = f"disk_bytes_spilled > {limits.spilled_bytes}"
    return telemetry.stages.filter(
        f"memory_bytes_spilled > {limits.spilled_bytes} OR {has_disk_spill}"
    ).select(
        *STAGE_KEY,
        "memory_bytes_spilled",
        "disk_bytes_spilled",
        *named_exprs(
            level=f"IF({has_disk_spill}, 'severe', 'pressure')",
            recommendation=build_recommendation(
                advice.MORE_EXECUTOR_MEMORY, advice.MORE_PARTITIONS
            ),
        ),
    )


def large_partitions(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find stage attempts where a task's largest I/O volume exceeds the threshold, and report the largest such task."""
    recommendation = build_recommendation(advice.MORE_PARTITIONS, advice.FINER_KEYS)
    candidate_tasks = telemetry.tasks
    if is_materialized(telemetry, stage_profiles):
        flagged_stages = stage_profiles(telemetry).filter(
            f"max_flow_bytes > {limits.huge_partition_bytes}"
        )
        if limits.huge_partition_bytes == DEFAULT_THRESHOLDS.huge_partition_bytes:
            largest_task_cols = named_exprs(
                max_bytes="max_flow_bytes",
                task_id="largest_task.task_id",
                flow="largest_task.flow",
            )
            return flagged_stages.select(
                *STAGE_KEY,
                "large_tasks",
                *largest_task_cols,
                *named_exprs(recommendation=recommendation),
            )
        candidate_tasks = telemetry.tasks_of(flagged_stages)
    large_tasks = with_columns(candidate_tasks, bytes=LARGEST_FLOW).filter(
        f"bytes > {limits.huge_partition_bytes}"
    )
    largest_task_expr = f"min(struct(-bytes, task_id, {LARGEST_FLOW_NAME} AS flow))"
    return large_tasks.groupBy(*STAGE_KEY).agg(
        *named_exprs(
            large_tasks="count(*)",
            max_bytes="max(bytes)",
            task_id=f"{largest_task_expr}.task_id",
            flow=f"{largest_task_expr}.flow",
            recommendation=recommendation,
        )
    )


def get_shuffle_read_stages(telemetry: Telemetry) -> DataFrame:
    """Return completed stage attempts that read shuffle data, with their mean partition size as `mean_bytes`."""
    shuffle_stages = telemetry.stages.filter(
        "status = 'COMPLETE' AND shuffle_read_bytes > 0 AND num_tasks > 0"
    )
    return with_columns(
        shuffle_stages, mean_bytes="try_divide(shuffle_read_bytes, num_tasks)"
    )


def partition_count(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find shuffle stages with oversized or undersized partitions, and suggest a count that meets the target size."""
    too_few = f"mean_bytes > {limits.max_partition_bytes}"
    too_many = f"mean_bytes < {limits.min_partition_bytes} AND num_tasks > 1"
    partition_config = telemetry.environments.select(
        *RUN_KEY,
        *named_exprs(configured=spark_property("spark.sql.shuffle.partitions", "200")),
    )
    return skew_safe_join(
        get_shuffle_read_stages(telemetry).filter(f"{too_few} OR {too_many}"),
        partition_config,
        RUN_KEY,
        "left",
    ).select(
        *STAGE_KEY,
        "num_tasks",
        "mean_bytes",
        *named_exprs(
            level=f"IF({too_few}, 'too_few', 'too_many')",
            suggested_partitions=f"ceil(shuffle_read_bytes / {limits.target_partition_bytes})",
            configured_partitions=parse_count("configured"),
            recommendation=f"""IF({too_few}, {build_recommendation(advice.MORE_PARTITIONS)},
                                  {build_recommendation(advice.FEWER_PARTITIONS, advice.COALESCE_PARTITIONS)})""",
        ),
    )
