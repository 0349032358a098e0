"""Grade stages, runs and SQL executions as OK, Warning or Critical.

Grade thresholds are separate from the rule thresholds. Some are stricter, so that a scorecard
shows a metric degrading before a rule fires.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from runprism.functions.columns import named_exprs
from runprism.functions.units import GB, MB
from runprism.plans import text
from runprism.rules import executions, profiles, resources
from runprism.tables import EXECUTION_KEY, RUN_KEY, STAGE_KEY
from runprism.telemetry import Telemetry


class GradeBand(NamedTuple):
    """SQL predicates on `measure` for the OK and Critical grades. Values matching neither are graded Warning."""

    ok: str
    critical: str


STAGE_BANDS = {
    "task_skew": GradeBand("measure < 2", "measure > 5"),
    "memory_spill": GradeBand("measure = 0", "measure > input_bytes / 10"),
    "disk_spill": GradeBand("measure = 0", f"measure > {GB}"),
    "shuffle_ratio": GradeBand("measure < 1", "measure > 3"),
    "partition_size": GradeBand(
        f"measure BETWEEN {64 * MB} AND {256 * MB}",
        f"measure < {16 * MB} OR measure > {GB}",
    ),
    "max_partition": GradeBand(f"measure < {2 * GB}", f"measure > {5 * GB}"),
}

RUN_BANDS = {
    "gc_ratio": GradeBand("measure < 0.05", "measure > 0.15"),
    "memory_per_core": GradeBand(
        "measure BETWEEN 4 AND 8", "measure < 2 OR measure > 16"
    ),
    "idle_cores": GradeBand("measure < 0.2", "measure > 0.5"),
    "executor_memory": GradeBand(
        "measure BETWEEN 0.7 AND 0.9", "measure < 0.5 OR measure > 0.95"
    ),
    "driver_heap": GradeBand("measure < 0.8", "measure > 0.95"),
}

EXECUTION_BANDS = {
    "file_size": GradeBand(f"measure > {64 * MB}", f"measure < {3 * MB}"),
    "broadcast_size": GradeBand(f"measure < {256 * MB}", f"measure > {GB}"),
    "cross_join_rows": GradeBand("measure < 1e9", "measure > 1e10"),
    "filter_length": GradeBand("measure < 500", "measure > 1000"),
    "files_replaced": GradeBand("measure < 0.3", "measure > 0.6"),
}


def _grade_measures(
    measures: DataFrame, keys: Sequence[str], bands: dict[str, GradeBand]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{metric}' THEN CASE WHEN {ok} THEN 'OK' WHEN {critical} THEN 'Critical' ELSE 'Warning' END"
        for metric, (ok, critical) in bands.items()
    )
    non_null_measures = measures.filter("measure IS NOT NULL")
    return non_null_measures.select(
        *keys,
        "metric",
        "measure",
        *named_exprs(grade=f"CASE metric {when_clauses} END"),
    )


def _unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], **metric_exprs: str
) -> DataFrame:
    """Unpivot `metric_exprs` into (`id_columns`, metric, measure) rows, one per input row and metric."""
    stack_args = ", ".join(
        f"'{metric}', double({expr})" for metric, expr in metric_exprs.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(metric_exprs)}, {stack_args}) AS (metric, measure)"
    )


def of_stages(telemetry: Telemetry) -> DataFrame:
    """Grade each completed stage attempt on skew, spill, shuffle and partition sizes."""
    measures = _unpivot_measures(
        telemetry.stages.filter("status = 'COMPLETE'").join(
            profiles.stage_profiles(telemetry), list(STAGE_KEY), "left"
        ),
        [*STAGE_KEY, "input_bytes"],
        task_skew="skew_ratio",
        memory_spill="IF(input_bytes IS NULL, NULL, memory_bytes_spilled)",
        disk_spill="disk_bytes_spilled",
        shuffle_ratio="IF(input_bytes > 0, (shuffle_read_bytes + shuffle_write_bytes) / input_bytes, NULL)",
        partition_size="IF(shuffle_read_bytes > 0 AND num_tasks > 0, shuffle_read_bytes / num_tasks, NULL)",
        max_partition="max_flow_bytes",
    )
    return _grade_measures(measures, STAGE_KEY, STAGE_BANDS)


def of_runs(telemetry: Telemetry) -> DataFrame:
    """Grade each run on GC time, executor sizing, idle cores and heap usage."""
    gc_ratios = (
        telemetry.executors.filter("total_gc_time IS NOT NULL AND total_duration > 0")
        .groupBy(*RUN_KEY)
        .agg(*named_exprs(gc_ratio="sum(total_gc_time) / sum(total_duration)"))
    )
    measures = [
        _unpivot_measures(gc_ratios, RUN_KEY, gc_ratio="gc_ratio"),
        _unpivot_measures(
            resources.memory_per_core(telemetry), RUN_KEY, memory_per_core="gb_per_core"
        ),
        _unpivot_measures(
            resources.compute_core_utilization(telemetry),
            RUN_KEY,
            idle_cores="idle_rate",
        ),
        _unpivot_measures(
            resources.compute_heap_utilization(telemetry, "executor"),
            RUN_KEY,
            executor_memory="usage_ratio",
        ),
        _unpivot_measures(
            resources.compute_heap_utilization(telemetry, "driver"),
            RUN_KEY,
            driver_heap="usage_ratio",
        ),
    ]
    return _grade_measures(reduce(DataFrame.union, measures), RUN_KEY, RUN_BANDS)


def of_executions(telemetry: Telemetry) -> DataFrame:
    """Grade each SQL execution on its worst file size, broadcast, cross join, filter and table rewrite."""
    file_sizes = (
        executions.mean_file_bytes(f"bytes_{suffix}", f"files_{suffix}")
        for suffix in ("read", "written")
    )
    condition_lengths = text.condition_lengths(telemetry.plan_texts)
    measures = (
        _unpivot_measures(
            profiles.node_measures(telemetry),
            EXECUTION_KEY,
            file_size=f"least({', '.join(file_sizes)})",
            broadcast_size=f"IF({executions.IS_BROADCAST}, data_bytes, NULL)",
            files_replaced=f"IF({executions.IS_REPLACEMENT}, try_divide(removed_files, total_files), NULL)",
        )
        .union(
            _unpivot_measures(
                executions.cross_joins(telemetry),
                EXECUTION_KEY,
                cross_join_rows="scanned_rows",
            )
        )
        .union(
            _unpivot_measures(
                condition_lengths, EXECUTION_KEY, filter_length="array_max(lengths)"
            )
        )
    )
    worst_measures = measures.groupBy(*EXECUTION_KEY, "metric").agg(
        *named_exprs(measure="IF(metric = 'file_size', min(measure), max(measure))")
    )
    return _grade_measures(worst_measures, EXECUTION_KEY, EXECUTION_BANDS)
