"""Drill down into the final plans and stages of queries whose duration changed.

`comparison_df` is any subset of the output of `benchmark.compare_query_times`, usually its top regressions.
"""

from pyspark.sql import DataFrame

from runprism.analysis import stages
from runprism.compare import pairs
from runprism.functions.arrays import length
from runprism.functions.columns import named_exprs
from runprism.operators.joins import skew_safe_join
from runprism.plans import graph
from runprism.store.folders import materialize
from runprism.tables import EXECUTION_KEY, RUN_KEY
from runprism.telemetry import Telemetry

QUERY_KEY = ("request_id", "query_name")


def get_plan_operators(telemetry: Telemetry) -> DataFrame:
    """Return each execution's `operators` array, which is null if its plan was not recorded."""
    names_expr = f"transform({graph.DISTINCT_NODES}, node -> {graph.operator_name('node.node_name')})"
    operators_expr = f"IF(nodes IS NULL, NULL, filter({names_expr}, name -> name != 'WholeStageCodegen'))"
    return telemetry.sql_executions.select(
        *EXECUTION_KEY, *named_exprs(operators=operators_expr)
    )


def collect_plan_changes(telemetry: Telemetry, comparison_df: DataFrame) -> DataFrame:
    """Return a `plan_changes` array of differing operator counts for each query with both plans recorded."""
    operators_df = skew_safe_join(
        pairs.unpivot_sides(comparison_df, *QUERY_KEY),
        get_plan_operators(telemetry),
        EXECUTION_KEY,
    )
    count_fields = ", ".join(
        f"{length(f'filter({side}, other -> other = name)')} AS {side}_count"
        for side in pairs.SIDES
    )
    names_expr = "sort_array(array_union(baseline, candidate))"
    counts_expr = f"transform({names_expr}, name -> struct(name AS operator_name, {count_fields}))"
    return pairs.pivot_sides(operators_df, QUERY_KEY, "operators").select(
        *QUERY_KEY,
        *named_exprs(
            plan_changes=f"filter({counts_expr}, pair -> pair.baseline_count != pair.candidate_count)"
        ),
    )


def get_plan_changes(telemetry: Telemetry, comparison_df: DataFrame) -> DataFrame:
    """Return one row per query and operator whose count differs between the two final plans."""
    return (
        collect_plan_changes(telemetry, comparison_df)
        .selectExpr(*QUERY_KEY, "inline(plan_changes)")
        .selectExpr("*", "candidate_count - baseline_count AS count_change")
    )


def build_stage_profiles(
    telemetry: Telemetry, comparison_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return aggregated stage metrics and the slowest stage's task skew for each query and side."""
    sides_df = materialize(
        pairs.unpivot_sides(comparison_df, *QUERY_KEY, *passthrough_cols)
    )
    filtered_telemetry = telemetry.only_those(sides_df.select(*RUN_KEY)).only_those(
        sides_df.select(*EXECUTION_KEY)
    )
    metrics_df = stages.aggregate_execution_metrics(
        filtered_telemetry, filtered_telemetry.sql_executions
    )
    return stages.with_slowest_spread(
        skew_safe_join(sides_df, metrics_df, EXECUTION_KEY), telemetry
    )


def get_slowest_stages(telemetry: Telemetry, comparison_df: DataFrame) -> DataFrame:
    """Return the run time, GC time, shuffle size and skew of each side's slowest completed stage."""
    return (
        build_stage_profiles(telemetry, comparison_df)
        .filter("slowest IS NOT NULL")
        .selectExpr(
            *QUERY_KEY,
            "side",
            "stage_id",
            "stage_attempt_id",
            "slowest.executor_run_time AS run_ms",
            "slowest.jvm_gc_time AS gc_ms",
            "slowest.shuffle_read_bytes",
            "slowest.shuffle_write_bytes",
            "skew_ratio",
        )
    )
