"""Diagnostic rules for SQL execution plans."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from runprism.functions.arrays import length
from runprism.functions.columns import lookup, named_exprs, with_columns
from runprism.operators.joins import skew_safe_join
from runprism.plans import graph, offload, text
from runprism.rules import advice, profiles
from runprism.rules.advice import build_recommendation
from runprism.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from runprism.tables import EXECUTION_KEY, NODE_KEY, RUN_KEY
from runprism.telemetry import Telemetry

IS_MERGE_JOIN = "node_name = 'SortMergeJoin'"
IS_CROSS_JOIN = "node_name IN ('BroadcastNestedLoopJoin', 'CartesianProduct')"

# The native operator that replaces each Spark operator when offloading succeeds.
NATIVE_EQUIVALENTS = {
    "SortMergeJoin": "ShuffledHashJoinExecTransformer",
    "HashAggregate": "RegularHashAggregateExecTransformer",
    "Sort": "SortExecTransformer",
}

LAYOUT_KINDS = ("partition", "clustering", "zorder")

IS_BROADCAST = "node_name IN ('BroadcastExchange', 'ColumnarBroadcastExchange')"
IS_REPLACEMENT = "node_name = 'ReplaceData'"


def mean_file_bytes(total_bytes: str, file_count: str) -> str:
    return f"IF({file_count} > 0, {total_bytes} / {file_count}, NULL)"


def _detect_small_files(
    telemetry: Telemetry, direction: str, limits: Thresholds
) -> DataFrame:
    nodes = with_columns(
        profiles.node_measures(telemetry),
        file_count=f"files_{direction}",
        total_bytes=f"bytes_{direction}",
    )
    file_stats = with_columns(
        nodes, mean_bytes=mean_file_bytes("total_bytes", "file_count")
    )
    return file_stats.filter(
        f"file_count > {limits.many_files} AND mean_bytes < {limits.small_file_bytes}"
    )


def small_files_read(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find scans that read many small files."""
    scans = _detect_small_files(telemetry, "read", limits).select(
        *NODE_KEY, "node_name", "file_count", "total_bytes", "mean_bytes"
    )
    return with_columns(
        scans, recommendation=build_recommendation(advice.COMPACT_SOURCE)
    )


def small_files_written(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find writes that produce many small files, and suggest a repartitioning strategy and target file count."""
    return _detect_small_files(telemetry, "written", limits).select(
        *NODE_KEY,
        "file_count",
        "total_bytes",
        "mean_bytes",
        *named_exprs(
            files_per_partition="IF(partitions > 0, file_count / partitions, NULL)",
            remedy="IF(partitions > 0, 'repartition_by_key', 'repartition_to_count')",
            suggested_files=f"greatest(ceil(total_bytes / {limits.target_file_bytes}), 1)",
        ),
    )


def large_broadcasts(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find broadcasts large enough to cause memory pressure on every executor."""
    node_sizes = profiles.node_measures(telemetry).select(
        *NODE_KEY, "node_name", "data_bytes"
    )
    return with_columns(
        node_sizes.filter(f"{IS_BROADCAST} AND data_bytes > {limits.broadcast_bytes}"),
        recommendation=build_recommendation(advice.BROADCAST_LESS),
    )


def broadcast_candidates(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find sort-merge joins with a side small enough to broadcast. Tier 1 marks the strongest candidates."""
    tier_conditions = [
        f"small_bytes < {limits.tiny_join_side_bytes}",
        *(
            f"small_bytes < {max_small} AND large_bytes > {min_large}"
            for max_small, min_large in limits.lopsided_joins
        ),
    ]
    join_sizes = (
        profiles.join_flows(telemetry)
        .filter(
            f"{IS_MERGE_JOIN} AND size(sides) = 2 AND forall(sides, side -> side.input_bytes IS NOT NULL)"
        )
        .select(
            *NODE_KEY,
            *named_exprs(
                small_bytes="array_min(sides.input_bytes)",
                large_bytes="array_max(sides.input_bytes)",
            ),
        )
    )
    return with_columns(
        join_sizes,
        tier=f"CASE {' '.join(f'WHEN {condition} THEN {tier}' for tier, condition in enumerate(tier_conditions, 1))} END",
        recommendation=f"""IF(small_bytes > {limits.broadcast_bytes},
                              {build_recommendation(advice.BROADCAST_MORE, advice.CHECK_BROADCAST_MEMORY)},
                              {build_recommendation(advice.BROADCAST_MORE, advice.COLLECT_STATISTICS)})""",
    ).filter("tier IS NOT NULL")


def cross_joins(telemetry: Telemetry) -> DataFrame:
    """Return cross joins with their row pair count, computed as a double because it can overflow a bigint."""
    input_row_counts = (
        profiles.join_flows(telemetry)
        .filter(f"{IS_CROSS_JOIN} AND size(sides) = 2")
        .select(
            *NODE_KEY,
            "node_name",
            *named_exprs(
                left_rows="get(sides, 0).input_rows",
                right_rows="get(sides, 1).input_rows",
            ),
        )
    )
    return with_columns(input_row_counts, scanned_rows="double(left_rows) * right_rows")


def large_cross_joins(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find joins without an equality condition whose row pair count exceeds the threshold."""
    return with_columns(
        cross_joins(telemetry).filter(f"scanned_rows > {limits.cross_join_rows}"),
        recommendation=build_recommendation(advice.ADD_JOIN_CONDITION),
    )


def long_filters(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find executions with very long filter conditions, which are usually generated lists of values."""
    return (
        text.condition_lengths(telemetry.plan_texts)
        .filter(f"array_max(lengths) > {limits.filter_characters}")
        .select(
            *EXECUTION_KEY,
            *named_exprs(
                long_conditions=length(
                    f"filter(lengths, characters -> characters > {limits.filter_characters})"
                ),
                max_chars="array_max(lengths)",
                recommendation=build_recommendation(advice.JOIN_FILTER_VALUES),
            ),
        )
    )


def _scans_without_layout_filter(scans: DataFrame, telemetry: Telemetry) -> DataFrame:
    stack_args = ", ".join(
        f"'{kind}', array_compact({kind}_columns)" for kind in LAYOUT_KINDS
    )
    layouts = telemetry.table_layouts.selectExpr(
        "table_name",
        f"stack({len(LAYOUT_KINDS)}, {stack_args}) AS (layout_kind, layout_columns)",
    ).filter("size(layout_columns) > 0")
    return (
        skew_safe_join(scans, layouts, ["table_name"])
        .filter(
            "NOT exists(layout_columns, name -> array_contains(filter_columns, lower(name)))"
        )
        .groupBy(*EXECUTION_KEY, "table_name", "layout_kind")
        .agg(
            *named_exprs(
                scan_count="count(*)",
                recommendation=build_recommendation(advice.FILTER_ON_LAYOUT),
            )
        )
    )


def full_scans(telemetry: Telemetry) -> DataFrame:
    """Find file scans that filter on none of a table layout's columns (partition, clustering or Z-order)."""
    return _scans_without_layout_filter(profiles.file_scans(telemetry), telemetry)


def full_batch_scans(telemetry: Telemetry) -> DataFrame:
    """Like `full_scans`, but for Iceberg and other DataSource V2 tables. Runtime filters are also considered."""
    return _scans_without_layout_filter(
        text.batch_scans(telemetry.plan_texts), telemetry
    )


def redundant_shuffles(telemetry: Telemetry) -> DataFrame:
    """Find shuffles of data already shuffled on the same keys, grouped by execution and shuffle keys."""
    count_exprs = named_exprs(
        shuffle_count="count(*)", redundant_count="count_if(is_redundant)"
    )
    shuffle_counts = (
        text.hash_shuffles(telemetry.plan_texts)
        .groupBy(*EXECUTION_KEY, "shuffle_keys")
        .agg(*count_exprs)
    )
    return with_columns(
        shuffle_counts.filter("redundant_count > 0"),
        recommendation=build_recommendation(advice.KEEP_PARTITIONING),
    )


def scans_without_statistics(telemetry: Telemetry) -> DataFrame:
    """Find scans of tables that are known to have no statistics."""
    tables_without_stats = telemetry.table_layouts.filter("NOT has_statistics").select(
        "table_name", "table_format"
    )
    return skew_safe_join(
        profiles.file_scans(telemetry).drop("filter_columns"),
        tables_without_stats,
        ["table_name"],
    )


def missing_statistics(telemetry: Telemetry) -> DataFrame:
    """Find the tables scanned in each run that are known to have no statistics."""
    return (
        scans_without_statistics(telemetry)
        .groupBy(*RUN_KEY, "table_name")
        .agg(
            *named_exprs(
                execution_count="count(DISTINCT execution_id)",
                table_format="max(table_format)",
                recommendation=build_recommendation(advice.COLLECT_STATISTICS),
            )
        )
    )


def wasteful_replacements(
    telemetry: Telemetry,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    metric_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find table updates that rewrite many files for few records (`inefficient`) or most of the table (`bulk`).

    `metric_names` overrides entries in `profiles.REPLACE_METRICS`.
    """
    if metric_names:
        node_metrics = graph.nodes_with_metrics(
            telemetry.sql_executions, **{**profiles.REPLACE_METRICS, **metric_names}
        )
    else:
        node_metrics = profiles.node_measures(telemetry)
    rewrite_ratios = node_metrics.filter(IS_REPLACEMENT).select(
        *NODE_KEY,
        *named_exprs(
            file_share="try_divide(removed_files, total_files)",
            record_share="try_divide(changed_records, total_records)",
        ),
    )
    return with_columns(
        rewrite_ratios,
        inefficient=f"(file_share > {limits.replaced_files} AND record_share < {limits.changed_records}) IS TRUE",
        bulk=f"(file_share > {limits.bulk_replaced_files}) IS TRUE",
        recommendation=build_recommendation(
            advice.MERGE_ON_READ, advice.LOCALISE_UPDATES
        ),
    ).filter("inefficient OR bulk")


def offload_fallbacks(telemetry: Telemetry) -> DataFrame:
    """Find operators that fell back to the JVM in runs using a native engine, excluding wrappers and conversions."""
    jvm_nodes = graph.nodes(telemetry.sql_executions).filter(
        f"""NOT ({offload.is_native("node_name")}
                 OR contains(node_name, 'Columnar')
                 OR startswith(node_name, 'WholeStageCodegen')
                 OR node_name IN ('AdaptiveSparkPlan', 'AQEShuffleRead'))"""
    )
    fallbacks = jvm_nodes.select(
        *NODE_KEY,
        "node_name",
        *named_exprs(expected_native=lookup("node_name", NATIVE_EQUIVALENTS)),
    )
    return offload.filter_accelerated_runs(fallbacks, telemetry.sql_executions)
