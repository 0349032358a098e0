"""Measure how much of a plan is offloaded to a native engine such as Gluten with Velox."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from runprism.functions.columns import literals, named_exprs
from runprism.operators.joins import skew_safe_join
from runprism.plans import graph
from runprism.plans.flows import native_segments_column
from runprism.tables import EXECUTION_KEY, RUN_KEY

# Nodes that pass columnar batches between native operators.
PASS_THROUGH_NODES = ("ColumnarExchange", "ColumnarBroadcastExchange", "AQEShuffleRead")


def is_native(node_name: str) -> str:
    return f"endswith({graph.operator_name(node_name)}, 'Transformer')"


def filter_accelerated_runs(df: DataFrame, executions_df: DataFrame) -> DataFrame:
    """Filter `df` to the runs that have a native node in at least one execution."""
    offloaded_df = executions_df.filter(
        f"exists(nodes.node_name, name -> {is_native('name')})"
    )
    accelerated_runs_df = (
        graph.nodes(offloaded_df)
        .filter(is_native("node_name"))
        .select(*RUN_KEY)
        .distinct()
    )
    return skew_safe_join(df, accelerated_runs_df, RUN_KEY, "left_semi")


def coverage(executions_df: DataFrame) -> DataFrame:
    """Return the native node fraction and row/columnar conversion counts for each execution in an accelerated run."""
    counts_df = (
        graph.nodes(executions_df)
        .groupBy(*EXECUTION_KEY)
        .agg(
            *named_exprs(
                total_nodes="count(*)",
                native_nodes=f"count_if({is_native('node_name')})",
                coverage=f"count_if({is_native('node_name')}) / count(*)",
                to_row_count="count_if(node_name = 'VeloxColumnarToRow')",
                to_columnar_count="count_if(node_name = 'RowToVeloxColumnar')",
            )
        )
    )
    return filter_accelerated_runs(counts_df, executions_df)


def segments(executions_df: DataFrame) -> DataFrame:
    """Return the connected segments of native execution in each plan, identified by their lowest node ID."""
    native_condition = is_native("node.node_name")
    pass_through_condition = f"node.node_name IN ({literals(PASS_THROUGH_NODES)})"
    id_arrays = (
        f"filter(nodes, node -> {condition}).node_id"
        for condition in (native_condition, pass_through_condition)
    )
    native_segments = native_segments_column(*id_arrays, *graph.TOPOLOGY_COLUMNS)
    return graph.filter_plans_by_node(executions_df, native_condition).select(
        *EXECUTION_KEY, inline(native_segments)
    )
