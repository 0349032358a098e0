"""Graph representation of query plans: nodes, node metrics and child-to-parent edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from runprism.functions.arrays import first_per_key, or_empty
from runprism.functions.columns import literal, literals, named_exprs, with_columns
from runprism.functions.units import parse_metric_value, parse_metric_unit
from runprism.operators.fence import optimizer_barrier
from runprism.plans.flows import join_sides_column
from runprism.tables import EXECUTION_KEY, NODE_KEY

# Spark's names for the node metrics used by the analyses.
OUTPUT_ROWS = "number of output rows"
DATA_SIZE = "data size"
FILES_READ = "number of files read"
BYTES_READ = "size of files read"
FILES_WRITTEN = "number of written files"
BYTES_WRITTEN = "written output"
PARTITIONS_WRITTEN = "number of dynamic part"

IS_JOIN = "contains(node.node_name, 'Join') OR node.node_name = 'CartesianProduct'"

DISTINCT_NODES = first_per_key("nodes", "node_id")
TOPOLOGY_COLUMNS = ("nodes.node_id", "edges.from_id", "edges.to_id")


def operator_name(node_name: str) -> str:
    """Build an expression for a node's name up to the first space, e.g. `Scan` for `Scan parquet sales`."""
    return f"substring_index({node_name}, ' ', 1)"


def filter_plans_by_node(executions_df: DataFrame, condition: str) -> DataFrame:
    """Return the deduplicated `nodes` and the `edges` of executions where any `node` matches `condition`."""
    matching_df = executions_df.filter(f"exists(nodes, node -> {condition})")
    return optimizer_barrier(
        matching_df.select(*EXECUTION_KEY, "edges", *named_exprs(nodes=DISTINCT_NODES))
    )


def graphs(executions_df: DataFrame) -> DataFrame:
    """Return each execution's deduplicated `nodes` and the `edges` between them, keeping duplicate edges.

    Dangling edges are detected by checking the few unknown IDs, which is cheaper than searching all known IDs.
    """
    unknown_ids = "array_compact(array_except(concat(edges.from_id, edges.to_id), coalesce(nodes.node_id, array())))"
    plans_df = optimizer_barrier(
        executions_df.select(
            *EXECUTION_KEY,
            *named_exprs(nodes=DISTINCT_NODES, unknown_ids=unknown_ids),
            "edges",
        )
    )
    is_dangling = "array_contains(unknown_ids, edge.from_id) OR array_contains(unknown_ids, edge.to_id)"
    valid_edges = or_empty(f"filter(edges, edge -> NOT ({is_dangling}))")
    return optimizer_barrier(
        plans_df.select(*EXECUTION_KEY, "nodes", *named_exprs(edges=valid_edges))
    )


def nodes(executions_df: DataFrame) -> DataFrame:
    """Return one row per node, with its name and metrics array."""
    return executions_df.selectExpr(*EXECUTION_KEY, f"inline({DISTINCT_NODES})")


def metric_value(metrics: str, name: str) -> str:
    """Build an expression for the numeric value of the first metric called `name`."""
    position = f"int(array_position({metrics}.metric_name, {literal(name)}))"
    return parse_metric_value(f"get({metrics}, {position} - 1).metric_value")


def nodes_with_metrics(executions_df: DataFrame, **metric_names: str) -> DataFrame:
    """Return the nodes that report any of the named metrics, with one numeric column per metric."""
    requested_names = f"array({literals(metric_names.values())})"
    matching_df = nodes(executions_df).filter(
        f"arrays_overlap(metrics.metric_name, {requested_names})"
    )
    metric_exprs = {
        column: metric_value("metrics", name) for column, name in metric_names.items()
    }
    return optimizer_barrier(
        matching_df.select(*NODE_KEY, "node_name", *named_exprs(**metric_exprs))
    )


def node_metrics(executions_df: DataFrame) -> DataFrame:
    """Return one row per node and metric, with the display string parsed into an amount and a unit."""
    raw_metrics_df = nodes(executions_df).selectExpr(
        *NODE_KEY, "node_name", f"inline({first_per_key('metrics', 'metric_name')})"
    )
    return with_columns(
        raw_metrics_df, amount=parse_metric_value("metric_value")
    ).select(
        *NODE_KEY,
        "metric_name",
        "node_name",
        "amount",
        *named_exprs(
            unit=f"IF(amount IS NULL, NULL, {parse_metric_unit('metric_value')})"
        ),
    )


def joins(executions_df: DataFrame) -> DataFrame:
    """Return one row per join node, with each child's `child_id`, `input_rows` and `input_bytes` in `sides`.

    Sides are ordered by child ID. Sorts and projections report neither rows nor bytes, so each metric is taken
    from the nearest descendant that reports it.
    """
    byte_count = f"coalesce({metric_value('node.metrics', DATA_SIZE)}, {metric_value('node.metrics', BYTES_READ)})"
    metric_arrays = (
        f"transform(nodes, node -> {expr})"
        for expr in (metric_value("node.metrics", OUTPUT_ROWS), byte_count)
    )
    join_nodes = f"transform(filter(nodes, node -> {IS_JOIN}), node -> struct(node.node_id, node.node_name))"
    plans_df = with_columns(
        filter_plans_by_node(executions_df, IS_JOIN), chosen=join_nodes
    )
    sides = join_sides_column("chosen.node_id", *TOPOLOGY_COLUMNS, *metric_arrays)
    return plans_df.select(
        *EXECUTION_KEY, "chosen", posexplode(sides).alias("place", "sides")
    ).selectExpr(
        *EXECUTION_KEY,
        "chosen[place].node_id AS node_id",
        "chosen[place].node_name AS node_name",
        "sides",
    )


def join_sides(
    executions_df: DataFrame, joins_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per join side. Pass a precomputed `joins` result as `joins_df` to skip the plan traversal."""
    return (
        (joins(executions_df) if joins_df is None else joins_df)
        .selectExpr("*", "posexplode(sides) AS (place, side)")
        .selectExpr(
            *NODE_KEY,
            "side.child_id",
            "node_name",
            "place + 1L AS side_no",
            "side.input_rows",
            "side.input_bytes",
        )
    )
