"""Entry points that analyse and export the plans in a folder of telemetry tables.

Exports write to `output`, which defaults to a scratch folder, and return the data read back from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runprism.functions.columns import named_exprs
from runprism.operators.filters import filter_by_values
from runprism.plans import export, graph, offload, text
from runprism.sinks import exports
from runprism.store.concurrent import run_concurrently
from runprism.store.folders import scratch_folder
from runprism.tables import EXECUTION_KEY
from runprism.telemetry import Telemetry


def _read_executions(
    spark: SparkSession,
    folder: str,
    app_id: str | None,
    attempt_id: str | None,
    execution_id: int | None,
) -> DataFrame:
    return filter_by_values(
        Telemetry.read(spark, folder, app_id, attempt_id).sql_executions,
        execution_id=execution_id,
    )


def plan_sections(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    execution_id: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Split each plan's text into its initial and final sections."""
    return text.sections(
        _read_executions(spark, folder, app_id, attempt_id, execution_id), nested
    )


def aqe_effect(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Report what adaptive query execution (AQE) changed between each query's initial and final plans."""
    return text.adaptive_changes(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans).plan_texts
    )


def plan_node_metrics(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    execution_id: int | None = None,
) -> DataFrame:
    """Parse the display strings of plan node metrics into numeric values and units."""
    return graph.node_metrics(
        _read_executions(spark, folder, app_id, attempt_id, execution_id)
    )


def join_inputs(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    execution_id: int | None = None,
) -> DataFrame:
    """Return the input row and byte counts for each side of every join."""
    return graph.join_sides(
        _read_executions(spark, folder, app_id, attempt_id, execution_id)
    )


def offload_coverage(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Return each query's native execution coverage and row/columnar conversion counts."""
    return offload.coverage(
        Telemetry.read(spark, folder, app_id, attempt_id).sql_executions
    )


def native_segments(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Return the connected segments of native execution in each plan."""
    return offload.segments(
        Telemetry.read(spark, folder, app_id, attempt_id).sql_executions
    )


def export_sql_json(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Export each SQL execution, including its plan and metrics, as a JSON document that round-trips losslessly."""
    output = output or scratch_folder(spark, "executions")
    executions_df = Telemetry.read(spark, folder, app_id, attempt_id).sql_executions
    exports.export(executions_df, output, "json")
    return exports.read_export(spark, output, "json", executions_df.schema).select(
        *EXECUTION_KEY,
        "status",
        "description",
        "duration",
        "error_message",
        "success_job_ids",
        *named_exprs(
            plan_chars="bigint(length(plan_description))",
            node_count="bigint(array_size(nodes))",
            edge_count="bigint(array_size(edges))",
        ),
    )
