"""Table maintenance recommendations, built by aggregating findings across all runs that use each table."""

from functools import reduce

from pyspark.sql import DataFrame

from runprism.functions.columns import lookup, named_exprs, with_columns
from runprism.operators.joins import skew_safe_join
from runprism.plans import text
from runprism.rules import executions
from runprism.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from runprism.tables import EXECUTION_KEY, RUN_KEY
from runprism.telemetry import Telemetry

# File compaction command for each table format.
COMPACTION_COMMANDS = {"delta": "OPTIMIZE", "iceberg": "rewrite_data_files"}

_REMEDIATION_TEMPLATES = {
    "OPTIMIZE": "Run OPTIMIZE {} to merge its small files.",
    "rewrite_data_files": "Call rewrite_data_files on {} to merge its small files.",
    "compact": "Rewrite {} in files of about 128 MB.",
    "merge_on_read": "Switch {} to merge-on-read, so that small updates no longer rewrite whole files.",
    "collect_statistics": "Run ANALYZE TABLE {} COMPUTE STATISTICS, so that joins are planned from its real size.",
}


def plan(telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Return one row per table and maintenance action, with the number of findings and affected runs."""
    table_name_expr = "IF(split_part(node_name, ' ', 1) IN ('Scan', 'ScanTransformer'), split_part(node_name, ' ', 3), NULL)"
    small_files = executions.small_files_read(telemetry, limits).select(
        *RUN_KEY,
        "total_bytes",
        "file_count",
        *named_exprs(table_name=table_name_expr, action="'compact'"),
    )
    rewrites = (
        executions.wasteful_replacements(telemetry, limits)
        .filter("inefficient")
        .join(text.rewritten_tables(telemetry.sql_executions), list(EXECUTION_KEY))
        .selectExpr(*RUN_KEY, "table_name", "'merge_on_read' AS action")
    )
    missing_stats = with_columns(
        executions.missing_statistics(telemetry), action="'collect_statistics'"
    )
    findings = reduce(
        lambda acc, df: acc.unionByName(df, True),
        [small_files, rewrites, missing_stats],
    )
    totals = (
        findings.filter("table_name != ''")
        .groupBy("table_name", "action")
        .agg(
            *named_exprs(
                finding_count="count(*)",
                run_count=f"count(DISTINCT {', '.join(RUN_KEY)})",
                mean_file_bytes="try_divide(sum(double(total_bytes)), sum(file_count))",
            )
        )
    )
    formats = telemetry.table_layouts.select("table_name", "table_format")
    action_expr = f"IF(action = 'compact', {lookup('lower(table_format)', COMPACTION_COMMANDS, 'action')}, action)"
    return with_columns(
        skew_safe_join(totals, formats, ["table_name"], "left"), action=action_expr
    ).select(
        *(
            "table_name",
            "action",
            "table_format",
            "finding_count",
            "run_count",
            "mean_file_bytes",
        ),
        *named_exprs(
            recommendation=f"replace({lookup('action', _REMEDIATION_TEMPLATES)}, '{{}}', table_name)"
        ),
    )
