"""Generate a Markdown performance report for each application."""

from pyspark.sql import DataFrame

from runprism.functions.arrays import or_empty
from runprism.functions.columns import (
    literal,
    named_exprs,
    format_template,
    with_columns,
)
from runprism.functions.display import format_duration
from runprism.functions.markdown import blocks, escape_inline, numbered_list
from runprism.rules import advice
from runprism.rules.diagnosis import SEVERITIES
from runprism.sinks.documents import path_segment, write_documents
from runprism.tables import RUN_KEY

_REPORT_TEMPLATE = """# Spark Performance Report

## Executive Summary

{}

## Application Overview

{}

## Findings

{}

## Recommendations

{}
"""

_OVERVIEW_FIELDS = {
    "Application": escape_inline("app_id"),
    "Name": escape_inline("app_name"),
    "Attempt": escape_inline("nullif(attempt_id, '')"),
    "Status": "status",
    "Duration": format_duration("duration_ms"),
    "User": escape_inline("spark_user"),
    "Spark version": escape_inline("spark_version"),
    "Master": escape_inline("master"),
    "Executors": format_template(
        "{} ({} active)", "total_executors", "active_executors"
    ),
    "Jobs": "jobs_label",
    "Stages": "stages_label",
    "Tasks": format_template(
        "{} of {} completed",
        "format_number(completed_tasks, 0)",
        "format_number(total_tasks, 0)",
    ),
    "SQL executions": "sql_label",
}

_FINDING_TEMPLATE = """### Finding {}: {}
- **Severity**: {}
- **Evidence**: {}
- **Recommendation**: {}"""


def _executive_summary_expr() -> str:
    severity_counts = (
        f"size(filter(problems, problem -> problem.severity = '{severity}'))"
        for severity in SEVERITIES
    )
    summary_expr = format_template(
        "Findings in this run: {}. Kinds of problem by severity: {} high, {} medium and {} low. Start with: {}.",
        "finding_count",
        *severity_counts,
        "get(problems, 0).title",
    )
    return f"IF(finding_count = 0, {literal('No rule found a problem in this run.')}, {summary_expr})"


def render_report(overview: DataFrame, ranked_problems: DataFrame) -> DataFrame:
    """Render a Markdown `report` column for each row of `overview`.

    `overview` comes from `summaries.summarize_applications` and `ranked_problems` from `diagnosis.rank_problems`.
    """
    problems_by_run = ranked_problems.groupBy(*RUN_KEY).agg(
        *named_exprs(
            problems="sort_array(collect_list(struct(priority, rule_name, title, severity, evidence, recommendation)))",
            finding_count="sum(finding_count)",
        )
    )
    runs = with_columns(
        overview.join(problems_by_run, list(RUN_KEY), "left"),
        problems=or_empty("problems"),
        finding_count="coalesce(finding_count, 0)",
    )
    finding_expr = format_template(
        _FINDING_TEMPLATE,
        "problem.priority",
        "problem.title",
        "problem.severity",
        escape_inline("problem.evidence"),
        "problem.recommendation",
    )
    actions_expr = f"flatten(transform(problems, problem -> {advice.split_recommendation('problem.recommendation')}))"
    report_expr = format_template(
        _REPORT_TEMPLATE,
        _executive_summary_expr(),
        format_template(
            "\n".join(f"- **{label}**: {{}}" for label in _OVERVIEW_FIELDS),
            *_OVERVIEW_FIELDS.values(),
        ),
        blocks(f"transform(problems, problem -> {finding_expr})", "None."),
        numbered_list(f"array_distinct({actions_expr})", "Nothing needs to change."),
    )
    return runs.select(
        *RUN_KEY,
        *named_exprs(
            rule_names="sort_array(problems.rule_name)",
            finding_count="finding_count",
            report=report_expr,
        ),
    )


def write(reports: DataFrame, folder: str) -> None:
    """Write each report to `<folder>/app_id=<app>.md`."""
    write_documents(
        with_columns(reports, path=f"concat({path_segment('app_id')}, '.md')"),
        "report",
        folder,
    )
