"""Summarize a comparison as recommendations and as a Markdown report."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from runprism.compare import benchmark, causes, config, drilldown, pairs
from runprism.compare.benchmark import (
    IMPROVEMENT_THRESHOLD,
    REGRESSION_THRESHOLD,
    TOP_CHANGES,
)
from runprism.functions.arrays import or_empty
from runprism.functions.columns import (
    literal,
    lookup,
    named_exprs,
    format_template,
    with_columns,
)
from runprism.functions.display import format_decimal, format_duration
from runprism.functions.markdown import blocks, escape_inline, numbered_list, table
from runprism.sinks.documents import path_segment, write_documents
from runprism.telemetry import Telemetry


class Situation(NamedTuple):
    """A recommendation rule that matches a request when `condition` is true and `subjects` is a non-empty array."""

    condition: str
    subjects: str
    recommendation: str


_REGRESSED_QUERIES = "filter(queries, query -> query.status = 'REGRESSED')"

# In order of priority.
SITUATIONS = {
    "overall_regression": Situation(
        f"overall_speedup < {REGRESSION_THRESHOLD}",
        f"{_REGRESSED_QUERIES}.query_name",
        "The candidate is slower overall; hold it back and find the causes of its regressed queries",
    ),
    "gain_with_regressions": Situation(
        f"overall_speedup > {IMPROVEMENT_THRESHOLD}",
        f"{_REGRESSED_QUERIES}.query_name",
        "The candidate is faster overall; keep the gain and follow up on its regressed queries",
    ),
    "config_changed": Situation(
        "regressed_count > 0",
        "changes.property_key",
        "Queries regressed while relevant settings changed; revert those one at a time",
    ),
    "plan_changed": Situation(
        "true",
        f"filter({_REGRESSED_QUERIES}, query -> array_size(query.plan_changes) > 0).query_name",
        "Top regressions run a different plan; restore the old one with join hints or optimizer settings",
    ),
}

# Display label for each status in the query table.
STATUS_LABELS = {
    "IMPROVED": "✓ IMPROVED",
    "NEUTRAL": "≈ NEUTRAL",
    "REGRESSED": "⚠ REGRESSED",
}

_REPORT_TEMPLATE = """# Benchmark Comparison

## Overview

{}

## Configuration Changes

{}

## Query Results

{}

## Top Regressions

{}

## Top Improvements

{}

## Recommendations

{}
"""

_OVERVIEW_TEMPLATE = """- **Baseline**: {}
- **Candidate**: {}
- **Overall speedup**: {} ({} → {} over {} queries; geometric mean {})
- **Improved**: {} | **Regressed**: {} | **Neutral**: {}"""

_TOP_QUERY_TEMPLATE = """### {}: {} ({})
- **Duration**: {} → {}
- **Plan**: {}{}"""


def _summarize_comparisons(
    telemetry: Telemetry, requests_df: DataFrame, include_causes: bool = False
) -> DataFrame:
    """Return one row per compared request with totals, `queries` in table order, relevant `changes` and `advice`."""
    comparison_df = benchmark.compare_query_times(telemetry, requests_df)
    plan_changes_df = drilldown.collect_plan_changes(
        telemetry, benchmark.get_top_changes(comparison_df)
    )
    enriched_df = with_columns(
        comparison_df.join(plan_changes_df, list(drilldown.QUERY_KEY), "left"),
        cause="string(NULL)",
    )
    if include_causes:
        causes_df = with_columns(
            causes.explain(telemetry, requests_df),
            cause=format_template("{}. {}", "cause", "evidence"),
        )
        enriched_df = enriched_df.drop("cause").join(
            causes_df.select(*drilldown.QUERY_KEY, "cause"),
            list(drilldown.QUERY_KEY),
            "left",
        )
    query_struct = """struct(row_no, change_no, query_name, status, speedup, delta_seconds,
                      baseline.ms AS baseline_ms, candidate.ms AS candidate_ms, plan_changes, cause)"""
    aggregated_df = (
        enriched_df.groupBy("request_id")
        .agg(
            *named_exprs(
                **benchmark.TOTALS, queries=f"sort_array(collect_list({query_struct}))"
            )
        )
        .join(
            config.collect_config_changes(telemetry, requests_df), "request_id", "left"
        )
    )
    situation_structs = ", ".join(
        f"""struct('{name}' AS situation, {priority} AS priority,
                   IF({condition}, sort_array({subjects}), array()) AS subjects,
                   concat({literal(recommendation)}, ': ', array_join({subjects}, ', '), '.') AS recommendation)"""
        for priority, (name, (condition, subjects, recommendation)) in enumerate(
            SITUATIONS.items(), 1
        )
    )
    summary_df = with_columns(
        aggregated_df, changes=or_empty("filter(changes, change -> change.relevant)")
    )
    return with_columns(
        summary_df,
        advice=f"filter(array({situation_structs}), item -> size(item.subjects) > 0)",
    )


def detect_situations(telemetry: Telemetry, requests_df: DataFrame) -> DataFrame:
    """Return one row per request and matching rule in `SITUATIONS`."""
    return _summarize_comparisons(telemetry, requests_df).selectExpr(
        "request_id", "inline(advice)"
    )


def _format_seconds(ms: str) -> str:
    return format_template("{}s", format_decimal(f"{ms} / 1000", 1))


def _format_delta(seconds: str) -> str:
    return format_template(
        "{}{}s", f"IF({seconds} > 0, '+', '')", format_decimal(seconds, 1)
    )


def _format_speedup(speedup: str) -> str:
    return format_template("{}x", format_decimal(speedup, 2))


def _top_queries(status: str) -> str:
    filtered_expr = f"filter(queries, query -> query.status = '{status}' AND query.change_no <= {TOP_CHANGES})"
    return f"array_sort({filtered_expr}, (one, other) -> int(one.change_no - other.change_no))"


def _render_top_section(queries: str) -> str:
    change_expr = format_template(
        "{} {} → {}",
        escape_inline("change.operator_name"),
        "change.baseline_count",
        "change.candidate_count",
    )
    plan_expr = f"""CASE WHEN query.plan_changes IS NULL THEN 'not recorded'
                    WHEN size(query.plan_changes) = 0 THEN 'same operators'
                    ELSE array_join(transform(query.plan_changes, change -> {change_expr}), ', ') END"""
    entry_expr = format_template(
        _TOP_QUERY_TEMPLATE,
        "query.query_name",
        _format_delta("query.delta_seconds"),
        _format_speedup("query.speedup"),
        _format_seconds("query.baseline_ms"),
        _format_seconds("query.candidate_ms"),
        plan_expr,
        f"coalesce('\\n- **Likely cause**: ' || {escape_inline('query.cause')}, '')",
    )
    return blocks(f"transform({queries}, query -> {entry_expr})", "None.")


def render_reports(
    telemetry: Telemetry, requests_df: DataFrame, include_causes: bool = False
) -> DataFrame:
    """Return a Markdown `report` and the query names it lists for each request with a query on both sides.

    `include_causes` adds the likely cause of each top change, which also requires reading jobs, stages and tasks.
    """
    run_label_expr = format_template(
        "{} ({}), {}",
        escape_inline("app_id"),
        escape_inline("app_name"),
        format_duration("duration_ms"),
    )
    run_labels_df = pairs.pivot_sides(
        pairs.resolve_sides(telemetry, requests_df), ["request_id"], run_label_expr
    )
    overview_expr = format_template(
        _OVERVIEW_TEMPLATE,
        "baseline",
        "candidate",
        _format_speedup("overall_speedup"),
        _format_seconds("baseline_total_ms"),
        _format_seconds("candidate_total_ms"),
        "query_count",
        _format_speedup("geomean_speedup"),
        "improved_count",
        "regressed_count",
        "neutral_count",
    )
    setting_cells = {
        "Property": escape_inline("row.property_key"),
        "Baseline": escape_inline("coalesce(row.baseline_value, '(unset)')"),
        "Candidate": escape_inline("coalesce(row.candidate_value, '(unset)')"),
    }
    query_cells = {
        "Query": "row.query_name",
        "Baseline": _format_seconds("row.baseline_ms"),
        "Candidate": _format_seconds("row.candidate_ms"),
        "Delta": _format_delta("row.delta_seconds"),
        "Speedup": _format_speedup("row.speedup"),
        "Status": lookup("row.status", STATUS_LABELS),
    }
    report_expr = format_template(
        _REPORT_TEMPLATE,
        overview_expr,
        table("changes", setting_cells, "No relevant setting is known to differ."),
        table("queries", query_cells, "None."),
        _render_top_section("regressions"),
        _render_top_section("improvements"),
        numbered_list(
            f"transform(advice, item -> {escape_inline('item.recommendation')})",
            "Nothing needs to change.",
        ),
    )
    summary_df = with_columns(
        _summarize_comparisons(telemetry, requests_df, include_causes).join(
            run_labels_df, "request_id"
        ),
        regressions=_top_queries("REGRESSED"),
        improvements=_top_queries("IMPROVED"),
    )
    return summary_df.select(
        "request_id",
        *named_exprs(
            query_order="queries.query_name",
            top_regressions="regressions.query_name",
            top_improvements="improvements.query_name",
            report=report_expr,
        ),
    )


def write(reports_df: DataFrame, folder: str) -> None:
    """Write each report to `request_id=<request>.md` in `folder`."""
    write_documents(
        with_columns(reports_df, path=f"concat({path_segment('request_id')}, '.md')"),
        "report",
        folder,
    )
