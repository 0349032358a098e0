"""Match the queries of two benchmark runs by name and compare their durations.

There are only 330 possible query names, so a request's rows always fit in one task.
"""

from pyspark.sql import DataFrame

from runprism.compare import pairs
from runprism.functions.columns import literal, named_exprs, with_columns
from runprism.operators.fence import optimizer_barrier
from runprism.operators.filters import validate_choice
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import over
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry

IMPROVEMENT_THRESHOLD = 1.05
REGRESSION_THRESHOLD = 0.95
TOP_CHANGES = 3

ITERATIONS = ("first", "fastest")

# Matches a query name such as q7 or q14a as a whole word.
_QUERY_NAME_PATTERN = literal(
    r"(?<![A-Za-z0-9_])([qQ][0-9]{1,2}[abAB]?)(?![A-Za-z0-9_])"
)

TOTALS = {
    "query_count": "count(*)",
    "baseline_total_ms": "sum(baseline.ms)",
    "candidate_total_ms": "sum(candidate.ms)",
    "overall_speedup": "sum(baseline.ms) / sum(candidate.ms)",
    "geomean_speedup": "exp(avg(ln(speedup)))",
    "improved_count": "count_if(status = 'IMPROVED')",
    "regressed_count": "count_if(status = 'REGRESSED')",
    "neutral_count": "count_if(status = 'NEUTRAL')",
}


def get_query_times(telemetry: Telemetry) -> DataFrame:
    """Return iteration counts and the first and fastest successful iterations per run and query name."""
    iterations_df = with_columns(
        telemetry.sql_executions,
        query_name=f"lower(regexp_extract(description, {_QUERY_NAME_PATTERN}))",
        succeeded="status = 'COMPLETED' AND duration > 0",
    )
    first_expr = "min(struct(execution_id, duration)) FILTER (WHERE succeeded)"
    fastest_expr = "min(struct(duration, execution_id)) FILTER (WHERE succeeded)"
    return (
        iterations_df.filter("query_name != ''")
        .groupBy(*RUN_KEY, "query_name")
        .agg(
            *named_exprs(
                iteration_count="count(*)",
                success_count="count_if(succeeded)",
                first_execution_id=f"({first_expr}).execution_id",
                first_ms=f"({first_expr}).duration",
                fastest_execution_id=f"({fastest_expr}).execution_id",
                fastest_ms=f"({fastest_expr}).duration",
            )
        )
    )


def compare_query_times(
    telemetry: Telemetry, requests_df: DataFrame, iteration: str = "first"
) -> DataFrame:
    """Compare durations, returning one row per request and query that succeeded in both runs.

    `baseline` and `candidate` are structs of the execution key and its duration, `ms`. `row_no` ranks
    a request's queries with the worst regression first; `change_no` ranks them within each status by
    absolute change in duration.
    """
    prefix = validate_choice(iteration, ITERATIONS, "iteration")
    times_df = (
        get_query_times(telemetry)
        .filter("success_count > 0")
        .selectExpr(
            *RUN_KEY,
            "query_name",
            f"{prefix}_execution_id AS execution_id",
            f"{prefix}_ms AS ms",
        )
    )
    paired_df = pairs.pivot_sides(
        skew_safe_join(
            pairs.resolve_sides(telemetry, requests_df), times_df, RUN_KEY
        ).repartition("request_id"),
        keys=["request_id", "query_name"],
        value="struct(app_id, attempt_id, execution_id, ms)",
    )
    comparison_df = paired_df.select(
        "*",
        *named_exprs(
            speedup="baseline.ms / candidate.ms",
            delta_seconds="(candidate.ms - baseline.ms) / 1000",
            status=f"""CASE WHEN speedup > {IMPROVEMENT_THRESHOLD} THEN 'IMPROVED'
                            WHEN speedup < {REGRESSION_THRESHOLD} THEN 'REGRESSED'
                            ELSE 'NEUTRAL' END""",
        ),
    )
    delta_window = over(["request_id"], "delta_seconds DESC, query_name")
    abs_delta_window = over(
        ["request_id", "status"], "abs(delta_seconds) DESC, query_name"
    )
    return optimizer_barrier(
        with_columns(
            comparison_df,
            row_no=f"bigint(row_number() {delta_window})",
            change_no=f"bigint(row_number() {abs_delta_window})",
        )
    )


def flatten_comparison(comparison_df: DataFrame) -> DataFrame:
    """Flatten the output of `compare_query_times` into scalar columns."""
    return comparison_df.selectExpr(
        "request_id",
        "query_name",
        "baseline.execution_id AS baseline_execution_id",
        "candidate.execution_id AS candidate_execution_id",
        "baseline.ms AS baseline_ms",
        "candidate.ms AS candidate_ms",
        "speedup",
        "IF(candidate.ms > baseline.ms, candidate.ms / baseline.ms, NULL) AS regression",
        "delta_seconds",
        "status",
        "row_no",
    )


def totals(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.groupBy("request_id").agg(*named_exprs(**TOTALS))


def get_top_changes(comparison_df: DataFrame, count: int = TOP_CHANGES) -> DataFrame:
    """Return the top `count` regressions and top `count` improvements for each request."""
    return comparison_df.filter(f"status != 'NEUTRAL' AND change_no <= {count:d}")


def get_top_regressions(
    comparison_df: DataFrame, count: int = TOP_CHANGES
) -> DataFrame:
    return get_top_changes(comparison_df, count).filter("status = 'REGRESSED'")
