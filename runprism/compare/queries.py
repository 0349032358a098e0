"""Entry points that compare the application pairs in a folder's `comparison_requests` table.

Pass the path of a Parquet table as `requests` to compare its pairs instead.
"""

from pyspark.sql import DataFrame, SparkSession

from runprism.compare import benchmark, causes, config, drilldown, pairs, report
from runprism.functions.columns import with_columns
from runprism.store.folders import scratch_folder
from runprism.tables import read_table
from runprism.telemetry import Telemetry


def _load_inputs(
    spark: SparkSession, folder: str, requests: str | None
) -> tuple[Telemetry, DataFrame]:
    requests_df = (
        spark.read.parquet(requests)
        if requests
        else read_table(spark, folder, "comparison_requests")
    )
    return Telemetry.read(spark, folder), requests_df


def consecutive_run_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each completed application with the previous one of the same name, for use as `requests`."""
    return pairs.pair_consecutive_runs(Telemetry.read(spark, folder))


def benchmark_query_times(
    spark: SparkSession, folder: str, app_id: str | None = None
) -> DataFrame:
    """Return each run's benchmark queries with their first and fastest successful iterations."""
    return benchmark.get_query_times(Telemetry.read(spark, folder, app_id))


def compare_benchmark_runs(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    iteration: str = "first",
) -> DataFrame:
    """Compare baseline and candidate durations per query, using its first or fastest iteration."""
    return benchmark.flatten_comparison(
        benchmark.compare_query_times(*_load_inputs(spark, folder, requests), iteration)
    )


def compare_totals(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    iteration: str = "first",
) -> DataFrame:
    """Return total durations, overall and geometric mean speedups, and status counts for each comparison."""
    return benchmark.totals(
        benchmark.compare_query_times(*_load_inputs(spark, folder, requests), iteration)
    )


def compare_consecutive_runs(
    spark: SparkSession, folder: str, iteration: str = "first"
) -> DataFrame:
    """Return comparison totals for each benchmark run against the previous one, without a requests table."""
    telemetry = Telemetry.read(spark, folder)
    requests_df = with_columns(
        pairs.pair_consecutive_runs(telemetry),
        request_id="struct(candidate_app_id, baseline_app_id)",
    )
    totals_df = benchmark.totals(
        benchmark.compare_query_times(telemetry, requests_df, iteration)
    )
    return totals_df.selectExpr("request_id.*", "* EXCEPT (request_id)")


def top_query_changes(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    count: int = benchmark.TOP_CHANGES,
) -> DataFrame:
    """Return the largest regressions and improvements for each comparison."""
    top_changes_df = benchmark.get_top_changes(
        benchmark.compare_query_times(*_load_inputs(spark, folder, requests)), count
    )
    return top_changes_df.selectExpr(
        "request_id",
        "status",
        "change_no AS row_no",
        "query_name",
        "speedup",
        "delta_seconds",
    )


def compare_plans(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Compare operator counts in the final plans of each comparison's top regressions."""
    telemetry, requests_df = _load_inputs(spark, folder, requests)
    return drilldown.get_plan_changes(
        telemetry,
        benchmark.get_top_regressions(
            benchmark.compare_query_times(telemetry, requests_df)
        ),
    )


def compare_stages(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the skew, shuffle size and GC time of each side's slowest stage for the top regressions."""
    telemetry, requests_df = _load_inputs(spark, folder, requests)
    return drilldown.get_slowest_stages(
        telemetry,
        benchmark.get_top_regressions(
            benchmark.compare_query_times(telemetry, requests_df)
        ),
    )


def compare_config(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    relevant_only: bool = False,
) -> DataFrame:
    """Return the Spark properties that differ between two runs, flagging those that affect performance."""
    return config.get_config_changes(
        *_load_inputs(spark, folder, requests), relevant_only
    )


def property_delta(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the (key, value) pairs present in only one of two runs, tagged with that side."""
    return config.get_settings_symmetric_diff(*_load_inputs(spark, folder, requests))


def compare_app_summaries(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the name, duration, workload counts and number of differing settings for both applications."""
    return config.compare_workloads(*_load_inputs(spark, folder, requests))


def comparison_advice(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the `report.SITUATIONS` that apply to each comparison, with prioritised recommendations."""
    return report.detect_situations(*_load_inputs(spark, folder, requests))


def explain_regressions(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    count: int = benchmark.TOP_CHANGES,
) -> DataFrame:
    """Infer the likely cause of each top regression and improvement from plans, stages and settings."""
    return causes.explain(*_load_inputs(spark, folder, requests), count)
