"""Entry points that run diagnostics on a folder of telemetry tables, for all applications or a single `app_id`.

`attempt_id` filters to a specific attempt, or to each application's latest attempt when set to `latest`.
`formatted_plans` also parses plans in Spark's `formatted` explain mode. It is implied for folders written by
ingestion jobs. Jobs that write results use `output`, which defaults to scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from runprism.analysis import links, summaries
from runprism.operators.filters import filter_by_values
from runprism.rules import (
    diagnosis,
    execution_diagnosis,
    executions,
    maintenance,
    plan_diagnosis,
    report,
    resources,
    scorecards,
    stages,
    stragglers,
    tuning,
)
from runprism.sinks.exports import export
from runprism.store.folders import materialize, scratch_folder
from runprism.telemetry import LATEST, Telemetry


def rule_task_skew(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find stages with skewed task durations."""
    return stages.task_skew(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_stragglers(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find tasks much slower than their stage's median, with the likely cause of each."""
    return stragglers.with_causes(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_stage_gc(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find stages with high GC time and report its distribution across tasks."""
    return stages.compute_gc_distribution(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_shuffle_heavy(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find stages whose shuffle volume is more than twice their input size."""
    return stages.shuffle_heavy(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_fetch_wait(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find stages where shuffle fetch wait is a large fraction of task time."""
    return stages.fetch_wait(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_spill(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find stages with memory or disk spill."""
    return stages.spill(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_large_partition(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find stages in which a single task reads or writes more than 5 GB."""
    return stages.large_partitions(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_shuffle_partitions(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find shuffle stages whose partition size is far from 128 MB and suggest a partition count."""
    return stages.partition_count(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_gc_pressure(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find executors with a high ratio of GC time to task time."""
    return resources.gc_pressure(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_executor_sizing(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find runs with too little or too much executor memory per core."""
    return resources.executor_sizing(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_serializer(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find runs that use the slow default Java serializer."""
    return resources.java_serializer(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_idle_executors(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find runs in which most executors never ran a task and report their dynamic allocation setting."""
    return resources.idle_executors(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_wasted_cores(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find runs whose cores were idle more than half the time."""
    return resources.wasted_cores(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_executor_memory(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find runs with an over- or under-provisioned executor heap and suggest a size."""
    return resources.executor_memory(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_driver_memory(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find runs whose driver nearly ran out of heap memory."""
    return resources.driver_memory(Telemetry.read(spark, folder, app_id, attempt_id))


def rule_aqe_opportunity(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find runs where AQE was disabled, or did not broadcast small join sides or coalesce small partitions."""
    return resources.adaptive_opportunities(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_small_files_read(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find scans that read many small files."""
    return executions.small_files_read(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_small_files_written(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find writes that produce many small files and suggest how to repartition them."""
    return executions.small_files_written(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_large_broadcast(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find broadcasts larger than 1 GB."""
    return executions.large_broadcasts(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_broadcast_candidate(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find sort-merge joins with a side small enough to broadcast."""
    return executions.broadcast_candidates(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_large_cross_join(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find cross joins that evaluate more than ten billion row pairs."""
    return executions.large_cross_joins(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_long_filter(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Find queries with filter conditions longer than 1000 characters."""
    return executions.long_filters(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    )


def rule_full_scan(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Find scans with no filter on a table's partition, clustering or z-order columns."""
    return executions.full_scans(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    )


def rule_missing_statistics(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Find runs that scan tables without statistics."""
    return executions.missing_statistics(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    )


def rule_table_replace(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find table updates that rewrite many files to change few records, or rewrite most of the table."""
    return executions.wasteful_replacements(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def rule_offload_fallbacks(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find operators that fell back from the native engine in accelerated runs."""
    return executions.offload_fallbacks(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def v2_full_scans(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Find DataSource V2 scans (e.g. Iceberg) with no filter on partition, clustering or z-order columns."""
    return executions.full_batch_scans(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    )


def redundant_shuffles(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Find plans that reshuffle data already shuffled by the same keys."""
    return executions.redundant_shuffles(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    )


def table_maintenance_plan(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """List tables that need compaction, merge-on-read or statistics, with format-specific recommendations."""
    return maintenance.plan(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    )


def straggler_hosts(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Rank hosts by straggler frequency to identify faulty hardware and noisy neighbours."""
    return stragglers.rank_straggler_hosts(
        Telemetry.read(spark, folder, app_id, attempt_id)
    )


def stage_scorecard(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Grade each completed stage on skew, spill, shuffle and partition sizes."""
    return scorecards.of_stages(Telemetry.read(spark, folder, app_id, attempt_id))


def get_run_scorecard(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Grade each run on GC time, executor sizing, idle cores and heap usage."""
    return scorecards.of_runs(Telemetry.read(spark, folder, app_id, attempt_id))


def get_sql_scorecard(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Grade each SQL execution on file sizes, broadcasts, cross joins, filters and table rewrites."""
    return scorecards.of_executions(
        Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    )


def write_all_findings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Write the findings from all rules to one table, with each finding's entity, measure, threshold and severity."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    return diagnosis.write_findings(
        telemetry, output or scratch_folder(spark, "findings")
    )


def diagnose_runs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    app_id: str | None = None,
    attempt_id: str | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Apply all rules and rank each run's problems by severity, with evidence and recommendations.

    Individual findings are written to `<output>/findings`, and each run's distinct recommendations to
    `<output>/actions`.
    """
    output = output or scratch_folder(spark, "diagnosis")
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    problems = materialize(
        diagnosis.rank_problems(
            diagnosis.write_findings(telemetry, f"{output}/findings")
        )
    )
    export(diagnosis.rank_actions(problems), f"{output}/actions")
    return problems.drop("title")


def diagnose_sql_executions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    app_id: str | None = None,
    attempt_id: str = LATEST,
    execution_id: int | None = None,
    formatted_plans: bool = False,
) -> DataFrame:
    """Write and return a diagnosis of each SQL execution, also writing its plans, joins, jobs and slowest tasks."""
    telemetry = Telemetry.read(spark, folder, app_id, attempt_id, formatted_plans)
    if execution_id is not None:
        telemetry = links.filter_to_executions(
            telemetry,
            filter_by_values(telemetry.sql_executions, execution_id=execution_id),
        )
    telemetry = execution_diagnosis.materialize_inputs(telemetry)
    return execution_diagnosis.write(
        telemetry,
        telemetry.sql_executions,
        output or scratch_folder(spark, "executions"),
    )


def diagnose_plans(
    spark: SparkSession,
    folder: str,
    app_id: str | None = None,
    attempt_id: str | None = None,
) -> DataFrame:
    """Find full scans, long filters, missing statistics, redundant shuffles and AQE gains in either explain mode."""
    return plan_diagnosis.findings(Telemetry.read(spark, folder, app_id, attempt_id))


def recommend_settings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    app_id: str | None = None,
    attempt_id: str = LATEST,
) -> DataFrame:
    """Suggest Spark properties for each application's next run based on its findings, and write them to files."""
    suggestions = materialize(
        tuning.suggest_properties(Telemetry.read(spark, folder, app_id, attempt_id))
    )
    tuning.write_properties(suggestions, output or scratch_folder(spark, "settings"))
    return suggestions
