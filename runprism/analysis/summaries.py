"""Per-run summaries. Each table is aggregated to run level before joining."""

from functools import reduce

from pyspark.sql import DataFrame

from runprism.analysis.settings import spark_property
from runprism.functions.columns import literal, named_exprs, sum_or_zero
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry

# Statuses included in workload labels, in display order.
LABELLED_STATUSES = (
    "SUCCEEDED",
    "COMPLETED",
    "COMPLETE",
    "RUNNING",
    "FAILED",
    "SKIPPED",
    "KILLED",
    "PENDING",
    "UNKNOWN",
)

_ENTITIES = ("jobs", "stages", "sql")


def count_by_status(telemetry: Telemetry) -> DataFrame:
    """Count jobs, stage attempts and SQL executions by run and status, with task totals for jobs.

    Tasks are summed over jobs, so a stage shared by two jobs is counted twice.
    """

    def select_entity(name: str, df: DataFrame, *metric_cols: str) -> DataFrame:
        return df.select(
            *RUN_KEY,
            *named_exprs(entity=literal(name), status="coalesce(status, 'UNKNOWN')"),
            *metric_cols,
        )

    entities = [
        select_entity("jobs", telemetry.jobs, "num_tasks", "num_completed_tasks"),
        select_entity("stages", telemetry.stages),
        select_entity("sql", telemetry.sql_executions),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            entities,
        )
        .groupBy(*RUN_KEY, "entity", "status")
        .agg(
            *named_exprs(
                row_count="count(*)",
                total_tasks=sum_or_zero("num_tasks"),
                completed_tasks=sum_or_zero("num_completed_tasks"),
            )
        )
    )


def summarize_workload(telemetry: Telemetry) -> DataFrame:
    """Count jobs, stages, executions and tasks per run, with labels like `3 (2 succeeded, 1 failed)`."""

    def count_expr(entity: str) -> str:
        return sum_or_zero(f"IF(entity = '{entity}', row_count, NULL)")

    def label_expr(entity: str) -> str:
        parts = ", ".join(
            f"concat(sum(IF(entity = '{entity}' AND status = '{status}', row_count, NULL)), ' {status.lower()}')"
            for status in LABELLED_STATUSES
        )
        return f"replace(concat({count_expr(entity)}, ' (', concat_ws(', ', {parts}), ')'), ' ()')"

    return (
        count_by_status(telemetry)
        .groupBy(*RUN_KEY)
        .agg(
            *named_exprs(
                job_count=count_expr("jobs"),
                stage_count=count_expr("stages"),
                sql_count=count_expr("sql"),
            ),
            *named_exprs(
                total_tasks="sum(total_tasks)", completed_tasks="sum(completed_tasks)"
            ),
            *named_exprs(
                **{f"{entity}_label": label_expr(entity) for entity in _ENTITIES}
            ),
        )
    )


def _count_executors(telemetry: Telemetry) -> DataFrame:
    return telemetry.executors.groupBy(*RUN_KEY).agg(
        *named_exprs(total_executors="count(*)", active_executors="count_if(is_active)")
    )


def summarize_applications(telemetry: Telemetry) -> DataFrame:
    """Summarize the metadata, status, executors and workload of each application's latest attempt."""
    masters = telemetry.environments.select(
        *RUN_KEY, *named_exprs(master=spark_property("spark.master"))
    )
    count_cols = [
        "total_executors",
        "active_executors",
        "total_tasks",
        "completed_tasks",
    ]
    label_cols = [f"{entity}_label" for entity in _ENTITIES]
    return (
        telemetry.latest_attempts.join(masters, list(RUN_KEY), "left")
        .join(_count_executors(telemetry), list(RUN_KEY), "left")
        .join(summarize_workload(telemetry), list(RUN_KEY), "left")
        .select(
            *RUN_KEY,
            "app_name",
            "status",
            *named_exprs(
                duration_ms="duration",
                spark_user="spark_user",
                spark_version="app_spark_version",
            ),
            "master",
            *count_cols,
            *label_cols,
        )
        .fillna(
            {
                "master": "N/A",
                **dict.fromkeys(count_cols, 0),
                **dict.fromkeys(label_cols, "0"),
            }
        )
    )


def summarize_resources(telemetry: Telemetry) -> DataFrame:
    """Summarize each run's requested resources, with Spark defaults filled in, and its actual executor counts."""
    requested = telemetry.environments.select(
        *RUN_KEY,
        *named_exprs(
            driver_memory=spark_property("spark.driver.memory", "N/A"),
            driver_cores=spark_property("spark.driver.cores", "N/A"),
            executor_memory=spark_property("spark.executor.memory", "N/A"),
            executor_cores=spark_property("spark.executor.cores", "N/A"),
            executor_instances=spark_property("spark.executor.instances", "N/A"),
            dynamic_allocation=spark_property(
                "spark.dynamicAllocation.enabled", "false"
            ),
            shuffle_partitions=spark_property("spark.sql.shuffle.partitions", "200"),
            serializer=f"substring_index({spark_property('spark.serializer', 'JavaSerializer')}, '.', -1)",
            java_version="coalesce(runtime.java_version, 'N/A')",
            scala_version="coalesce(replace(runtime.scala_version, 'version '), 'N/A')",
        ),
    )
    return requested.join(_count_executors(telemetry), list(RUN_KEY), "left").fillna(0)


def summarize_executor_load(telemetry: Telemetry) -> DataFrame:
    """Summarize executor churn and load skew (the busiest executor's task time divided by the mean) per run."""
    executors = telemetry.executors.filter("executor_id != 'driver'").select(
        *RUN_KEY,
        "executor_id",
        "is_active",
        *named_exprs(load="coalesce(total_duration, 0)"),
    )
    return executors.groupBy(*RUN_KEY).agg(
        *named_exprs(
            added_count="count(*)",
            removed_count="count_if(NOT is_active)",
            busiest_executor_id="min(struct(-load, executor_id)).executor_id",
            busiest_ms="max(load)",
            mean_ms="sum(load) / count(*)",
            load_skew="try_divide(max(load), sum(load) / count(*))",
        )
    )
