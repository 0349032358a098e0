"""Human-readable reports on applications and their resources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.analysis import settings
from runprism.functions.arrays import length, or_empty
from runprism.functions.columns import named_exprs
from runprism.functions.display import (
    format_cell,
    check_mark,
    format_counts,
    format_duration,
    format_epoch,
    format_short_time,
    size_text,
    join_with_slash,
    status_label,
)
from runprism.operators.filters import filter_by_values
from runprism.tables import EXECUTOR_KEY, RUN_KEY
from runprism.telemetry import Telemetry


def applications(telemetry: Telemetry) -> DataFrame:
    return telemetry.latest_attempts.select(
        "app_id",
        *named_exprs(
            app_name=format_cell("app_name", 40),
            status_label=status_label("status"),
            started=format_epoch("start_time_epoch"),
            ended=format_epoch("end_time_epoch"),
            duration_text=format_duration("duration"),
            spark_user=format_cell("spark_user"),
            spark_version=format_cell("app_spark_version"),
        ),
        "attempt_count",
    )


def attempts(telemetry: Telemetry, attempt_id: str | None = None) -> DataFrame:
    return filter_by_values(telemetry.attempts, attempt_id=attempt_id).select(
        *RUN_KEY,
        "list_position",
        *named_exprs(
            status_label=status_label("status"),
            started=format_short_time("start_time"),
            ended=format_short_time("end_time"),
            updated=format_short_time("last_updated"),
            duration_text=format_duration("duration"),
            spark_version=format_cell("app_spark_version"),
            spark_user=format_cell("spark_user"),
            log_source=format_cell("log_source_name"),
        ),
    )


def executors(telemetry: Telemetry, active_only: bool = False) -> DataFrame:
    return filter_by_values(telemetry.executors, is_active=active_only or None).select(
        *EXECUTOR_KEY,
        *named_exprs(
            host_port=format_cell("host_port"),
            active_mark=check_mark("is_active"),
            cores="coalesce(total_cores, 0L)",
            tasks_text=format_counts("completed_tasks", "total_tasks"),
            memory_text=join_with_slash(
                size_text("memory_used"), size_text("max_memory")
            ),
            disk_text=size_text("disk_used"),
        ),
    )


def environments(telemetry: Telemetry, sections: Sequence[str]) -> DataFrame:
    return settings.get_properties(telemetry, sections).select(
        *RUN_KEY,
        "section",
        "property_key",
        *named_exprs(
            value_text=f"IF(section = 'runtime', property_value, {format_cell('property_value', 80)})"
        ),
    )


def list_cached_rdds(rdds_df: DataFrame, rdd_id: int | None = None) -> DataFrame:
    """Format the `rdds` table from `sources.responses.build_entity_table` for display."""
    return filter_by_values(rdds_df, rdd_id=rdd_id).select(
        *RUN_KEY,
        "rdd_id",
        *named_exprs(
            title=format_cell("rdd_name", 35),
            storage_level=format_cell("storage_level"),
            partitions_text=format_counts("num_cached_partitions", "num_partitions"),
            memory_text=size_text("memory_used"),
            disk_text=size_text("disk_used"),
            distribution_entries=length("coalesce(data_distribution, partitions)"),
        ),
    )


def list_auxiliary_processes(processes_df: DataFrame) -> DataFrame:
    """Format the `processes` table from `sources.responses.build_entity_table` for display."""
    return processes_df.select(
        *RUN_KEY,
        "process_id",
        *named_exprs(
            host="coalesce(host_port, host, '')",
            active_mark=check_mark("is_active"),
            cores="coalesce(total_cores, 0L)",
            log_names=or_empty("array_distinct(process_logs.key)"),
        ),
    )
