"""Schemas and keys of the input tables. Durations are in milliseconds and sizes are in bytes."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runprism.operators.filters import filter_by_values
from runprism.store.bucketed import is_bucketed, read_first_per_key, read_group
from runprism.store.folders import exists, read_text, write_text
from runprism.store.versions import POINTER_FILE, Version, VersionedFolder

# All IDs except app_id reset on each run, so every key is prefixed with the run key.
RUN_KEY = ("app_id", "attempt_id")
JOB = (*RUN_KEY, "job_id")
STAGE_KEY = (*RUN_KEY, "stage_id", "stage_attempt_id")
TASK_KEY = (*STAGE_KEY, "task_id")
EXECUTOR_KEY = (*RUN_KEY, "executor_id")
EXECUTION_KEY = (*RUN_KEY, "execution_id")
NODE_KEY = (*EXECUTION_KEY, "node_id")

POLLED_KEYS = {
    "applications": ("app_id",),
    "jobs": JOB,
    "stages": STAGE_KEY,
    "tasks": TASK_KEY,
    "executors": EXECUTOR_KEY,
    "sql_executions": EXECUTION_KEY,
    "environments": RUN_KEY,
}

SUPPLIED_TABLES = ("comparison_requests", "table_layouts")

# If table_layouts is missing, the two rules that depend on it produce no findings.
_OPTIONAL_TABLES = ("table_layouts",)
_ORIGIN_FILE = "_origin.json"

SCHEMAS = {
    "applications": """
        app_id string, app_name string,
        attempts array<struct<
            attempt_id: string, start_time: string, end_time: string, last_updated: string, duration: bigint,
            spark_user: string, completed: boolean, app_spark_version: string, start_time_epoch: bigint,
            end_time_epoch: bigint, last_updated_epoch: bigint, log_source_name: string>>,
        fetched_at timestamp""",
    "jobs": """
        app_id string, attempt_id string, job_id bigint, job_name string, description string,
        submission_time string, completion_time string, stage_ids array<bigint>, status string,
        num_tasks int, num_active_tasks int, num_completed_tasks int, num_skipped_tasks int,
        num_failed_tasks int, num_killed_tasks int, num_active_stages int, num_completed_stages int,
        num_skipped_stages int, num_failed_stages int, fetched_at timestamp""",
    "stages": """
        app_id string, attempt_id string, stage_id bigint, stage_attempt_id bigint, stage_name string,
        status string, num_tasks int, num_active_tasks int, num_complete_tasks int, num_failed_tasks int,
        num_killed_tasks int, executor_run_time bigint, jvm_gc_time bigint, input_bytes bigint,
        output_bytes bigint, shuffle_read_bytes bigint, shuffle_write_bytes bigint,
        memory_bytes_spilled bigint, disk_bytes_spilled bigint, fetched_at timestamp""",
    "tasks": """
        app_id string, attempt_id string, stage_id bigint, stage_attempt_id bigint, task_id bigint,
        task_index int, task_attempt int, status string, speculative boolean, executor_id string, host string,
        launch_time string, duration bigint, scheduler_delay bigint, error_message string,
        task_metrics struct<
            executor_deserialize_time: bigint, executor_run_time: bigint, jvm_gc_time: bigint,
            result_size: bigint, peak_execution_memory: bigint, memory_bytes_spilled: bigint,
            disk_bytes_spilled: bigint,
            input_metrics: struct<bytes_read: bigint, records_read: bigint>,
            output_metrics: struct<bytes_written: bigint, records_written: bigint>,
            shuffle_read_metrics: struct<
                local_bytes_read: bigint, remote_bytes_read: bigint, fetch_wait_time: bigint,
                records_read: bigint>,
            shuffle_write_metrics: struct<bytes_written: bigint, records_written: bigint>>,
        fetched_at timestamp""",
    "executors": """
        app_id string, attempt_id string, executor_id string, host_port string, is_active boolean,
        total_cores int, max_tasks int, active_tasks int, failed_tasks int, completed_tasks int,
        total_tasks int, memory_used bigint, max_memory bigint, disk_used bigint, total_gc_time bigint,
        total_duration bigint, add_time string, remove_time string,
        peak_memory_metrics struct<jvm_heap_memory: bigint>, fetched_at timestamp""",
    "sql_executions": """
        app_id string, attempt_id string, execution_id bigint, status string, description string,
        duration bigint, submission_time string, running_job_ids array<bigint>,
        success_job_ids array<bigint>, failed_job_ids array<bigint>, plan_description string,
        error_message string,
        nodes array<struct<
            node_id: bigint, node_name: string,
            metrics: array<struct<metric_name: string, metric_value: string>>>>,
        edges array<struct<from_id: bigint, to_id: bigint>>, fetched_at timestamp""",
    "environments": """
        app_id string, attempt_id string,
        runtime struct<java_version: string, java_home: string, scala_version: string>,
        spark_properties array<array<string>>, hadoop_properties array<array<string>>,
        system_properties array<array<string>>, metrics_properties array<array<string>>,
        classpath_entries array<array<string>>, fetched_at timestamp""",
    "event_log_lines": "file_path string, line_no bigint, line_text string, landed_at timestamp",
    "log_archives": "download_id bigint, archive_name string, zip_bytes binary, downloaded_at timestamp",
    "api_responses": """
        response_id bigint, url_path string, url_query string, http_status int, body string,
        fetched_at timestamp""",
    "comparison_requests": """
        request_id bigint, baseline_app_id string, candidate_app_id string, requested_by string,
        requested_at timestamp""",
    "table_layouts": """
        table_name string, table_format string, partition_columns array<string>,
        clustering_columns array<string>, zorder_columns array<string>, has_statistics boolean""",
}


def conform_to_schema(df: DataFrame, name: str, *extra_cols: str) -> DataFrame:
    """Cast `df` to a table's schema, keeping `extra_cols`. Missing columns become null; structs are cast by position."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    source_exprs = {
        column: column if column in df.columns else "NULL" for column in column_types
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[column]} AS {column_types[column]}) AS {column}"
            for column in column_types
        ),
        *extra_cols,
    )


class OriginMetadata(NamedTuple):
    """Flags set by a folder's writer: whether the data has one row per key, has plans from real servers, and is bucketed."""

    is_current: bool = False
    formatted_plans: bool = False
    in_buckets: bool = False


def write_origin(spark: SparkSession, version: Version, origin: OriginMetadata) -> None:
    write_text(spark, f"{version.path}/{_ORIGIN_FILE}", json.dumps(origin._asdict()))


def has_unversioned_tables(spark: SparkSession, folder: str) -> bool:
    """Check for polled tables directly under `folder`, which take precedence over their versioned copies."""
    return any(exists(spark, f"{folder}/{name}.parquet") for name in POLLED_KEYS)


def read_origin(spark: SparkSession, folder: str) -> OriginMetadata:
    """Read the origin metadata of the folder's latest version.

    Returns defaults if there is none, or if the folder has unversioned tables, which the metadata does not cover.
    """
    if not exists(spark, f"{folder}/{POINTER_FILE}") or has_unversioned_tables(
        spark, folder
    ):
        return OriginMetadata()
    metadata_paths = (
        f"{version.path}/{_ORIGIN_FILE}"
        for version in VersionedFolder(spark, folder).live()[-1:]
    )
    return next(
        (
            OriginMetadata(**json.loads(read_text(spark, path)))
            for path in metadata_paths
            if exists(spark, path)
        ),
        OriginMetadata(),
    )


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return `<folder>/<name>.parquet`, falling back to the latest version if a load job wrote the folder."""
    path = f"{folder}/{name}.parquet"
    if not exists(spark, path) and (versions := VersionedFolder(spark, folder).live()):
        return f"{versions[-1].path}/{name}.parquet"
    return path


def read_table(
    spark: SparkSession, folder: str, name: str, app_id: str | None = None
) -> DataFrame:
    """Read a table from a file or directory with its declared schema. Polled tables can be filtered by `app_id`."""
    path = table_path(spark, folder, name)
    if name in _OPTIONAL_TABLES and not exists(spark, path):
        return conform_to_schema(spark.range(0), name)
    if app_id is not None and is_bucketed(spark, path):
        return read_group(spark, path, app_id).select(
            StructType.fromDDL(SCHEMAS[name]).names
        )
    return filter_by_values(
        spark.read.schema(SCHEMAS[name]).parquet(path),
        app_id=app_id if name in POLLED_KEYS else None,
    )


def read_latest_polls(
    spark: SparkSession, folder: str, name: str, app_id: str | None = None
) -> DataFrame:
    """Read a bucketed table like `read_table`, keeping only the most recently fetched row per key."""
    if name not in POLLED_KEYS:
        return read_table(spark, folder, name)
    latest_df = read_first_per_key(
        spark,
        table_path(spark, folder, name),
        POLLED_KEYS[name],
        "fetched_at DESC",
        app_id,
    )
    return latest_df.select(StructType.fromDDL(SCHEMAS[name]).names)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
