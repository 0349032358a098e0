"""Response schemas and endpoint definitions for Spark's monitoring API."""

import re
from dataclasses import dataclass, field

from runprism.functions.json_shapes import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    RAW_JSON,
    TEXT,
    EntriesOf,
    ListOf,
    Record,
    Shape,
)


def _camel_case_record(**columns: Shape | tuple[str, Shape]) -> Record:
    """Build a record whose JSON field names are its column names in camelCase, unless specified explicitly."""
    return Record(
        **{
            name: (
                shape
                if isinstance(shape, tuple)
                else (re.sub("_(.)", lambda match: match[1].upper(), name), shape)
            )
            for name, shape in columns.items()
        }
    )


def _fields_of_type(field_type: Shape, field_names: str) -> dict[str, Shape]:
    return dict.fromkeys(field_names.split(), field_type)


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint. `resource` is a regex for the run-relative path. `ids` are a document's key columns within a run."""

    resource: str
    document: Record
    ids: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)


_STAGE_IDS_FROM_PATH = {
    "stage_id": "try_cast(split_part(resource, '/', 2) AS bigint)",
    "stage_attempt_id": "try_cast(split_part(resource, '/', 3) AS bigint)",
}

_ATTEMPT = _camel_case_record(
    **_fields_of_type(TEXT, "attempt_id start_time end_time last_updated"),
    duration=LONG,
    spark_user=TEXT,
    completed=BOOLEAN,
    app_spark_version=TEXT,
    **_fields_of_type(LONG, "start_time_epoch end_time_epoch last_updated_epoch"),
    log_source_name=TEXT,
)

_JOB = _camel_case_record(
    job_id=LONG,
    job_name=("name", TEXT),
    **_fields_of_type(TEXT, "description submission_time completion_time"),
    stage_ids=ListOf(LONG),
    status=TEXT,
    **_fields_of_type(
        INT,
        "num_tasks num_active_tasks num_completed_tasks num_skipped_tasks num_failed_tasks",
    ),
    **_fields_of_type(
        INT,
        "num_killed_tasks num_active_stages num_completed_stages num_skipped_stages num_failed_stages",
    ),
)

_STAGE = _camel_case_record(
    stage_id=LONG,
    stage_attempt_id=("attemptId", LONG),
    stage_name=("name", TEXT),
    status=TEXT,
    **_fields_of_type(
        INT,
        "num_tasks num_active_tasks num_complete_tasks num_failed_tasks num_killed_tasks",
    ),
    **_fields_of_type(
        LONG,
        "executor_run_time jvm_gc_time input_bytes output_bytes shuffle_read_bytes shuffle_write_bytes",
    ),
    **_fields_of_type(LONG, "memory_bytes_spilled disk_bytes_spilled"),
)

_FLAT_TASK_METRICS = """executor_deserialize_time executor_run_time jvm_gc_time result_size
                        peak_execution_memory memory_bytes_spilled disk_bytes_spilled"""

_TASK = _camel_case_record(
    task_id=LONG,
    task_index=("index", INT),
    task_attempt=("attempt", INT),
    speculative=BOOLEAN,
    **_fields_of_type(TEXT, "status executor_id host launch_time error_message"),
    **_fields_of_type(LONG, "duration scheduler_delay"),
    task_metrics=_camel_case_record(
        **_fields_of_type(LONG, _FLAT_TASK_METRICS),
        input_metrics=_camel_case_record(
            **_fields_of_type(LONG, "bytes_read records_read")
        ),
        output_metrics=_camel_case_record(
            **_fields_of_type(LONG, "bytes_written records_written")
        ),
        shuffle_read_metrics=_camel_case_record(
            **_fields_of_type(
                LONG, "local_bytes_read remote_bytes_read fetch_wait_time records_read"
            )
        ),
        shuffle_write_metrics=_camel_case_record(
            **_fields_of_type(LONG, "bytes_written records_written")
        ),
    ),
)

_QUANTILE_VALUES = ListOf(DOUBLE)

_TASK_SUMMARY = _camel_case_record(
    **_fields_of_type(
        _QUANTILE_VALUES, f"quantiles duration scheduler_delay {_FLAT_TASK_METRICS}"
    ),
    input_metrics=_camel_case_record(
        **_fields_of_type(_QUANTILE_VALUES, "bytes_read records_read")
    ),
    output_metrics=_camel_case_record(
        **_fields_of_type(_QUANTILE_VALUES, "bytes_written records_written")
    ),
    shuffle_read_metrics=_camel_case_record(
        **_fields_of_type(
            _QUANTILE_VALUES,
            "read_bytes read_records local_bytes_read remote_bytes_read records_read",
        )
    ),
    shuffle_write_metrics=_camel_case_record(
        **_fields_of_type(
            _QUANTILE_VALUES, "write_bytes write_records bytes_written records_written"
        )
    ),
)

_EXECUTOR = _camel_case_record(
    executor_id=("id", TEXT),
    host_port=TEXT,
    is_active=BOOLEAN,
    **_fields_of_type(
        INT,
        "total_cores max_tasks active_tasks failed_tasks completed_tasks total_tasks",
    ),
    **_fields_of_type(LONG, "memory_used max_memory disk_used total_duration"),
    total_gc_time=("totalGCTime", LONG),
    **_fields_of_type(TEXT, "add_time remove_time"),
    peak_memory_metrics=_camel_case_record(jvm_heap_memory=("JVMHeapMemory", LONG)),
)

_PLAN_NODE = _camel_case_record(
    node_id=LONG,
    node_name=TEXT,
    metrics=ListOf(
        _camel_case_record(metric_name=("name", TEXT), metric_value=("value", TEXT))
    ),
)

_EXECUTION = _camel_case_record(
    execution_id=("id", LONG),
    **_fields_of_type(
        TEXT, "status description submission_time plan_description error_message"
    ),
    duration=LONG,
    **_fields_of_type(ListOf(LONG), "running_job_ids success_job_ids failed_job_ids"),
    nodes=ListOf(_PLAN_NODE),
    edges=ListOf(_camel_case_record(from_id=LONG, to_id=LONG)),
)

_ENVIRONMENT = _camel_case_record(
    runtime=_camel_case_record(
        **_fields_of_type(TEXT, "java_version java_home scala_version")
    ),
    **_fields_of_type(
        ListOf(ListOf(TEXT)), "spark_properties hadoop_properties system_properties"
    ),
    **_fields_of_type(ListOf(ListOf(TEXT)), "metrics_properties classpath_entries"),
)

_RDD = _camel_case_record(
    rdd_id=("id", LONG),
    rdd_name=("name", TEXT),
    storage_level=TEXT,
    **_fields_of_type(
        LONG, "num_partitions num_cached_partitions memory_used disk_used"
    ),
    **_fields_of_type(ListOf(RAW_JSON), "data_distribution partitions"),
)

_PROCESS = _camel_case_record(
    **_fields_of_type(TEXT, "id process_id host_port host"),
    is_active=BOOLEAN,
    total_cores=LONG,
    process_logs=EntriesOf(TEXT),
)

ENDPOINTS = {
    "applications": Endpoint(
        "",
        _camel_case_record(id=TEXT, app_name=("name", TEXT), attempts=ListOf(_ATTEMPT)),
        derived={"app_id": "coalesce(app_id, id)"},
    ),
    "jobs": Endpoint(r"jobs(/\d+)?", _JOB, ("job_id",)),
    "stages": Endpoint(r"stages(/\d+){0,2}", _STAGE, ("stage_id", "stage_attempt_id")),
    "tasks": Endpoint(
        r"stages/\d+/\d+/taskList", _TASK, ("task_id",), _STAGE_IDS_FROM_PATH
    ),
    "executors": Endpoint("(all)?executors", _EXECUTOR, ("executor_id",)),
    "sql_executions": Endpoint(r"sql(/\d+)?", _EXECUTION, ("execution_id",)),
    "environments": Endpoint("environment", _ENVIRONMENT),
    "rdds": Endpoint(r"storage/rdd(/\d+)?", _RDD, ("rdd_id",)),
    # Servers return the process ID as either `processId` or `id`, or omit it.
    "processes": Endpoint(
        "allmiscellaneousprocess",
        _PROCESS,
        ("process_id",),
        derived={"process_id": "coalesce(nullif(process_id, ''), id, '')"},
    ),
    "task_summaries": Endpoint(
        r"stages/\d+/\d+/taskSummary",
        _TASK_SUMMARY,
        tuple(_STAGE_IDS_FROM_PATH),
        _STAGE_IDS_FROM_PATH,
    ),
}
