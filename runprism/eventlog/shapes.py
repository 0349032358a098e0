"""Schemas defining the fields read from each Spark listener event type."""

from runprism.functions.json_shapes import (
    DOUBLE,
    BOOLEAN,
    LONG,
    TEXT,
    EntriesOf,
    ListOf,
    Record,
    Shape,
)


class EventSchema(Record):
    """Schema for one event type. Events missing any of the required `ids` fields are ignored."""

    def __init__(self, ids: tuple[str, ...] = (), **fields: tuple[str, Shape]):
        super().__init__(**fields)
        self.ids = ids


def _prefix_paths(
    parent: str, **fields: tuple[str, Shape]
) -> dict[str, tuple[str, Shape]]:
    return {
        name: (f"{parent}/{path}", schema) for name, (path, schema) in fields.items()
    }


_STAGE_IDS = {
    "stage_id": ("Stage ID", LONG),
    "stage_attempt_id": ("Stage Attempt ID", LONG),
}

STAGE_INFO = {
    **_STAGE_IDS,
    "stage_name": ("Stage Name", TEXT),
    "num_tasks": ("Number of Tasks", LONG),
    "submitted_ms": ("Submission Time", LONG),
    "completed_ms": ("Completion Time", LONG),
    "failure_reason": ("Failure Reason", TEXT),
    "parent_ids": ("Parent IDs", ListOf(LONG)),
}

_RDD_INFO = Record(
    rdd_id=("RDD ID", LONG),
    rdd_name=("Name", TEXT),
    num_partitions=("Number of Partitions", LONG),
)

_STAGE_EVENT = EventSchema(
    ids=tuple(_STAGE_IDS),
    **_prefix_paths("Stage Info", **STAGE_INFO, rdds=("RDD Info", ListOf(_RDD_INFO))),
)

_TASK_IDS = (*_STAGE_IDS, "task_id")

_TASK_START = {
    **_STAGE_IDS,
    **_prefix_paths(
        "Task Info",
        task_id=("Task ID", LONG),
        task_index=("Index", LONG),
        task_attempt=("Attempt", LONG),
        launch_ms=("Launch Time", LONG),
        executor_id=("Executor ID", TEXT),
        host=("Host", TEXT),
        speculative=("Speculative", BOOLEAN),
    ),
}

TASK_METRICS = Record(
    deserialize_ms=("Executor Deserialize Time", LONG),
    run_ms=("Executor Run Time", LONG),
    gc_ms=("JVM GC Time", LONG),
    serialize_ms=("Result Serialization Time", LONG),
    result_size=("Result Size", LONG),
    peak_execution_memory=("Peak Execution Memory", LONG),
    memory_spill_bytes=("Memory Bytes Spilled", LONG),
    disk_spill_bytes=("Disk Bytes Spilled", LONG),
    input_bytes=("Input Metrics/Bytes Read", LONG),
    input_records=("Input Metrics/Records Read", LONG),
    output_bytes=("Output Metrics/Bytes Written", LONG),
    output_records=("Output Metrics/Records Written", LONG),
    fetch_wait_ms=("Shuffle Read Metrics/Fetch Wait Time", LONG),
    local_bytes_read=("Shuffle Read Metrics/Local Bytes Read", LONG),
    remote_bytes_read=("Shuffle Read Metrics/Remote Bytes Read", LONG),
    shuffle_read_records=("Shuffle Read Metrics/Total Records Read", LONG),
    shuffle_write_bytes=("Shuffle Write Metrics/Shuffle Bytes Written", LONG),
    shuffle_write_records=("Shuffle Write Metrics/Shuffle Records Written", LONG),
)

_PLAN = {
    "execution_id": ("executionId", LONG),
    "plan_text": ("physicalPlanDescription", TEXT),
    "plan_root": ("sparkPlanInfo", Record(node_name=("nodeName", TEXT))),
}

_RESOURCE_REQUESTS = EntriesOf(Record(amount=("Amount", DOUBLE)))

EVENT_SCHEMAS = {
    "LogStart": EventSchema(spark_version=("Spark Version", TEXT)),
    "ApplicationStart": EventSchema(
        ids=("app_id",),
        app_id=("App ID", TEXT),
        attempt_id=("App Attempt ID", TEXT),
        app_name=("App Name", TEXT),
        spark_user=("User", TEXT),
        time_ms=("Timestamp", LONG),
    ),
    "ApplicationEnd": EventSchema(time_ms=("Timestamp", LONG)),
    "EnvironmentUpdate": EventSchema(
        runtime=("JVM Information", EntriesOf(TEXT)),
        spark=("Spark Properties", EntriesOf(TEXT)),
        hadoop=("Hadoop Properties", EntriesOf(TEXT)),
        system=("System Properties", EntriesOf(TEXT)),
        metrics=("Metrics Properties", EntriesOf(TEXT)),
        classpath=("Classpath Entries", EntriesOf(TEXT)),
    ),
    "ResourceProfileAdded": EventSchema(
        ids=("profile_id",),
        profile_id=("Resource Profile Id", LONG),
        executor=("Executor Resource Requests", _RESOURCE_REQUESTS),
        task=("Task Resource Requests", _RESOURCE_REQUESTS),
    ),
    "MiscellaneousProcessAdded": EventSchema(
        ids=("process_id",),
        process_id=("processId", TEXT),
        time_ms=("time", LONG),
        host_port=("info/hostPort", TEXT),
        total_cores=("info/cores", LONG),
        logs=("info/logUrlInfo", EntriesOf(TEXT)),
    ),
    "ExecutorAdded": EventSchema(
        ids=("executor_id",),
        executor_id=("Executor ID", TEXT),
        time_ms=("Timestamp", LONG),
        host=("Executor Info/Host", TEXT),
        total_cores=("Executor Info/Total Cores", LONG),
    ),
    "ExecutorRemoved": EventSchema(
        ids=("executor_id",),
        executor_id=("Executor ID", TEXT),
        time_ms=("Timestamp", LONG),
    ),
    "BlockManagerAdded": EventSchema(
        ids=("executor_id",),
        executor_id=("Block Manager ID/Executor ID", TEXT),
        host=("Block Manager ID/Host", TEXT),
        port=("Block Manager ID/Port", LONG),
        max_memory=("Maximum Memory", LONG),
        time_ms=("Timestamp", LONG),
    ),
    "StageExecutorMetrics": EventSchema(
        ids=("executor_id",),
        executor_id=("Executor ID", TEXT),
        heap_bytes=("Executor Metrics/JVMHeapMemory", LONG),
    ),
    "JobStart": EventSchema(
        ids=("job_id",),
        job_id=("Job ID", LONG),
        time_ms=("Submission Time", LONG),
        stage_infos=("Stage Infos", ListOf(Record(**STAGE_INFO))),
        stage_ids=("Stage IDs", ListOf(LONG)),
        execution_text=("Properties/spark.sql.execution.id", TEXT),
        description=("Properties/spark.job.description", TEXT),
    ),
    "JobEnd": EventSchema(
        ids=("job_id",),
        job_id=("Job ID", LONG),
        time_ms=("Completion Time", LONG),
        result=("Job Result/Result", TEXT),
    ),
    "StageSubmitted": _STAGE_EVENT,
    "StageCompleted": _STAGE_EVENT,
    "TaskStart": EventSchema(ids=_TASK_IDS, **_TASK_START),
    "TaskEnd": EventSchema(
        ids=_TASK_IDS,
        **_TASK_START,
        **_prefix_paths(
            "Task Info",
            getting_result_ms=("Getting Result Time", LONG),
            finish_ms=("Finish Time", LONG),
            updates=(
                "Accumulables",
                ListOf(Record(accumulator_id=("ID", LONG), update=("Update", TEXT))),
            ),
        ),
        **_prefix_paths(
            "Task End Reason",
            reason=("Reason", TEXT),
            stack_trace=("Full Stack Trace", TEXT),
            fetch_message=("Message", TEXT),
            loss_reason=("Loss Reason", TEXT),
            kill_reason=("Kill Reason", TEXT),
        ),
        heap_bytes=("Task Executor Metrics/JVMHeapMemory", LONG),
        metrics=("Task Metrics", TASK_METRICS),
    ),
    "SQLExecutionStart": EventSchema(
        ids=("execution_id",),
        **_PLAN,
        description=("description", TEXT),
        time_ms=("time", LONG),
    ),
    "SQLAdaptiveExecutionUpdate": EventSchema(ids=("execution_id",), **_PLAN),
    "SQLExecutionEnd": EventSchema(
        ids=("execution_id",),
        execution_id=("executionId", LONG),
        time_ms=("time", LONG),
        error_message=("errorMessage", TEXT),
    ),
    "DriverAccumUpdates": EventSchema(
        ids=("execution_id",),
        execution_id=("executionId", LONG),
        updates=("accumUpdates", ListOf(ListOf(LONG))),
    ),
    "BlockUpdated": EventSchema(
        ids=("block_id", "executor_id"),
        **_prefix_paths(
            "Block Updated Info",
            block_id=("Block ID", TEXT),
            executor_id=("Block Manager ID/Executor ID", TEXT),
            memory_size=("Memory Size", LONG),
            disk_size=("Disk Size", LONG),
        ),
    ),
    "UnpersistRDD": EventSchema(ids=("rdd_id",), rdd_id=("RDD ID", LONG)),
}
