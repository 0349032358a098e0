"""Builders for small telemetry datasets. All applications, hosts, users and log lines in the tests are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runprism import Telemetry
from runprism.eventlog.events import classify_lines
from runprism.tables import SCHEMAS

NOON = datetime(2026, 3, 5, 12, tzinfo=timezone.utc)
NOON_MS = int(NOON.timestamp() * 1000)

_DEFAULTS = {
    "app_id": "app",
    "stage_id": 0,
    "stage_attempt_id": 0,
    "fetched_at": NOON,
    "landed_at": NOON,
}
_AUTO_INCREMENT_COLUMNS = {
    "jobs": "job_id",
    "stages": "stage_id",
    "tasks": "task_id",
    "sql_executions": "execution_id",
    "api_responses": "response_id",
    "comparison_requests": "request_id",
}


def minutes_after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an input table, filling omitted keys with defaults and auto-incrementing its id column from 0."""
    filled_records = [
        {**_DEFAULTS, _AUTO_INCREMENT_COLUMNS.get(name, ""): index, **record}
        for index, record in enumerate(records)
    ]
    return pa.Table.from_pylist(
        filled_records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), SCHEMAS[name])


def telemetry(spark: SparkSession, **tables: list[dict]) -> Telemetry:
    return Telemetry(cache(lambda name: table(spark, name, tables.get(name, []))))


def rows(df: DataFrame, *columns: str) -> list:
    """Collect columns or expressions, sorted by Spark, as tuples (or scalars for a single column)."""
    selected_df = df.selectExpr(*columns).toDF(*map(str, range(len(columns))))
    sorted_rows = selected_df.orderBy(*selected_df.columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]


def environment(settings: dict[str, str], **fields) -> dict:
    return {
        "spark_properties": [
            [f"spark.{key}", value] for key, value in settings.items()
        ],
        **fields,
    }


def task(
    duration: int | None, status: str = "SUCCESS", metrics: dict | None = None, **fields
) -> dict:
    return {"duration": duration, "status": status, "task_metrics": metrics, **fields}


def node(
    node_id: int | None, name: str | None, metrics: dict[str, object] | None = None
) -> dict:
    metric_entries = [
        {"metric_name": key, "metric_value": str(value)}
        for key, value in (metrics or {}).items()
    ]
    return {"node_id": node_id, "node_name": name, "metrics": metric_entries}


def plan(nodes: list[dict | None], edges: list[tuple[int, int]] = (), **fields) -> dict:
    return {
        "nodes": nodes,
        "edges": [{"from_id": child, "to_id": parent} for child, parent in edges],
        **fields,
    }


def event(event_type: str, fields: dict | None = None, **extra_fields) -> str:
    return json.dumps(
        {"Event": f"SparkListener{event_type}", **(fields or {}), **extra_fields},
        ensure_ascii=False,
    )


def app_start(
    app_id: str = "app", attempt_id: str | None = None, timestamp_ms: int = NOON_MS
) -> str:
    attempt = {"App Attempt ID": attempt_id} if attempt_id else {}
    return event(
        "ApplicationStart",
        {"App ID": app_id, "App Name": "nightly", "Timestamp": timestamp_ms, **attempt},
    )


def stage_info(
    stage_id: int,
    attempt: int = 0,
    tasks: int = 2,
    parents: list[int] = (),
    **timestamps: int,
) -> dict:
    return {
        "Stage ID": stage_id,
        "Stage Attempt ID": attempt,
        "Stage Name": f"stage {stage_id}",
        "Number of Tasks": tasks,
        "Parent IDs": list(parents),
        **{f"{name.title()} Time": value for name, value in timestamps.items()},
    }


def job_start(job_id: int, stage_infos: list[dict], execution_id: object = None) -> str:
    return event(
        "JobStart",
        {
            "Job ID": job_id,
            "Stage Infos": stage_infos,
            "Stage IDs": [info["Stage ID"] for info in stage_infos],
            "Properties": {"spark.sql.execution.id": execution_id},
        },
    )


def job_end(job_id: int, result: str = "JobSucceeded") -> str:
    return event("JobEnd", {"Job ID": job_id, "Job Result": {"Result": result}})


def _task_fields(task_id: int, stage_id: int, info: dict | None) -> dict:
    task_info = {
        "Task ID": task_id,
        "Launch Time": 1000,
        "Executor ID": "1",
        "Host": "alpha",
        **(info or {}),
    }
    return {"Stage ID": stage_id, "Stage Attempt ID": 0, "Task Info": task_info}


def task_start(task_id: int, stage_id: int = 0) -> str:
    return event("TaskStart", _task_fields(task_id, stage_id, None))


def task_end(
    task_id: int,
    stage_id: int = 0,
    reason: str = "Success",
    duration_ms: int = 100,
    metrics: dict | None = None,
    info: dict | None = None,
) -> str:
    fields = _task_fields(
        task_id, stage_id, {"Finish Time": 1000 + duration_ms, **(info or {})}
    )
    return event(
        "TaskEnd",
        {**fields, "Task End Reason": {"Reason": reason}, "Task Metrics": metrics},
    )


def log_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def events(spark: SparkSession, files: dict[str, list[str]] | list[str]) -> DataFrame:
    """Classify the log lines of one or more files, supplying each line twice and out of order."""
    lines = log_lines(files if isinstance(files, dict) else {"log": files})
    return classify_lines(table(spark, "event_log_lines", [*reversed(lines), *lines]))


def response(
    path: str, body: object, query: str | None = None, status: int = 200, **fields
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "url_path": f"/api/v1/applications{path}",
        "url_query": query,
        "http_status": status,
        "body": text,
        **fields,
    }
