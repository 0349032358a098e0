"""Audit event logs to identify incomplete ones, whose metrics are unreliable."""

from pyspark.sql import DataFrame, SparkSession

from runprism.eventlog.events import classify_lines
from runprism.eventlog.shapes import EVENT_SCHEMAS
from runprism.functions.columns import literal, named_exprs, sum_or_zero, with_columns
from runprism.functions.json_shapes import Record, parse
from runprism.sources.compression import CUT_OFF
from runprism.sources.log_files import scan_log_files
from runprism.store.folders import materialize, write_and_reopen
from runprism.store.versions import VersionedFolder

_TASK_END_FIELDS = EVENT_SCHEMAS["TaskEnd"].fields
_ID_SHAPE = Record(
    job_id=EVENT_SCHEMAS["JobEnd"].fields["job_id"],
    task_id=_TASK_END_FIELDS["task_id"],
    reason=_TASK_END_FIELDS["reason"],
)
_IS_START_OR_END_EVENT = "event_type IN ('JobStart', 'JobEnd', 'TaskStart', 'TaskEnd')"
_IS_STATUS_MARKER = (
    "size = 0 AND startswith(substring_index(path, '/', -1), 'appstatus_')"
)


def _extract_line_metadata(decompressed_files: DataFrame) -> DataFrame:
    """Return per-line metadata without the raw text. Job and task start/end events are parsed only to derive `item_id`."""
    id_columns = _ID_SHAPE.columns("ids")
    item_id_expr = f"""CASE WHEN startswith(event_type, 'Job') THEN {id_columns["job_id"]}
                       WHEN event_type = 'TaskStart' OR {id_columns["reason"]} IS DISTINCT FROM 'Resubmitted'
                       THEN {id_columns["task_id"]} END"""
    return (
        classify_lines(decompressed_files.filter(f"NOT ({_IS_STATUS_MARKER})"))
        .selectExpr(
            "*",
            f"explode(array(IF({_IS_START_OR_END_EVENT}, {parse('line_text', _ID_SHAPE)}, NULL))) AS ids",
        )
        .select(
            "log_id",
            "roll_no",
            "file_path",
            "line_no",
            "event_type",
            "problem",
            *named_exprs(item_id=item_id_expr),
        )
    )


def _summarize_files(line_metadata: DataFrame) -> DataFrame:
    return line_metadata.groupBy("log_id", "roll_no", "file_path").agg(
        *named_exprs(
            event_count="count(event_type)",
            rejected_count="count(line_no) - count(event_type)",
            has_start="count_if(event_type = 'ApplicationStart') > 0",
            has_end="count_if(event_type = 'ApplicationEnd') > 0",
            problem="min(problem)",
        )
    )


def _count_unpaired_events(line_metadata: DataFrame) -> DataFrame:
    jobs_and_tasks = (
        line_metadata.filter("item_id IS NOT NULL")
        .groupBy(
            "log_id", "item_id", *named_exprs(is_job="startswith(event_type, 'Job')")
        )
        .agg(
            *named_exprs(
                started="any(endswith(event_type, 'Start'))",
                ended="any(endswith(event_type, 'End'))",
            )
        )
    )
    missing_count_exprs = named_exprs(
        missing_starts="count_if(NOT started)", missing_ends="count_if(NOT ended)"
    )
    return (
        jobs_and_tasks.filter("started != ended")
        .groupBy("log_id")
        .agg(*missing_count_exprs)
    )


def _classify_logs(files: DataFrame, unpaired_counts: DataFrame) -> DataFrame:
    """Classify each log's completeness. A truncated final frame in a running application's active file is not corruption."""
    may_be_open_expr = f"endswith(problem, {literal(CUT_OFF)}) AND (roll_no > 0 OR endswith(file_path, '.inprogress'))"
    log_summaries = files.groupBy("log_id").agg(
        *named_exprs(
            file_count="count(*)",
            event_count=sum_or_zero("event_count"),
            rejected_count=sum_or_zero("rejected_count"),
            missing_files="coalesce(max(roll_no), 0) - count(DISTINCT nullif(roll_no, 0))",
            has_start="any(has_start)",
            has_end="any(has_end)",
            damaged="count(problem)",
            is_cut_open=f"max_by(({may_be_open_expr}) IS TRUE, struct(roll_no, file_path))",
        )
    )
    verdict_expr = """CASE WHEN NOT has_start OR missing_files > 0 OR missing_starts > 0 OR (has_end AND missing_ends > 0)
                           OR damaged > int(is_cut_open AND NOT has_end) THEN 'INCOMPLETE'
                      WHEN has_end THEN 'COMPLETE'
                      ELSE 'RUNNING' END"""
    classified_logs = with_columns(
        log_summaries.join(unpaired_counts, "log_id", "left").fillna(0),
        verdict=verdict_expr,
    )
    return classified_logs.drop("has_start", "has_end", "damaged", "is_cut_open")


def audit_logs(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Classify each log under `folder` as COMPLETE, RUNNING or INCOMPLETE, and report missing files and events.

    A log is incomplete if it has no application start event, a gap in its rolling file sequence, a corrupt file,
    jobs or tasks with an end event but no start event, or jobs or tasks with no end event in a finished application.
    Write the `logs` and `damaged_files` tables to a new version of `output` and return `logs`. The `damaged_files`
    table records each file's error in `problem`.
    """
    line_metadata = materialize(_extract_line_metadata(scan_log_files(spark, folder)))
    file_summaries = materialize(_summarize_files(line_metadata))
    with VersionedFolder(spark, output).writing() as version:
        damaged_files = file_summaries.filter("problem IS NOT NULL").select(
            "log_id", "file_path", "problem", "event_count"
        )
        damaged_files.write.parquet(f"{version.path}/damaged_files.parquet")
        return write_and_reopen(
            _classify_logs(file_summaries, _count_unpaired_events(line_metadata)),
            f"{version.path}/logs.parquet",
        )
