"""Entry points that stream a table or the log files in `folder` and return the stored result when the query stops.

With a trigger `interval` such as '1 minute', queries run until stopped; otherwise they process the available data.
Rerunning with the same `output` resumes from the checkpoint. Without `output`, they start in a new scratch folder.
`forget_after_seconds` sets the state TTL for finished tasks and jobs; their counts are retained after eviction.
"""

from pyspark.sql import DataFrame, SparkSession
from runprism.store.folders import scratch_folder
from runprism.streaming.board import ApplicationStatusTable
from runprism.streaming.ingest import EventJournal
from runprism.streaming.progress import StageProgress
from runprism.streaming.runner import create_stateful_session
from runprism.tables import stream_table

FILES_PER_BATCH = 1000


def stream_ingest_event_logs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each line of newly closed log files to the event table exactly once."""
    journal = EventJournal(spark, output or scratch_folder(spark, "journal"))
    journal.follow(
        stream_table(spark, folder, "event_log_lines", files_per_batch), interval
    ).awaitTermination()
    return journal.events().selectExpr(
        "file_path",
        "line_no",
        "log_id",
        "event_type",
        "bigint(length(line_text)) AS line_chars",
    )


def stream_stage_progress(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    forget_after_seconds: int | None = None,
) -> DataFrame:
    """Maintain counts of active, completed, failed and killed tasks per stage as log events arrive."""
    progress = StageProgress(
        spark, output or scratch_folder(spark, "progress"), forget_after_seconds
    )
    lines_df = stream_table(
        create_stateful_session(spark), folder, "event_log_lines", files_per_batch
    )
    progress.follow(lines_df, interval).awaitTermination()
    return progress.read()


def stream_application_status(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a status table of running and completed applications as polls arrive."""
    status_table = ApplicationStatusTable(
        spark, output or scratch_folder(spark, "board")
    )
    status_table.follow(
        stream_table(spark, folder, "applications", files_per_batch), interval
    ).awaitTermination()
    return status_table.read()
