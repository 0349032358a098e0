"""Entry points for reading the monitoring API from a live server or from recorded `api_responses` or `log_archives`."""

from pyspark.sql import DataFrame, SparkSession

from runprism.analysis.applications import TimeLike
from runprism.sources import downloads, extraction, responses, server_diagnosis
from runprism.sources.http_client import HttpClient
from runprism.sources.servers import LiveServer, RecordedServer, ApplicationFilter
from runprism.sources.sync import SyncedStore
from runprism.store.bucketed import read_group
from runprism.store.folders import scratch_folder
from runprism.store.versions import VersionedFolder
from runprism.tables import conform_to_schema, read_table


def load_task_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Load recorded task quantiles in long format, accepting both variants of their field names."""
    return responses.parse_task_summaries(
        responses.read_recorded_responses(spark, folder)
    )


def extract_monitoring_api(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract every application's latest attempt by replaying recorded responses."""
    server = RecordedServer(read_table(spark, folder, "api_responses"))
    return extraction.extract(server, output or scratch_folder(spark, "extract"))


def extract_from_server(
    spark: SparkSession,
    address: str,
    output: str,
    credentials: tuple[str, str] | None = None,
    timeout: float = 30,
    connections: int = 16,
    page_length: int = extraction.PAGE_LENGTH,
) -> DataFrame:
    """Extract every application's latest attempt from a live history server into typed tables."""
    server = LiveServer(spark, HttpClient(address, credentials, timeout), connections)
    return extraction.extract(
        server, output, page_length=page_length, also=extraction.OTHER_RESOURCES
    )


def sync_from_server(
    spark: SparkSession,
    address: str,
    store: str,
    sync_no: int,
    status: str | None = None,
    min_start: TimeLike | None = None,
    max_start: TimeLike | None = None,
    min_end: TimeLike | None = None,
    max_end: TimeLike | None = None,
    credentials: tuple[str, str] | None = None,
    timeout: float = 30,
    connections: int = 16,
) -> DataFrame:
    """Incrementally sync a history server's new, running and partially fetched applications into `store`."""
    server = LiveServer(spark, HttpClient(address, credentials, timeout), connections)
    synced_store = SyncedStore(spark, store)
    bounds = {
        "min_start": min_start,
        "max_start": max_start,
        "min_end": min_end,
        "max_end": max_end,
    }
    synced_store.sync(server, sync_no, status, extraction.OTHER_RESOURCES, **bounds)
    return synced_store.state()


def diagnose_server_applications(
    spark: SparkSession,
    folder: str,
    status: str | None = None,
    min_start: TimeLike | None = None,
    max_start: TimeLike | None = None,
    min_end: TimeLike | None = None,
    max_end: TimeLike | None = None,
    limit: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Diagnose applications matching a status and time range by replaying recorded responses."""
    server = RecordedServer(read_table(spark, folder, "api_responses"))
    app_filter = ApplicationFilter(
        status, min_start, max_start, min_end, max_end, limit
    )
    layouts_df = read_table(spark, folder, "table_layouts")
    return server_diagnosis.diagnose(
        server, app_filter, layouts_df, output or scratch_folder(spark, "diagnosis")
    )


def diagnose_from_server(
    spark: SparkSession,
    address: str,
    output: str,
    status: str | None = None,
    min_start: TimeLike | None = None,
    max_start: TimeLike | None = None,
    min_end: TimeLike | None = None,
    max_end: TimeLike | None = None,
    limit: int | None = None,
    layout_folder: str | None = None,
    credentials: tuple[str, str] | None = None,
    timeout: float = 30,
    connections: int = 16,
) -> DataFrame:
    """Filter applications on a history server, extract the matches and apply every rule.

    `layout_folder` contains the `table_layouts` required by the full-scan and statistics rules.
    """
    server = LiveServer(spark, HttpClient(address, credentials, timeout), connections)
    app_filter = ApplicationFilter(
        status, min_start, max_start, min_end, max_end, limit
    )
    table_name = "table_layouts"
    layouts_df = (
        read_table(spark, layout_folder, table_name)
        if layout_folder
        else conform_to_schema(spark.range(0), table_name)
    )
    return server_diagnosis.diagnose(server, app_filter, layouts_df, output)


def application_findings(spark: SparkSession, diagnosis: str, app_id: str) -> DataFrame:
    """Read one application's findings, with evidence and advice, from the `diagnosis` output folder."""
    return read_group(
        spark, VersionedFolder(spark, f"{diagnosis}/findings").latest().path, app_id
    )


def _create_app_ids_df(
    spark: SparkSession, app_ids: list[str] | None
) -> DataFrame | None:
    return (
        None
        if app_ids is None
        else spark.createDataFrame([(app_id,) for app_id in app_ids], "app_id string")
    )


def download_event_logs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    app_ids: list[str] | None = None,
) -> DataFrame:
    """Save and load the log archives for `app_ids` (all applications by default) by replaying recorded downloads."""
    server = downloads.RecordedArchiveServer(read_table(spark, folder, "log_archives"))
    output = output or scratch_folder(spark, "downloads")
    return downloads.download_logs(server, output, _create_app_ids_df(spark, app_ids))


def download_from_server(
    spark: SparkSession,
    address: str,
    output: str,
    app_ids: list[str] | None = None,
    status: str | None = None,
    min_start: TimeLike | None = None,
    max_start: TimeLike | None = None,
    credentials: tuple[str, str] | None = None,
    timeout: float = 30,
    connections: int = 4,
) -> DataFrame:
    """Download and load the log archives for `app_ids`, defaulting to all applications that match the filters."""
    server = LiveServer(spark, HttpClient(address, credentials, timeout), connections)
    archive_server = downloads.LiveArchiveServer(
        server, ApplicationFilter(status, min_start, max_start)
    )
    return downloads.download_logs(
        archive_server, output, _create_app_ids_df(spark, app_ids)
    )
