"""Download event-log archives in bulk, save them as files and load their events."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from runprism.functions.columns import literal, named_exprs, with_columns
from runprism.operators.ranking import first_rows
from runprism.sources.archives import read_archives
from runprism.sources.event_store import EventStore
from runprism.sources.http_client import NO_RESPONSE, HttpClient
from runprism.sources.responses import API_ROOT
from runprism.sources.servers import ALL_APPLICATIONS, LiveServer, ApplicationFilter
from runprism.store.folders import materialize, qualify_path, write_and_reopen
from runprism.store.versions import VersionedFolder
from runprism.workers import (
    StorageError,
    open_file_system,
    iter_record_batches,
    replacing,
    pickle_module_by_value,
)

_DOWNLOAD_SCHEMA = pa.schema(
    dict.fromkeys(["app_id", "url_path", "path", "message", "sha256"], pa.string())
    | {"http_status": pa.int32(), "size": pa.int64()}
)
_ARCHIVE_NAME_PATTERN = literal(r"(?s)\AeventLogs-(.+)\.zip\z")

# Takes a request and a response-body callback. Returns the HTTP status and an error message or the callback's result.
ArchiveFetcher = Callable[
    [dict, Callable[[Iterable[bytes]], dict]], tuple[int, str | dict]
]


def _save_archive(chunks: Iterable[bytes], output: str, name: str) -> dict:
    file_system, base_path = open_file_system(output)
    digest = hashlib.sha256()
    try:
        with replacing(
            file_system, f"{base_path}/archives/{name}", drafts=f"{base_path}/drafts"
        ) as file:
            for chunk in chunks:
                file.write(chunk)
                digest.update(chunk)
            return {"size": file.tell(), "sha256": digest.hexdigest()}
    except OSError as error:
        raise StorageError(error) from error


def _download_archives(
    requests: DataFrame, fetch: ArchiveFetcher, output: str
) -> DataFrame:
    output_root = qualify_path(requests.sparkSession, output)

    def download_archive(request: dict) -> dict:
        status, result = fetch(
            request, partial(_save_archive, output=output_root, name=request["path"])
        )
        request_fields = {
            name: request[name] for name in ("app_id", "url_path", "path")
        }
        return (
            request_fields
            | {"http_status": status}
            | (result if status == 200 else {"message": result})
        )

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return iter_record_batches(
            (download_archive(row) for batch in batches for row in batch.to_pylist()),
            _DOWNLOAD_SCHEMA,
            "message",
        )

    return requests.mapInArrow(download_partition, from_arrow_schema(_DOWNLOAD_SCHEMA))


def _fetch_from_server(
    client: HttpClient, request: dict, save: Callable
) -> tuple[int, str | dict]:
    return client.request(request["url_path"], receive=save)


def _fetch_from_recording(request: dict, save: Callable) -> tuple[int, str | dict]:
    content = request["zip_bytes"]
    return (
        (NO_RESPONSE, "no archive was recorded")
        if content is None
        else (200, save([content]))
    )


class ArchiveServer(Protocol):
    def app_ids(self) -> DataFrame:
        """Return the `app_id` of every available application."""

    def download(self, requests: DataFrame, output: str) -> DataFrame:
        """Return one row per request. Evaluating the result downloads each `url_path` to `<output>/archives/<path>`."""


@dataclass(frozen=True)
class LiveArchiveServer:
    """Downloads archives from a live server. Executors stream them to files instead of holding them in memory."""

    server: LiveServer
    selection: ApplicationFilter = ALL_APPLICATIONS

    def app_ids(self) -> DataFrame:
        return self.server.applications(self.selection).select("app_id")

    def download(self, requests: DataFrame, output: str) -> DataFrame:
        partitioned_requests = requests.repartition(self.server.connections, "app_id")
        return _download_archives(
            partitioned_requests,
            partial(_fetch_from_server, self.server.client),
            output,
        )


class RecordedArchiveServer:
    """Replays archives from a table like `log_archives`, serving the latest download for each application."""

    def __init__(self, recording: DataFrame):
        archives = with_columns(
            recording, app_id=f"regexp_extract(archive_name, {_ARCHIVE_NAME_PATTERN})"
        )
        self._recording = archives.where("app_id != ''")

    def app_ids(self) -> DataFrame:
        return self._recording.select("app_id")

    def download(self, requests: DataFrame, output: str) -> DataFrame:
        latest_archives = first_rows(
            self._recording, ["app_id"], "downloaded_at DESC, download_id DESC"
        )
        return _download_archives(
            requests.join(
                latest_archives.select("app_id", "zip_bytes"), "app_id", "left"
            ),
            _fetch_from_recording,
            output,
        )


def _safe_file_name(app_id: str) -> str:
    """Build the archive file name expression, percent-encoding the server-supplied ID to prevent path traversal."""
    escaped_id = f"regexp_replace({app_id}, '%(?=25|2F|00)', '%25')"
    return f"concat('eventLogs-', replace(replace({escaped_id}, '/', '%2F'), char(0), '%00'), '.zip')"


def download_logs(
    server: ArchiveServer, output: str, app_ids: DataFrame | None = None
) -> DataFrame:
    """Download the event logs for `app_ids` (all applications by default) and return each application's status.

    `<output>/archives` holds one unmodified ZIP file per application, committed only once complete. `<output>/events`
    is the event store for their lines, where UNREADABLE archives are quarantined. A new version of
    `<output>/downloads` holds the returned `applications` table and a `failed_requests` table of FAILED downloads.
    """
    requested_ids = (
        (server.app_ids() if app_ids is None else app_ids)
        .select("app_id")
        .dropna()
        .distinct()
    )
    url_path = f"concat({literal(API_ROOT)}, '/', app_id, '/logs')"
    downloads = materialize(
        server.download(
            with_columns(
                requested_ids, url_path=url_path, path=_safe_file_name("app_id")
            ),
            output,
        )
    )

    spark = downloads.sparkSession
    successful_downloads = downloads.where("http_status = 200")
    lines = read_archives(spark, f"{output}/archives", successful_downloads)
    logs = EventStore(spark, f"{output}/events").load(lines, from_archives=True)
    count_exprs = {
        "log_count": "count(*)",
        "completed_logs": "count_if(completed)",
        "event_count": "sum(event_count)",
        "rejected_count": "sum(rejected_count)",
    }
    archive_stats = logs.groupBy(*named_exprs(path="archive")).agg(
        *named_exprs(**count_exprs, problems="count(problem)")
    )
    applications = downloads.join(
        archive_stats.where("problems = 0"), "path", "left"
    ).selectExpr(
        "app_id",
        "CASE WHEN http_status != 200 THEN 'FAILED' WHEN problems = 0 THEN 'OK' ELSE 'UNREADABLE' END AS status",
        "size AS size_bytes",
        "sha256",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
    )
    with VersionedFolder(spark, f"{output}/downloads").writing() as version:
        failed_requests = downloads.where("http_status != 200").select(
            "app_id", "url_path", "http_status", "message"
        )
        failed_requests.write.parquet(f"{version.path}/failed_requests.parquet")
        return write_and_reopen(applications, f"{version.path}/applications.parquet")


pickle_module_by_value(__name__)
