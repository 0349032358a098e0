"""Test listing, diagnosis and downloads against a fake history server. HTTP is stubbed, so no port is opened."""

import hashlib
import io
import json
import uuid
from datetime import UTC, datetime
from itertools import pairwise
from urllib.error import HTTPError
from urllib.parse import parse_qsl, unquote, urlsplit
from urllib.response import addinfourl

from pyspark import TaskContext

from runprism.sources import queries, server_diagnosis
from runprism.sources.downloads import (
    LiveArchiveServer,
    RecordedArchiveServer,
    download_logs,
)
from runprism.sources.history_source import HistorySource
from runprism.sources.http_client import HttpClient
from runprism.sources.responses import API_ROOT
from runprism.sources.servers import LiveServer, RecordedServer, ApplicationFilter
from runprism.tables import read_table
from runprism.workers import pickle_module_by_value
from tests.builders import (
    NOON_MS,
    app_start,
    event,
    minutes_after_noon,
    response,
    rows,
    table,
)
from tests.log_files import text_of, make_zip

DAY_MS = 86_400_000


def attempt(day: int, duration_days: int | None = 0) -> dict:
    start = NOON_MS + (day - 5) * DAY_MS
    end = -1 if duration_days is None else start + duration_days * DAY_MS
    return {
        "attemptId": str(day),
        "startTimeEpoch": start,
        "endTimeEpoch": end,
        "completed": end > 0,
        "duration": 7,
    }


APPLICATIONS = [
    {"id": "running", "attempts": [attempt(30, None), attempt(11)]},
    {"id": "retried", "attempts": [attempt(29), attempt(12)]},
    *(
        {"id": f"day-{day}", "name": "nightly", "attempts": [attempt(day, day % 3)]}
        for day in range(28, 0, -1)
    ),
]


def make_fake_client(
    request_log_dir, responses: dict[str, bytes] | None = None
) -> HttpClient:
    """Build a client that emulates history server filtering and logs each request to a file in `request_log_dir`."""
    request_log_dir.mkdir()

    def opener(request, timeout):
        url = urlsplit(request.full_url)
        path = unquote(url.path).removeprefix(API_ROOT)
        params = dict(parse_qsl(url.query))
        log_entry = {"path": path, "task": TaskContext.get().partitionId(), **params}
        (request_log_dir / uuid.uuid4().hex).write_text(json.dumps(log_entry))

        def is_in_range(epoch_ms: int, suffix: str) -> bool:
            timestamp = datetime.fromtimestamp(epoch_ms / 1000, UTC).strftime(
                "%Y-%m-%dT%H:%M:%S.000GMT"
            )
            return (
                params.get(f"min{suffix}", timestamp)
                <= timestamp
                <= params.get(f"max{suffix}", timestamp)
            )

        def matches_date_filters(app_attempt: dict) -> bool:
            return is_in_range(app_attempt["startTimeEpoch"], "Date") and is_in_range(
                app_attempt["endTimeEpoch"], "EndDate"
            )

        matching_apps = [
            app
            for app in APPLICATIONS
            if params.get("status")
            in (None, "completed" if app["attempts"][0]["completed"] else "running")
            and any(map(matches_date_filters, app["attempts"]))
        ]
        payloads = {"": matching_apps[: int(params.get("limit", 999))]} | {
            f"/{app['id']}": app for app in APPLICATIONS
        }
        content = (
            json.dumps(payloads[path]).encode()
            if path in payloads
            else (responses or {}).get(path)
        )
        if content is None:
            raise HTTPError(
                request.full_url, 404, "refused", {}, io.BytesIO(b"no such thing")
            )
        content_length = len(content) + ("dropped" in path)
        return addinfourl(
            io.BytesIO(content),
            {"Content-Length": str(content_length)},
            request.full_url,
            200,
        )

    return HttpClient("http://history.invalid", retry_pauses=(), opener=opener)


def read_logged_requests(request_log_dir) -> list[dict]:
    return [json.loads(file.read_text()) for file in request_log_dir.iterdir()]


def make_recorded_server(spark) -> RecordedServer:
    return RecordedServer(
        table(
            spark,
            "api_responses",
            [response(f"/{app['id']}", app) for app in APPLICATIONS],
        )
    )


def test_listing_pushes_down_filters_and_runs_in_parallel(spark, tmp_path):
    app_filter = ApplicationFilter(
        "Completed", "2026-03-10T12:00", "2026-03-14T12:00", "2026-03-12", "2026-03-15"
    )
    live_server = LiveServer(
        spark, make_fake_client(tmp_path / "journal"), connections=4
    )
    for server in (live_server, make_recorded_server(spark)):
        assert rows(server.applications(app_filter), "app_id") == [
            "day-11",
            "day-12",
            "day-13",
            "retried",
        ]

    requests = read_logged_requests(tmp_path / "journal")
    assert {
        (request["status"], request["minEndDate"], request["maxEndDate"])
        for request in requests
    } == {("completed", "2026-03-12T00:00:00.000GMT", "2026-03-15T00:00:00.000GMT")}
    date_ranges = sorted(
        (request["minDate"], request["maxDate"]) for request in requests
    )
    assert (date_ranges[0][0], date_ranges[-1][1]) == (
        "2026-03-10T12:00:00.000GMT",
        "2026-03-14T12:00:00.000GMT",
    )
    assert all(previous[1] < current[0] for previous, current in pairwise(date_ranges))
    assert len({request["task"] for request in requests}) == 4
    assert spark.conf.get("spark.sql.python.filterPushdown.enabled") == "false"


def test_listing_with_limit_sends_single_request(spark, tmp_path):
    for server in (
        LiveServer(spark, make_fake_client(tmp_path / "journal")),
        make_recorded_server(spark),
    ):
        assert rows(
            server.applications(ApplicationFilter("completed", limit=2)), "app_id"
        ) == ["day-28", "retried"]
    assert [
        (request["status"], request["limit"])
        for request in read_logged_requests(tmp_path / "journal")
    ] == [("completed", "2")]


def test_data_source_returns_each_attempt_once_and_applies_filters_exactly(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    session.dataSource.register(
        HistorySource.with_client(make_fake_client(tmp_path / "journal"))
    )
    reader = session.read.format("history_server").options(tasks=8, page_length=4)
    all_attempts = sorted(
        (app["id"], app_attempt["attemptId"])
        for app in APPLICATIONS
        for app_attempt in app["attempts"]
    )
    assert rows(reader.load(), "app_id", "attempt_id") == all_attempts
    predicate = "start_time > '2026-03-27 12:00:00Z' AND (status = 'RUNNING' OR app_name = 'nightly')"
    assert rows(reader.load().filter(predicate), "app_id", "end_time IS NULL") == [
        ("day-28", False),
        ("running", True),
    ]


def test_options_configure_client():
    # The username and password are dummy test credentials.
    options = {
        "address": "http://history.invalid",
        "user": "reader",
        "password": "not-a-secret",
    }
    assert HistorySource(options).client() == HttpClient(
        options["address"], ("reader", "not-a-secret"), 30
    )


def test_only_listed_applications_are_requested_and_diagnosed(spark, tmp_path):
    stage = {"stageId": 0, "attemptId": 0, "status": "SKIPPED", "diskBytesSpilled": 5}
    payloads = {
        "/day-28/28/stages": [stage, stage | {"stageId": 1}],
        "/day-28/28/environment": {},
    }
    client = make_fake_client(
        tmp_path / "journal",
        {path: json.dumps(body).encode() for path, body in payloads.items()},
    )
    app_filter = ApplicationFilter(min_start="2026-03-27", max_start="2026-03-29")
    output_dir = str(tmp_path / "out")
    server = LiveServer(spark, client, connections=2)
    layouts_df = table(spark, "table_layouts", [])
    result_df = server_diagnosis.diagnose(server, app_filter, layouts_df, output_dir)
    assert rows(result_df, *result_df.columns) == [
        ("day-27", "27", "nightly", 7, 5, 0, []),
        ("day-28", "28", "nightly", 7, 3, 3, ["rule_serializer", "rule_spill"]),
    ]
    assert {
        request["path"][:7] for request in read_logged_requests(tmp_path / "journal")
    } == {"", "/day-27", "/day-28"}
    findings_df = queries.application_findings(spark, output_dir, "day-28").filter(
        "evidence != '' AND recommendation != ''"
    )
    assert rows(findings_df, "entity") == ["stage 0.0", "stage 1.0", "the run"]
    failed_df = spark.read.parquet(
        f"{output_dir}/telemetry/v000001/failed_responses.parquet"
    )
    assert rows(failed_df, "http_status", "message") == [(404, "no such thing")] * 8


ARCHIVE = make_zip(
    {
        "one": text_of(app_start(), "junk", event("ApplicationEnd")),
        "two": text_of(app_start()),
    }
)


def size_and_checksum(content: bytes) -> tuple:
    return len(content), hashlib.sha256(content).hexdigest()


def test_recorded_downloads_use_latest_archive_and_prevent_path_traversal(
    spark, tmp_path
):
    downloads = [("a", b"old", 0), ("a", ARCHIVE, 1), ("b", ARCHIVE, 0), ("b", None, 0)]
    downloads += [("/../c", b"", 0), ("", b"", 0)]
    records = [
        {
            "download_id": download_id,
            "archive_name": f"eventLogs-{app_id}.zip",
            "zip_bytes": body,
            "downloaded_at": minutes_after_noon(minutes),
        }
        for download_id, (app_id, body, minutes) in enumerate(downloads)
    ]
    result_df = download_logs(
        RecordedArchiveServer(table(spark, "log_archives", records)), str(tmp_path)
    )
    assert rows(result_df, "app_id", "status", "size_bytes") == [
        ("/../c", "UNREADABLE", 0),
        ("a", "OK", len(ARCHIVE)),
        ("b", "FAILED", None),
    ]
    assert {file.name for file in (tmp_path / "archives").iterdir()} == {
        "eventLogs-%2F..%2Fc.zip",
        "eventLogs-a.zip",
    }


pickle_module_by_value(__name__)
