"""Streaming results match batch results regardless of micro-batch boundaries, duplicates, input order or restarts."""

import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runprism import sql_definitions
from runprism.store import versions
from runprism.streaming import queries
from runprism.streaming.ingest import EventJournal
from tests.builders import arrow_table, log_lines, rows, task_end, task_start
from tests.comparing import assert_same_rows, run_sql


def write_batch(input_dir: Path, name: str, batch: pa.Table) -> None:
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def fail_before_commit(monkeypatch, commit_number: int) -> None:
    """Simulate a job crash just before commit `commit_number` (1-based)."""
    create_marker, calls = versions.create_marker, []

    def create_marker_or_fail(spark, path: str) -> None:
        calls.append(path)
        if len(calls) == commit_number:
            raise InterruptedError("stopped")
        create_marker(spark, path)

    monkeypatch.setattr(versions, "create_marker", create_marker_or_fail)


@pytest.mark.parametrize(
    ("job", "name", "failing_commit"),
    [
        (queries.stream_ingest_event_logs, "event_log_lines", 4),
        (queries.stream_stage_progress, "event_log_lines", 2),
        (queries.stream_application_status, "applications", 2),
    ],
)
def test_restarted_stream_with_out_of_order_duplicates_matches_batch_result(
    spark, sample, tmp_path, monkeypatch, job, name, failing_commit
):
    source = pq.read_table(f"{sample}/{name}.parquet")
    indices = random.Random(1).sample(
        range(source.num_rows), counts=[2] * source.num_rows, k=2 * source.num_rows
    )
    for batch_index in range(3):
        write_batch(tmp_path, name, source.take(indices[batch_index::3]))

    fail_before_commit(monkeypatch, failing_commit)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    result_df = job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    assert_same_rows(
        result_df, run_sql(sql_definitions.build_statement(job.__name__), sample)
    )


def test_task_counts_are_published_after_each_batch(spark, tmp_path):
    lines = log_lines(
        {
            "log.inprogress": [
                task_start(0),
                task_start(1, 5),
                task_end(0, reason="TaskKilled"),
                task_end(1),
            ]
        }
    )
    out_of_order_end = log_lines({"log.inprogress": ["", "", "", "", task_end(0)]})[-1]
    steps = [
        ([lines[1], out_of_order_end], [(0, 0, 1, 0), (5, 1, 0, 0)]),
        ([lines[3], lines[0]], [(0, 0, 2, 0)]),
        ([lines[2], lines[1]], [(0, 0, 1, 1)]),
    ]
    for batch, expected in steps:
        write_batch(tmp_path, "event_log_lines", arrow_table("event_log_lines", batch))
        counts_df = queries.stream_stage_progress(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert (
            rows(counts_df, "stage_id", "active_tasks", "done_tasks", "killed_tasks")
            == expected
        )


def test_journal_ingests_closed_files_once_and_retains_rejected_lines(spark, tmp_path):
    lines = arrow_table(
        "event_log_lines",
        log_lines(
            {"open.inprogress": [task_end(0)], "closed": ["junk", " ", task_end(0)]}
        ),
    )
    for _ in range(5):
        write_batch(tmp_path, "event_log_lines", lines)
        stored_df = queries.stream_ingest_event_logs(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert rows(stored_df, "file_path", "line_no") == [("closed", 3)]
    assert rows(
        EventJournal(spark, str(tmp_path / "out")).rejects(), "line_no", "reason"
    ) == [(1, "not a JSON object")]
    assert [
        version.tier
        for version in EventJournal(spark, str(tmp_path / "out")).versions.live()
    ] == [1, 0]
