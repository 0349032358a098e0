import json
import tracemalloc
import zipfile

import pytest

from runprism import Telemetry
from runprism.sources.snapshots import load_snapshot_folder
from tests.builders import NOON_MS, rows
from tests.log_files import write_files, text_of


def test_response_snapshots_are_loaded_into_telemetry_tables(spark, tmp_path):
    def encode_json(document: object) -> bytes:
        return json.dumps(document, indent=2).encode()

    job = {
        "jobId": 1,
        "status": "RUNNING",
        "numTasks": 4,
        "submissionTime": "2026-03-05T12:00:00.000GMT",
        "new": [1],
    }
    files = {
        "_old/v1/applications/a.json": encode_json(
            {"attempts": [{"attemptId": "2", "duration": 5}, {"duration": 6}]}
        ),
        "applications/a/2/jobs@10_1_200.json": encode_json([{"jobId": 9}]),
        "applications/a/2/jobs@20_2_200.json": encode_json(
            [job, {**job, "numTasks": 8}, {"status": "no id"}]
        ),
        "applications/a/2/jobs@30_3_200.json": encode_json([job])[:-9],
        "applications/a/2/jobs@40_4_500.json": encode_json({"message": "rebuilding"}),
        "applications%2Fa%2Fsql@10_5_200_offset=0.json": encode_json(
            [{"id": 3, "duration": 1}, {"id": 4}]
        ),
        "applications%2Fa%2Fsql@20_6_200_offset=20.json": encode_json(
            [{"id": 3, "duration": 2}]
        ),
        "applications/a/stages/7/1.json": encode_json({"stageId": 7, "attemptId": 1}),
    }
    output = str(tmp_path / "out")
    loaded_df = load_snapshot_folder(
        spark, write_files(tmp_path / "saved", files), output
    )
    assert rows(loaded_df, "entity", "attempt_id", "entity_id", "amount") == [
        ("attempts", "", "", 6),
        ("attempts", "2", "", 5),
        ("jobs", "2", "1", 4),
        ("sql", "", "3", 2),
        ("sql", "", "4", None),
        ("stages", "", "7.1", None),
    ]
    assert rows(Telemetry.read(spark, output).jobs, "status") == ["RUNNING"]
    assert rows(
        spark.read.parquet(f"{output}/v000001/jobs.parquet"),
        "unix_millis(submitted_at)",
    ) == [NOON_MS]
    assert rows(
        spark.read.parquet(f"{output}/v000001/failed_responses.parquet"),
        "response_id",
        "problem",
    ) == [
        (3, "cut off or malformed JSON"),
        (4, "HTTP 500"),
    ]
