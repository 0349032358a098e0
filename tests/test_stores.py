import re
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from runprism import Telemetry, loading
from runprism.functions.columns import with_columns
from runprism.sinks.exports import export, read_export
from runprism.store.folders import scratch_folder
from runprism.store.keyed import KeyedTable
from runprism.store.polled import upsert_polls, open_polled_table
from runprism.store.versions import DELTA, POINTER_FILE, VersionedFolder
from tests.builders import events, minutes_after_noon, rows, table
from tests.comparing import assert_same_rows
from tests.sessions import plan_text


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert Path(scratch_folder(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(Mock(sparkContext=spark_context, conf={}), "test")


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upsert_polls_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [
            {"job_id": 1, "status": "RUNNING", "num_tasks": 5},
            {"job_id": 2, "submission_time": "soon"},
        ],
        [{"job_id": 1, "status": "FAILED", "fetched_at": minutes_after_noon(2)}] * 2,
        [
            {
                "job_id": 1,
                "attempt_id": "",
                "status": "RUNNING",
                "fetched_at": minutes_after_noon(1),
            },
            {"job_id": 3},
        ],
    ]
    for index in [*order, order[0]]:
        upsert_polls(table(spark, "jobs", batches[index]), str(tmp_path), "jobs")
    stored_df = open_polled_table(spark, str(tmp_path), "jobs").read()
    assert rows(stored_df, "job_id", "status", "num_tasks", "submitted_at") == [
        (1, "FAILED", None, None),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_failed_upsert_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], "version DESC")
    keyed_table.upsert(spark.range(3).selectExpr("id", "1 AS version", "'old' AS text"))
    updates_df = spark.range(1, 5).selectExpr("id", "2 AS version", "'new' AS text")
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        keyed_table.upsert(
            with_columns(updates_df, text="IF(id = 4, raise_error('stopped'), text)")
        )
    assert rows(keyed_table.read(), "text") == ["old"] * 3
    keyed_table.upsert(updates_df)
    assert rows(keyed_table.read(), "text") == ["new"] * 4 + ["old"]


def test_upserts_write_only_changed_rows_until_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], "version DESC")
    keyed_table.upsert(spark.range(100).selectExpr("id", "1 AS version"))
    keyed_table.upsert(spark.range(100).selectExpr("id", "IF(id = 7, 2, 1) AS version"))
    assert rows(spark.read.parquet(keyed_table.versions.latest().path), "id") == [7]
    for new_id in (100, 101):
        keyed_table.upsert(
            spark.range(new_id, new_id + 1).selectExpr("id", "1 AS version")
        )
    assert [version.number for version in keyed_table.versions.superseded()] == [
        1,
        2,
        3,
        4,
    ]
    assert rows(keyed_table.read(), "count(*)", "sum(version)") == [(102, 103)]


def test_tiered_compaction_limits_live_versions_and_write_amplification(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    batches_by_version = {}
    rewritten_batches = []

    def merge(deltas, merged):
        batches_by_version[merged] = [
            batch for delta in deltas for batch in batches_by_version[delta]
        ]
        rewritten_batches.extend(batches_by_version[merged])

    for batch in range(64):
        with folder.writing(DELTA) as version:
            batches_by_version[version] = [batch]
        folder.compact(merge)
        live_versions = folder.live()
        assert [
            batch_id
            for version in live_versions
            for batch_id in batches_by_version[version]
        ] == list(range(batch + 1)) and len(live_versions) <= 9
    assert len(live_versions) == 1 and len(rewritten_batches) == 3 * 64


def test_listing_live_versions_uses_constant_number_of_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    """Patch the filesystem helpers to use local I/O directly so that 2,000 commits run quickly."""
    mock_fs = Mock()
    mock_fs.exists.side_effect = lambda _, path: Path(path).exists()
    mock_fs.list_names.side_effect = lambda _, path: [
        entry.name for entry in Path(path).iterdir()
    ]
    mock_fs.read_text.side_effect = lambda _, path: Path(path).read_text()
    mock_fs.write_text.side_effect = lambda _, path, text, replace: Path(
        path
    ).write_text(text)
    mock_fs.create_marker.side_effect = lambda _, path: Path(path).touch(exist_ok=False)
    for name in ("exists", "list_names", "read_text", "write_text", "create_marker"):
        monkeypatch.setattr(f"runprism.store.versions.{name}", getattr(mock_fs, name))

    folder = VersionedFolder(spark, str(tmp_path))
    calls_by_commit = {}
    for commit in range(1, 2001):
        with folder.writing(DELTA):
            pass
        folder.compact(lambda deltas, merged: None)
        mock_fs.reset_mock()
        live_versions = folder.live()
        calls_by_commit[commit] = [name for name, *_ in mock_fs.method_calls]
    assert (
        calls_by_commit[2000]
        == calls_by_commit[20]
        == ["exists", "read_text", "exists"]
    )
    (tmp_path / POINTER_FILE).write_text("")
    assert folder.live() == live_versions


@pytest.mark.parametrize("pointer", [None, "", '["v000001", "v0000'])
def test_interrupted_pointer_or_version_write_preserves_live_versions(
    spark, tmp_path, pointer
):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.writing() as first:
        pass
    with pytest.raises(InterruptedError), folder.writing(DELTA) as uncommitted:
        Path(uncommitted.path).mkdir()
        raise InterruptedError
    if pointer is not None:
        (tmp_path / POINTER_FILE).write_text(pointer)
    assert folder.live() == [first]
    with folder.writing(DELTA) as third:
        assert folder.live() == [first]
    assert folder.live() == [first, third] and third.number == 3


def test_lookup_reads_bounded_number_of_files(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["log", "id"], "id", buckets=2)
    files_read = {}
    for batch in range(1, 41):
        keyed_table.put(
            spark.range(0, 8, numPartitions=1).selectExpr(
                "id AS log", f"{batch}L AS id"
            )
        )
        if batch % 10 == 0:
            matched_df = keyed_table.lookup(spark.range(3, 4).toDF("log"), ["log"])
            assert len(matched_df.collect()) == batch
            (bucket,) = set(
                re.findall(
                    r"PartitionFilters: \[.*?bucket_of_2#\d+ = (\d)",
                    plan_text(matched_df),
                )
            )
            files_read[batch] = sum(
                f"bucket_of_2={bucket}" in file for file in matched_df.inputFiles()
            )
    assert files_read == {10: 4, 20: 2, 30: 6, 40: 4}


def test_merge_polled_table_matches_telemetry_read(spark, sample, tmp_path):
    merged_df = loading.merge_polled_table(spark, sample, str(tmp_path), "stages")
    assert_same_rows(merged_df, Telemetry.read(spark, sample).stages)


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_export_round_trips_and_overwrites_on_rerun(spark, tmp_path, file_format):
    special_chars_row = {
        "description": 'q"\\\r\n\t\x00  ü🙂',
        "error_message": "",
        "success_job_ids": [3, None, 1],
        "edges": [],
    }
    microsecond_row = {
        "nodes": [None, {}, {"metrics": []}],
        "fetched_at": minutes_after_noon(0).replace(microsecond=7),
    }
    source_df = table(spark, "sql_executions", [special_chars_row, microsecond_row])
    export(source_df.union(source_df), str(tmp_path), file_format)
    export(source_df, str(tmp_path), file_format)
    assert_same_rows(
        read_export(spark, str(tmp_path), file_format, source_df.schema), source_df
    )


def test_latest_raises_when_no_versions_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        VersionedFolder(spark, str(tmp_path)).latest()
