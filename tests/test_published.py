"""Tests for compacted telemetry, which stores the latest complete rows in buckets that Spark can prune."""

import re

import pytest
from runprism.store.bucketed import read_group, write_bucketed
from runprism.tables import read_table
from tests.builders import node, plan, rows, table
from tests.sessions import plan_text, settings


def count_scanned_buckets(df) -> tuple[int, int]:
    """Return (selected, total) bucket counts. Spark prunes either way, but only reports counts for a bucketed scan."""
    with settings(
        df.sparkSession,
        {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"},
    ):
        (bucket_counts,) = re.findall(
            r"SelectedBucketsCount: (\d+) out of (\d+)", plan_text(df, "formatted")
        )
    return tuple(map(int, bucket_counts))


def test_hot_key_is_split_across_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("runprism.store.bucketed.ROWS_PER_BUCKET", 1000)
    path = str(tmp_path / "table")
    app_expr = "IF(id % 3 = 0, 'hot', string(id % 500)) AS app"
    write_bucketed(spark.range(30_000).selectExpr(app_expr, "id"), path, ["app", "id"])
    rows_per_file = rows(
        spark.read.parquet(path).groupBy("_metadata.file_name").count(), "count"
    )
    assert len(rows_per_file) == 30 and max(rows_per_file) < 2500

    hot_group_df = read_group(spark, path, "hot")
    small_group_df = read_group(spark, path, "7")
    assert (hot_group_df.count(), small_group_df.count()) == (10_000, 40)
    assert hot_group_df.selectExpr("input_file_name()").distinct().count() > 15
    (small_group_filename,) = set(
        rows(small_group_df, "substring_index(input_file_name(), '/', -1)")
    )
    for other_file in (
        file
        for file in (tmp_path / "table").glob("*.parquet")
        if file.name != small_group_filename
    ):
        # Corrupt the other buckets so the read fails unless they are pruned.
        other_file.write_bytes(bytes(other_file.stat().st_size))
    assert read_group(spark, path, "7").count() == 40


def test_wide_rows_get_more_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("runprism.store.bucketed.BYTES_PER_BUCKET", 100_000)
    for name, width in (("narrow", 1), ("wide", 10_000)):
        executions_df = table(
            spark,
            "sql_executions",
            [plan([node(0, "Scan", {"files": "9" * width}), None]), {}] * 200,
        )
        write_bucketed(
            executions_df,
            str(tmp_path / name),
            ["app_id", "execution_id"],
            sized_by=executions_df,
        )
    assert (
        len(list((tmp_path / "narrow").glob("*.parquet")))
        <= 8
        < len(list((tmp_path / "wide").glob("*.parquet")))
    )
    assert read_group(spark, str(tmp_path / "wide"), "app").count() == 400
