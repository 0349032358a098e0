"""Task summaries are computed from the latest poll of each task with a single shuffle."""

import re
from functools import partial

import pytest

from runprism import Telemetry
from runprism.listings import queries, work
from runprism.operators.quantiles import group_quantiles
from tests.builders import minutes_after_noon, rows, table, task
from tests.comparing import assert_same_rows
from tests.sessions import final_plan, plan_text


@pytest.fixture
def folder(spark, tmp_path) -> str:
    older_polls = [
        task(10 * task_id, task_id=task_id, attempt_id="") for task_id in range(20)
    ]
    newer_polls = [
        task(1000, task_id=0, fetched_at=minutes_after_noon(1)),
        task(5, "FAILED", task_id=19, fetched_at=minutes_after_noon(1)),
    ]
    edge_cases = [
        task(None, stage_id=1),
        task(7, None, stage_id=1),
        task(3, metrics={"result_size": 2048}, stage_id=1),
    ]
    table(
        spark,
        "tasks",
        [*older_polls, *newer_polls, *newer_polls, *older_polls, *edge_cases],
    ).write.parquet(f"{tmp_path}/tasks.parquet")
    return str(tmp_path)


def test_polls_are_shuffled_once(spark, folder):
    table(spark, "tasks", [task(4, stage_id=None)] * 2).write.mode("append").parquet(
        f"{folder}/tasks.parquet"
    )
    report_df = queries.task_summary_report(spark, folder)
    assert plan_text(report_df).count("Exchange ") == 1
    assert rows(report_df, "stage_id", "metric", "p5", "p95") == [
        (None, "duration", "4", "4"),
        (0, "duration", "10", "1000"),
        (1, "duration", "3", "3"),
        (1, "result_size", "2.0 KB", "2.0 KB"),
    ]


def test_large_stage_is_partitioned_by_slice_instead_of_task_id(
    spark, folder, monkeypatch
):
    expected_df = work.format_task_summaries(Telemetry.read(spark, folder).tasks)
    monkeypatch.setattr(
        "runprism.analysis.tasks.group_quantiles",
        partial(group_quantiles, max_sorted_rows=8),
    )
    report_df = queries.task_summary_report(spark, folder)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", final_plan(report_df))
    assert any("_slice" in keys for keys in shuffle_keys)
    assert [keys for keys in shuffle_keys if "task_id" in keys] == []
    assert_same_rows(report_df, expected_df)


def test_unsuccessful_task_polls_supersede_older_polls_without_shuffling_metrics(
    spark, folder
):
    telemetry = Telemetry.read(spark, folder)
    shuffle_inputs = []

    def capture_and_deduplicate(polls_df, within):
        shuffle_inputs.append(polls_df)
        return telemetry.tasks_among(polls_df, within)

    report_df = work.format_task_summaries(
        telemetry.task_polls, current=capture_and_deduplicate
    )
    (polls_df,) = shuffle_inputs
    assert "status" not in polls_df.columns
    assert {
        poll.duration for poll in polls_df.filter("succeeded IS NOT TRUE").collect()
    } == {None}
    assert_same_rows(report_df, work.format_task_summaries(telemetry.tasks))
    assert work.format_task_summaries(
        telemetry.task_polls.limit(0), current=telemetry.tasks_among
    ).isEmpty()
