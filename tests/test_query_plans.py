"""Tests for the physical plan properties that determine whether the jobs scale."""

import inspect
import re

import pytest

from runprism import Telemetry
from runprism.analysis import links, stages
from runprism.compare import benchmark, drilldown, pairs
from runprism.jobs import JOBS
from runprism.tables import EXECUTION_KEY, STAGE_KEY
from tests.builders import rows
from tests.sessions import plan_text

# These jobs rank in a single task, but only over ten results or a bounded number of bands.
GLOBAL_RANKINGS = {"recent_applications", "straggler_hosts"}

# Jobs that read a telemetry folder and write no output.
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if inspect.signature(job).parameters.keys() & {"folder", "output"} == {"folder"}
]


def test_scans_prune_unused_nested_metrics(spark, sample):
    (schema,) = re.findall(
        "ReadSchema: (.*)",
        plan_text(JOBS["rule_fetch_wait"](spark, sample), "formatted"),
    )
    assert "fetch_wait_time" in schema
    assert not any(
        name in schema
        for name in ("error_message", "host", "input_metrics", "remote_bytes_read")
    )


def test_application_summary_pushes_down_app_filter_and_prunes_plan_columns(
    spark, sample
):
    plan = plan_text(
        JOBS["application_summary"](spark, sample, app_id="wanted"), "formatted"
    )
    assert all(
        "EqualTo(app_id,wanted)" in pushed_filters
        for pushed_filters in re.findall("PushedFilters: (.*)", plan)
    )
    assert not any(
        "plan_description" in schema or "nodes" in schema
        for schema in re.findall("ReadSchema: (.*)", plan)
    )


@pytest.mark.parametrize(
    "name",
    ["task_quantiles", "rule_task_skew", "rule_fetch_wait", "rule_large_partition"],
)
def test_metrics_for_typical_stages_use_one_scan_and_two_shuffles(spark, sample, name):
    plan = plan_text(JOBS[name](spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 2)
    assert ("collect_list" in plan) == (name in ("task_quantiles", "rule_task_skew"))


@pytest.mark.parametrize("name", ["rule_fetch_wait", "rule_large_partition"])
def test_aggregation_only_rules_are_evaluated_lazily(spark, sample, name):
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    JOBS[name](spark, sample)
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before


def test_stage_comparison_filters_every_scan_with_a_semi_join(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(stages, "with_slowest_spread", lambda totals_df, _: totals_df)
    telemetry = Telemetry.read(spark, sample)
    comparison_df = benchmark.compare_query_times(
        telemetry, pairs.pair_consecutive_runs(telemetry)
    )
    plan = plan_text(drilldown.build_stage_profiles(telemetry, comparison_df))
    operators = " ".join(
        re.findall(r"Exchange hashpartitioning|LeftSemi|FileScan(?=.*fetched_at)", plan)
    )
    assert operators.count("FileScan") == operators.count("LeftSemi FileScan") == 6


def test_filter_to_executions_keeps_only_linked_stages_and_tasks(spark, sample):
    telemetry = Telemetry.read(spark, sample)
    executions_df = telemetry.sql_executions.filter("execution_id = 1")
    expected_stages_df = (
        links.join_job_stages(
            links.join_execution_jobs(executions_df, telemetry.jobs), telemetry.stages
        )
        .select(*STAGE_KEY)
        .distinct()
    )
    filtered_telemetry = links.filter_to_executions(telemetry, executions_df)
    assert rows(filtered_telemetry.stages, *STAGE_KEY) == rows(
        expected_stages_df, *STAGE_KEY
    )
    assert rows(filtered_telemetry.sql_executions, *EXECUTION_KEY) == rows(
        executions_df, *EXECUTION_KEY
    )
    plan = plan_text(filtered_telemetry.tasks)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_attempt_and_execution_filters_are_pushed_down(spark, sample):
    plan = plan_text(
        JOBS["plan_sections"](spark, sample, attempt_id="7", execution_id=3),
        "formatted",
    )
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert (
        "EqualTo(attempt_id,7)" in pushed_filters
        and "EqualTo(execution_id,3)" in pushed_filters
    )
