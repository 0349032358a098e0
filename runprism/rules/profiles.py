"""The measurements that several rules filter: one row per stage, plan node, join or scan.

A single rule computes what it needs of them. Before many rules run, `stored` computes each just once.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from runprism.analysis.tasks import (
    BYTES_READ,
    DATA_FLOWS,
    DURATION_QUANTILES,
    DURATION_SPREAD,
    IS_MEASURED,
)
from runprism.functions.columns import named_exprs, sum_or_zero
from runprism.operators.quantiles import group_quantiles
from runprism.plans import graph, text
from runprism.rules.thresholds import DEFAULT_THRESHOLDS
from runprism.store.concurrent import run_concurrently
from runprism.store.folders import materialize
from runprism.tables import STAGE_KEY, TASK_KEY
from runprism.telemetry import Telemetry

Profile = Callable[[Telemetry], DataFrame]

LARGEST_FLOW = f"greatest({', '.join(f'{flow}_bytes' for flow in DATA_FLOWS)})"
LARGEST_FLOW_NAME = f"CASE {LARGEST_FLOW} {' '.join(f'WHEN {flow}_bytes THEN {flow!r}' for flow in DATA_FLOWS)} END"
WAIT_TOTALS = {
    "fetch_wait_ms": sum_or_zero("fetch_wait_time"),
    "run_ms": sum_or_zero("executor_run_time"),
}

# The commit metrics of a ReplaceData node. Their names depend on the table format and its version.
REPLACE_METRICS = {
    "removed_files": "number of removed data files",
    "total_files": "number of total data files",
    "changed_records": "number of changed records",
    "total_records": "number of total records",
}


def is_materialized(telemetry: Telemetry, profile: Profile) -> bool:
    return profile.__name__ in vars(telemetry)


def _shared(build: Profile) -> Profile:
    @wraps(build)
    def stored_or_built(telemetry: Telemetry) -> DataFrame:
        return (
            vars(telemetry)[build.__name__]
            if is_materialized(telemetry, build)
            else build(telemetry)
        )

    return stored_or_built


@_shared
def stage_profiles(telemetry: Telemetry) -> DataFrame:
    """The spread of each stage attempt's successful tasks in duration and bytes read, and totals over all tasks.

    `large_tasks` counts those with a data flow above the default limit, and `largest_task` is the first of them.
    """
    by_size = f"struct(-{LARGEST_FLOW} AS rank, task_id, {LARGEST_FLOW_NAME} AS flow)"
    tasks = telemetry.tasks.select(
        *TASK_KEY,
        "fetch_wait_time",
        "executor_run_time",
        *named_exprs(
            duration=f"IF({IS_MEASURED}, duration, NULL)",
            bytes=f"IF({IS_MEASURED}, {BYTES_READ}, NULL)",
        ),
        *named_exprs(flow_bytes=LARGEST_FLOW, succeeded="status = 'SUCCESS'"),
        *named_exprs(
            large_task=f"IF({LARGEST_FLOW} > {DEFAULT_THRESHOLDS.huge_partition_bytes}, {by_size}, NULL)"
        ),
    )
    totals = {
        **WAIT_TOTALS,
        "succeeded_tasks": "count_if(succeeded)",
        "max_flow_bytes": "max(flow_bytes)",
        "large_tasks": "count(large_task)",
        "largest_task": "min(large_task)",
    }
    columns = ["duration", "bytes"]
    profiles = group_quantiles(
        tasks,
        STAGE_KEY,
        "task_id",
        columns,
        DURATION_QUANTILES,
        totals,
        telemetry.task_polls,
    )
    return profiles.select(
        *STAGE_KEY, *named_exprs(**DURATION_SPREAD, median_bytes="bytes.p50"), *totals
    )


@_shared
def node_measures(telemetry: Telemetry) -> DataFrame:
    return graph.nodes_with_metrics(
        telemetry.sql_executions,
        files_read=graph.FILES_READ,
        bytes_read=graph.BYTES_READ,
        files_written=graph.FILES_WRITTEN,
        bytes_written=graph.BYTES_WRITTEN,
        partitions=graph.PARTITIONS_WRITTEN,
        data_bytes=graph.DATA_SIZE,
        **REPLACE_METRICS,
    )


@_shared
def join_flows(telemetry: Telemetry) -> DataFrame:
    return graph.joins(telemetry.sql_executions)


@_shared
def file_scans(telemetry: Telemetry) -> DataFrame:
    return text.file_scans(telemetry.plan_texts)


def stored(
    telemetry: Telemetry,
    profiles: Sequence[Profile] = (
        stage_profiles,
        join_flows,
        node_measures,
        file_scans,
    ),
) -> Telemetry:
    """The same telemetry, with `profiles` written to scratch space unless they are there already."""
    spark = telemetry.sql_executions.sparkSession
    pending = [
        profile for profile in profiles if not is_materialized(telemetry, profile)
    ]
    tables = run_concurrently(
        spark, lambda profile: materialize(profile(telemetry)), pending
    )
    return telemetry.with_views(
        **{
            profile.__name__: table
            for profile, table in zip(pending, tables, strict=True)
        }
    )
