"""Input tables for all analyses, exposing the latest state of each application."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, coalesce, expr, lit, transform

from runprism.functions.arrays import first_per_key
from runprism.functions.columns import named_exprs, with_columns
from runprism.operators.filters import filter_by_values
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import first_rows
from runprism.plans.formatted import with_inline_details
from runprism.store.concurrent import run_concurrently
from runprism.store.folders import materialize
from runprism.tables import (
    POLLED_KEYS,
    RUN_KEY,
    STAGE_KEY,
    read_origin,
    read_latest_polls,
    read_table,
)

# Sentinel attempt id that selects the latest attempt of each application.
LATEST = "latest"

ATTEMPT_STATUS_EXPR = "IF(NOT completed, 'RUNNING', 'COMPLETED')"

_LATEST_FIRST = "fetched_at DESC"
_TASKS_PER_BAND = 1024

_SHUFFLE_READ = "task_metrics.shuffle_read_metrics"
_TASK_METRICS = {
    "executor_deserialize_time": "task_metrics.executor_deserialize_time",
    "executor_run_time": "task_metrics.executor_run_time",
    "jvm_gc_time": "task_metrics.jvm_gc_time",
    "result_size": "task_metrics.result_size",
    "peak_execution_memory": "task_metrics.peak_execution_memory",
    "memory_bytes_spilled": "task_metrics.memory_bytes_spilled",
    "disk_bytes_spilled": "task_metrics.disk_bytes_spilled",
    "input_bytes": "task_metrics.input_metrics.bytes_read",
    "input_records": "task_metrics.input_metrics.records_read",
    "output_bytes": "task_metrics.output_metrics.bytes_written",
    "output_records": "task_metrics.output_metrics.records_written",
    "shuffle_read_bytes": f"""coalesce({_SHUFFLE_READ}.local_bytes_read + {_SHUFFLE_READ}.remote_bytes_read,
                                       {_SHUFFLE_READ}.local_bytes_read, {_SHUFFLE_READ}.remote_bytes_read)""",
    "shuffle_read_records": f"{_SHUFFLE_READ}.records_read",
    "fetch_wait_time": f"{_SHUFFLE_READ}.fetch_wait_time",
    "shuffle_write_bytes": "task_metrics.shuffle_write_metrics.bytes_written",
    "shuffle_write_records": "task_metrics.shuffle_write_metrics.records_written",
}


def get_latest_rows(
    polls: DataFrame, table: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently fetched row per key. A null attempt id becomes '' so it works as a join key.

    `partition_columns` must be functionally dependent on the key. Input already partitioned by them is not reshuffled.
    """
    keys = POLLED_KEYS[table]
    if "attempt_id" in keys:
        polls = with_columns(polls, attempt_id="coalesce(attempt_id, '')")
    return first_rows(polls, [*keys, *partition_columns], _LATEST_FIRST)


class Telemetry:
    """Lazy, deduplicated views of the polled tables.

    `source` returns a table by name, with its schema from `tables.SCHEMAS`. It may contain duplicate and
    stale polls; the views have one row per key. Set `is_current` if the source is already deduplicated.
    `formatted_plans` lets plan text analyses also parse Spark's `formatted` explain mode.
    """

    def __init__(
        self,
        source: Callable[[str], DataFrame],
        is_current: bool = False,
        formatted_plans: bool = False,
    ):
        self._source = source
        self._is_current = is_current
        self._formatted_plans = formatted_plans
        self._stored_tables: frozenset[str] = frozenset()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        app_id: str | None = None,
        attempt_id: str | None = None,
        formatted_plans: bool = False,
    ) -> Telemetry:
        """Read the Parquet tables in `folder`, optionally filtered by application and by attempt id or LATEST.

        Folders written by a load job record whether their rows are deduplicated and their plans may be formatted.
        """
        origin = read_origin(spark, folder)
        reader = (
            read_latest_polls
            if origin.in_buckets and not origin.is_current
            else read_table
        )
        source = partial(reader, spark, folder, app_id=app_id)
        is_current = origin.is_current or origin.in_buckets
        return cls(source, is_current, formatted_plans or origin.formatted_plans).only(
            app_id, attempt_id
        )

    @classmethod
    def of(cls, **tables: DataFrame) -> Telemetry:
        """Wrap existing DataFrames, such as catalog tables. Only the tables that the job reads are required."""
        return cls(tables.__getitem__)

    def only(self, app_id: str | None, attempt_id: str | None = None) -> Telemetry:
        """Filter tables to one application, and run-level tables to one attempt, with predicate pushdown."""
        if attempt_id == LATEST:
            return self.only(app_id).only_latest_attempts()

        def source(table: str) -> DataFrame:
            keys = POLLED_KEYS.get(table, ())
            df = filter_by_values(self._source(table), app_id=app_id if keys else None)
            if attempt_id is not None and "attempt_id" in keys:
                return (
                    filter_by_values(df, attempt_id=attempt_id)
                    if attempt_id
                    else df.filter("nvl(attempt_id, '') = ''")
                )
            return df

        return Telemetry(source, self._is_current, self._formatted_plans)

    def only_latest_attempts(self) -> Telemetry:
        """Filter run-level tables to the latest attempt of each application."""
        return self.only_those(materialize(self.latest_attempts.select(*RUN_KEY)))

    def only_those(self, keys_df: DataFrame) -> Telemetry:
        """Filter to selected runs or parts of runs by semi-joining each table whose key has all `keys_df` columns.

        Unmatched polls are dropped before sorting. `keys_df` should be materialized so that Spark knows its size.
        """

        def source(table: str) -> DataFrame:
            if not set(keys_df.columns) <= set(POLLED_KEYS.get(table, ())):
                return self._source(table)
            df = with_columns(
                self._source(table), attempt_id="coalesce(attempt_id, '')"
            )
            return skew_safe_join(df, keys_df, keys_df.columns, "left_semi")

        return Telemetry(source, self._is_current, self._formatted_plans)

    def with_views(self, **views: DataFrame) -> Telemetry:
        """Return a copy with the given views added or replaced, for example by materialized versions."""
        updated = copy(self)
        vars(updated).update(views)
        return updated

    def stored(self, *tables: str, task_columns: Sequence[str] = ("*",)) -> Telemetry:
        """Return telemetry with the latest rows of `tables` materialized once to scratch space for reuse.

        Otherwise every use of a view scans, filters, shuffles and sorts all of its polls again. The tasks table
        is by far the largest, so it is pruned to `task_columns`.
        """
        pending = [table for table in tables if table not in self._stored_tables]
        if self._is_current or not pending:
            return self
        dfs = [
            (
                self._tasks_by_stage(task_columns)
                if name == "tasks"
                else getattr(self, name)
            )
            for name in pending
        ]
        views = dict(
            zip(
                pending,
                run_concurrently(dfs[0].sparkSession, materialize, dfs),
                strict=True,
            )
        )
        if "tasks" in views:
            views["task_polls"] = views["tasks"]
        updated = self.with_views(**views)
        updated._stored_tables = self._stored_tables.union(pending)
        return updated

    def _tasks_by_stage(self, columns: Sequence[str]) -> DataFrame:
        """Return `tasks` clustered by stage, so that partial aggregation reduces them before later shuffles.

        Bucketing by task id range spreads a large stage across partitions. The bucket hash also sorts much faster
        than the run key.
        """
        bucket_expr = f"xxhash64({', '.join(STAGE_KEY)}, task_id DIV {_TASKS_PER_BAND})"
        bucketed_df = with_columns(self.task_polls, _band=bucket_expr).repartition(
            "_band"
        )
        return (
            first_rows(bucketed_df, ["_band", "task_id", *STAGE_KEY], _LATEST_FIRST)
            .drop("_band")
            .select(*columns)
        )

    @property
    def is_current(self) -> bool:
        """Whether the source already has one row per key."""
        return self._is_current

    def _current(
        self,
        table: str,
        polls: DataFrame | None = None,
        partition_columns: Sequence[str] = (),
    ) -> DataFrame:
        df = self._source(table) if polls is None else polls
        return (
            df
            if self._is_current or table in self._stored_tables
            else get_latest_rows(df, table, partition_columns)
        )

    @cached_property
    def applications(self) -> DataFrame:
        """One row per application, with its distinct attempts ordered latest first."""
        attempts = transform(
            array_compact("attempts"),
            lambda attempt: attempt.withField(
                "attempt_id", coalesce(attempt["attempt_id"], lit(""))
            ),
        )
        applications = self._current("applications").withColumn("attempts", attempts)
        return with_columns(
            applications, attempts=first_per_key("attempts", "attempt_id")
        )

    @cached_property
    def attempts(self) -> DataFrame:
        """One row per run; `list_position` 1 is the application's latest attempt."""
        exploded_df = self.applications.selectExpr(
            "app_id", "app_name", "posexplode(attempts) AS (place, attempt)"
        )
        attempts = exploded_df.selectExpr(
            "app_id", "app_name", "place + 1L AS list_position", "attempt.*"
        )
        return with_columns(attempts, status=ATTEMPT_STATUS_EXPR)

    @cached_property
    def latest_attempts(self) -> DataFrame:
        """One row per application with the fields of its latest attempt, null if it has none."""
        latest_df = self.applications.selectExpr(
            "app_id",
            "app_name",
            "fetched_at",
            "bigint(size(attempts)) AS attempt_count",
            "get(attempts, 0) AS attempt",
        ).selectExpr("* EXCEPT (attempt)", "attempt.*")
        return with_columns(
            latest_df, attempt_id="coalesce(attempt_id, '')", status=ATTEMPT_STATUS_EXPR
        )

    @cached_property
    def jobs(self) -> DataFrame:
        return self._current("jobs")

    @cached_property
    def stages(self) -> DataFrame:
        return self._current("stages")

    @cached_property
    def tasks(self) -> DataFrame:
        """One row per task. Metrics are flattened first, so only those in use are read and shuffled."""
        return self._current("tasks", self.task_polls)

    def tasks_among(
        self, polls: DataFrame, partition_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate a subset of `task_polls`, without a shuffle if partitioned by stage and `partition_columns`."""
        return self._current("tasks", polls, partition_columns)

    def tasks_of(self, stages: DataFrame) -> DataFrame:
        """Return the `tasks` of the given stage attempts. Other polls are filtered out before sorting."""
        return self._current(
            "tasks",
            skew_safe_join(
                self.task_polls,
                stages.select(*STAGE_KEY).distinct(),
                STAGE_KEY,
                "left_semi",
            ),
        )

    def tasks_with(self, stage_attributes: DataFrame) -> DataFrame:
        """Like `tasks_of`, but also add the columns of `stage_attributes`, which has one row per stage attempt."""
        return self._current(
            "tasks", skew_safe_join(self.task_polls, stage_attributes, STAGE_KEY)
        )

    @cached_property
    def task_polls(self) -> DataFrame:
        """Task polls before deduplication. Counting them gives a cheap upper bound on the number of tasks."""
        return self._source("tasks").select(
            expr("* EXCEPT (attempt_id, task_metrics)"),
            *named_exprs(
                attempt_id="coalesce(attempt_id, '')",
                has_metrics="task_metrics IS NOT NULL",
                **_TASK_METRICS,
            ),
        )

    @cached_property
    def executors(self) -> DataFrame:
        return self._current("executors")

    @cached_property
    def sql_executions(self) -> DataFrame:
        return self._current("sql_executions")

    @cached_property
    def plan_texts(self) -> DataFrame:
        """SQL executions normalized for plan text analysis, with details inlined on each operator's line."""
        if not self._formatted_plans:
            return self.sql_executions
        return with_columns(
            self.sql_executions,
            plan_description=with_inline_details("plan_description"),
        )

    @cached_property
    def environments(self) -> DataFrame:
        return self._current("environments")

    @cached_property
    def table_layouts(self) -> DataFrame:
        """User-declared layout metadata for the tables that the applications scan."""
        return self._source("table_layouts")
