"""Combine all findings from query plan text into one table, regardless of the plan's explain mode."""

from functools import reduce

from pyspark.sql import DataFrame

from runprism.functions.columns import named_exprs
from runprism.plans import text
from runprism.plans.formatted import with_inline_details
from runprism.rules import executions, profiles
from runprism.store.folders import materialize
from runprism.tables import EXECUTION_KEY
from runprism.telemetry import Telemetry


def findings(telemetry: Telemetry) -> DataFrame:
    """Return one row per execution, `finding` and `subject`. The explain mode is detected per plan.

    The meaning of `amount` depends on the finding:

    - `long_filter`: length of the longest condition, in characters.
    - `partition_scan`, `clustering_scan`, `zorder_scan`: number of table scans with no filter on those layout columns.
    - `missing_statistics`: 1 for a scanned table without statistics.
    - `redundant_shuffle`: number of shuffles of data that was already shuffled by the same keys.
    - `aqe_helped`: number of AQE shuffle reads.
    - `join_switched`: number of sort-merge joins replaced by AQE.
    """
    inlined_plan_exprs = named_exprs(
        plan_description=with_inline_details("plan_description")
    )
    plan_texts = materialize(
        telemetry.sql_executions.select(*EXECUTION_KEY, *inlined_plan_exprs)
    )
    plan_telemetry = profiles.stored(
        telemetry.with_views(plan_texts=plan_texts), [profiles.file_scans]
    )
    aqe_gains = text.adaptive_changes(plan_telemetry.plan_texts).selectExpr(
        *EXECUTION_KEY,
        """stack(2, 'aqe_helped', helped, adaptive_reads,
                    'join_switched', join_switched, initial_merge_joins - final_merge_joins) AS (gain, holds, size)""",
    )
    sources = [
        (executions.long_filters(plan_telemetry), "'long_filter'", "''", "max_chars"),
        (
            executions.full_scans(plan_telemetry),
            "layout_kind || '_scan'",
            "table_name",
            "scan_count",
        ),
        (
            executions.scans_without_statistics(plan_telemetry).distinct(),
            "'missing_statistics'",
            "table_name",
            "1L",
        ),
        (
            executions.redundant_shuffles(plan_telemetry),
            "'redundant_shuffle'",
            "shuffle_keys",
            "redundant_count",
        ),
        (aqe_gains.filter("holds"), "gain", "''", "size"),
    ]
    normalized_dfs = (
        df.select(
            *EXECUTION_KEY,
            *named_exprs(finding=finding, subject=subject, amount=amount),
        )
        for df, finding, subject, amount in sources
    )
    return reduce(DataFrame.union, normalized_dfs)
