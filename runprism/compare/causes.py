"""Root cause analysis for query regressions and improvements.

Regressions and improvements are symmetric, so both are explained by comparing the `slow` side with
the `fast` side. Each cause gets a weight from 0 to 1. Where its effect on duration can be estimated,
the weight is the fraction of the slowdown it would account for, on a log scale. Plan changes have
fixed weights. The weights rank likely causes; they are not probabilities.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from runprism.compare import benchmark, config, drilldown, pairs
from runprism.compare.drilldown import QUERY_KEY
from runprism.functions.arrays import or_empty
from runprism.functions.columns import (
    literal,
    named_exprs,
    format_template,
    with_columns,
)
from runprism.functions.display import format_decimal, percent_text, size_text
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import over
from runprism.rules import advice
from runprism.rules.thresholds import DEFAULT_THRESHOLDS
from runprism.tables import EXECUTION_KEY
from runprism.telemetry import Telemetry

MIN_WEIGHT = 0.15

_UNEXPLAINED = "Plans, stage counters and relevant settings show nothing that accounts for the change."
_RERUN_ADVICE = "Repeat both runs to see whether the change is noise."


class Cause(NamedTuple):
    weight: str
    evidence: str
    remedy: str


def _count_operators(predicate: str) -> str:
    return f"array_size(filter(operators, name -> {predicate}))"


_MEASURES = {
    "broadcast_joins": _count_operators("startswith(name, 'BroadcastHashJoin')"),
    "shuffle_joins": _count_operators(
        "startswith(name, 'SortMergeJoin') OR startswith(name, 'ShuffledHashJoin')"
    ),
    "exchanges": _count_operators("name IN ('Exchange', 'ColumnarExchange')"),
    "native_share": "try_divide({}, array_size(operators))".format(
        _count_operators("endswith(name, 'Transformer')")
    ),
    "input_bytes": "nullif(input_bytes, 0)",
    "shuffle_bytes": "nullif(shuffle_bytes, 0)",
    "spill_bytes": "IF(stage_count > 0, disk_spill_bytes, NULL)",
    "failed_stages": "IF(stage_count > 0, failed_stages, NULL)",
    "gc_share": "try_divide(gc_ms, run_ms)",
    "skew_ratio": "skew_ratio",
}


def _log_ratio(metric: str) -> str:
    return f"ln(try_divide(slow.{metric}, fast.{metric}))"


def _describe_change(label: str, metric: str, formatter=str) -> str:
    return format_template(
        f"{label} went from {{}} to {{}}.",
        formatter(f"baseline.{metric}"),
        formatter(f"candidate.{metric}"),
    )


CAUSES = {
    "join_strategy": Cause(
        "IF(slow.broadcast_joins < fast.broadcast_joins AND slow.shuffle_joins > fast.shuffle_joins, 0.9, 0)",
        _describe_change("Broadcast joins", "broadcast_joins"),
        advice.BROADCAST_MORE,
    ),
    "native_offload": Cause(
        "IF(slow.native_share < fast.native_share - 0.1, 0.85, 0)",
        _describe_change("The native share of operators", "native_share", percent_text),
        advice.STAY_NATIVE,
    ),
    "data_volume": Cause(
        f"{_log_ratio('input_bytes')} / slowdown",
        _describe_change("Input", "input_bytes", size_text),
        "Check that both runs read the same data and prune the same partitions.",
    ),
    "garbage_collection": Cause(
        "ln(try_divide(1 - fast.gc_share, 1 - slow.gc_share)) / slowdown",
        _describe_change("Garbage collection", "gc_share", percent_text),
        advice.MORE_EXECUTOR_MEMORY,
    ),
    "task_skew": Cause(
        f"IF(slow.skew_ratio > {DEFAULT_THRESHOLDS.skew}, 0.8 * tanh({_log_ratio('skew_ratio')} / slowdown), 0)",
        _describe_change(
            "The slowest stage's p95/p50 ratio",
            "skew_ratio",
            lambda ratio: format_decimal(ratio, 1),
        ),
        advice.SPLIT_SKEWED_JOINS,
    ),
    "stage_retries": Cause(
        "IF(slow.failed_stages > fast.failed_stages, 0.7, 0)",
        _describe_change("Failed stage attempts", "failed_stages"),
        "Find out why stage attempts failed before trusting the timing.",
    ),
    "spill": Cause(
        "IF(slow.spill_bytes > 2 * fast.spill_bytes, 0.6, 0)",
        _describe_change("Spill to disk", "spill_bytes", size_text),
        advice.MORE_PARTITIONS,
    ),
    # Count only the shuffle growth that is not explained by a larger input.
    "shuffle_volume": Cause(
        f"0.6 * tanh(({_log_ratio('shuffle_bytes')} - greatest({_log_ratio('input_bytes')}, 0)) / slowdown)",
        _describe_change("Shuffled data", "shuffle_bytes", size_text),
        advice.SHUFFLE_LESS,
    ),
    "exchanges": Cause(
        "IF(slow.exchanges > fast.exchanges, 0.4, 0)",
        _describe_change("Exchanges", "exchanges"),
        advice.ENABLE_ADAPTIVE,
    ),
    # Settings affect all queries, so weight them higher when the whole benchmark moved in the same direction.
    "configuration": Cause(
        "IF(size(changed_settings) > 0, 0.25 + 0.5 * tanh(greatest(benchmark_drift / ln(speedup), 0)), 0)",
        format_template("Settings changed: {}.", "array_join(changed_settings, ', ')"),
        "Revert the changed settings one at a time.",
    ),
}


def explain(
    telemetry: Telemetry, requests_df: DataFrame, count: int = benchmark.TOP_CHANGES
) -> DataFrame:
    """Return the highest-weighted `cause`, other causes and evidence for each top regression and improvement."""
    comparison_df = with_columns(
        benchmark.compare_query_times(telemetry, requests_df),
        benchmark_drift=f"avg(ln(speedup)) {over(['request_id'])}",
    )
    comparison_cols = [
        "status",
        "change_no",
        "speedup",
        "delta_seconds",
        "benchmark_drift",
    ]
    profiles_df = drilldown.build_stage_profiles(
        telemetry, benchmark.get_top_changes(comparison_df, count), *comparison_cols
    )
    metric_fields = ", ".join(f"{expr} AS {name}" for name, expr in _MEASURES.items())
    paired_df = pairs.pivot_sides(
        skew_safe_join(
            profiles_df, drilldown.get_plan_operators(telemetry), EXECUTION_KEY
        ),
        [*QUERY_KEY, *comparison_cols],
        f"struct({metric_fields})",
    )
    slow_fast_df = with_columns(
        paired_df.join(
            config.collect_config_changes(telemetry, requests_df), "request_id", "left"
        ),
        slow="IF(status = 'REGRESSED', candidate, baseline)",
        fast="IF(status = 'REGRESSED', baseline, candidate)",
        slowdown="abs(ln(speedup))",
        changed_settings=or_empty(
            "filter(changes, change -> change.relevant).property_key"
        ),
    )
    cause_structs = ", ".join(
        f"struct(double({weight}) AS weight, '{name}' AS name, {evidence} AS evidence, {literal(remedy)} AS remedy)"
        for name, (weight, evidence, remedy) in CAUSES.items()
    )
    ranked_causes_expr = f"sort_array(filter(array({cause_structs}), suspect -> suspect.weight >= {MIN_WEIGHT}), false)"
    return with_columns(slow_fast_df, suspects=ranked_causes_expr).select(
        *QUERY_KEY,
        "status",
        *named_exprs(row_no="change_no"),
        "speedup",
        "delta_seconds",
        *named_exprs(
            cause="coalesce(get(suspects, 0).name, 'unexplained')",
            weight="least(coalesce(get(suspects, 0).weight, 0), 1)",
            other_causes="filter(suspects.name, (name, place) -> place > 0)",
            changed_settings="changed_settings",
            evidence=f"coalesce(nullif(array_join(suspects.evidence, ' '), ''), {literal(_UNEXPLAINED)})",
            recommendation=f"""CASE WHEN size(suspects) = 0 THEN {literal(_RERUN_ADVICE)}
                                    WHEN status = 'REGRESSED' THEN get(suspects, 0).remedy
                                    ELSE 'Keep the change, if it was intended.' END""",
        ),
    )
