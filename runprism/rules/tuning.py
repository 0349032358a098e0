"""Suggest Spark properties for an application's next run based on rule findings."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from runprism.analysis.settings import spark_property
from runprism.functions.columns import (
    literal,
    named_exprs,
    format_template,
    with_columns,
)
from runprism.functions.display import format_decimal, percent_text
from runprism.functions.units import MB, parse_count, parse_flag, parse_memory
from runprism.operators.joins import skew_safe_join
from runprism.rules import profiles, resources, stages, stragglers
from runprism.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from runprism.sinks.documents import path_segment, write_documents
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry


class TuningRule(NamedTuple):
    """`value` and `evidence` are SQL aggregates over a run's findings. `read` normalizes values for comparison."""

    property_key: str
    rule_name: str
    detect: Callable[[Telemetry, Thresholds], DataFrame]
    evidence: str
    value: str = "'true'"
    default: str = "true"
    read: Callable[[str], str] = parse_flag

    def is_in_force(self) -> str:
        return f"{self.read(f'coalesce(current_value, {literal(self.default)})')} = {self.read('suggested_value')}"


def _with_largest_shuffle(telemetry: Telemetry, limits: Thresholds) -> DataFrame:
    """Add a partition count sized for the run's largest shuffle, since one setting applies to all its shuffles."""
    completed_stages = telemetry.stages.filter("status = 'COMPLETE'")
    largest_shuffles = completed_stages.groupBy(*RUN_KEY).agg(
        *named_exprs(largest_bytes="max(shuffle_read_bytes)")
    )
    target_counts = with_columns(
        largest_shuffles,
        fitting_partitions=f"ceil(largest_bytes / {limits.target_partition_bytes})",
    )
    return skew_safe_join(
        stages.partition_count(telemetry, limits), target_counts, RUN_KEY
    )


TUNING_RULES = (
    TuningRule(
        "spark.serializer",
        "rule_serializer",
        lambda telemetry, _: resources.java_serializer(telemetry),
        literal("The run used Java serialization."),
        value=literal("org.apache.spark.serializer.KryoSerializer"),
        default="org.apache.spark.serializer.JavaSerializer",
        read=str,
    ),
    TuningRule(
        "spark.executor.memory",
        "rule_executor_memory",
        resources.executor_memory,
        format_template(
            "The executors' heap peaked at {} of its size.",
            percent_text("max(usage_ratio)"),
        ),
        value=f"concat(ceil(max(suggested_bytes) / {MB}), 'm')",
        default="1g",
        read=parse_memory,
    ),
    TuningRule(
        "spark.sql.shuffle.partitions",
        "rule_shuffle_partitions",
        _with_largest_shuffle,
        format_template(
            "Stages with shuffle partitions far from their target size: {}.", "count(*)"
        ),
        value="string(max(fitting_partitions))",
        default="200",
        read=parse_count,
    ),
    TuningRule(
        "spark.speculation",
        "rule_stragglers",
        stragglers.with_causes,
        format_template(
            "Tasks took up to {} times the median of their stage.",
            format_decimal("max(slowdown)", 1),
        ),
        default="false",
    ),
    TuningRule(
        "spark.sql.adaptive.skewJoin.enabled",
        "rule_task_skew",
        stages.task_skew,
        format_template(
            "95th percentile tasks took up to {} times the median.",
            format_decimal("max(skew_ratio)", 1),
        ),
    ),
    TuningRule(
        "spark.sql.adaptive.coalescePartitions.enabled",
        "rule_shuffle_heavy",
        stages.shuffle_heavy,
        format_template(
            "Stages that shuffled far more than they read: {}.", "count(*)"
        ),
    ),
    TuningRule(
        "spark.sql.adaptive.enabled",
        "rule_aqe_opportunity",
        resources.adaptive_opportunities,
        format_template(
            "Missed by adaptive execution: {}.",
            "array_join(sort_array(collect_set(reason)), ', ')",
        ),
    ),
)


def suggest_properties(
    telemetry: Telemetry, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per run and suggested property change. Runs without a known configuration are excluded."""
    materialized_telemetry = profiles.stored(telemetry, [profiles.stage_profiles])

    def evaluate_rule(rule: TuningRule) -> DataFrame:
        agg_exprs = named_exprs(
            property_key=literal(rule.property_key),
            suggested_value=rule.value,
            rule_name=literal(rule.rule_name),
            finding_count="count(*)",
            evidence=rule.evidence,
        )
        return (
            rule.detect(materialized_telemetry, limits)
            .groupBy(*RUN_KEY)
            .agg(*agg_exprs)
        )

    def build_case_expr(expr_fn: Callable[[TuningRule], str]) -> str:
        branches = (
            f"WHEN {literal(rule.property_key)} THEN {expr_fn(rule)}"
            for rule in TUNING_RULES
        )
        return f"CASE property_key {' '.join(branches)} END"

    suggestions = reduce(DataFrame.union, map(evaluate_rule, TUNING_RULES)).join(
        telemetry.environments, list(RUN_KEY)
    )
    return (
        with_columns(
            suggestions,
            current_value=build_case_expr(
                lambda rule: spark_property(rule.property_key)
            ),
        )
        .filter(f"({build_case_expr(TuningRule.is_in_force)}) IS NOT TRUE")
        .select(
            *(
                "app_id",
                "property_key",
                "attempt_id",
                "current_value",
                "suggested_value",
            ),
            *("rule_name", "finding_count", "evidence"),
        )
    )


def write_properties(suggestions: DataFrame, folder: str) -> None:
    """Write `app_id=<app>.conf` for `spark-submit --properties-file`, with the evidence as comments."""
    entry_expr = "struct(property_key, concat('# ', evidence, '\\n', property_key, ' ', suggested_value, '\\n') AS text)"
    conf_files = suggestions.groupBy("app_id").agg(
        *named_exprs(
            text=f"array_join(sort_array(collect_list({entry_expr})).text, '')"
        )
    )
    write_documents(
        with_columns(conf_files, path=f"concat({path_segment('app_id')}, '.conf')"),
        "text",
        folder,
    )
