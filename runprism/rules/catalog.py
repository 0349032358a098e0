"""Rule catalog that maps each rule's output to a common findings schema.

To add a rule, write a function that takes `Telemetry` and returns a DataFrame with the run key columns,
then register it with a `Rule`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from runprism.functions.columns import literal, named_exprs, format_template
from runprism.functions.display import (
    format_decimal,
    format_duration,
    percent_text,
    size_text,
)
from runprism.rules import advice, executions, resources, stages, stragglers
from runprism.rules.advice import build_recommendation
from runprism.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry

HIGH, MEDIUM, LOW = "'High'", "'Medium'", "'Low'"
SEVERITY_BY_LEVEL = "IF(level = 'severe', 'High', 'Medium')"

_ENTITY_LABELS = {
    "run": "'the run'",
    "executor": "concat('executor ', executor_id)",
    "stage": "concat('stage ', stage_id, '.', stage_attempt_id)",
    "task": "concat('task ', task_id, ' of stage ', stage_id, '.', stage_attempt_id)",
    "execution": "concat('execution ', execution_id)",
    "node": "concat('node ', node_id, ' of execution ', execution_id)",
    "table": "concat('table ', table_name)",
}

# ID columns that link a finding to a stage attempt or an execution, for the scopes that have them.
_STAGE_IDS = ("stage_id", "stage_attempt_id")
_EXECUTION_IDS = ("execution_id",)
LOCATIONS = {
    "stage": _STAGE_IDS,
    "task": _STAGE_IDS,
    "execution": _EXECUTION_IDS,
    "node": _EXECUTION_IDS,
}


@dataclass(frozen=True)
class Rule:
    """A diagnostic rule. `measure` and all later fields are SQL expressions evaluated on the output of `detect`."""

    name: str
    title: str
    detect: Callable[[Telemetry], DataFrame]
    scope: str
    measure: str
    threshold: str | float
    severity: str
    evidence: str
    recommendation: str = "recommendation"

    def findings(self, telemetry: Telemetry) -> DataFrame:
        id_columns = LOCATIONS.get(self.scope, ())
        id_exprs = (
            f"bigint({name if name in id_columns else 'NULL'}) AS {name}"
            for name in (*_STAGE_IDS, *_EXECUTION_IDS)
        )
        return self.detect(telemetry).select(
            *RUN_KEY,
            *named_exprs(
                rule_name=literal(self.name),
                title=literal(self.title),
                scope=literal(self.scope),
                entity=_ENTITY_LABELS[self.scope],
                location=f"struct({', '.join(id_exprs)})",
                measure=f"double({self.measure})",
                threshold=f"double({self.threshold})",
                severity=self.severity,
                evidence=self.evidence,
                recommendation=self.recommendation,
            ),
        )


def _stage_rules(limits: Thresholds) -> list[Rule]:
    return [
        Rule(
            "rule_task_skew",
            "Task skew",
            partial(stages.task_skew, limits=limits),
            scope="stage",
            measure="skew_ratio",
            threshold=limits.skew,
            severity=SEVERITY_BY_LEVEL,
            evidence=format_template(
                "the 95th percentile task took {}, {} times the median of {}",
                format_duration("p95_ms"),
                format_decimal("skew_ratio", 1),
                format_duration("p50_ms"),
            ),
        ),
        Rule(
            "rule_stragglers",
            "Straggler tasks",
            partial(stragglers.with_causes, limits=limits),
            scope="task",
            measure="slowdown",
            threshold=limits.straggler,
            severity=MEDIUM,
            evidence=format_template(
                "took {}, {} times the median (cause: {})",
                format_duration("duration_ms"),
                format_decimal("slowdown", 1),
                "cause",
            ),
            recommendation=f"""CASE cause
                WHEN 'data_skew' THEN {build_recommendation(advice.SALT_KEYS)}
                WHEN 'gc' THEN {build_recommendation(advice.SPECULATE, advice.MORE_EXECUTOR_MEMORY)}
                WHEN 'host' THEN {build_recommendation(advice.SPECULATE, advice.INSPECT_HOSTS)}
                ELSE {build_recommendation(advice.SPECULATE)} END""",
        ),
        Rule(
            "rule_stage_gc",
            "Garbage collection in stages",
            partial(stages.gc_heavy, limits=limits),
            scope="stage",
            measure="gc_ratio",
            threshold=limits.gc,
            severity=SEVERITY_BY_LEVEL,
            evidence=format_template(
                "garbage collection took {} of the run time", percent_text("gc_ratio")
            ),
        ),
        Rule(
            "rule_shuffle_heavy",
            "Shuffle-heavy stages",
            partial(stages.shuffle_heavy, limits=limits),
            scope="stage",
            measure="shuffle_bytes",
            threshold=f"{limits.shuffle_to_input} * input_bytes",
            severity=MEDIUM,
            evidence=format_template(
                "shuffled {} for {} of input",
                size_text("shuffle_bytes"),
                size_text("input_bytes"),
            ),
        ),
        Rule(
            "rule_fetch_wait",
            "Waiting for shuffle data",
            partial(stages.fetch_wait, limits=limits),
            scope="stage",
            measure="wait_ratio",
            threshold=limits.fetch_wait,
            severity=MEDIUM,
            evidence=format_template(
                "tasks waited for {} of their run time", percent_text("wait_ratio")
            ),
        ),
        Rule(
            "rule_spill",
            "Spill",
            partial(stages.spill, limits=limits),
            scope="stage",
            measure="IF(level = 'severe', disk_bytes_spilled, memory_bytes_spilled)",
            threshold=limits.spilled_bytes,
            severity=SEVERITY_BY_LEVEL,
            evidence=format_template(
                "spilled {} from memory and {} to disk",
                size_text("memory_bytes_spilled"),
                size_text("disk_bytes_spilled"),
            ),
        ),
        Rule(
            "rule_large_partition",
            "Huge partitions",
            partial(stages.large_partitions, limits=limits),
            scope="stage",
            measure="max_bytes",
            threshold=limits.huge_partition_bytes,
            severity=HIGH,
            evidence=format_template(
                "task {} alone had {} of {}", "task_id", size_text("max_bytes"), "flow"
            ),
        ),
        Rule(
            "rule_shuffle_partitions",
            "Shuffle partition count",
            partial(stages.partition_count, limits=limits),
            scope="stage",
            measure="mean_bytes",
            threshold=f"IF(level = 'too_few', {limits.max_partition_bytes}, {limits.min_partition_bytes})",
            severity=LOW,
            evidence=format_template(
                "{} partitions of {} on average, where {} would fit",
                "num_tasks",
                size_text("mean_bytes"),
                "suggested_partitions",
            ),
        ),
    ]


def _resource_rules(limits: Thresholds) -> list[Rule]:
    heap_evidence = format_template(
        "the heap peaked at {} of {} ({})",
        size_text("peak_bytes"),
        size_text("memory_bytes"),
        percent_text("usage_ratio"),
    )
    return [
        Rule(
            "rule_gc_pressure",
            "Garbage collection on executors",
            partial(resources.gc_pressure, limits=limits),
            scope="executor",
            measure="gc_ratio",
            threshold=limits.gc,
            severity=SEVERITY_BY_LEVEL,
            evidence=format_template(
                "garbage collection took {} of the task time", percent_text("gc_ratio")
            ),
        ),
        Rule(
            "rule_executor_sizing",
            "Memory per core",
            partial(resources.executor_sizing, limits=limits),
            scope="run",
            measure="gb_per_core",
            threshold=f"IF(level = 'pressure', {limits.min_gb_per_core}, {limits.max_gb_per_core})",
            severity=LOW,
            evidence=format_template(
                "executors have {} GB per core", format_decimal("gb_per_core", 1)
            ),
        ),
        Rule(
            "rule_serializer",
            "Java serialization",
            resources.java_serializer,
            scope="run",
            measure="1",
            threshold=0,
            severity=LOW,
            evidence=format_template(
                "spark.serializer is JavaSerializer by {}",
                "IF(is_default, 'default', 'choice')",
            ),
        ),
        Rule(
            "rule_idle_executors",
            "Idle executors",
            partial(resources.idle_executors, limits=limits),
            scope="run",
            measure="idle_share",
            threshold=limits.idle_executors,
            severity=LOW,
            evidence=format_template(
                "{} of {} executors never ran a task", "idle_count", "executor_count"
            ),
        ),
        Rule(
            "rule_wasted_cores",
            "Idle cores",
            partial(resources.wasted_cores, limits=limits),
            scope="run",
            measure="idle_rate",
            threshold=limits.idle_cores,
            severity=LOW,
            evidence=format_template(
                "cores were idle {} of the time under {} allocation",
                percent_text("idle_rate"),
                "allocation",
            ),
        ),
        Rule(
            "rule_executor_memory",
            "Executor heap size",
            partial(resources.executor_memory, limits=limits),
            scope="run",
            measure="usage_ratio",
            threshold=f"IF(level = 'over_provisioned', {limits.low_heap_use}, {limits.high_heap_use})",
            severity=f"IF(level = 'over_provisioned', {LOW}, {HIGH})",
            evidence=format_template(
                "{}; {} would fit", heap_evidence, size_text("suggested_bytes")
            ),
            recommendation=f"""IF(level = 'over_provisioned', {build_recommendation(advice.LESS_EXECUTOR_MEMORY)},
                                  {build_recommendation(advice.MORE_EXECUTOR_MEMORY)})""",
        ),
        Rule(
            "rule_driver_memory",
            "Driver heap size",
            partial(resources.driver_memory, limits=limits),
            scope="run",
            measure="usage_ratio",
            threshold=limits.high_heap_use,
            severity=HIGH,
            evidence=heap_evidence,
        ),
        Rule(
            "rule_aqe_opportunity",
            "Unused adaptive execution",
            partial(resources.adaptive_opportunities, limits=limits),
            scope="run",
            measure="case_count",
            threshold=0,
            severity=LOW,
            evidence="""CASE reason
                WHEN 'disabled' THEN 'spark.sql.adaptive.enabled is false'
                WHEN 'small_join_side' THEN concat('sort-merge joins with a tiny side: ', case_count)
                ELSE concat('stages with many tiny partitions: ', case_count) END""",
        ),
    ]


def _plan_rules(limits: Thresholds) -> list[Rule]:
    files_evidence = format_template(
        "{} files of {} on average", "file_count", size_text("mean_bytes")
    )
    tier_thresholds = [
        limits.tiny_join_side_bytes,
        *(max_small for max_small, _ in limits.lopsided_joins),
    ]
    return [
        Rule(
            "rule_small_files_read",
            "Small files read",
            partial(executions.small_files_read, limits=limits),
            scope="node",
            measure="mean_bytes",
            threshold=limits.small_file_bytes,
            severity=MEDIUM,
            evidence=files_evidence,
        ),
        Rule(
            "rule_small_files_written",
            "Small files written",
            partial(executions.small_files_written, limits=limits),
            scope="node",
            measure="mean_bytes",
            threshold=limits.small_file_bytes,
            severity=MEDIUM,
            evidence=files_evidence,
            recommendation=f"""IF(remedy = 'repartition_by_key', {build_recommendation(advice.REPARTITION_BY_KEY)},
                                  {build_recommendation(advice.REPARTITION_TO_COUNT)})""",
        ),
        Rule(
            "rule_large_broadcast",
            "Large broadcasts",
            partial(executions.large_broadcasts, limits=limits),
            scope="node",
            measure="data_bytes",
            threshold=limits.broadcast_bytes,
            severity=HIGH,
            evidence=format_template("broadcast {}", size_text("data_bytes")),
        ),
        Rule(
            "rule_broadcast_candidate",
            "Joins that could broadcast",
            partial(executions.broadcast_candidates, limits=limits),
            scope="node",
            measure="small_bytes",
            threshold=f"element_at(array({', '.join(map(literal, tier_thresholds))}), tier)",
            severity=MEDIUM,
            evidence=format_template(
                "sorted and merged {} with {}",
                size_text("small_bytes"),
                size_text("large_bytes"),
            ),
        ),
        Rule(
            "rule_large_cross_join",
            "Large cross joins",
            partial(executions.large_cross_joins, limits=limits),
            scope="node",
            measure="scanned_rows",
            threshold=limits.cross_join_rows,
            severity=HIGH,
            evidence=format_template(
                "paired each of {} rows with each of {}", "left_rows", "right_rows"
            ),
        ),
        Rule(
            "rule_long_filter",
            "Long filter conditions",
            partial(executions.long_filters, limits=limits),
            scope="execution",
            measure="max_chars",
            threshold=limits.filter_characters,
            severity=MEDIUM,
            evidence=format_template("a condition has {} characters", "max_chars"),
        ),
        Rule(
            "rule_full_scan",
            "Full table scans",
            executions.full_scans,
            scope="execution",
            measure="scan_count",
            threshold=0,
            severity=MEDIUM,
            evidence=format_template(
                "scans of {} that ignore its {} columns: {}",
                "table_name",
                "layout_kind",
                "scan_count",
            ),
        ),
        Rule(
            "rule_missing_statistics",
            "Tables without statistics",
            executions.missing_statistics,
            scope="table",
            measure="execution_count",
            threshold=0,
            severity=LOW,
            evidence=format_template(
                "executions planned without its statistics: {}", "execution_count"
            ),
        ),
        Rule(
            "rule_table_replace",
            "Wasteful table rewrites",
            partial(executions.wasteful_replacements, limits=limits),
            scope="node",
            measure="file_share",
            threshold=f"IF(inefficient, {limits.replaced_files}, {limits.bulk_replaced_files})",
            severity=MEDIUM,
            evidence=format_template(
                "replaced {} of the files to change {} of the records",
                percent_text("file_share"),
                percent_text("record_share"),
            ),
        ),
        Rule(
            "rule_offload_fallbacks",
            "Fallbacks from the native engine",
            executions.offload_fallbacks,
            scope="node",
            measure="1",
            threshold=0,
            severity=f"IF(expected_native IS NULL, {LOW}, {MEDIUM})",
            evidence=format_template("{} ran on the JVM", "node_name"),
            recommendation=build_recommendation(advice.STAY_NATIVE),
        ),
    ]


def all_rules(limits: Thresholds = DEFAULT_THRESHOLDS) -> list[Rule]:
    return [*_stage_rules(limits), *_resource_rules(limits), *_plan_rules(limits)]
