"""Run the diagnostic rules and aggregate their findings into prioritized problems and actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.functions.columns import (
    literals,
    named_exprs,
    format_template,
    with_columns,
)
from runprism.operators.ranking import over
from runprism.rules import advice, profiles
from runprism.rules.catalog import Rule, all_rules
from runprism.store.concurrent import run_concurrently
from runprism.store.versions import VersionedFolder
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry

SEVERITIES = ("High", "Medium", "Low")

# Aggregate expression that selects the most severe finding, breaking ties by largest log distance from the threshold.
WORST_FINDING = f"""min(struct(array_position(array({literals(SEVERITIES)}), severity) AS rank,
                              -abs(log1p(abs(measure)) - log1p(abs(threshold))),
                              entity, evidence, severity, recommendation))"""


def write_findings(
    telemetry: Telemetry, output_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Write all findings from `rules` (default: all rules) to a single table and return it.

    The current executions and the shared profiles are materialized once. The rules then run concurrently,
    each writing its own partition.
    """
    materialized = profiles.stored(telemetry.stored("sql_executions"))
    spark = telemetry.sql_executions.sparkSession
    with VersionedFolder(spark, output_dir).writing() as version:

        def write_partition(rule: Rule) -> None:
            rule.findings(materialized).drop("rule_name").write.parquet(
                f"{version.path}/rule_name={rule.name}"
            )

        run_concurrently(spark, write_partition, rules or all_rules())
    return spark.read.parquet(version.path).selectExpr(
        *RUN_KEY, "rule_name", f"* EXCEPT ({', '.join(RUN_KEY)}, rule_name)"
    )


def rank_problems(findings: DataFrame) -> DataFrame:
    """Return one row per run and triggered rule, ranked by `priority`, with the worst finding's evidence and advice."""
    per_rule = findings.groupBy(*RUN_KEY, "rule_name", "title").agg(
        *named_exprs(finding_count="count(*)", worst=WORST_FINDING)
    )
    evidence_prefix = "IF(finding_count = 1, '1 finding, in', concat(finding_count, ' findings, the worst in'))"
    return per_rule.select(
        *RUN_KEY,
        "rule_name",
        "title",
        "finding_count",
        "worst.severity",
        *named_exprs(
            priority=f"bigint(row_number() {over(RUN_KEY, 'worst.rank, finding_count DESC, rule_name')})",
            evidence=format_template(
                "{} {}: {}.", evidence_prefix, "worst.entity", "worst.evidence"
            ),
        ),
        "worst.recommendation",
    )


def rank_actions(ranked_problems: DataFrame) -> DataFrame:
    """Deduplicate actions per run, list the rules that recommend each, and rank them by rule priority."""
    exploded_actions = ranked_problems.selectExpr(
        *RUN_KEY,
        "rule_name",
        "priority",
        f"posexplode({advice.split_recommendation('recommendation')}) AS (place, action)",
    )
    unique_actions = exploded_actions.groupBy(*RUN_KEY, "action").agg(
        *named_exprs(
            rule_names="sort_array(collect_set(rule_name))",
            first_use="min(struct(priority, place))",
        )
    )
    return with_columns(
        unique_actions, priority=f"bigint(row_number() {over(RUN_KEY, 'first_use')})"
    ).drop("first_use")
