"""Diagnose slow SQL executions from plan and stage findings, with supporting tables for further investigation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runprism.analysis import links, stages, tasks
from runprism.functions.arrays import or_empty
from runprism.functions.columns import (
    literal,
    named_exprs,
    format_template,
    sum_or_zero,
)
from runprism.functions.display import format_duration
from runprism.listings.work import paginate_tasks
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import amount_band, number_rows
from runprism.plans import graph, text
from runprism.rules import diagnosis, profiles
from runprism.rules.catalog import LOCATIONS, all_rules
from runprism.sinks.documents import path_segment, write_documents
from runprism.store.folders import materialize, scratch_folder
from runprism.tables import EXECUTION_KEY, RUN_KEY, STAGE_KEY, TASK_KEY
from runprism.telemetry import Telemetry

LONGEST_TASKS = 10

# Number of consecutive files in a directory that are written by the same task.
_FILES_PER_BAND = 256

_TASK_COLUMNS = (*TASK_KEY, "status", "executor_id", "host", *tasks.TASK_METRICS)

_NO_FINDINGS_MESSAGE = "No rule found a problem in the plan or the stages."


def materialize_inputs(telemetry: Telemetry) -> Telemetry:
    """Materialize the current rows once for reuse by the rules and `supporting_tables`."""
    return telemetry.stored(
        "tasks",
        "sql_executions",
        "stages",
        task_columns=[*_TASK_COLUMNS, "fetch_wait_time"],
    )


def _findings_by_rule(telemetry: Telemetry, execution_jobs: DataFrame) -> DataFrame:
    """Aggregate findings per execution and rule, pre-aggregating by stage because executions can share stages."""
    rules = [rule for rule in all_rules() if rule.scope in LOCATIONS]
    findings = diagnosis.write_findings(
        telemetry, scratch_folder(execution_jobs.sparkSession, "findings"), rules
    )
    flattened_findings = findings.select("*", "location.*")
    plan_findings, stage_findings = (
        flattened_findings.dropna(subset=list(keys))
        .groupBy(*keys, "rule_name", "title")
        .agg(*named_exprs(**{count_column: "count(*)"}, worst=diagnosis.WORST_FINDING))
        for keys, count_column in (
            (EXECUTION_KEY, "plan_findings"),
            (STAGE_KEY, "stage_findings"),
        )
    )
    execution_stages = links.join_job_stages(
        execution_jobs, telemetry.stages, owner="execution_id"
    )
    joined_stage_findings = skew_safe_join(
        execution_stages.select("execution_id", *STAGE_KEY), stage_findings, STAGE_KEY
    )
    agg_exprs = named_exprs(
        plan_findings=sum_or_zero("plan_findings"),
        stage_findings=sum_or_zero("stage_findings"),
        worst="min(worst)",
    )
    return (
        plan_findings.unionByName(joined_stage_findings, True)
        .groupBy(*EXECUTION_KEY, "rule_name", "title")
        .agg(*agg_exprs)
    )


def diagnose(
    telemetry: Telemetry, executions: DataFrame, execution_jobs: DataFrame
) -> DataFrame:
    """Rank `executions` by descending duration within each run and summarize their findings, most severe first."""
    finding_line = format_template(
        "- **{}** ({}, {} found): in {}, {}. {}",
        *("title", "worst.severity", "plan_findings + stage_findings"),
        *("worst.entity", "worst.evidence", "worst.recommendation"),
    )
    summaries = (
        _findings_by_rule(telemetry, execution_jobs)
        .groupBy(*EXECUTION_KEY)
        .agg(
            *named_exprs(
                lines=f"sort_array(collect_list(struct(worst.rank, rule_name, {finding_line} AS line))).line",
                plan_findings="sum(plan_findings)",
                stage_findings="sum(stage_findings)",
                rule_names="sort_array(collect_list(rule_name))",
            )
        )
    )
    order_by = "duration DESC NULLS LAST, execution_id"
    bucket_expr = amount_band("-duration", "execution_id")
    ranked_executions = number_rows(
        executions.select(*EXECUTION_KEY, "duration"), RUN_KEY, order_by, bucket_expr
    )
    return ranked_executions.join(summaries, list(EXECUTION_KEY), "left").select(
        *EXECUTION_KEY,
        *named_exprs(
            duration_ms="duration",
            row_no="row_no",
            plan_findings="coalesce(plan_findings, 0)",
            stage_findings="coalesce(stage_findings, 0)",
            rule_names=or_empty("rule_names"),
            diagnosis=f"coalesce(array_join(lines, '\\n'), {literal(_NO_FINDINGS_MESSAGE)})",
        ),
    )


def supporting_tables(
    telemetry: Telemetry, executions: DataFrame, execution_jobs: DataFrame
) -> dict[str, DataFrame]:
    """Build tables of plans, node metrics, join inputs, jobs and slowest-stage tasks, all keyed by execution."""
    execution_metrics = stages.aggregate_execution_metrics(
        telemetry, executions, execution_jobs
    ).filter("slowest IS NOT NULL")
    slowest_stages = materialize(
        execution_metrics.select(
            *EXECUTION_KEY, "slowest.stage_id", "slowest.stage_attempt_id"
        )
    )
    stage_tasks = materialize(telemetry.tasks_of(slowest_stages).select(*_TASK_COLUMNS))
    all_task_counts = profiles.stage_profiles(telemetry).select(
        *STAGE_KEY, *named_exprs(count="succeeded_tasks")
    )
    task_counts = skew_safe_join(
        all_task_counts, slowest_stages.select(*STAGE_KEY), STAGE_KEY, "left_semi"
    )
    quantiles = tasks.unpivot_metrics(
        tasks.compute_metric_distributions(stage_tasks, sizes=task_counts)
    )
    precomputed_joins = (
        profiles.join_flows(telemetry)
        if executions is telemetry.sql_executions
        else None
    )
    return {
        "plans": text.views(executions, ["initial", "final"]).drop("sections"),
        "node_metrics": graph.node_metrics(executions),
        "join_inputs": graph.join_sides(executions, precomputed_joins),
        "jobs": execution_jobs,
        "task_quantiles": skew_safe_join(slowest_stages, quantiles, STAGE_KEY),
        "longest_tasks": skew_safe_join(
            slowest_stages,
            paginate_tasks(stage_tasks, page_length=LONGEST_TASKS),
            STAGE_KEY,
        ),
    }


def write(telemetry: Telemetry, executions: DataFrame, output_dir: str) -> DataFrame:
    """Write `app_id=<app>/attempt_id=<attempt>/<execution>.md` with the `supporting_tables`; return the diagnoses.

    The profiles and execution jobs are materialized first because both the rules and the supporting tables read them.
    """
    telemetry = profiles.stored(telemetry.stored("sql_executions"))
    execution_jobs = materialize(links.join_execution_jobs(executions, telemetry.jobs))
    diagnoses = materialize(diagnose(telemetry, executions, execution_jobs))
    template = (
        "# SQL execution {} of {}\n\nIt took {}, which is rank {} in its run.\n\n{}\n"
    )
    repartitioned = diagnoses.repartition(
        *RUN_KEY, expr(f"execution_id DIV {_FILES_PER_BAND}")
    )
    documents = repartitioned.sortWithinPartitions(*EXECUTION_KEY).select(
        *EXECUTION_KEY,
        *named_exprs(
            path=f"concat_ws('/', {path_segment('app_id')}, {path_segment('attempt_id')}, execution_id || '.md')",
            text=format_template(
                template,
                "execution_id",
                "app_id",
                format_duration("duration_ms"),
                "row_no",
                "diagnosis",
            ),
        ),
    )
    tables = {
        "diagnoses": diagnoses,
        **supporting_tables(telemetry, executions, execution_jobs),
    }
    write_documents(documents, "text", output_dir, tables)
    return diagnoses
