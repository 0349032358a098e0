"""Diagnose applications directly from the monitoring API, using server-side filtering."""

from pyspark.sql import DataFrame

from runprism.functions.arrays import or_empty
from runprism.functions.columns import named_exprs
from runprism.rules import diagnosis
from runprism.sources import extraction, snapshots
from runprism.sources.servers import ApplicationFilter, Server
from runprism.store.bucketed import write_bucketed
from runprism.store.folders import materialize, scratch_folder
from runprism.store.versions import VersionedFolder
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry


def diagnose(
    server: Server, app_filter: ApplicationFilter, table_layouts: DataFrame, output: str
) -> DataFrame:
    """Extract each matching application's latest attempt, apply all rules and return one row per application.

    Other applications are not fetched. Telemetry tables, including `failed_responses`, are written to
    `<output>/telemetry`. Findings, with evidence and advice, are written to `<output>/findings`, bucketed by application.
    """
    spark = table_layouts.sparkSession
    app_ids_df = materialize(server.applications(app_filter).select("app_id"))
    valid_df, failed_df, summary_df = extraction.fetch_applications(
        server, app_ids_df, also=["environment"]
    )
    snapshots.write_tables(valid_df, failed_df, f"{output}/telemetry")
    telemetry = Telemetry.read(spark, f"{output}/telemetry").with_views(
        table_layouts=table_layouts
    )

    findings_df = diagnosis.write_findings(telemetry, scratch_folder(spark, "findings"))
    with VersionedFolder(spark, f"{output}/findings").writing() as version:
        write_bucketed(findings_df, version.path, [*RUN_KEY, "rule_name", "entity"])
    counts_df = findings_df.groupBy(*RUN_KEY).agg(
        *named_exprs(
            findings="count(*)", rule_names="sort_array(collect_set(rule_name))"
        )
    )
    return (
        summary_df.join(
            telemetry.latest_attempts.select("app_id", "app_name", "duration"),
            "app_id",
            "left",
        )
        .join(counts_df, list(RUN_KEY), "left")
        .select(
            *RUN_KEY,
            "app_name",
            *named_exprs(duration_ms="duration"),
            "failed_requests",
            *named_exprs(
                finding_count="coalesce(findings, 0)", rule_names=or_empty("rule_names")
            ),
        )
    )
