"""Check that a query produces the same findings in Spark's simple and formatted explain modes."""

import pytest

from runprism import Telemetry
from runprism.rules import executions, plan_diagnosis, queries
from runprism.sources.extraction import extract
from tests.builders import events, rows, table
from tests.sessions import plan_text, settings

LAYOUT = {
    "partition_columns": ["day"],
    "clustering_columns": ["city"],
    "zorder_columns": ["shop"],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """`lower(city)` cannot be pushed down, so the formatted plan shows it only in the Filter above the scan."""
    sales_df = spark.range(20).selectExpr(
        "id AS shop", "string(id) AS city", "id % 2 AS day"
    )
    sales_df.write.partitionBy("day").option(
        "path", str(tmp_path_factory.mktemp("sales"))
    ).saveAsTable("plan_modes")
    filtered_df = spark.table("plan_modes").filter(f"lower(city) = '{'x' * 1001}'")
    query_df = (
        filtered_df.repartition(2, "shop")
        .selectExpr("*", "rand(1) AS draw")
        .repartition(3, "shop")
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "5000",
        },
    ):
        execution_records = [
            {"plan_description": plan_text(query_df, mode)}
            for mode in ("simple", "formatted")
        ]
    layout = {
        "table_name": "spark_catalog.default.plan_modes",
        "has_statistics": False,
        **LAYOUT,
    }
    records = {"sql_executions": execution_records, "table_layouts": [layout]}
    return {name: table(spark, name, records[name]) for name in records}


@pytest.mark.parametrize(("formatted_plans", "read"), [(False, [0]), (True, [0, 1])])
def test_formatted_plan_parsing_is_opt_in_and_matches_simple_mode(
    tables, formatted_plans, read
):
    data = Telemetry(tables.get, formatted_plans=formatted_plans)
    assert rows(executions.full_scans(data), "execution_id", "layout_kind") == [
        (execution_id, kind)
        for execution_id in read
        for kind in ("partition", "zorder")
    ]
    long_filters = dict(
        rows(executions.long_filters(data), "execution_id", "max_chars")
    )
    assert long_filters == dict.fromkeys(read, long_filters[0])
    assert rows(executions.redundant_shuffles(data), "execution_id") == read
    assert rows(executions.missing_statistics(data), "execution_count") == [len(read)]


FINDINGS = [
    "long_filter",
    "missing_statistics",
    "partition_scan",
    "redundant_shuffle",
    "zorder_scan",
]


def test_plan_diagnosis_parses_mixed_explain_modes_by_default(tables):
    actual = rows(
        plan_diagnosis.findings(Telemetry(tables.get)),
        "execution_id",
        "finding",
        "subject",
        "amount",
    )
    assert [row[:2] for row in actual] == [
        (execution_id, finding) for execution_id in (0, 1) for finding in FINDINGS
    ]
    assert [row[1:] for row in actual[:5]] == [row[1:] for row in actual[5:]]


def test_filter_without_pushdown_is_attributed_to_its_scan(spark, tables):
    query_df = spark.table("plan_modes").filter("coalesce(city, 'x') = 'x'")
    executions_df = table(
        spark,
        "sql_executions",
        [{"plan_description": plan_text(query_df, "formatted")}],
    )
    full_scans_df = executions.full_scans(
        Telemetry(
            (tables | {"sql_executions": executions_df}).get, formatted_plans=True
        )
    )
    assert rows(full_scans_df, "layout_kind") == ["partition", "zorder"]
