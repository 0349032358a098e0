"""Tests for the jobs that aggregate findings by table, setting and execution, and for two query plan checks."""

from runprism.analysis import links
from runprism.functions.units import GB, MB
from runprism.plans import graph
from runprism.rules import executions, maintenance, queries, tuning
from runprism.rules.profiles import REPLACE_METRICS
from tests.builders import environment, node, plan, rows, table, task, telemetry


def make_execution_records(*plan_texts: str) -> list[dict]:
    return [{"plan_description": text} for text in plan_texts]


def small_files_node(node_id: int, name: str, files: int = 200) -> dict:
    return node(node_id, name, {graph.FILES_READ: files, graph.BYTES_READ: "1.0 MiB"})


def test_batch_scan_filters_match_whole_words_outside_quotes(spark):
    def make_scan(filters: str, runtime_filters: str = "") -> str:
        return f"+- BatchScan t[day#1] t [filters={filters}, groupedBy=day] RuntimeFilters: [{runtime_filters}]"

    plan_texts = [
        make_scan("DAY = 1"),
        make_scan("", "dynamicpruning(day#1)"),
        make_scan("note = 'day', day_no = 2"),
    ]
    plan_texts += [make_scan(""), "BatchScan t[]"]
    layouts = [
        {
            "table_name": "t",
            "partition_columns": [None, "Day"],
            "zorder_columns": [None],
        }
    ]
    findings_df = executions.full_batch_scans(
        telemetry(
            spark,
            sql_executions=make_execution_records(*plan_texts),
            table_layouts=layouts,
        )
    )
    assert rows(findings_df, "execution_id", "layout_kind", "scan_count") == [
        (2, "partition", 1),
        (3, "partition", 1),
    ]


def test_shuffle_is_redundant_only_when_preceding_exchange_has_same_keys(spark):
    exchange = "Exchange hashpartitioning(f(k#1, 2), 200), ENSURE_REQUIREMENTS"
    plan_texts = [
        f"{exchange}\n+- Union\n   :- {exchange.replace('200', '8')}\n   +- *(2) Sort\n      +- Columnar{exchange}",
        f"{exchange}\n+- BroadcastExchange\n   +- {exchange}",
        f"{exchange}\n+- {exchange.replace('k#1', 'k#2')}",
        f"Union\n:- {exchange}\n+- Sort\n   +- {exchange}",
        f"== Final Plan ==\n{exchange}\n== Final Plan ==\n   {exchange}",
    ]
    findings_df = executions.redundant_shuffles(
        telemetry(spark, sql_executions=make_execution_records(*plan_texts))
    )
    assert rows(
        findings_df, "execution_id", "shuffle_keys", "shuffle_count", "redundant_count"
    ) == [(0, "f(k#1, 2)", 3, 1)]


def test_maintenance_actions_match_table_format(spark):
    commit_metrics = dict(zip(REPLACE_METRICS.values(), (50, 100, 1, 100), strict=True))
    records = [
        plan(
            [
                small_files_node(0, "Scan parquet lake"),
                small_files_node(1, "ScanTransformer parquet lake x", 824),
            ]
        ),
        plan(
            [
                small_files_node(0, "Scan parquet berg"),
                small_files_node(1, "Scan csv raw"),
                small_files_node(2, "Scan csv "),
            ]
        ),
        plan(
            [small_files_node(0, "Scan parquet berg")],
            app_id="other",
            plan_description="FileScan parquet berg[a]",
        ),
        plan(
            [node(0, "ReplaceData", commit_metrics)],
            plan_description="ReplaceData IcebergWrite(table=berg, format=PARQUET)",
        ),
    ]
    layouts = [
        {"table_name": "lake", "table_format": "Delta"},
        {"table_name": "berg", "table_format": "iceberg", "has_statistics": False},
    ]
    actions_df = maintenance.plan(
        telemetry(spark, sql_executions=records, table_layouts=layouts)
    )
    mentions_table_df = actions_df.filter("contains(recommendation, table_name)")
    assert rows(
        mentions_table_df,
        "table_name",
        "action",
        "finding_count",
        "run_count",
        "mean_file_bytes",
    ) == [
        ("berg", "collect_statistics", 1, 1, None),
        ("berg", "merge_on_read", 1, 1, None),
        ("berg", "rewrite_data_files", 2, 2, MB / 200),
        ("lake", "OPTIMIZE", 2, 1, 2048),
        ("raw", "compact", 1, 1, MB / 200),
    ]


def test_suggests_and_writes_only_changed_properties(spark, tmp_path):
    io_metrics = {
        "input_bytes": 1,
        "shuffle_read_bytes": GB + 1,
        "shuffle_write_bytes": 0,
    }
    shuffle_stage = {"status": "COMPLETE", "num_tasks": 2, **io_metrics}
    current_conf = {
        "sql.shuffle.partitions": "auto",
        "sql.adaptive.skewJoin.enabled": "false",
        "speculation": " TRUE",
    }
    data = telemetry(
        spark,
        environments=[environment({**current_conf, "serializer": "Kryo"})],
        executors=[
            {"executor_id": "1", "peak_memory_metrics": {"jvm_heap_memory": 101 * MB}}
        ],
        stages=[shuffle_stage, {**shuffle_stage, "app_id": "without an environment"}],
        tasks=[task(10), task(10), task(900)],
    )
    suggestions_df = tuning.suggest_properties(data)
    assert rows(suggestions_df, "property_key", "current_value", "suggested_value") == [
        ("spark.executor.memory", None, "122m"),
        ("spark.sql.adaptive.skewJoin.enabled", "false", "true"),
        ("spark.sql.shuffle.partitions", "auto", "9"),
    ]
    tuning.write_properties(suggestions_df, str(tmp_path))
    lines = (tmp_path / "v000001/files/app_id=app.conf").read_text().splitlines()
    assert lines[1] == "spark.executor.memory 122m" and [
        line[0] for line in lines
    ] == list("#s#s#s")
