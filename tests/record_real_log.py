"""Run a small Spark workload with event logging enabled: `python record_real_log.py OUTPUT_DIR`.

Writes the event log to OUTPUT_DIR/logs. A snapshot of the same run from Spark's status store, which backs the
monitoring API, is written to OUTPUT_DIR/status.json.
"""

import json
import sys
from contextlib import suppress
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
JOB_FIELDS = (
    "jobId",
    "name",
    "numTasks",
    "numCompletedTasks",
    "numSkippedTasks",
    "numCompletedStages",
    "numSkippedStages",
)
STAGE_FIELDS = (
    "stageId",
    "numTasks",
    "numCompleteTasks",
    "executorRunTime",
    "inputBytes",
    "shuffleReadBytes",
)


def run_workload(spark: SparkSession) -> None:
    sales_df = spark.range(0, 60_000, numPartitions=20).selectExpr(
        "id", "id % 500 AS shop", "id % 6 AS day"
    )
    sales_df.write.partitionBy("day").saveAsTable("sales")
    shops_df = (
        spark.range(5_000_000)
        .filter("id < 500")
        .selectExpr("id AS shop", "id % 7 AS region")
    )
    spark.table("sales").join(shops_df, "shop").groupBy("region").count().collect()
    id_predicate = " OR ".join(f"id = {sale_id}" for sale_id in range(100))
    spark.table("sales").filter(f"day = 1 AND ({id_predicate})").collect()
    spark.range(0, 1000, numPartitions=3).cache().count()
    with suppress(PySparkException):
        spark.range(0, 1, numPartitions=1).selectExpr(
            "raise_error('meant to fail')"
        ).collect()


def items(scala_sequence) -> list:
    return [scala_sequence.apply(index) for index in range(scala_sequence.size())]


def collect_status(spark: SparkSession) -> dict:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = sc._jsc.sc().statusStore()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, len(QUANTILES))
    quantiles[:] = QUANTILES
    empty_filter = sc._jvm.java.util.ArrayList()

    def get_fields(entity, names: tuple[str, ...]) -> list:
        return [
            *(getattr(entity, name)() for name in names),
            entity.status().toString(),
        ]

    stages = items(store.stageList(empty_filter, False, False, quantiles, empty_filter))
    graphs = {
        execution.executionId(): sql_store.planGraph(execution.executionId())
        for execution in items(sql_store.executionsList())
    }
    return {
        "jobs": [
            get_fields(job, JOB_FIELDS) for job in items(store.jobsList(empty_filter))
        ],
        "stages": [get_fields(stage, STAGE_FIELDS) for stage in stages],
        "quantiles": [
            [
                stage.stageId(),
                metric,
                *items(
                    getattr(
                        store.taskSummary(stage.stageId(), 0, quantiles).get(), field
                    )()
                ),
            ]
            for stage in stages
            if stage.numCompleteTasks()
            for metric, field in (
                ("duration", "duration"),
                ("scheduler_delay", "schedulerDelay"),
            )
        ],
        "rdds": [
            [rdd.id(), rdd.numCachedPartitions(), rdd.memoryUsed()]
            for rdd in items(store.rddList(True))
        ],
        "nodes": [
            [key, node.id(), node.name()]
            for key, graph in graphs.items()
            for node in items(graph.allNodes())
        ],
        "edges": [
            [key, edge.fromId(), edge.toId()]
            for key, graph in graphs.items()
            for edge in items(graph.edges())
        ],
    }


def main(output_dir: Path) -> None:
    (output_dir / "logs").mkdir()
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(output_dir / "logs"),
        "spark.eventLog.logBlockUpdates.enabled": "true",
        "spark.sql.warehouse.dir": str(output_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "100kb",
    }
    spark = (
        SparkSession.builder.master("local[4]")
        .appName("recorded")
        .config(map=spark_conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    run_workload(spark)
    (output_dir / "status.json").write_text(json.dumps(collect_status(spark)))
    spark.stop()


if __name__ == "__main__":
    main(Path(sys.argv[1]))
