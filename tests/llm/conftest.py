import pytest

from tests.sessions import settings


@pytest.fixture
def like_a_cluster(spark):
    """Simulate a cluster with no automatic broadcast joins, multiple shuffle partitions and small Arrow batches."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    with settings(spark, overrides):
        yield
