"""Start streaming queries that merge micro-batches into persistent tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runprism.session import derive_session

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # State timeouts would otherwise cause Spark to run empty micro-batches indefinitely.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session that keeps streaming state off-heap in RocksDB and checkpoints only each batch's changes."""
    return derive_session(spark, _STATE_STORE_SETTINGS)


def start(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `merge_batch` with each micro-batch and its ID.

    Triggers every `interval` if one is given; otherwise processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Force evaluation: Spark only saves state for computed partitions, and `merge_batch` may skip a replay.
            batch_df.persist().count()
            merge_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.start(checkpointLocation=f"{output}/checkpoint")
