"""Live task counts per stage attempt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runprism.eventlog.events import classify_lines
from runprism.eventlog.tasks import LOG_STAGE
from runprism.store.batches import BatchTables
from runprism.streaming import runner, tallies


@dataclass(frozen=True)
class StageProgress:
    """Tracks tasks in Spark's state store. Each batch writes its updated partial counts, which are summed on read."""

    spark: SparkSession
    path: str
    forget_after_seconds: int | None = None

    def follow(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that publishes counts after each `event_log_lines` micro-batch, including in-progress files."""
        updated_counts_df = tallies.changed_tallies(
            classify_lines(lines_df), forget_after_seconds=self.forget_after_seconds
        )
        return runner.start(updated_counts_df, self._publish, self.path, interval)

    def read(self) -> DataFrame:
        return tallies.totals(
            self._tables.read("tallies"), LOG_STAGE, tallies.TASK_COUNTERS
        )

    def _publish(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        self._tables.add(batch_id, {"tallies": updated_counts_df.hint("rebalance")})

    @property
    def _tables(self) -> BatchTables:
        return BatchTables(self.spark, self.path, {"tallies": tallies.STORED})
