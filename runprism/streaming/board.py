"""A live status table of running and completed applications."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runprism.store.keyed import KeyedTable
from runprism.streaming import runner
from runprism.telemetry import Telemetry


@dataclass(frozen=True)
class ApplicationStatusTable:
    """A table with one row per application, taken from its latest poll. Older polls that arrive late are ignored."""

    spark: SparkSession
    path: str

    def follow(
        self, polls_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts changed applications from each micro-batch of an `applications` stream."""
        return runner.start(
            polls_df, lambda batch_df, _: self.merge(batch_df), self.path, interval
        )

    def merge(self, polls_df: DataFrame) -> None:
        self._table.upsert(
            Telemetry.of(applications=polls_df).latest_attempts.selectExpr(
                "app_id",
                "app_name",
                "attempt_id",
                "status",
                "IF(status = 'RUNNING', last_updated_epoch - start_time_epoch, duration) AS elapsed_ms",
                "fetched_at AS last_polled_at",
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/applications", ["app_id"], "last_polled_at DESC"
        )
