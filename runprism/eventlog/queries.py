"""Entry points that derive tables directly from a folder's `event_log_lines` table, without a History Server."""

from pyspark.sql import DataFrame, SparkSession
from runprism.eventlog.events import classify_lines
from runprism.rules import diagnosis
from runprism.store.folders import scratch_folder
from runprism.tables import read_table


def _load_classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    return classify_lines(read_table(spark, folder, "event_log_lines"))
