"""Persistent copies of the polled tables, maintained by upserting batches of poll results."""

from pyspark.sql import DataFrame, SparkSession

from runprism.functions.columns import with_columns
from runprism.functions.units import parse_time
from runprism.store.keyed import KeyedTable
from runprism.tables import POLLED_KEYS
from runprism.telemetry import get_latest_rows

# Maps each time string column to its parsed timestamp column.
_TIMESTAMP_COLUMNS = {
    "start_time": "started_at",
    "end_time": "ended_at",
    "last_updated": "updated_at",
    "submission_time": "submitted_at",
    "completion_time": "completed_at",
    "launch_time": "launched_at",
    "add_time": "added_at",
    "remove_time": "removed_at",
}


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add a timestamp column for each time string column. Unparseable values become null."""
    existing_cols = set(df.columns)
    return with_columns(
        df,
        **{
            target_col: parse_time(source_col)
            for source_col, target_col in _TIMESTAMP_COLUMNS.items()
            if source_col in existing_cols
        }
    )


def open_polled_table(spark: SparkSession, path: str, table_name: str) -> KeyedTable:
    return KeyedTable(
        spark, path, POLLED_KEYS[table_name], precedence="fetched_at DESC"
    )


def upsert_polls(polls_df: DataFrame, path: str, table_name: str) -> None:
    """Upsert polls that may be duplicated, late or out of order. Only a newer poll replaces a stored row."""
    open_polled_table(polls_df.sparkSession, path, table_name).upsert(
        with_timestamps(get_latest_rows(polls_df, table_name))
    )
