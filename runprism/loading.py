"""Jobs that load telemetry from one storage layer into the next."""

from pyspark.sql import DataFrame, SparkSession

from runprism.eventlog.as_telemetry import PolledView
from runprism.eventlog.run_store import RunStore
from runprism.operators.filters import validate_choice
from runprism.sources.event_store import EventStore
from runprism.sources.sync import SyncedStore
from runprism.store import published
from runprism.store.folders import scratch_folder
from runprism.store.polled import upsert_polls, open_polled_table
from runprism.streaming.follower import LogFollower
from runprism.tables import POLLED_KEYS, OriginMetadata, read_table


def ingestion_problems(spark: SparkSession, event_store: str) -> DataFrame:
    """Return an event store's rejected line counts by reason, along with its quarantined logs and archives."""
    store = EventStore(spark, event_store)
    reject_counts_df = store.rejects().groupBy("origin", "log_id", "reason").count()
    return reject_counts_df.toDF(
        "origin", "log_id", "problem", "line_count"
    ).unionByName(store.quarantine(), allowMissingColumns=True)


def load_run_store(
    spark: SparkSession, event_store: str, output: str, last_load_only: bool = False
) -> DataFrame:
    """Derive entity tables from the logs in an event store and load them into the run store at `output`.

    For incremental loads, run with `last_load_only` after each ingestion to parse only the logs with new events.
    """
    store = RunStore(spark, output)
    store.load(EventStore(spark, event_store).whole_logs(last_load_only))
    return store.inventory()


def load_followed_logs(spark: SparkSession, followed: str, output: str) -> DataFrame:
    """Load the events stored so far by `follow_logs` into the run store at `output`, to analyse in-progress runs."""
    store = RunStore(spark, output)
    store.load(LogFollower(spark, followed).events())
    return store.inventory()


def publish_run_store(spark: SparkSession, run_store: str, output: str) -> DataFrame:
    """Publish a run store to `output` as the telemetry tables that all analyses read, and return its applications."""
    PolledView(RunStore(spark, run_store)).publish(output)
    return read_table(spark, output, "applications")


def publish_synced_store(
    spark: SparkSession, synced_store: str, output: str
) -> DataFrame:
    """Publish a synced store's current state to `output` as telemetry tables, and return its applications."""
    store = SyncedStore(spark, synced_store)
    published.publish(
        spark,
        store.table,
        output,
        OriginMetadata(is_current=True, formatted_plans=True),
    )
    return read_table(spark, output, "applications")


def compact_polled_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact a telemetry folder to its current rows, bucketed for lookup by application, and return the inventory.

    `output` is also a telemetry folder. A rerun, which may read from `output` itself, replaces it only on completion.
    """
    output = output or scratch_folder(spark, "compacted")
    published.compact(spark, folder, output)
    return published.inventory(spark, output)


def application_rows(
    spark: SparkSession, telemetry: str, app_id: str, table: str = "jobs"
) -> DataFrame:
    """Read one application's rows from a polled table, with bucket pruning in compacted or published folders."""
    return read_table(
        spark, telemetry, validate_choice(table, POLLED_KEYS, "table"), app_id
    )


def merge_polled_table(
    spark: SparkSession, folder: str, output: str, table: str = "jobs"
) -> DataFrame:
    """Upsert the batch of `table` polls in `folder` into the table at `output`, and return the merged table."""
    table_name = validate_choice(table, POLLED_KEYS, "table")
    upsert_polls(read_table(spark, folder, table_name), output, table_name)
    return open_polled_table(spark, output, table_name).read()
