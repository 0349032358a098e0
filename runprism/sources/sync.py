"""Incrementally sync a store, fetching only applications whose data may still change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runprism.analysis.applications import TimeLike
from runprism.functions.columns import named_exprs
from runprism.sources import extraction, snapshots
from runprism.sources.servers import ApplicationFilter, Server
from runprism.store.folders import materialize
from runprism.store.reloadable import ReloadableTables
from runprism.tables import RUN_KEY, conform_to_schema
from runprism.telemetry import Telemetry


class SyncedStore:
    """Stores the typed tables, `failed_responses` and sync `state` from each application's latest extraction.

    An application is marked `settled` once it has completed and been extracted with no failed requests.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = ReloadableTables(
            spark, path, unit="app_id", index="state", order=RUN_KEY
        )

    def sync(
        self,
        server: Server,
        sync_no: int,
        status: str | None = None,
        also: Sequence[str] = (),
        **bounds: TimeLike | None,
    ) -> None:
        """Extract matching applications that are not yet `settled`, and overwrite all their stored rows.

        The server filters by `status` and the time `bounds` of an `ApplicationFilter`. The caller supplies `sync_no`
        so that rerunning a sync is idempotent, even after an interruption.
        """
        app_ids_df = server.applications(ApplicationFilter(status, **bounds)).select(
            "app_id"
        )
        pending_df = app_ids_df.selectExpr("app_id", f"{sync_no:d} AS first_sync")
        if self._tables.versions.live():
            unsettled_df = app_ids_df.join(self.state(), "app_id", "left").filter(
                "settled IS NOT TRUE"
            )
            pending_df = unsettled_df.selectExpr(
                "app_id", f"coalesce(first_sync, {sync_no:d}) AS first_sync"
            )
        pending_df = materialize(pending_df)

        valid_df, failed_df, summary_df = extraction.fetch_applications(
            server, pending_df, also=also
        )
        app_status_df = snapshots.typed_table(
            valid_df, failed_df, "applications"
        ).select(
            "app_id",
            *named_exprs(is_running="NOT get(array_compact(attempts), 0).completed"),
        )
        state_df = (
            summary_df.join(pending_df, "app_id")
            .join(app_status_df, "app_id", "left")
            .select(
                *RUN_KEY,
                "first_sync",
                *named_exprs(
                    last_sync=f"{sync_no:d}",
                    settled="failed_requests = 0 AND is_running IS NOT TRUE",
                ),
                *summary_df.drop(*RUN_KEY).columns,
            )
        )
        table_names = ["state", *snapshots.TABLES]
        self._tables.load(
            table_names,
            lambda name: (
                state_df
                if name == "state"
                else snapshots.typed_table(valid_df, failed_df, name)
            ),
        )

    def state(self) -> DataFrame:
        """Return one row per application, with the first and last sync that extracted it and the latest extraction summary."""
        return self.table("state")

    def table(self, name: str) -> DataFrame:
        return self._tables.read(name)

    def telemetry(self, table_layouts: DataFrame | None = None) -> Telemetry:
        layouts_df = (
            conform_to_schema(self._tables.spark.range(0), "table_layouts")
            if table_layouts is None
            else table_layouts
        )
        return Telemetry(
            lambda name: layouts_df if name == "table_layouts" else self.table(name),
            formatted_plans=True,
        )
