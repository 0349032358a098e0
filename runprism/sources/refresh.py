"""Incrementally refresh an event store from a folder, reading only new and changed files."""

from pyspark.sql import DataFrame, SparkSession

from runprism.functions.columns import named_exprs
from runprism.sources.archives import read_archives
from runprism.sources.event_store import EventStore
from runprism.sources.files import list_files
from runprism.sources.log_files import scan_log_files
from runprism.store.folders import materialize, read_arranged, write_arranged
from runprism.store.versions import VersionedFolder

_CHANGE_TYPE_EXPR = """CASE WHEN before IS NULL THEN 'NEW'
                  WHEN now IS NULL THEN 'GONE'
                  WHEN now = before THEN 'UNCHANGED'
                  ELSE 'CHANGED' END"""


def _detect_file_changes(
    current_files_df: DataFrame, previous_files_df: DataFrame
) -> DataFrame:
    current_df = current_files_df.selectExpr("path", "struct(size, changed_at) AS now")
    previous_df = previous_files_df.selectExpr(
        "path", "struct(size, changed_at) AS before"
    )
    return current_df.join(previous_df, "path", "full").select(
        "path", "now.size", *named_exprs(change=_CHANGE_TYPE_EXPR)
    )


def refresh_from_folder(
    spark: SparkSession, folder: str, output: str, archives: bool = False
) -> DataFrame:
    """Load new and changed log files (ZIP files if `archives` is set) from `folder` into the event store at `output`.

    A file has changed if its size or modification time differs from the previous listing. The listing is saved after
    the load, so an interrupted refresh only causes those files to be reread. Events from deleted files are retained.
    Returns each file as `origin`, its `change` (NEW, CHANGED, UNCHANGED or GONE) and how many lines it contributes.
    """
    store = EventStore(spark, output)
    listings = VersionedFolder(spark, f"{output}/listings")
    files_df = list_files(spark, folder)
    listing_paths = [version.path for version in listings.live()]
    changes_df = materialize(
        _detect_file_changes(
            files_df,
            read_arranged(spark, listing_paths) if listing_paths else files_df.limit(0),
        )
    )
    pending_df = changes_df.filter("change IN ('NEW', 'CHANGED')")
    if not listing_paths or not pending_df.isEmpty():
        store.load(
            (read_archives if archives else scan_log_files)(spark, folder, pending_df),
            from_archives=archives,
        )
    if not listing_paths or not changes_df.filter("change != 'UNCHANGED'").isEmpty():
        with listings.writing() as version:
            write_arranged(files_df, version.path)
    return (
        changes_df.selectExpr("path AS origin", "change")
        .join(store.origins(), "origin", "left")
        .fillna(0)
    )
