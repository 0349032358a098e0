"""Exactly-once ingestion of lines from closed log files into an event table."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runprism.eventlog.events import (
    LINE_COLUMNS,
    STORAGE_SORT_COLUMNS,
    classify_lines,
    get_rejected_lines,
)
from runprism.functions.columns import with_columns
from runprism.operators.ranking import first_rows
from runprism.store.concurrent import run_concurrently
from runprism.store.folders import read_arranged, write_arranged
from runprism.store.keyed import KeyedTable
from runprism.store.versions import DELTA, Version, VersionedFolder
from runprism.streaming import runner

_LINE_KEY = ["file_path", "line_no"]
_TABLES = ("events", "rejects")


@dataclass(frozen=True)
class EventJournal:
    """Stores each batch's new `events` and `rejects` as a version, with an index from source files to versions."""

    spark: SparkSession
    path: str

    def follow(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that ingests an `event_log_lines` stream. In-progress files are skipped until closed."""
        closed_lines_df = classify_lines(
            lines_df.filter("NOT endswith(file_path, '.inprogress')")
        ).select(*LINE_COLUMNS)
        return runner.start(
            closed_lines_df,
            lambda batch_df, _: self.append(batch_df),
            self.path,
            interval,
        )

    def append(self, classified_df: DataFrame) -> None:
        """Append the lines that are not already in the journal.

        Files are indexed before their lines are committed. A failure in between only causes the replay to check
        for duplicates.
        """
        files = classified_df.select("file_path").distinct()
        candidate_versions = self._versions_holding(files)
        incoming_dfs = {
            "events": classified_df.filter("event_type IS NOT NULL"),
            "rejects": get_rejected_lines(classified_df),
        }

        def write_new_lines(name: str) -> None:
            new_lines_df = first_rows(incoming_dfs[name], _LINE_KEY, "line_no")
            if candidate_versions:
                new_lines_df = new_lines_df.join(
                    self._read(name, candidate_versions).join(
                        files, "file_path", "left_semi"
                    ),
                    _LINE_KEY,
                    "left_anti",
                )
            self._write(new_lines_df, name, version)

        with self.versions.writing(DELTA) as version:
            run_concurrently(self.spark, write_new_lines, _TABLES)
            self._seen_files.put(with_columns(files, version_no=str(version.number)))
        self.versions.compact(self._merge)

    def events(self) -> DataFrame:
        return self._read("events", self.versions.readable())

    def rejects(self) -> DataFrame:
        return self._read("rejects", self.versions.readable())

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    @property
    def _seen_files(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/files", ["file_path", "version_no"], "version_no"
        )

    def _read(self, name: str, versions: Sequence[Version]) -> DataFrame:
        return read_arranged(
            self.spark, [f"{version.path}/{name}" for version in versions]
        )

    def _write(self, lines_df: DataFrame, name: str, version: Version) -> None:
        write_arranged(
            lines_df,
            f"{version.path}/{name}",
            STORAGE_SORT_COLUMNS if name == "events" else _LINE_KEY,
        )

    def _merge(self, deltas: list[Version], target_version: Version) -> None:
        run_concurrently(
            self.spark,
            lambda name: self._write(self._read(name, deltas), name, target_version),
            _TABLES,
        )

    def _versions_holding(self, files: DataFrame) -> list[Version]:
        """Return the live versions that may already contain lines from `files`.

        Usually there are none, so deduplication does not need to read any stored lines.
        """
        if not (live := self.versions.live()):
            return []
        seen_files_df = self._seen_files.lookup(files, ["file_path"])
        min_version, max_version = seen_files_df.agg(
            F.min("version_no"), F.max("version_no")
        ).first()
        version_numbers = [version.number for version in live]
        return (
            []
            if min_version is None
            else live[
                bisect_left(version_numbers, min_version) : bisect_left(
                    version_numbers, max_version
                )
                + 1
            ]
        )
