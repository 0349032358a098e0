"""Numbered folder versions with atomic commits.

A writer populates `v000007/` and then creates the commit marker `v000007.done`. Readers see only
committed versions, so an interrupted job leaves the table unchanged and its retry uses the next
version number. Nothing is renamed or deleted, which also makes this safe on object stores. Each
folder supports only one writer at a time.

Before writing, the writer records the live versions and its pending version in a small pointer file. Opening the
folder requires only that file and one marker check, regardless of the number of past versions. The markers are the
source of truth: if the pointer is missing or partially written, readers fall back to listing the folder.
"""

import json
import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from runprism.store.folders import (
    create_marker,
    exists,
    list_names,
    read_text,
    write_text,
)

DELTA, FULL = 0, math.inf
DELTAS_PER_MERGE = 4
POINTER_FILE = "_versions.json"

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<folder>v(?P<number>\d+)(?:-delta(?P<tier>\d*))?)(?P<done>\.done)?"
)


@dataclass(frozen=True, order=True)
class Version:
    """A folder version that supersedes the lower-tier versions immediately before it.

    A FULL version supersedes all earlier versions; a new DELTA supersedes none.
    """

    number: int
    path: str
    tier: float


def _live_versions_after_commit(live: list[Version], version: Version) -> list[Version]:
    """Return the live versions after committing `version`. Tiers are non-increasing from oldest to newest."""
    return [*(v for v in live if v.tier >= version.tier != FULL), version]


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def _names(self) -> list[re.Match]:
        return [
            match
            for name in list_names(self.spark, self.path)
            if (match := _VERSION_NAME_PATTERN.fullmatch(name))
        ]

    def _version(self, name: re.Match) -> Version:
        tier = FULL if name["tier"] is None else int(name["tier"] or DELTA)
        return Version(int(name["number"]), f"{self.path}/{name['folder']}", tier)

    def _listed(self) -> tuple[list[Version], int]:
        return reduce(_live_versions_after_commit, self.committed(), []), max(
            (int(name["number"]) for name in self._names()), default=0
        )

    def _opened(self) -> tuple[list[Version], int]:
        """Return the live versions and the highest allocated version number."""
        pointer_path = f"{self.path}/{POINTER_FILE}"
        recorded_versions = []
        if exists(self.spark, pointer_path):
            with suppress(Py4JJavaError, ValueError):
                recorded_versions = [
                    self._version(_VERSION_NAME_PATTERN.fullmatch(name))
                    for name in json.loads(read_text(self.spark, pointer_path))
                ]
        if not recorded_versions:
            return self._listed()
        *live, pending = recorded_versions
        return (
            _live_versions_after_commit(live, pending)
            if exists(self.spark, f"{pending.path}.done")
            else live
        ), pending.number

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first. Requires a directory listing."""
        return sorted(self._version(name) for name in self._names() if name["done"])

    def live(self) -> list[Version]:
        """Return the versions that make up the current table snapshot, oldest first."""
        return self._opened()[0]

    def superseded(self) -> list[Version]:
        """Return the versions that new readers no longer need and a retention policy can delete."""
        return sorted(set(self.committed()) - set(self.live()))

    def readable(self) -> list[Version]:
        """Return the live versions, raising `FileNotFoundError` if there are none."""
        if versions := self.live():
            return versions
        raise FileNotFoundError(f"nothing has been written to {self.path} yet")

    def latest(self) -> Version:
        return self.readable()[-1]

    @contextmanager
    def writing(self, tier: float = FULL) -> Iterator[Version]:
        """Yield a new version to write to, committing it only if the block exits without an error."""
        suffix = "" if tier == FULL else f"-delta{tier or ''}"
        for load_versions in (self._opened, self._listed):
            live, last_number = load_versions()
            version = Version(
                last_number + 1, f"{self.path}/v{last_number + 1:06d}{suffix}", tier
            )
            if not exists(self.spark, version.path):
                break
        names = [v.path.rpartition("/")[2] for v in [*live, version]]
        write_text(
            self.spark, f"{self.path}/{POINTER_FILE}", json.dumps(names), replace=True
        )
        yield version
        create_marker(self.spark, f"{version.path}.done")

    def compact(self, merge: Callable[[list[Version], Version], None]) -> None:
        """While the newest tier is full, call `merge` to compact its versions into one version of the next tier.

        After n deltas, O(log n) versions are live and each row has been rewritten at most O(log n) times.
        """
        while live := self.live():
            tier_versions = [
                version for version in live if version.tier == live[-1].tier
            ]
            if len(tier_versions) < DELTAS_PER_MERGE:
                return
            with self.writing(tier_versions[0].tier + 1) as target_version:
                merge(tier_versions, target_version)
