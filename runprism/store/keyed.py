"""A persistent table with one row per key, maintained by upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct

from runprism.functions.columns import with_columns
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import first_rows
from runprism.store.folders import read_arranged, write_arranged
from runprism.store.versions import DELTA, Version, VersionedFolder


@dataclass(frozen=True)
class KeyedTable:
    """A table that retains the top-ranked row per key across all batches, using the ORDER BY clause `precedence`.

    Upserts are therefore idempotent and independent of batch order, and they write only changed rows.
    Files are hash-partitioned into `buckets` by the leading key and sorted by all keys.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    precedence: str
    buckets: int = 16

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions.live())

    def read(self) -> DataFrame:
        base_version, *newer_versions = self.versions.readable()
        base_df = self._rows([base_version]).drop(self._partition)
        if not newer_versions:
            return base_df
        updates_df = self._rows(newer_versions).drop(self._partition)
        unchanged_df = base_df.join(updates_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(self._winners(updates_df)).select(
            *base_df.columns
        )

    def lookup(
        self, keys_df: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match `keys_df` on all keys, or on the key prefix `join_keys`.

        Scans only the matching buckets and, within them, only the Parquet pages in the requested key range.
        """
        join_keys = join_keys or self.keys
        range_exprs = (struct(F.min(key), F.max(key)) for key in join_keys)
        bucket_ids, *bounds = keys_df.agg(
            collect_set(self._bucket), *range_exprs
        ).first()
        stored_df = self._rows(self.versions.readable()).filter(
            col(self._partition).isin(bucket_ids)
        )
        for key, (low, high) in zip(join_keys, bounds, strict=True):
            stored_df = stored_df.filter(col(key).between(lit(low), lit(high)))
        return self._winners(
            skew_safe_join(
                stored_df.drop(self._partition),
                keys_df.select(*join_keys),
                join_keys,
                "left_semi",
            )
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert new keys and update rows where `updates_df` takes precedence, creating the table if needed."""
        candidates_df = with_columns(updates_df, _is_new="true")
        if self.exists():
            candidates_df = candidates_df.unionByName(
                with_columns(self.lookup(updates_df), _is_new="false")
            )
        self.put(
            first_rows(candidates_df, self.keys, f"{self.precedence}, _is_new")
            .filter("_is_new")
            .drop("_is_new")
        )

    def put(self, updates_df: DataFrame) -> None:
        """Write rows as a new delta. The caller must supply one row per key, each taking precedence over the stored row."""
        with self.versions.writing(DELTA) as version:
            self._write(updates_df, version)
        self.versions.compact(
            lambda deltas, target_version: self._write(
                self._winners(self._rows(deltas)), target_version
            )
        )

    @property
    def _partition(self) -> str:
        """Partition column name. Includes the bucket count so that opening the table with a different count fails."""
        return f"bucket_of_{self.buckets}"

    @property
    def _bucket(self) -> Column:
        return pmod(F.hash(col(self.keys[0]).cast("string")), lit(self.buckets))

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_rows(df, self.keys, self.precedence)

    def _rows(self, versions: Sequence[Version]) -> DataFrame:
        return read_arranged(self.spark, [version.path for version in versions])

    def _write(self, df: DataFrame, version: Version) -> None:
        write_arranged(
            df.withColumn(self._partition, self._bucket),
            version.path,
            self.keys,
            self._partition,
        )
