"""Exact document self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Shingle frequencies are used to bucket the representatives so that every similar pair shares a bucket.
3. Buckets are split into blocks of bounded size, and DivideSkip searches within blocks and across block pairs.

Shingles are compared by 64-bit hashes. There is no sampling and no limit on candidates or matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from runprism.llm.batches import split_batches
from runprism.llm.components import find_connected_components
from runprism.llm.divide_skip import BlockMember, find_similar_pairs
from runprism.llm.frames import hint_hash_join, deduplicate_by_id, settle
from runprism.llm.shingles import bucket_entries, summarize_shingle_sets, shingle_sets
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import top_rows

_CELL_KEYS = ["bucket", "low_block", "high_block"]
_LINK_COLUMNS = ["doc_id", "other_id", "n_common", "n_total"]
_LINKS_PER_BATCH = 10_000
# Each document counts as at least this many shingles, which also bounds the number of documents per block.
_MIN_DOC_LOAD = 1024
_HUBS = 8


def _iter_cell_members(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[tuple, BlockMember]]:
    for batch in split_batches(batches, "text"):
        shingles, bounds = shingle_sets(batch["text"], width)
        for row, doc_shingles in zip(
            batch.drop_columns("text").to_pylist(),
            np.split(shingles, bounds[1:-1]),
            strict=True,
        ):
            yield itemgetter(*_CELL_KEYS)(row), BlockMember(
                row["doc_id"], doc_shingles, row["max_overlap"], row["component"]
            )


def _search_cells(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    links = (
        (
            *sorted((left.doc_id, right.doc_id)),
            overlap,
            len(left.shingles) + len(right.shingles) - overlap,
        )
        for _, cell in groupby(_iter_cell_members(batches, width), itemgetter(0))
        for left, right, overlap in find_similar_pairs(
            [member for _, member in cell], threshold, spanning
        )
    )
    for chunk in batched(links, _LINKS_PER_BATCH):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), _LINK_COLUMNS)


def _required_block_count(block_shingles: int, condition: str = "true") -> Column:
    load = f"least(greatest(n_shingles, {_MIN_DOC_LOAD}), {block_shingles:d})"
    return expr(f"ceil(sum(IF({condition}, {load}, 0)) / {block_shingles:d})")


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join. Call `pairs` or `components` to compute the results.

    `membership` holds every document's `doc_id`, `n_shingles` and `representative_id`.
    """

    membership: DataFrame
    bucket_members: DataFrame
    member_texts: DataFrame
    width: int
    threshold: Fraction
    block_shingles: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_shingles: int = 1 << 19,
        shard_postings: int = 1 << 21,
    ) -> "JaccardJoin":
        """Prepare a self-join of `docs` on `width`-word shingles of the full `text`. `threshold` is inclusive.

        Texts that are null or contain no words have no shingles and never match. Rows are deduplicated by
        `doc_id`, keeping the greatest text. Rows with a null id and extra columns are ignored, and empty input
        gives empty output. `block_shingles` and `shard_postings` bound task memory without affecting the result.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = deduplicate_by_id(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
                "doc_id IS NOT NULL"
            )
        )
        set_summaries = settle(summarize_shingle_sets(texts, width))
        first_ids = (
            set_summaries.filter("n_shingles > 0")
            .groupBy("set_hash")
            .agg(F.min("doc_id").alias("first_id"))
        )
        membership = skew_safe_join(
            set_summaries.drop("shared"), first_ids, ["set_hash"], "left"
        )
        membership = settle(
            membership.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(first_id, doc_id) AS representative_id",
            )
        )

        representatives = membership.filter("doc_id = representative_id")
        entries = settle(
            bucket_entries(
                texts,
                set_summaries,
                representatives,
                width,
                exact_threshold,
                shard_postings,
            )
        )
        # The smaller set of a pair needs a higher overlap ratio. A bucket where no set reaches it has no matches.
        can_be_smaller = f"max_overlap * {exact_threshold.numerator + exact_threshold.denominator} >= n_shingles * {2 * exact_threshold.numerator}"
        can_link = expr(f"count(*) > 1 AND any({can_be_smaller}) AS can_link")
        buckets = entries.groupBy("bucket").agg(
            _required_block_count(block_shingles).alias("blocks"), can_link
        )
        members = settle(
            skew_safe_join(
                entries, buckets.filter("can_link").drop("can_link"), ["bucket"]
            )
        )
        member_texts = settle(
            texts.join(hint_hash_join(members), "doc_id", "left_semi")
        )
        return cls(
            membership, members, member_texts, width, exact_threshold, block_shingles
        )

    def _search(self, cell_members: DataFrame, spanning: bool) -> DataFrame:
        """Find similar pairs in each cell. A cell is a single block or a pair of blocks from the same bucket."""
        cells = cell_members.select(
            *_CELL_KEYS, "doc_id", "max_overlap", "component", "text"
        )
        search = partial(
            _search_cells, width=self.width, threshold=self.threshold, spanning=spanning
        )
        schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
        return settle(
            cells.repartition(*_CELL_KEYS)
            .sortWithinPartitions(*_CELL_KEYS)
            .mapInArrow(search, schema)
        )

    def _within_blocks(self) -> DataFrame:
        """Build one cell per block, replicating each bucket's highest-overlap members to connect its blocks."""
        multi_block_members = self.bucket_members.filter("blocks > 1")
        hubs = top_rows(
            multi_block_members,
            ["bucket"],
            "max_overlap / n_shingles DESC, n_shingles DESC, doc_id",
            _HUBS,
        )
        members = self.bucket_members.join(
            hubs.select("bucket", "doc_id", "row_no"), ["bucket", "doc_id"], "left"
        )
        block_ids = when(isnull("row_no"), array(_hash_block_id("blocks"))).otherwise(
            expr("sequence(0, blocks - 1)")
        )
        cell_members = (
            hint_hash_join(members)
            .join(self.member_texts, "doc_id")
            .withColumn("low_block", explode(block_ids))
        )
        return cell_members.withColumns(
            {"high_block": col("low_block"), "component": col("doc_id")}
        )

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Build cells that pair each `is_open` member with the rest of its bucket. Open blocks are numbered first."""
        block_counts = members.groupBy("bucket").agg(
            _required_block_count(self.block_shingles, "is_open").alias("open_blocks"),
            _required_block_count(self.block_shingles, "NOT is_open").alias(
                "other_blocks"
            ),
        )
        with_counts = hint_hash_join(
            skew_safe_join(members, block_counts.filter("open_blocks > 0"), ["bucket"])
        ).join(self.member_texts, "doc_id")
        block_id = when(col("is_open"), _hash_block_id("open_blocks"))
        block_id = block_id.otherwise(
            col("open_blocks") + _hash_block_id("other_blocks")
        )
        partner_blocks = expr(
            "sequence(0, open_blocks + IF(is_open, other_blocks, 0) - 1)"
        )
        paired = with_counts.withColumn("partner", explode(partner_blocks))
        return paired.withColumns(
            {
                "low_block": least(block_id, "partner"),
                "high_block": greatest(block_id, "partner"),
            }
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: `doc_id` < `other_id`, sharing `n_common` of `n_total` shingles.

        A group of n distinct near-duplicates has up to n * (n - 1) / 2 pairs; `components` avoids enumerating them.
        """
        members = self.bucket_members.withColumns(
            {"component": col("doc_id"), "is_open": lit(True)}
        )
        return self._search(self._across_blocks(members), spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        The first pass searches each block independently, which connects most of a large cluster. The second
        compares only the members outside a bucket's largest component against the other blocks.
        """
        roots = find_connected_components(
            self._search(self._within_blocks(), spanning=True).select(
                "doc_id", "other_id"
            )
        )
        multi_block_members = self.bucket_members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            labelled = multi_block_members.join(
                roots.toDF("doc_id", "root"), "doc_id", "left"
            )
            labelled = settle(
                labelled.withColumn("component", coalesce("root", "doc_id")).drop(
                    "root"
                )
            )
            component_sizes = labelled.groupBy("bucket", "component").count()
            largest = component_sizes.groupBy("bucket").agg(
                expr("max(struct(count, component)).component AS largest")
            )
            members = skew_safe_join(labelled, largest, ["bucket"]).withColumn(
                "is_open", expr("component != largest")
            )
            cross_block_links = self._search(
                self._across_blocks(members), spanning=True
            ).select("doc_id", "other_id")
            if not cross_block_links.isEmpty():
                roots = find_connected_components(roots.union(cross_block_links))
        with_roots = skew_safe_join(
            self.membership,
            roots.toDF("representative_id", "root"),
            ["representative_id"],
            "left",
        )
        return with_roots.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative_id) AS component_id"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `JaccardJoin` component, and all rows with a null id."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        JaccardJoin.of(docs, width, threshold)
        .components()
        .filter("doc_id != component_id")
    )
    return docs.join(
        hint_hash_join(settle(duplicates.select("doc_id"))), "doc_id", "left_anti"
    )
