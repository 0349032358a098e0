"""Shingle sets and prefix filtering to find candidate document pairs for a similarity join.

Shingles are ordered globally by document frequency, rarest first. All overlap between two documents lies at or
after their first common shingle, so for similar documents that shingle is in the prefix of both. It is enough to
compare documents within buckets, one per prefix shingle. A bucket is keyed by the smallest id of any document
containing the shingle, so near duplicates share one or two buckets rather than hundreds, and a document with no
shared shingles is in none.

Any ordering and bucket key finds every pair, as long as they are consistent across all documents containing a
shingle. Frequency counting can therefore use short hashes and handle the most frequent shingles separately.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline

from runprism.llm.batches import coalesce_batches, split_batches
from runprism.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    distinct_per_row,
    row_indices,
    pack,
    concat_ranges,
    run_bounds,
    unpack,
)
from runprism.llm.words import Words, mix64, window_hashes, window_starts

# A shingle in at least this many documents of a batch slice may be frequent. The most frequent are sent to all tasks.
_SHARED_IN_SLICE = 4
_MAX_FREQUENT = 1 << 18
# In postings, a frequent shingle is keyed by its index, and any other by 31 bits of its hash with this flag bit set.
_ORDINARY = 1 << 31

# `commonness` is log2 of the document frequency. The `_SIZE` sentinel marks a row holding the shingle set size instead.
_SIZE, _MOST_COMMON = 0, 127
_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "commonness": pa.int8(),
        "bucket": pa.int64(),
        "shingles": pa.int32(),
    }
)


class _FrequentShingles(NamedTuple):
    """Sorted shingle hashes and their bucket ids."""

    shingles: np.ndarray
    buckets: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle of all its words, and a text without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    bounds = lengths_to_bounds(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(bounds[:-1], word_counts)] = words.hashes()
    starts, start_bounds = window_starts(bounds, width)
    return distinct_per_row(
        window_hashes(padded, width)[starts].view(np.int64), start_bounds
    )


def _lookup_shingles(
    sorted_hashes: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in `shingles` and in `sorted_hashes`. A low-bit prefilter avoids most searches."""
    prefilter = np.zeros(1 << 21, bool)
    prefilter[sorted_hashes & (len(prefilter) - 1)] = True
    candidates = np.flatnonzero(prefilter[shingles & (len(prefilter) - 1)])
    positions = np.searchsorted(sorted_hashes, shingles[candidates])
    is_match = sorted_hashes.take(positions, mode="clip") == shingles[candidates]
    return candidates[is_match], positions[is_match]


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingles, bounds = shingle_sets(batch["text"], width)
        distinct, doc_freqs = np.unique(shingles, return_counts=True)
        distinct = distinct[doc_freqs >= _SHARED_IN_SLICE]
        doc_freqs = doc_freqs[doc_freqs >= _SHARED_IN_SLICE]
        matches, positions = _lookup_shingles(distinct, shingles)
        first_indices = np.sort(np.unique(positions, return_index=True)[1])
        shared = pa.StructArray.from_arrays(
            [distinct[positions[first_indices]], doc_freqs[positions[first_indices]]],
            ["shingle", "holders"],
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(bounds),
            "set_hash": pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1])),
                pa.binary(),
            ),
            "shared": to_list_array(
                shared, np.searchsorted(matches[first_indices], bounds)
            ),
        }
        yield pa.record_batch(columns)


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's `n_shingles`, 128-bit `set_hash`, and shingles `shared` with later documents in its slice."""
    schema = "doc_id bigint, n_shingles bigint, set_hash binary, shared array<struct<shingle: bigint, holders: bigint>>"
    return texts.mapInArrow(partial(_summarize_batches, width=width), schema)


def _collect_frequent_shingles(summaries: DataFrame) -> _FrequentShingles:
    slice_counts = summaries.select("doc_id", inline("shared"))
    totals = slice_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("doc_id").alias("bucket")
    )
    top = (
        totals.orderBy(desc("holders"), "shingle")
        .limit(_MAX_FREQUENT)
        .toArrow()
        .sort_by("shingle")
    )
    return _FrequentShingles(top["shingle"].to_numpy(), top["bucket"].to_numpy())


def _shard_for_hash(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (((hashes.view(np.uint64) >> 32) * shards) >> 32).astype(
        np.min_scalar_type(shards)
    )


def _shard_for_doc(doc_ids: np.ndarray, shards: int) -> np.ndarray:
    return _shard_for_hash(mix64(doc_ids.view(np.uint64)), shards)


def _pack_by_shard(
    shard_ids: np.ndarray, rows: pa.RecordBatch | pa.Table
) -> pa.RecordBatch:
    """Pack each shard's rows into one row of binary columns for the shuffle. A posting then takes about five bytes."""
    order = np.argsort(shard_ids, kind="stable")
    bounds = run_bounds(shard_ids[order])
    packed = {
        name: pack(rows[name].to_numpy()[order], bounds) for name in rows.column_names
    }
    return pa.record_batch(
        {"shard": shard_ids[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def _build_postings(
    batch: pa.RecordBatch, width: int, frequent: _FrequentShingles, shards: int
) -> pa.RecordBatch:
    """Build one posting per document and shingle, sharded by shingle hash, or by document for frequent shingles."""
    shingles, bounds = shingle_sets(batch["text"], width)
    doc_ids = batch["doc_id"].to_numpy()[row_indices(bounds)]
    keys = shingles.astype(np.uint32) | _ORDINARY
    shard_ids = _shard_for_hash(shingles, shards)
    matches, frequent_ids = _lookup_shingles(frequent.shingles, shingles)
    keys[matches], shard_ids[matches] = frequent_ids, _shard_for_doc(
        doc_ids[matches], shards
    )
    return pa.record_batch({"shard": shard_ids, "key": keys, "doc_id": doc_ids})


def _emit_packed_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    frequent: _FrequentShingles,
    shards: int,
    shard_postings: int,
) -> Iterator[pa.RecordBatch]:
    postings = (
        _build_postings(batch, width, frequent, shards)
        for batch in split_batches(batches, "text")
    )
    return (
        _pack_by_shard(chunk["shard"].to_numpy(), chunk.drop_columns("shard"))
        for chunk in coalesce_batches(postings, shard_postings)
    )


def _count_shared_shingles(
    packed_postings: pa.Table, frequent: _FrequentShingles, shards: int
) -> pa.Table:
    """Count each document's shared shingles in this shard, grouped by `commonness` and `bucket`."""
    keys = unpack(packed_postings["key"], np.uint32)[0]
    doc_ids = unpack(packed_postings["doc_id"], np.int64)[0]
    indexed_keys = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint32)
    indexed_keys.sort()
    keys = (indexed_keys >> 32).astype(np.uint32)
    equals_next = keys[1:] == keys[:-1]
    is_shared = (
        np.append(equals_next, False)
        | np.append(False, equals_next)
        | (keys < _ORDINARY)
    )
    keys = keys[is_shared]
    doc_ids = doc_ids[indexed_keys[is_shared].astype(np.uint32)]

    list_bounds = run_bounds(keys)
    frequent_ids = keys[list_bounds[:-1]][keys[list_bounds[:-1]] < _ORDINARY]
    log_freq = np.log2(np.diff(list_bounds)).astype(np.int8)
    bucket = np.minimum.reduceat(doc_ids, list_bounds[:-1])
    log_freq[: len(frequent_ids)], bucket[: len(frequent_ids)] = (
        _MOST_COMMON,
        frequent.buckets[frequent_ids],
    )
    list_indices = row_indices(list_bounds)
    shared = pa.table(
        {
            "doc_id": doc_ids,
            "commonness": log_freq[list_indices],
            "bucket": bucket[list_indices],
        }
    )
    counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    counts = counts.rename_columns({"count_all": "shingles"}).cast(_COUNTS_SCHEMA)
    return pa.Table.from_batches(
        [_pack_by_shard(_shard_for_doc(counts["doc_id"].to_numpy(), shards), counts)]
    )


def _emit_packed_sizes(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    return (
        _pack_by_shard(_shard_for_doc(batch["doc_id"].to_numpy(), shards), batch)
        for batch in batches
    )


def _select_prefix_buckets(packed_counts: pa.Table, threshold: Fraction) -> pa.Table:
    """Select each document's prefix buckets by sorting its counts after its size row and taking suffix sums."""
    columns = (
        unpack(packed_counts[field.name], field.type.to_pandas_dtype())[0]
        for field in _COUNTS_SCHEMA
    )
    doc_id, log_freq, bucket, counts = columns
    order = np.lexsort((bucket, log_freq, doc_id))
    doc_id = doc_id[order]
    log_freq = log_freq[order]
    bucket = bucket[order]
    prefix_sums = lengths_to_bounds(counts[order])
    bounds = run_bounds(doc_id)
    start = bounds[row_indices(bounds)]
    end = bounds[row_indices(bounds) + 1]
    set_size = prefix_sums[start + 1] - prefix_sums[start]
    max_overlap = prefix_sums[end] - prefix_sums[:-1]
    in_prefix = max_overlap * threshold.denominator >= set_size * threshold.numerator
    entries = pa.table(
        {
            "doc_id": doc_id,
            "bucket": bucket,
            "n_shingles": set_size,
            "max_overlap": max_overlap,
        }
    )
    return entries.filter(in_prefix & (log_freq[start] == _SIZE) & (log_freq != _SIZE))


def bucket_entries(
    texts: DataFrame,
    summaries: DataFrame,
    candidate_docs: DataFrame,
    width: int,
    threshold: Fraction,
    shard_postings: int,
) -> DataFrame:
    """Return the buckets of `candidate_docs`, with the `max_overlap` possible from each bucket's shingles onwards.

    Frequency counting uses shards of about `shard_postings` postings, regardless of corpus size or shingle skew.
    """
    frequent = _collect_frequent_shingles(summaries)
    shards = math.ceil(
        (summaries.agg(F.sum("n_shingles")).first()[0] or 1) / shard_postings
    )
    packed_schema = "shard int, " + ", ".join(
        f"{name} binary" for name in _COUNTS_SCHEMA.names
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(shards, "shard").groupBy("shard")

    emit_postings = partial(
        _emit_packed_postings,
        width=width,
        frequent=frequent,
        shards=shards,
        shard_postings=shard_postings,
    )
    postings = texts.mapInArrow(emit_postings, "shard int, key binary, doc_id binary")
    counts = group_by_shard(postings).applyInArrow(
        lambda shard: _count_shared_shingles(shard, frequent, shards), packed_schema
    )
    sizes = candidate_docs.selectExpr(
        "doc_id",
        f"{_SIZE}Y AS commonness",
        "0L AS bucket",
        "int(n_shingles) AS shingles",
    )
    entries = group_by_shard(
        counts.union(
            sizes.mapInArrow(partial(_emit_packed_sizes, shards=shards), packed_schema)
        )
    ).applyInArrow(
        lambda shard: _select_prefix_buckets(shard, threshold),
        "doc_id bigint, bucket bigint, n_shingles bigint, max_overlap bigint",
    )
    return entries.groupBy("doc_id", "bucket", "n_shingles").agg(
        F.max("max_overlap").alias("max_overlap")
    )
