"""Seen-once and seen-twice Bloom filters for duplicate detection, stored as a table to scale to any size.

Both are blocked Bloom filters: a hash selects one 64-bit word and one bit in each of its four 16-bit lanes.
Filter pairs merge word by word, and bits set in both seen-once filters are marked as seen twice.
All-zero words are not stored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from runprism.llm.batches import coalesce_batches
from runprism.llm.frames import hint_hash_join, settle, unique_column_name
from runprism.llm.ragged import row_indices, run_bounds

_SCHEMA = "word bigint, once bigint, twice bigint"
_QUARTERS = range(4)
# At this load factor, about 1 in 500 unique hashes is falsely flagged as a duplicate.
_HASHES_PER_WORD = 3
_MERGE_BATCH_ROWS = 1 << 20
# At this load factor, the document id filter has a false positive rate of 1 in 30. Its size is capped at 32 MB.
_IDS_PER_SIEVE_WORD, _MAX_SIEVE_WORDS = 8, 1 << 21


def _word_index(column: str, capacity: int) -> str:
    return f"pmod(shiftright({column}, 16), {capacity // _HASHES_PER_WORD + 1}L)"


def _bits(column: str) -> str:
    return " | ".join(
        f"shiftleft(1L, {16 * lane} + int(shiftright({column}, {4 * lane}) & 15))"
        for lane in _QUARTERS
    )


def _merge(filters: pa.RecordBatch) -> pa.RecordBatch:
    """Merge into one row per word, sorted by word. Each pass merges adjacent pairs, halving a word's row count."""
    filters = filters.sort_by("word")
    word, once, twice = (column.to_numpy().copy() for column in filters.columns)
    while len(bounds := run_bounds(word)) <= len(word):
        is_right = (np.arange(len(word)) - bounds[row_indices(bounds)]) % 2 == 1
        right = np.flatnonzero(is_right)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        word = word[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return pa.record_batch([word, once, twice], schema=filters.schema)


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_merge, coalesce_batches(batches, _MERGE_BATCH_ROWS))


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        merged = _merge(pa.concat_batches([*carryover, batch]))
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def build_duplicate_filter(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Build the seen-twice filter for the 64-bit hashes in `column`, sized for `capacity` hashes.

    Each task builds a partial filter, and these are merged by word. Only words that could match a hash are
    returned, so the output size depends mainly on the number of duplicate hashes.
    """
    entries = df.selectExpr(
        f"{_word_index(column, capacity)} AS word",
        f"{_bits(column)} AS once",
        "0L AS twice",
    )
    by_word = (
        entries.mapInArrow(_merge_locally, _SCHEMA)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    can_match = " AND ".join(
        f"shiftright(twice, {16 * lane}) & 65535 != 0" for lane in _QUARTERS
    )
    return (
        by_word.mapInArrow(_merge_sorted, _SCHEMA)
        .filter(can_match)
        .select("word", "twice")
    )


def filter_candidate_duplicates(
    df: DataFrame, column: str, duplicate_filter: DataFrame, capacity: int
) -> DataFrame:
    """Return rows whose hash matches the seen-twice filter. False positives are possible; false negatives are not."""
    mask = _bits(column)
    return df.join(
        duplicate_filter,
        expr(f"{_word_index(column, capacity)} = word AND twice & ({mask}) = ({mask})"),
        "left_semi",
    )


def split_by_bloom_filter(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into possible matches and definite non-matches against the materialized `findings`.

    A Bloom filter of the findings' ids is broadcast to avoid shuffling `docs`. Its size is capped: beyond
    about 16 million ids the false positive rate rises, which only sends more unmatched documents into the join.
    """
    capacity = (
        min(findings.count() // _IDS_PER_SIEVE_WORD, _MAX_SIEVE_WORDS)
        * _HASHES_PER_WORD
    )
    word = _word_index("xxhash64(bigint(doc_id))", capacity)
    mask = _bits("xxhash64(bigint(doc_id))")
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    bloom_filter = findings.groupBy(expr(word).alias(word_col)).agg(
        expr(f"bit_or({mask})").alias(bits_col)
    )
    might_match = expr(
        f"doc_id IS NOT NULL AND {word} = {word_col} AND {bits_col} & ({mask}) = ({mask})"
    )
    broadcast_filter = broadcast(settle(bloom_filter))
    return docs.join(broadcast_filter, might_match, "left_semi"), docs.join(
        broadcast_filter, might_match, "left_anti"
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `findings` on `doc_id`, using a Bloom filter so that most unmatched documents skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(docs, findings)
    return unmatched.unionByName(
        candidates.join(hint_hash_join(findings), "doc_id", "left"),
        allowMissingColumns=True,
    )
