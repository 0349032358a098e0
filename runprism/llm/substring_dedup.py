"""Substring deduplication across documents, using seed-and-extend matching.

1. Documents are joined on their winnowed anchors. Each occurrence of a shared anchor is a seed.
2. Each seed is extended in both directions against only the anchor's first occurrence, avoiding an all-pairs join.
3. Matches that reach the length threshold are merged into maximal spans and removed.

Seeds can also match each other where they differ from the first occurrence. Windows that an extension leaves
unmatched are therefore compared with each other by hash, so that no duplicate is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, sort_array, struct

from runprism.llm.anchors import Contexts, extend, winnow
from runprism.llm.batches import split_batches, text_slices
from runprism.llm.bloom import split_by_bloom_filter, join_findings
from runprism.llm.frames import (
    hint_hash_join,
    select_valid_texts,
    find_later_occurrences,
    deduplicate_by_id,
    settle,
    unique_column_name,
    expand_struct,
)
from runprism.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    row_indices,
    pack,
    concat_ranges,
    reduce_rows,
    stretches,
    unpack,
)
from runprism.llm.words import Words, window_hashes, window_starts
from runprism.operators.joins import skew_safe_join

_CONTEXT_WORDS_PER_BATCH = 1 << 19
_SEED_SCHEMA = """start int, lead int, echo int, anchor bigint, is_first boolean, has_peers boolean, doc_id bigint,
    context binary"""
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _element_row_indices(lists: pa.ListArray) -> np.ndarray:
    return row_indices(
        lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], anchor_words: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        anchors = winnow(words.hashes(), words.bounds, anchor_words, min_words)
        columns = {
            "doc_id": batch["doc_id"].take(anchors.text_no),
            "anchor": anchors.hashes,
            "start": (anchors.context_start - words.bounds[anchors.text_no]).astype(
                np.int32
            ),
            "lead": (anchors.position - anchors.context_start).astype(np.int32),
            "length": anchors.context_words.astype(np.int32),
            "echo": anchors.echo.astype(np.int32),
        }
        yield pa.record_batch(columns)


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        rows = _element_row_indices(batch["seeds"])
        hashes = words.hashes()
        seeds = pa.RecordBatch.from_struct_array(batch["seeds"].flatten())
        starts = words.bounds[rows] + seeds["start"].to_numpy()
        lengths = seeds["length"].to_numpy()
        seeds = seeds.drop_columns("length").append_column(
            "doc_id", batch["doc_id"].take(rows)
        )
        for chunk in stretches(lengths, _CONTEXT_WORDS_PER_BATCH):
            contexts = pack(
                hashes[concat_ranges(starts[chunk], lengths[chunk])],
                lengths_to_bounds(lengths[chunk]),
            )
            yield seeds[chunk].append_column("context", contexts)


def _find_seeds(texts: DataFrame, anchor_words: int, min_words: int) -> DataFrame:
    """Return each occurrence of an anchor shared by multiple documents, with the word hashes of its context."""
    map_fn = partial(_find_anchors, anchor_words=anchor_words, min_words=min_words)
    anchors = settle(
        texts.mapInArrow(
            map_fn,
            "doc_id bigint, anchor bigint, start int, lead int, length int, echo int",
        )
    )
    # Pack the document id and position into one decimal so Spark can find the minimum with a hash aggregate.
    positioned = anchors.withColumn(
        "place", expr(f"CAST(doc_id AS decimal(19)) * {1 << 31}BD + start")
    )
    anchor_stats = positioned.groupBy("anchor").agg(
        F.min("place").alias("first_place"),
        expr("min(doc_id) < max(doc_id) AS is_shared"),
        expr("count(*) > 2 AS has_peers"),
    )
    seeds = skew_safe_join(
        positioned, anchor_stats.filter("is_shared").drop("is_shared"), ["anchor"]
    )
    seed = expr(
        "struct(start, lead, echo, anchor, place = first_place AS is_first, has_peers, length)"
    )
    seeds_by_doc = settle(
        seeds.groupBy("doc_id").agg(sort_array(collect_list(seed)).alias("seeds"))
    )
    candidates, _ = split_by_bloom_filter(texts, seeds_by_doc)
    return settle(
        candidates.join(hint_hash_join(seeds_by_doc), "doc_id").mapInArrow(
            _extract_contexts, _SEED_SCHEMA
        )
    )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend seeds, yielding matches with an earlier document (null `window`) and the windows still unmatched."""
    for batch in split_batches(batches, "context"):
        seed = {
            name: batch[name].to_numpy(False)
            for name in batch.schema.names
            if "context" not in name
        }
        contexts = Contexts(*unpack(batch["context"], np.uint64), seed["lead"])
        backward, forward = extend(
            contexts,
            Contexts(*unpack(batch["first_context"], np.uint64), seed["first_lead"]),
        )
        match_start = contexts.anchor_at - backward
        match_end = contexts.anchor_at + forward
        matched = np.flatnonzero(
            (backward + forward >= min_words) & (seed["doc_id"] > seed["first_id"])
        )

        starts, bounds = window_starts(contexts.bounds, min_words)
        seed_idx = row_indices(bounds)
        is_matched = (starts >= match_start[seed_idx]) & (
            starts + min_words <= match_end[seed_idx]
        )
        is_unresolved = seed["has_peers"][seed_idx] & ~is_matched
        starts = starts[is_unresolved]
        windows = pa.array(
            window_hashes(contexts.words, min_words)[starts].view(np.int64)
        )

        rows = np.concatenate([matched, seed_idx[is_unresolved]])
        doc_offsets = (seed["start"] - contexts.bounds[:-1])[rows]
        # Occurrences collapsed into one seed overlap, so a match in its context extends through the last occurrence.
        ends = (
            np.concatenate([match_end[matched], starts + min_words])
            + seed["echo"][rows]
        )
        columns = {
            "doc_id": seed["doc_id"][rows],
            "start": (
                np.concatenate([match_start[matched], starts]) + doc_offsets
            ).astype(np.int32),
            "end": (ends + doc_offsets).astype(np.int32),
            "anchor": seed["anchor"][rows],
            "window": pa.concat_arrays([pa.nulls(len(matched), pa.int64()), windows]),
        }
        yield pa.record_batch(columns)


def _find_repeated_spans(
    texts: DataFrame, anchor_words: int, min_words: int
) -> DataFrame:
    """Return `doc_id`, `start` and `end` of word spans that also occur in an earlier document. Spans may overlap."""
    seeds = _find_seeds(texts, anchor_words, min_words)
    first_occurrences = seeds.filter("is_first").selectExpr(
        "anchor", "doc_id AS first_id", "lead AS first_lead", "context AS first_context"
    )
    paired = skew_safe_join(seeds.filter("NOT is_first"), first_occurrences, ["anchor"])
    schema = "doc_id bigint, start int, end int, anchor bigint, window bigint"
    extended = settle(
        paired.mapInArrow(partial(_extend_seeds, min_words=min_words), schema)
    )

    matches = extended.filter("window IS NULL")
    unresolved = extended.filter("window IS NOT NULL")
    return matches.union(
        find_later_occurrences(unresolved, ["anchor", "window"])
    ).select("doc_id", "start", "end")


def _merge_spans(words: Words, repeats: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Return starts and ends as word offsets in the batch."""
    spans = repeats.flatten()
    offset = words.bounds[_element_row_indices(repeats)]
    endpoints = (offset + spans.field(name).to_numpy() for name in ("start", "end"))
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.starts) + 1)
        for positions in endpoints
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    follows_removed = np.append(False, is_removed[:-1])
    continues_span = is_removed & follows_removed
    continues_span[words.bounds] = False
    return np.flatnonzero(is_removed & ~continues_span), np.flatnonzero(
        follows_removed & ~continues_span
    )


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    starts, ends = _merge_spans(words, repeats)
    span_bounds = np.searchsorted(starts, words.bounds)
    text_idx = row_indices(span_bounds)
    byte_starts = words.starts[starts]
    n_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_bounds[text_idx + 1],
        )
        - byte_starts
    )
    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, n_bytes))
    deduplicated = pack(
        remaining_bytes, words.text_bounds - lengths_to_bounds(n_bytes)[span_bounds]
    ).view(pa.string())
    spans = [
        (positions - words.bounds[text_idx]).astype(np.int32)
        for positions in (starts, ends)
    ]
    fields = {
        "text": pc.if_else(texts.is_valid(), deduplicated, None),
        "n_words": np.diff(words.bounds),
        "n_removed": reduce_rows(np.add, ends - starts, span_bounds),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_bounds
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Adds `n_words`, `n_removed` and `removed_spans`, the maximal removed spans as zero-based, end-exclusive word
    offsets. Each span is removed with its trailing whitespace. Duplicates are detected on the original input by
    comparing 64-bit hashes of unnormalized words, and repeats within a single document are kept. `anchor_words`
    does not affect the result.

    Null and empty texts have no words and are left unchanged. Rows are deduplicated by id, keeping the row with
    the greatest text. Rows with a null id pass through and are excluded from matching. Empty input produces
    empty output.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("min_words and anchor_words must be at least 1")

    @arrow_udf(
        f"text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, repeats in batches:
            for rows in text_slices(texts):
                yield _remove_spans(texts[rows], repeats[rows])

    docs = deduplicate_by_id(docs)
    spans_col = unique_column_name(docs, "repeats")
    repeats = _find_repeated_spans(
        select_valid_texts(docs), min(anchor_words, min_words), min_words
    )
    spans_by_doc = settle(
        repeats.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias(spans_col)
        )
    )
    return expand_struct(
        join_findings(docs, spans_by_doc), remove_spans_udf("text", spans_col)
    ).drop(spans_col)
