"""Line-level deduplication: remove lines seen in an earlier document, such as boilerplate and licence notices."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    collect_list,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
)

from runprism.llm.batches import split_batches
from runprism.llm.bloom import (
    build_duplicate_filter,
    split_by_bloom_filter,
    filter_candidate_duplicates,
)
from runprism.llm.frames import (
    hint_hash_join,
    select_valid_texts,
    find_later_occurrences,
    deduplicate_by_id,
    settle,
    unique_column_name,
)
from runprism.operators.fence import repartition_for_reuse


def _line_keys(texts: pa.Array) -> pa.ListArray:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    return pa.ListArray.from_arrays(
        lines.offsets, pc.ascii_trim_whitespace(lines.values)
    )


def _split_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        lines = _line_keys(batch["text"])
        eligible_indices = np.flatnonzero(
            pc.utf8_length(lines.values).to_numpy() >= min_chars
        )
        keys = lines.values.take(eligible_indices)
        rows = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, keys.cast(pa.binary()).to_numpy(False)),
            np.uint64,
        )
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "line_no": (eligible_indices - lines.offsets.to_numpy()[rows]).astype(
                np.int32
            ),
            "key_hash": hashes.view(np.int64),
        }
        yield pa.record_batch(columns)


def _select_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        keys = _line_keys(batch["text"])
        line_nos = batch["line_nos"].flatten()
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["line_nos"]))
        selected_keys = keys.values.take(
            keys.offsets.to_numpy()[rows] + line_nos.to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "line_no": line_nos,
                "key": selected_keys,
            }
        )


def _find_candidate_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return each document's zero-based `line_nos` that the Bloom filters flag as repeated. No line text is shuffled."""
    lines = texts.mapInArrow(
        partial(_split_lines, min_chars=min_chars),
        "doc_id bigint, line_no int, key_hash bigint",
    )
    hashes = settle(lines)
    capacity = hashes.count()
    candidates = filter_candidate_duplicates(
        hashes,
        "key_hash",
        settle(build_duplicate_filter(hashes, "key_hash", capacity)),
        capacity,
    )
    return settle(
        candidates.groupBy("doc_id").agg(collect_list("line_no").alias("line_nos"))
    )


def _find_repeated_lines(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `doc_id` and `line_no` of each line whose key appears in a document with a smaller id.

    Candidates are compared by full key, so Bloom filter false positives cost time but never remove a line.
    """
    candidate_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").join(
        hint_hash_join(candidates), "doc_id"
    )
    lines = candidate_docs.mapInArrow(
        _select_lines, "doc_id bigint, line_no int, key string"
    )
    return find_later_occurrences(lines, ["key"]).select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove lines from `text` that appear in a document with a smaller `doc_id`; add `n_lines` and `n_dropped`.

    Lines are split on line feeds and compared by a normalized key, with ASCII whitespace trimmed and A-Z
    lowercased. Lines whose key is shorter than `min_chars` code points are always kept, as is every
    occurrence of a key in the first document that contains it.

    A null or empty text counts as one empty line and is left unchanged. Rows are deduplicated by id, keeping
    the row with the greatest text. Rows with a null id keep all their lines and do not affect other rows.
    Empty input gives empty output.
    """
    docs = deduplicate_by_id(docs)
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    candidates = _find_candidate_lines(select_valid_texts(docs), min_chars)
    # Only documents with candidate lines are shuffled. The same shuffle is reused to extract and to remove lines.
    candidate_docs, unaffected_docs = split_by_bloom_filter(docs, candidates)
    candidate_docs = repartition_for_reuse(candidate_docs, ["doc_id"])
    dropped_by_doc = (
        _find_repeated_lines(candidate_docs, candidates)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias(dropped_col))
    )
    annotated = unaffected_docs.unionByName(
        candidate_docs.join(hint_hash_join(dropped_by_doc), "doc_id", "left"),
        allowMissingColumns=True,
    )
    annotated = annotated.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
    retained_line_nos = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": coalesce(deduplicated_text, "text"),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
    }
    return annotated.withColumns(output_columns).drop(dropped_col, lines_col)
