"""Benchmark decontamination: find document passages that occur in a benchmark, to keep test data out of training.

The benchmark is split into shards of bounded size. Each shard is broadcast as a set of Wu-Manber tables, and
the documents are scanned once per shard. No text is shuffled, only one narrow row per document and shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, struct, xxhash64

from runprism.functions.columns import (
    let,
    literal,
    named_exprs,
    sum_or_zero,
    with_columns,
)
from runprism.llm.batches import map_texts
from runprism.llm.bloom import split_by_bloom_filter
from runprism.llm.frames import settle, unique_column_name, expand_struct
from runprism.llm.ragged import (
    to_list_array,
    row_indices,
    pack,
    concat_ranges,
    run_bounds,
    stretches,
    unpack,
)
from runprism.llm.wu_manber import Patterns
from runprism.operators.ranking import sum_before

WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20

_FINDINGS_SCHEMA = (
    "n_words bigint, starts array<bigint>, ends array<bigint>, item_ids array<string>"
)
_SLICE_BYTES = 2 << 20
_ITEM_LINKS_PER_BATCH = 1 << 20

# Maps each byte to its lowercase form, or to 0 for non-alphanumeric ASCII.
_CASE_FOLD_TABLE = np.array(
    [
        ord(chr(byte).lower()) * chr(byte).isalnum() if byte < 128 else byte
        for byte in range(256)
    ],
    "u1",
)
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Matches the leading separators, then each word with its trailing separators.
_PIECE_PATTERN = rf"\A[{_SEPARATORS}]++|[^{_SEPARATORS}]++[{_SEPARATORS}]*+"


def _tokenize_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the lowercased words of all texts as a flat array, with each text's offsets into it."""
    data, text_bounds = unpack(texts)
    data = _CASE_FOLD_TABLE.take(data)
    in_word = data != 0
    prev_in_word = np.zeros(len(data) + 1, bool)
    prev_in_word[1:] = in_word
    prev_in_word[text_bounds] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    words = pack(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_bounds)


@dataclass(frozen=True)
class _Shard:
    """Search index for one benchmark shard, with one pattern table per window length.

    Words are encoded as indices into `vocabulary`. Identical windows are deduplicated into one pattern; the items
    containing the pattern that starts at word i are `holders[first_holder[i]:][:holder_count[i]]`.
    """

    vocabulary: pa.BinaryArray
    item_ids: pa.StringArray
    tables: list[Patterns]
    holders: np.ndarray
    first_holder: np.ndarray
    holder_count: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Shard":
        words, bounds = _tokenize_words(items["text"])
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.uint32)
        lengths = np.diff(bounds)
        widths = np.minimum(lengths, window)
        tables, postings = [], [np.empty(0, np.int32)]
        posting_starts, posting_counts = np.zeros((2, len(word_ids)), np.int32)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            counts = lengths[item_indices] - width + 1
            starts = concat_ranges(bounds[item_indices], counts).astype(np.int32)
            columns = [word_ids[starts + offset] for offset in range(width)]
            order = np.lexsort(columns)
            runs = run_bounds(*(column[order] for column in columns))
            distinct = starts[order[runs[:-1]]]
            posting_starts[distinct], posting_counts[distinct] = runs[:-1] + sum(
                map(len, postings)
            ), np.diff(runs)
            postings.append(np.repeat(item_indices, counts)[order].astype(np.int32))
            tables.append(Patterns.of(word_ids, distinct, width))
        item_ids = items["item_id"].combine_chunks()
        return cls(
            encoded.dictionary,
            item_ids,
            tables,
            np.concatenate(postings),
            posting_starts,
            posting_counts,
        )

    def findings(self, texts: pa.Array) -> pa.StructArray:
        words, bounds = _tokenize_words(texts)
        word_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
            .astype(np.uint32)
        )
        matches = [np.empty((3, 0), np.int64)]
        for table in self.tables:
            starts, patterns = table.search(word_ids)
            matches.append(np.stack([starts, starts + table.width, patterns]))
        matches = np.concatenate(matches, axis=1)
        rows = np.searchsorted(bounds, matches[0], side="right") - 1
        within_one_text = matches[1] <= bounds[rows + 1]
        (starts, ends, patterns), rows = (
            matches[:, within_one_text],
            rows[within_one_text],
        )
        columns = [
            np.diff(bounds),
            *_merge_spans(starts, ends, bounds),
            self._items(rows, patterns, len(texts)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "starts", "ends", "item_ids"]
        )

    def _items(
        self, rows: np.ndarray, patterns: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        """Return the matched item ids per text. Window lookups are deduplicated per text and batched to bound memory."""
        rows, patterns = np.divmod(
            np.unique(rows * len(self.first_holder) + patterns),
            len(self.first_holder) or 1,
        )
        row_item_keys = [np.empty(0, np.int64)]
        for batch in stretches(self.holder_count[patterns], _ITEM_LINKS_PER_BATCH):
            counts = self.holder_count[patterns[batch]]
            items = self.holders[
                concat_ranges(self.first_holder[patterns[batch]], counts)
            ]
            row_item_keys.append(
                np.unique(np.repeat(rows[batch], counts) * len(self.item_ids) + items)
            )
        rows, items = np.divmod(
            np.unique(np.concatenate(row_item_keys)), len(self.item_ids) or 1
        )
        return to_list_array(
            self.item_ids.take(items), np.searchsorted(rows, np.arange(num_texts + 1))
        )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> list[pa.ListArray]:
    """Merge overlapping matches into spans and return the span starts and ends for each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts, ends = starts[is_boundary[:-1]], ends[is_boundary[1:]]
    span_bounds = np.searchsorted(starts, bounds)
    return [
        to_list_array(offsets - bounds[row_indices(span_bounds)], span_bounds)
        for offsets in (starts, ends)
    ]


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items as one or more shards. Each exceeds `shard_bytes` by at most its last item."""
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0)"
    items = settle(
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    num_buckets = 1 + 5 * items.selectExpr(sum_or_zero(size_expr)).first()[0] // (
        4 * shard_bytes
    )
    bucketed = with_columns(items, lot=f"pmod(xxhash64(item_id, text), {num_buckets})")
    sharded = settle(
        with_columns(
            bucketed,
            part=f"{sum_before(size_expr, ['lot'], 'item_id, text')} DIV {shard_bytes:d}",
        )
    )
    for bucket, part in sharded.select("lot", "part").distinct().collect() or [(0, 0)]:
        yield sharded.filter(f"lot = {bucket} AND part = {part}").select(
            "item_id", "text"
        ).toArrow()


def _scan_shard(docs: DataFrame, shard: _Shard) -> DataFrame:
    """Match `docs` against one shard, broadcast as plain fields since executors can only unpickle installed classes."""
    shard_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(shard) | {"tables": list(map(vars, shard.tables))}
    )

    def find_matches(texts: pa.Array) -> pa.StructArray:
        tables = [Patterns(**fields) for fields in shard_broadcast.value["tables"]]
        return _Shard(**shard_broadcast.value | {"tables": tables}).findings(texts)

    hashed_docs = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    findings = settle(
        expand_struct(
            hashed_docs, map_texts(find_matches, _FINDINGS_SCHEMA, _SLICE_BYTES)
        ).drop("text")
    )
    shard_broadcast.destroy()
    return findings


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the n-gram overlap between each document and the items (`item_id`, `text`) of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows are
    its n-grams of `window` words; a shorter item is a single window. Every document word inside a matching window
    is a hit. The result has `doc_id`, `text_hash`, `n_words`, `n_hit`, the maximal `spans` of hits (zero-based,
    `end` exclusive), and the distinct `item_ids` with a matching window, as sorted strings.

    Texts are never truncated, and null or empty texts have no words. Documents with the same id (including null)
    and text are reported once. A match counts for every item containing the window. Items with a null id produce
    hits but are not listed. An empty benchmark gives no hits, empty `docs` gives no rows, and other columns are dropped.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    findings = None
    for items in _shard_benchmark(benchmark, shard_bytes):
        shard_findings = _scan_shard(docs, _Shard.of(items, window))
        findings = (
            shard_findings if findings is None else findings.union(shard_findings)
        )
    agg_exprs = {
        name: f"sort_array(flatten(collect_list({name})))"
        for name in ("starts", "ends", "item_ids")
    }
    merged = with_columns(
        findings.groupBy("doc_id", "text_hash", "n_words").agg(
            *named_exprs(**agg_exprs)
        ),
        start="filter(starts, (edge, i) -> i = 0 OR edge > get(ends, i - 1))",
        end="filter(ends, (edge, i) -> i = size(ends) - 1 OR edge < get(starts, i + 1))",
    )
    return merged.withColumn("spans", arrays_zip("start", "end")).select(
        "doc_id",
        "text_hash",
        "n_words",
        *named_exprs(
            n_hit="aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start)"
        ),
        "spans",
        *named_exprs(item_ids="array_distinct(array_compact(item_ids))"),
    )


def drop_contaminated(
    docs: DataFrame, findings: DataFrame, max_share: float = 0.0
) -> DataFrame:
    """Drop documents where `find_contamination` matched more than `max_share` of the words. All columns are kept."""
    contaminated = findings.filter(col("n_hit") > max_share * col("n_words"))
    keys = contaminated.select(struct("doc_id", "text_hash").alias("key"))
    return docs.join(
        keys, struct(docs["doc_id"], xxhash64(docs["text"])) == keys["key"], "left_anti"
    )


def _remove_spans(spans_col: str, margin: int) -> str:
    """Build SQL that removes the spans from `text`. A space is prepended so that word i is always piece i + 2."""
    starts = (
        f"concat(array(-1L), transform({spans_col}, span -> span.end + {margin:d}))"
    )
    ends = f"concat(transform({spans_col}, span -> greatest(span.start - {margin:d}, 0)), array(size(pieces) - 1L))"
    segment = "IF(low < high, array_join(slice(pieces, int(low + 2), int(high - low)), ''), '')"
    joined = f"substring(array_join(zip_with({starts}, {ends}, (low, high) -> {segment}), ''), 2)"
    return let(
        "pieces",
        f"regexp_extract_all(concat(' ', text), {literal(_PIECE_PATTERN)}, 0)",
        joined,
    )


def remove_contaminated_spans(
    docs: DataFrame, findings: DataFrame, margin: int = 0
) -> DataFrame:
    """Remove the spans from `find_contamination`, plus `margin` words on each side, from `text`. All rows are kept.

    Words are removed with their trailing whitespace and punctuation; the rest is kept verbatim. Words that become
    adjacent are not rescanned. Texts without a hit (including null and empty ones) and all other columns are
    unchanged. Duplicate rows and rows with a null id are each processed. Few documents without a hit are shuffled.
    """
    if margin < 0:
        raise ValueError("a margin cannot be negative")
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    contaminated = settle(
        findings.filter("n_hit > 0").select("doc_id", "text_hash", "spans")
    )
    candidates, clean = split_by_bloom_filter(
        docs.filter("doc_id IS NOT NULL"), contaminated
    )
    keyed = candidates.union(docs.filter("doc_id IS NULL")).withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    spans = contaminated.select(
        struct("doc_id", "text_hash").alias(key_col), col("spans").alias(spans_col)
    )
    redacted = with_columns(
        keyed.join(spans, key_col, "left"),
        text=f"IF({spans_col} IS NULL, text, {_remove_spans(spans_col, margin)})",
    )
    return clean.union(redacted.drop(key_col, spans_col))


def find_leaked_items(benchmark: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each `item_id`, as a string, with the count (`n_documents`) and minimum id of its matching documents.

    For an already trained model, scores can be trusted on the items with no matching documents.
    Items with a null id are excluded, and duplicate items are listed once.
    """
    matches = findings.selectExpr(
        "doc_id", "explode(item_ids) AS item_id", "1L AS quoted"
    )
    items = benchmark.selectExpr("string(item_id) AS item_id", "0L AS quoted").filter(
        "item_id IS NOT NULL"
    )
    by_item = matches.unionByName(items, allowMissingColumns=True).groupBy("item_id")
    return by_item.agg(
        *named_exprs(n_documents="sum(quoted)", first_doc_id="min(doc_id)")
    )
