"""Token alignment between two tokenizers on the same texts, for cross-tokenizer distillation.

Each tokenizer yields a token-by-byte incidence matrix, and `A @ B.T` counts the bytes shared by each token pair.
Where no overlap connects a token to the previous one, both tokenizers have a boundary and a new group starts. The
product of the two token-group incidence matrices then links all tokens within a group.

Texts are tokenized once and stored as packed ids, with one bit per token to mark group starts. Links are recomputed
from these and never stored or shuffled. Only id pair counts are, after partial aggregation within each task.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from runprism.functions.columns import named_exprs
from runprism.llm.batches import coalesce_batches, split_batches
from runprism.llm.byte_tokenizers import TokenizerFile
from runprism.llm.frames import ensure_min_partitions, settle
from runprism.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    distinct_per_row,
    row_indices,
    pack,
    reduce_rows,
    stretches,
    unpack,
)
from runprism.llm.sparse import Csr

# Number of id pair counts broadcast to the executors at a time (32 MB).
PAIRS_PER_BLOCK = 1 << 21

_STORED_SCHEMA = (
    "doc_id bigint, a_ids binary, b_ids binary, a_opens binary, b_opens binary"
)
_SHARD_BYTES = 3 << 20
_TOKENS_PER_BATCH = 1 << 15
_COUNT_BUFFER_SIZE = 1 << 20


class _Tokens(NamedTuple):
    """One tokenizer's `ids` for a batch of documents, with their document and group bounds."""

    ids: np.ndarray
    bounds: np.ndarray
    group_bounds: np.ndarray


@dataclass(frozen=True)
class PickleByValue:
    """Wrapper that serializes `value` with cloudpickle and unpickles as the value itself.

    A plain broadcast pickles classes by reference, and executors may not have this package installed.
    """

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _id_type(lengths: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(lengths) - 1)


def _overlaps(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Csr:
    """Count the bytes each A token shares with each B token, given the token lengths of two encodings of a text."""
    return (
        Csr.of_ranges(lengths_to_bounds(a_lengths))
        @ Csr.of_ranges(lengths_to_bounds(b_lengths)).transposed()
    )


def _links(a: _Tokens, b: _Tokens) -> Csr:
    return Csr.of_ranges(a.group_bounds).transposed() @ Csr.of_ranges(b.group_bounds)


def _id_pairs(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each link packed into an int64 (A id in the high 32 bits), and the link bounds of each document."""
    links = _links(a, b)
    high_bits = np.repeat(a.ids.astype(np.int64) << 32, np.diff(links.bounds))
    return high_bits | b.ids[links.columns], links.bounds[a.bounds]


def _stored_columns(
    encoded: list[pa.ListArray], lengths: list[np.ndarray]
) -> list[pa.Array]:
    ids = [lists.flatten().to_numpy() for lists in encoded]
    bounds = [
        lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())
        for lists in encoded
    ]
    overlaps = _overlaps(lengths[0][ids[0]], lengths[1][ids[1]])
    first_b_idx = overlaps.columns[overlaps.bounds[:-1]]
    last_b_idx = overlaps.columns[overlaps.bounds[1:] - 1]
    starts_group = [
        first_b_idx > np.append(-1, last_b_idx)[:-1],
        np.zeros(len(ids[1]), bool),
    ]
    starts_group[1][first_b_idx[starts_group[0]]] = True

    def to_bitmap(side: int) -> pa.Array:
        rows = (
            np.packbits(starts_group[side][start:end]).tobytes()
            for start, end in pairwise(bounds[side].tolist())
        )
        return pa.array(rows, pa.binary())

    return [
        *(pack(ids[i].astype(_id_type(lengths[i])), bounds[i]) for i in (0, 1)),
        to_bitmap(0),
        to_bitmap(1),
    ]


def _tokenize(
    batches: Iterator[pa.RecordBatch], files: Broadcast[list[TokenizerFile]]
) -> Iterator[pa.RecordBatch]:
    for shard in split_batches(batches, "text", _SHARD_BYTES):
        tokenizers = [file.loaded for file in files.value]
        encoded = [tokenizer.encode_all(shard["text"]) for tokenizer in tokenizers]
        is_lossless = pc.and_(*(lists.is_valid() for lists in encoded))
        valid_indices = pc.if_else(is_lossless, np.arange(len(shard)), None)
        for rows in stretches(
            pc.list_value_length(encoded[0]).fill_null(0).to_numpy(), _TOKENS_PER_BATCH
        ):
            chunk = [lists.take(valid_indices[rows]) for lists in encoded]
            columns = _stored_columns(
                chunk, [tokenizer.lengths for tokenizer in tokenizers]
            )
            yield pa.record_batch(
                [shard["doc_id"][rows], *columns],
                ["doc_id", "a_ids", "b_ids", "a_opens", "b_opens"],
            )
    pa.default_memory_pool().release_unused()


def _read_tokens(batch: pa.RecordBatch, side: str, lengths: np.ndarray) -> _Tokens:
    ids, bounds = unpack(batch[f"{side}_ids"], _id_type(lengths))
    bitmap, byte_bounds = unpack(batch[f"{side}_opens"])
    bit_positions = np.flatnonzero(np.unpackbits(bitmap))
    padding = np.repeat(
        (8 * byte_bounds - bounds)[:-1],
        np.diff(np.searchsorted(bit_positions, 8 * byte_bounds)),
    )
    return _Tokens(ids, bounds, np.append(bit_positions - padding, len(ids)))


def _link_lists(links: Csr, a: _Tokens, b: _Tokens, **extra_fields: np.ndarray) -> dict:
    bounds, rows = links.bounds[a.bounds], links.rows
    doc_idx = row_indices(bounds)
    positions = {
        "a_no": rows - a.bounds[doc_idx],
        "b_no": links.columns - b.bounds[doc_idx],
    }
    fields = (
        positions | {"a_id": a.ids[rows], "b_id": b.ids[links.columns]} | extra_fields
    )
    structs = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return {"links": to_list_array(structs, bounds)}


def _group_texts(a: _Tokens, b: _Tokens, numerals: pa.StringArray) -> dict:
    """Format each document's groups as a string, and count its tokens and groups.

    `numerals` holds four strings per id, ending in a comma, a pipe, a semicolon and no delimiter.
    """
    a_codes = 4 * a.ids.astype(np.int32)
    b_codes = 4 * b.ids.astype(np.int32)
    a_codes[a.group_bounds[1:] - 1] += 1
    b_codes[b.group_bounds[1:] - 1] += 2
    b_codes[np.unique(b.bounds[b.bounds > 0]) - 1] += 1
    sizes = np.column_stack([np.diff(a.group_bounds), np.diff(b.group_bounds)])
    is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
    codes = np.empty(len(is_b), np.int32)
    codes[~is_b], codes[is_b] = a_codes, b_codes
    data, bounds = unpack(numerals.take(codes))
    return {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": np.diff(np.searchsorted(a.group_bounds, a.bounds)),
        "groups": pack(data, bounds[a.bounds + b.bounds]).view(pa.string()),
    }


def _agreement(
    a: _Tokens,
    b: _Tokens,
    pairs: np.ndarray,
    counts: np.ndarray,
    max_counts: np.ndarray,
) -> dict:
    """Sum agreement metrics per document over the links found in `pairs`, which must be sorted ascending."""
    link_pairs, bounds = _id_pairs(a, b)
    encoded = pa.array(link_pairs).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    positions = np.searchsorted(pairs, distinct).clip(max=len(pairs) - 1)
    doc_counts = counts[positions] * (pairs[positions] == distinct)
    terms = {
        "n_links": doc_counts > 0,
        "n_best": doc_counts == max_counts[distinct >> 32],
        "count_sum": doc_counts,
    }
    return {
        name: reduce_rows(np.add, term.astype(np.int64)[indices], bounds)
        for name, term in terms.items()
    }


@dataclass(frozen=True)
class TokenAlignment:
    """Token alignment between tokenizers A and B for each `text`, which both encode with a leading space.

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or if either
    tokenizer does not reproduce it byte for byte. Texts are never truncated. Each row is a separate document, even
    if it is a duplicate or has a null `doc_id`. Results identify it by `doc_id` and `row_id`, with `row_id` as the
    join key. Other columns are dropped, and empty input produces empty output.
    """

    stored: DataFrame
    token_lengths: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, docs: DataFrame, a: TokenizerFile, b: TokenizerFile
    ) -> "TokenAlignment":
        texts = ensure_min_partitions(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        )
        files = docs.sparkSession.sparkContext.broadcast(PickleByValue([a, b]))
        tokens = texts.mapInArrow(partial(_tokenize, files=files), _STORED_SCHEMA)
        stored = settle(tokens.withColumn("row_id", monotonically_increasing_id()))
        files.destroy()
        return cls(stored, {"a": a.load().lengths, "b": b.load().lengths})

    def overlaps(self) -> DataFrame:
        """Return each overlapping token pair with its zero-based positions in the document, ids and `shared_bytes`."""
        lengths = self.token_lengths

        def list_overlaps(a: _Tokens, b: _Tokens) -> dict:
            overlaps = _overlaps(lengths["a"][a.ids], lengths["b"][b.ids])
            return _link_lists(overlaps, a, b, shared_bytes=overlaps.values)

        schema = "links array<struct<a_no int, b_no int, a_id int, b_id int, shared_bytes int>>"
        return self._per_document(list_overlaps, schema).selectExpr(
            "row_id", "doc_id", "inline(links)"
        )

    def links(self) -> DataFrame:
        """Return the positions and ids of each token pair in the same group, whether or not the tokens overlap."""
        schema = "links array<struct<a_no int, b_no int, a_id int, b_id int>>"
        links_by_doc = self._per_document(
            lambda a, b: _link_lists(_links(a, b), a, b), schema
        )
        return links_by_doc.selectExpr("row_id", "doc_id", "inline(links)")

    def groups(self) -> DataFrame:
        """Return per-document token counts `n_a` and `n_b`, `n_groups`, and the ids in `groups`: `a1,a2|b1;a3|b2,b3`."""
        ids = range(max(map(len, self.token_lengths.values())))
        numerals = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in ids
                for delimiter in (",", "|", ";", "")
            ]
        )
        schema = "n_a bigint, n_b bigint, n_groups bigint, groups string"
        return self._per_document(partial(_group_texts, numerals=numerals), schema)

    def pair_counts(self) -> DataFrame:
        """Count the documents in which each (`a_id`, `b_id`) pair is linked, as `n_documents`."""
        read = self._reader

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, a, b in read(batches):
                yield pa.RecordBatch.from_struct_array(
                    pc.value_counts(distinct_per_row(*_id_pairs(a, b))[0])
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for buffer in coalesce_batches(count_pairs(batches), _COUNT_BUFFER_SIZE):
                sums = (
                    pa.table(buffer)
                    .group_by("values", use_threads=False)
                    .aggregate([("counts", "sum")])
                )
                yield from sums.select(["values", "counts_sum"]).rename_columns(
                    ["pair", "count"]
                ).to_batches()

        by_pair = self.stored.mapInArrow(
            aggregate_partition, "pair bigint, count bigint"
        ).groupBy("pair")
        return by_pair.agg(*named_exprs(n_documents="sum(count)")).selectExpr(
            "int(shiftright(pair, 32)) AS a_id",
            "int(pair & 4294967295) AS b_id",
            "n_documents",
        )

    def agreement(self, pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
        """Return `n_links`, `count_sum` (the sum of those links' `pair_counts`) and `n_best` for each document.

        A link counts toward `n_best` if no pair with the same A id has a higher count, so ties are included. Counts
        are broadcast in blocks of consecutive A ids, with one scan of the documents per block. The driver holds one
        block at a time, plus one row per A id.
        """
        counts = settle(self.pair_counts())
        id_stats = (
            counts.groupBy("a_id")
            .agg(*named_exprs(partners="count(*)", highest="max(n_documents)"))
            .toArrow()
        )
        pairs_per_id, max_counts = np.zeros((2, len(self.token_lengths["a"])), np.int64)
        a_ids = id_stats["a_id"].to_numpy()
        pairs_per_id[a_ids], max_counts[a_ids] = (
            id_stats["partners"].to_numpy(),
            id_stats["highest"].to_numpy(),
        )

        def score_block(id_range: slice) -> DataFrame:
            block = counts.filter(
                col("a_id").between(id_range.start, id_range.stop - 1)
            )
            table = block.selectExpr(
                "shiftleft(bigint(a_id), 32) + b_id AS pair", "n_documents"
            ).toArrow()
            # Prepend a sentinel that sorts first and matches no pair, so lookups also work on an empty block.
            arrays = [
                np.append(-1, column.to_numpy())
                for column in table.sort_by("pair").columns
            ]
            broadcast = counts.sparkSession.sparkContext.broadcast(
                (*arrays, max_counts)
            )
            schema = "n_links bigint, n_best bigint, count_sum bigint"
            sums = settle(
                self._per_document(
                    lambda a, b: _agreement(a, b, *broadcast.value), schema
                )
            )
            broadcast.destroy()
            return sums

        partial_sums = reduce(
            DataFrame.union, map(score_block, stretches(pairs_per_id, pairs_per_block))
        )
        sum_exprs = named_exprs(
            n_links="sum(n_links)", n_best="sum(n_best)", count_sum="sum(count_sum)"
        )
        return partial_sums.groupBy("row_id", "doc_id").agg(*sum_exprs)

    @property
    def _reader(
        self,
    ) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, _Tokens, _Tokens]]
    ]:
        lengths = self.token_lengths

        def read(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.RecordBatch, _Tokens, _Tokens]]:
            for batch in split_batches(batches, "a_ids", 4 * _TOKENS_PER_BATCH):
                yield batch, _read_tokens(batch, "a", lengths["a"]), _read_tokens(
                    batch, "b", lengths["b"]
                )

        return read

    def _per_document(
        self, compute: Callable[[_Tokens, _Tokens], dict], schema: str
    ) -> DataFrame:
        read = self._reader

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, a, b in read(batches):
                yield pa.record_batch(
                    {
                        "row_id": batch["row_id"],
                        "doc_id": batch["doc_id"],
                        **compute(a, b),
                    }
                )

        return self.stored.mapInArrow(
            process_partition, f"row_id bigint, doc_id bigint, {schema}"
        )
