"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

Each task splits its partition into shards, deduplicates the words in each shard and applies the BPE merges
to all of them at once. There is no shuffle, and only the vocabulary is sent to the executors.
"""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from runprism.llm.batches import map_texts
from runprism.llm.frames import expand_struct
from runprism.llm.merge_replay import Vocabulary, encode_words
from runprism.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    pack,
    stretches,
    unpack,
)

# Pre-tokenization pattern used by GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Letter and number code points added after Unicode 16.0, which tiktoken still treats as unassigned.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)

_SHARD_BYTES = 8 << 20
_CHUNKS_PER_BATCH = 1 << 10
_IDS_PER_SLICE = 1 << 20


def read_vocabulary(rank_file: str | Path | None = None) -> Vocabulary:
    """Read a rank file with one Base64 token and its rank per line. Defaults to DEFAULT_RANK_FILE in $TOKENIZER_DIR."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    return Vocabulary.of({base64.b64decode(token): int(rank) for token, rank in lines})


def _split_distinct_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded chunks, and return them with each text's chunk bounds.

    Texts are split before each space that follows a visible ASCII character. No match spans such a boundary,
    so the pattern only needs to run once per distinct chunk.
    """
    data, text_bounds = unpack(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return pack(data, chunk_bounds).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(chunk_bounds, text_bounds)


def _concat_parts(
    parts: pa.ListArray, indices: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Gather `parts` at `indices` and concatenate them into one list per row, as delimited by `bounds`."""
    gathered = parts.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[bounds])


def _exclude_newer_unicode(pattern: str, texts: pa.Array) -> str:
    """Restrict the pattern to tiktoken's character classes if `texts` require it. This is slower and rarely needed."""
    if not pc.any(pc.match_substring_regex(texts, _NEWER_UNICODE_CLASS)).as_py():
        return pattern
    return "(?V1)" + regex.sub(
        r"\\p\{[LN]\w?\}", rf"[\g<0>--{_NEWER_UNICODE_CLASS}]", pattern
    )


def _encode_shard(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str
) -> pa.ListArray:
    chunks, text_bounds = _split_distinct_chunks(texts)
    distinct = chunks.dictionary
    split = regex.compile(_exclude_newer_unicode(pattern, distinct)).findall
    batches = (
        distinct.slice(start, _CHUNKS_PER_BATCH)
        for start in range(0, len(distinct) + 1, _CHUNKS_PER_BATCH)
    )
    matches = pa.concat_arrays(
        [
            pa.array(map(split, batch.to_numpy(False)), pa.list_(pa.binary()))
            for batch in batches
        ]
    )
    words = matches.values.dictionary_encode()
    ids_by_chunk = _concat_parts(
        encode_words(words.dictionary, vocabulary),
        words.indices,
        matches.offsets.to_numpy(),
    )
    return _concat_parts(ids_by_chunk, chunks.indices, text_bounds)


def _decode_slice(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    data, token_bounds = unpack(vocabulary.tokens.take(valid_ids))
    return pack(data, token_bounds[lengths_to_bounds(_lengths(id_lists))])


def _lengths(id_lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()


def _decode_rows(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    row_slices = stretches(_lengths(id_lists), _IDS_PER_SLICE)
    return pa.concat_arrays(
        [_decode_slice(id_lists[row_slice], vocabulary) for row_slice in row_slices]
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize the full `text` into `token_ids`, encoding each `pattern` match separately, without special tokens.

    Ids are returned as an array or, if `packed`, as little-endian 32-bit integers that trainers can memory-map.
    `decode_again` also adds the output of `decode`, avoiding the memory cost of a second Python worker per task.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicates are preserved and empty
    input gives empty output. When a pair repeats within a word, the leftmost merges first. As in all tiktoken
    patterns, no match may span a visible character followed by a space. Letters and numbers follow Unicode 16.0.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")

    def encode_texts(texts: pa.Array) -> pa.StructArray:
        ids = _encode_shard(texts, vocabulary, pattern)
        fields = {
            "token_ids": (
                pack(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())
                if packed
                else ids
            )
        }
        if decode_again:
            fields["decoded"] = _decode_rows(ids, vocabulary)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = f"token_ids {'binary' if packed else 'array<int>'}" + (
        ", decoded binary" if decode_again else ""
    )
    return expand_struct(docs, map_texts(encode_texts, schema, _SHARD_BYTES))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` arrays into a binary `decoded` column. Null arrays and null or unknown ids yield no bytes."""

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode_rows(ids, vocabulary)

    return df.withColumn("decoded", decode_ids("token_ids"))
