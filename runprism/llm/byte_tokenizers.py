"""A common interface for pretrained tokenizers: encode space-prefixed text and look up the bytes of each token id.

Encoding is delegated to the tokenizer libraries. They are slow, so text is split into chunks at spaces and
only cache misses are passed to them.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from runprism.llm.batches import text_slices
from runprism.llm.ragged import lengths_to_bounds, pack, reduce_rows, unpack

# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

_CHUNKS_PER_CALL = 128
_BATCH_BYTES = 1 << 17
_CACHE_BYTES = 3 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _build_list_array(
    values: pa.Array, bounds: np.ndarray, is_valid: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), values, mask=pa.array(~is_valid)
    )


class ChunkCache:
    """An LRU cache of token ids by text chunk, holding up to `limit` bytes of chunk text."""

    def __init__(self, limit: int = _CACHE_BYTES):
        self.limit = limit
        self.stretches = pa.array([], pa.binary())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)

    def ids_of(
        self, chunks: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for the distinct `chunks`, calling `encode` only on cache misses."""
        request_indices = pc.index_in(self.stretches, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.ids) + np.arange(len(misses))
        encoded = (
            encode(misses[row_slice]) for row_slice in text_slices(misses, _BATCH_BYTES)
        )
        ids = pa.concat_arrays([self.ids, *encoded]).take(cache_indices)

        chunks_by_recency = pa.concat_arrays(
            [chunks, self.stretches.filter(request_indices < 0)]
        )
        within_limit = (
            np.cumsum(pc.binary_length(chunks_by_recency).to_numpy()) <= self.limit
        )
        ids_by_recency = pa.concat_arrays([ids, self.ids.filter(request_indices < 0)])
        self.stretches, self.ids = chunks_by_recency.filter(
            within_limit
        ), ids_by_recency.filter(within_limit)
        return ids


@dataclass(frozen=True)
class ByteTokenizer:
    """A caching tokenizer wrapper. `encode` expects text with a leading space, and `tokens` maps ids to bytes."""

    encode: Callable[[str], list[int]]
    tokens: pa.BinaryArray
    recent: ChunkCache = field(default_factory=ChunkCache)

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.tokens).to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text with a leading space. Return null for texts that are null, empty or do not round-trip."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), None, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_bounds = unpack(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._stops_at_spaces:
            is_boundary[1:-2] = (
                _is_visible(data[:-2]) & (data[1:-1] == 0x20) & (data[2:] > 0x20)
            )
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = pack(data, chunk_bounds).dictionary_encode()
        bounds = np.searchsorted(chunk_bounds, text_bounds)

        chunks_per_call = _CHUNKS_PER_CALL if self._stops_at_spaces else 1
        ids = self.recent.ids_of(
            chunks.dictionary, partial(self._of_stretches, together=chunks_per_call)
        ).take(chunks.indices)
        is_lossless = reduce_rows(
            np.logical_and, ids.is_valid().to_numpy(False), bounds
        )
        return _build_list_array(
            ids.values, ids.offsets.to_numpy()[bounds], is_lossless
        )

    @cached_property
    def _stops_at_spaces(self) -> bool:
        """Whether no token contains a visible character followed by a space, making it safe to split texts there."""
        return not pc.any(pc.match_substring_regex(self.tokens, "[!-~] ")).as_py()

    def _of_stretches(self, chunks: pa.BinaryArray, together: int) -> pa.ListArray:
        """Encode up to `together` joinable chunks per call, retrying them individually if the round trip fails."""
        data, bounds = unpack(chunks)
        is_batch_end = ~_is_visible(data[bounds[1:] - 1])
        is_batch_end[together - 1 :: together] = is_batch_end[-1] = True
        batch_bounds = np.append(0, np.flatnonzero(is_batch_end) + 1)
        joined = pack(data, bounds[batch_bounds])
        ids = pa.array(
            [self.encode(text.decode()) for text in joined.to_pylist()], _TOKEN_IDS_TYPE
        )
        decoded, token_bounds = unpack(self.tokens.take(ids.values))
        is_batch_lossless = pc.equal(
            pack(decoded, token_bounds[ids.offsets.to_numpy()]), joined
        )

        is_lossless = np.repeat(
            is_batch_lossless.to_numpy(False), np.diff(batch_bounds)
        )
        values = ids.filter(is_batch_lossless).flatten()
        offsets = np.searchsorted(
            lengths_to_bounds(self.lengths[values.to_numpy()]),
            lengths_to_bounds(np.diff(bounds) * is_lossless),
        )
        encoded = _build_list_array(values, offsets, is_lossless)
        if together == 1 or is_lossless.all():
            return encoded
        retried = self._of_stretches(chunks.filter(~is_lossless), 1)
        indices = np.where(
            is_lossless,
            np.arange(len(encoded)),
            len(encoded) + np.cumsum(~is_lossless) - 1,
        )
        return pa.concat_arrays([encoded, retried]).take(indices)


def _is_lossless(config: dict) -> bool:
    """Check that the tokenizer is byte-level and has no end-of-word suffix, which drops whitespace between words."""
    end_of_word_suffix = config["model"].get("end_of_word_suffix")
    return "ByteLevel" in json.dumps(config["pre_tokenizer"]) and not end_of_word_suffix


def _load_byte_level(content: bytes) -> ByteTokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    entries = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    tokens = [
        entry.translate(_NON_PRINTABLE_BYTES).encode("latin-1", "replace")
        for entry in entries
    ]
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        tokens[token_id] = added_token.content.encode()
    return ByteTokenizer(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        pa.array(tokens),
    )


def _load_sentencepiece(content: bytes) -> ByteTokenizer:
    model = SentencePieceProcessor(model_proto=content)
    tokens = [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    return ByteTokenizer(lambda text: model.encode(text[1:]), pa.array(tokens))


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a byte-level `tokenizers` JSON file, or of a SentencePiece model that adds a leading space."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a tokenizer file, falling back to $TOKENIZER_DIR if `path` does not exist."""
        path = (
            Path(path)
            if Path(path).exists()
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        file = cls(path.read_bytes(), path.suffix == ".json")
        if file.is_json and not _is_lossless(json.loads(file.content)):
            raise ValueError(f"{path} is not a byte-level tokenizer")
        return file

    def load(self) -> ByteTokenizer:
        return (
            _load_byte_level(self.content)
            if self.is_json
            else _load_sentencepiece(self.content)
        )

    @cached_property
    def loaded(self) -> ByteTokenizer:
        """The lazily loaded tokenizer. Workers reuse a broadcast file across tasks, so its chunk cache persists too."""
        return self.load()

    def __reduce__(self) -> tuple:
        return type(self), (self.content, self.is_json)
