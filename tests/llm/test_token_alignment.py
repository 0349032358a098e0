"""All texts in this module are synthetic test data."""

import hashlib
import os
import pickle
import random
import subprocess
import sys
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from runprism.llm import bpe, queries
from runprism.llm.byte_tokenizers import ByteTokenizer, ChunkCache, TokenizerFile
from runprism.llm.ragged import lengths_to_bounds
from runprism.llm.sparse import Csr
from runprism.llm.token_alignment import PickleByValue, TokenAlignment
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILES = [
    TokenizerFile.read("byte_bpe_50k.json"),
    TokenizerFile.read(FOLDER / "piece_bpe_32k.model"),
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "a",
    "the",
    "'s",
    "'",
    "12",
    "3.5",
    "é",
    "東",
    "🙂",
    "--",
    "\x00",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "end ",
    " start",
    "low ▁ line",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "=" * 3000,
]


@pytest.fixture(scope="module")
def whole_tokens():
    """Return a reference encoder that tokenizes a text with both tokenizers, without chunking.

    Each token is (id, start byte, end byte). Tokenizer A's token bytes come from its rank file.
    """
    tokenizer_a = Tokenizer.from_buffer(TOKENIZER_FILES[0].content)
    tokenizer_b = SentencePieceProcessor(model_proto=TOKENIZER_FILES[1].content)
    tokenizer_a.encode_special_tokens = True
    a_bytes = bpe.read_vocabulary(FOLDER / "byte_bpe_50k.tiktoken").tokens.to_pylist()
    pieces = [
        tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(tokenizer_b))
    ]
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if tokenizer_b.is_byte(i) else piece.encode()
        for i, piece in enumerate(pieces)
    ]

    def tokenize(text):
        encodings = [
            (tokenizer_a.encode(f" {text}", add_special_tokens=False).ids, a_bytes),
            (tokenizer_b.encode(text or ""), b_bytes),
        ]
        if not text or any(
            b"".join(vocab[i] for i in ids) != f" {text}".encode()
            for ids, vocab in encodings
        ):
            return [], []
        end_offsets = [
            list(accumulate(len(vocab[i]) for i in ids)) for ids, vocab in encodings
        ]
        return [
            list(zip(ids, [0, *ends[:-1]], ends, strict=True))
            for (ids, _), ends in zip(encodings, end_offsets, strict=True)
        ]

    return tokenize


def get_alignment_groups(a_tokens, b_tokens):
    """Return the A and B token indices of each alignment group."""
    boundaries = sorted({end for *_, end in a_tokens} & {end for *_, end in b_tokens})
    groups = [([], []) for _ in boundaries]
    for side, tokens in enumerate((a_tokens, b_tokens)):
        for token_index, group_index in enumerate(
            np.searchsorted(boundaries, [end for *_, end in tokens])
        ):
            groups[group_index][side].append(token_index)
    return groups


def brute_force(rows, whole_tokens):
    aligned = []
    for doc_id, text in rows:
        a, b = whole_tokens(text)
        groups = [
            ([a[i][0] for i in a_indices], [b[i][0] for i in b_indices])
            for a_indices, b_indices in get_alignment_groups(a, b)
        ]
        aligned.append(
            (
                doc_id,
                len(a),
                len(b),
                groups,
                [link for group in groups for link in product(*group)],
            )
        )
    pair_counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return Counter(
        (
            *(doc_id, n_a, n_b, len(groups), len(links)),
            sum(pair_counts[link] == max_counts[link[0]] for link in links),
            sum(pair_counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, n_a, n_b, groups, links in aligned
    )


def test_sparse_matmul_matches_dense():
    def to_csr(dense):
        rows, columns = np.nonzero(dense)
        return Csr(
            lengths_to_bounds(np.count_nonzero(dense, axis=1)),
            columns,
            dense[rows, columns],
            dense.shape[1],
        )

    rng = np.random.default_rng(0)
    for density, mask in product(
        (0, 0.05, 0.3, 1), (1, np.eye(17, dtype=int)[rng.integers(0, 17, 23)])
    ):
        left, right = (
            rng.integers(1, 9, (rows, 17)) * (rng.random((rows, 17)) < density)
            for rows in (23, 11)
        )
        left *= mask
        actual, expected = to_csr(left) @ to_csr(right).transposed(), to_csr(
            left @ right.T
        )
        assert all(
            np.array_equal(*pair)
            for pair in zip(vars(actual).values(), vars(expected).values(), strict=True)
        )


def test_chunked_encoding_matches_full_text_encoding(whole_tokens):
    rng = random.Random(0)
    texts = [text for text in TEXTS if "▁" not in (text or "")]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    encoded = [
        file.load().encode_all(pa.array(texts)).to_pylist() for file in TOKENIZER_FILES
    ]
    for text, *encodings in zip(texts, *encoded, strict=True):
        assert [ids or [] for ids in encodings] == [
            [token[0] for token in tokens] for tokens in whole_tokens(text)
        ], text


@pytest.mark.parametrize("limit", [0, 200, 1 << 20])
def test_chunk_cache_respects_size_limit_and_preserves_token_ids(limit):
    rng = random.Random(3)
    for tokenizer in (file.loaded for file in TOKENIZER_FILES):
        caching_tokenizer = replace(tokenizer, recent=ChunkCache(limit))
        for count in (40, 0, 3, 40, 40):
            texts = pa.array(
                [
                    None,
                    *(
                        "".join(rng.choices([*TEXT_FRAGMENTS, "▁"], k=6))
                        for _ in range(count)
                    ),
                ],
                pa.string(),
            )
            expected = replace(tokenizer, recent=ChunkCache()).encode_all(texts)
            assert (
                caching_tokenizer.encode_all(texts).to_pylist() == expected.to_pylist()
            )
            assert (
                sum(map(len, caching_tokenizer.recent.stretches.to_pylist())) <= limit
            )


def test_cached_chunks_are_not_reencoded():
    calls = []

    def encode(text):
        calls.append(text)
        return ["abc".index(word) for word in text.split()]

    tokenizer = ByteTokenizer(encode, pa.array([b" a", b" b", b" c"]))
    assert tokenizer.encode_all(pa.array(["a b a"])).to_pylist() == [[0, 1, 0]]
    assert tokenizer.encode_all(pa.array(["b c a"])).to_pylist() == [[1, 2, 0]]
    assert calls == [" a b", " c"]


def test_tokenizers_unpickle_on_worker_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['runprism'] = None; [f.loaded for f in pickle.load(sys.stdin.buffer)]"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickle.dumps(PickleByValue(TOKENIZER_FILES)),
        check=True,
        timeout=60,
    )


def test_skips_chunking_when_vocabulary_has_multiword_tokens():
    tokenizer = ByteTokenizer(
        {" a b": [0], " a": [1]}.__getitem__, pa.array([b" a b", b" a"])
    )
    assert tokenizer.encode_all(pa.array(["a b", "a", ""])).to_pylist() == [
        [0],
        [1],
        None,
    ]


def test_alignment_matches_brute_force(spark, like_a_cluster, whole_tokens):
    rng = random.Random(1)
    texts = [*TEXTS, *(prose(rng, 40) for _ in range(40)), prose(rng, 30_000)]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=20)) for _ in range(40)]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    alignment = TokenAlignment.of(
        with_conflicting_columns(make_documents_df(spark, rows)), *TOKENIZER_FILES
    )
    joined_df = alignment.groups().join(
        alignment.agreement(pairs_per_block=700).drop("doc_id"), "row_id"
    )
    result_df = joined_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )
    assert alignment.pair_counts().count() > 700
    assert Counter(map(tuple, result_df.collect())) == brute_force(rows, whole_tokens)


def test_links_and_overlaps_match_brute_force(spark, whole_tokens):
    rows = list(
        enumerate([None, "unbelievably naïve 🙂", "", prose(random.Random(2), 50)])
    )
    overlaps, links = [], []
    for doc_id, text in rows:
        a, b = whole_tokens(text)
        for (i, a_token), (j, b_token) in product(enumerate(a), enumerate(b)):
            if (
                overlap_bytes := min(a_token[2], b_token[2])
                - max(a_token[1], b_token[1])
            ) > 0:
                overlaps.append((doc_id, i, j, a_token[0], b_token[0], overlap_bytes))
        links += [
            (doc_id, i, j, a[i][0], b[j][0])
            for group in get_alignment_groups(a, b)
            for i, j in product(*group)
        ]
    alignment = TokenAlignment.of(make_documents_df(spark, rows), *TOKENIZER_FILES)
    assert sorted(map(tuple, alignment.overlaps().drop("row_id").collect())) == overlaps
    assert sorted(map(tuple, alignment.links().drop("row_id").collect())) == links
    assert len(links) > len(overlaps)


def test_report_matches_brute_force_on_sample_documents(spark, data_dir, whole_tokens):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force(
        zip(table["doc_id"], table["text"], strict=True), whole_tokens
    )
    expected_hashed = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in expected
    ]
    report_df = queries.tokenizer_alignment(spark, str(data_dir / "sf0.001"))
    assert sorted(map(tuple, report_df.collect())) == sorted(expected_hashed)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_alignment_handles_empty_and_null_input(spark, rows):
    alignment = TokenAlignment.of(make_documents_df(spark, rows), *TOKENIZER_FILES)
    assert sorted(map(tuple, alignment.agreement().drop("row_id").collect())) == [
        (row[0], 0, 0, 0) for row in rows
    ]
    assert sorted(map(tuple, alignment.groups().drop("row_id").collect())) == [
        (row[0], 0, 0, 0, "") for row in rows
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.read("word_bpe_49k.json")
