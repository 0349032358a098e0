import hashlib
import random
import struct
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken

from runprism.llm import bpe, queries
from runprism.llm.merge_replay import Vocabulary, encode_words
from runprism.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(
        {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, expected_ids):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab  \n\r\t'sdl0.é東🙂 \x1f\x85", k=200))
        for _ in range(50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<|endoftext|>",
        "it's  I'LL   x\n\n y ",
        "a" * 20_001,
        " " * 999,
        prose(rng, 300_000),
    ]
    encoded = bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary)
    result = collect_by_id(bpe.decode(encoded, vocabulary), "token_ids", "decoded")
    assert result == {
        doc_id: (expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_pretokenization_matches_tiktoken_across_code_points(spark):
    # These ranks merge `a`, `1` and `!` with the first byte of any character in the same regex match.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTE_RANKS | {pair: 256 + index for index, pair in enumerate(pairs)}
    characters = (chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000)
    texts = [
        "".join(f"a{char}\n1{char}\n!{char}\n" for char in batch)
        for batch in batched(characters, 4096)
    ]
    encoded = collect_by_id(
        bpe.encode(
            make_documents_df(spark, enumerate(texts)),
            Vocabulary.of(ranks),
            packed=True,
        ),
        "token_ids",
    )
    expected = (
        struct.pack(f"<{len(ids)}I", *ids)
        for ids in map(make_reference_encoder(ranks), texts)
    )
    assert [
        doc_id for doc_id, ids in enumerate(expected) if encoded[doc_id] != ids
    ] == []


@pytest.mark.parametrize("seed", range(30))
def test_encode_words_matches_tiktoken_when_merge_creates_lower_rank_pair(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    )
    ranks = BYTE_RANKS | {token: 256 + index for index, token in enumerate(tokens)}
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    encoded = encode_words(pa.array(words, pa.binary()), Vocabulary.of(ranks))
    assert encoded.to_pylist() == list(map(make_reference_encoder(ranks), words))


def test_preserves_duplicate_rows_null_ids_and_extra_columns(
    spark, vocabulary, expected_ids
):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "so be it"), (1, "so be it"), (None, "so be it", None, None)]
        )
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [(row.token_ids, row.decoded, row.fields) for row in rows] == [
        (expected_ids("so be it"), b"so be it", "extra")
    ] * 3


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    assert collect_by_id(
        bpe.decode(
            bpe.encode(make_documents_df(spark, [(1, None)]), vocabulary), vocabulary
        ),
        "decoded",
    ) == {1: b""}


def test_packs_ids_and_decodes_in_single_pass(spark, vocabulary, expected_ids):
    encoded = bpe.encode(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        vocabulary,
        packed=True,
        decode_again=True,
    )
    for text, ids, decoded in collect_by_id(
        encoded, "text", "token_ids", "decoded"
    ).values():
        assert [
            token_id for (token_id,) in struct.iter_unpack("<I", ids)
        ] == expected_ids(text or "")
        assert decoded == (text or "").encode()


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [104, None, -3, 9999, 105])], "doc_id int, token_ids array<int>"
    )
    assert collect_by_id(bpe.decode(df, Vocabulary.of(BYTE_RANKS)), "decoded") == {
        1: b"",
        2: b"hi",
    }


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})


def test_report_contains_token_counts_and_hashes(spark, sample, expected_ids):
    report = collect_by_id(
        queries.tokenize_documents(spark, sample),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    for doc_id, text in collect_by_id(
        read_table(spark, sample, "documents"), "text"
    ).items():
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert report[doc_id] == (len(ids), *digests)
