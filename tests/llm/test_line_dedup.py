import random
import re

import pytest

from runprism.llm import bloom
from runprism.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.sessions import final_plan


def brute_force(texts: list[str | None]) -> dict:
    first_doc_by_key, result = {}, {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        result[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return result


def test_keys_ignore_ascii_case_and_surrounding_whitespace_and_require_ten_code_points(
    spark,
):
    first = "Ten chars.\nTen chars.\nnine ch.é\nÉlan vital!\n padded line"
    second = "\t TEN CHARS.\r\nnine ch.é\nélan vital!\npadded line\nten chars.\n"
    result = collect_by_id(
        drop_repeated_lines(make_documents_df(spark, [(9, second), (-4, first)])),
        "text",
        "n_lines",
        "n_dropped",
    )
    assert result == {
        -4: (first, 5, 0),
        9: ("nine ch.é\nélan vital!\npadded line\n", 6, 2),
    }


@pytest.mark.parametrize("sieve_words", [1 << 21, 0])
def test_matches_brute_force_regardless_of_bloom_filter_capacity(
    spark, like_a_cluster, monkeypatch, sieve_words
):
    monkeypatch.setattr(bloom, "_MAX_SIEVE_WORDS", sieve_words)
    rng = random.Random(2)

    def generate_line() -> str:
        return rng.choice(
            [
                "a very common line",
                "short",
                "",
                f" Shared Line {rng.randrange(300)}",
                f"{rng.random()}",
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 9)))
            for _ in range(300)
        ),
    ]
    texts += [
        "\n".join(f"line number {i}" for i in range(start, 30_000))
        for start in (9_000, 0)
    ]
    result_df = drop_repeated_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_by_id(result_df, "text", "n_lines", "n_dropped") == brute_force(
        texts
    )


def test_bloom_filter_false_positives_do_not_drop_unique_lines(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_HASHES_PER_WORD", 10_000)
    texts = [f"its own line {i}\nshared line {i % 7}" for i in range(200)]
    result_df = drop_repeated_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_by_id(result_df, "text", "n_lines", "n_dropped") == brute_force(
        texts
    )


def test_duplicate_filter_flags_all_duplicates_with_few_false_positives(
    spark, like_a_cluster
):
    hashes_df = spark.range(0, 30_500, numPartitions=4).selectExpr(
        "id % 30000 AS item", "xxhash64(id % 30000) AS hash"
    )
    duplicate_filter = bloom.build_duplicate_filter(hashes_df, "hash", 30_500)
    candidates = {
        row.item
        for row in bloom.filter_candidate_duplicates(
            hashes_df, "hash", duplicate_filter, 30_500
        ).collect()
    }
    assert candidates >= set(range(500))
    assert len(candidates) < 500 + 0.01 * 30_000


def test_bloom_filter_split_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(20_000).selectExpr("nullif(id, 1) AS doc_id")
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(
        docs_df, docs_df.filter("doc_id % 10 = 0")
    )
    assert (
        candidates_df.filter("doc_id % 10 = 0").count() == 2000
        and unmatched_df.filter("doc_id IS NULL").count() == 1
    )
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 3000


def test_texts_are_shuffled_once(spark, like_a_cluster):
    plan = final_plan(
        drop_repeated_lines(
            make_documents_df(spark, enumerate(["one and the same line"] * 3))
        )
    )
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_COL", plan)) == 1
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", plan)


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    line = "one and the same line"
    rows = [
        (None, line, None, None),
        (1, line),
        (1, line),
        (2, "a lesser text"),
        (2, f"{line}\nmore"),
    ]
    result_df = drop_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_by_id(result_df, "text", "n_lines", "dropped", "lines") == {
        None: (line, 1, "extra", "extra"),
        1: (line, 1, "extra", "extra"),
        2: ("more", 2, "extra", "extra"),
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []
