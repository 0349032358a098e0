"""Tests for benchmark decontamination. All documents and benchmark items are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import count

import numpy as np
import pytest

from runprism.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    find_leaked_items,
)
from runprism.llm.tables import SCHEMAS
from runprism.llm.wu_manber import Patterns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.sessions import plan_text

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_normalized_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def brute_force(text, items, window):
    words = split_normalized_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = split_normalized_words(item)
        width = min(window, len(item_words))
        ngrams = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    starts, ends = (
        sorted(pos for pos in matched_positions if pos + step not in matched_positions)
        for step in (-1, 1)
    )
    spans = [(start, end + 1) for start, end in zip(starts, ends, strict=True)]
    return (
        len(words),
        len(matched_positions),
        spans,
        sorted(map(str, item_ids - {None})),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, SCHEMAS["benchmark"]).coalesce(2)


def collect_contamination(df):
    rows = collect_by_id(df, "n_words", "n_hit", "spans", "item_ids")
    return {
        doc_id: (*row[:2], list(map(tuple, row[2])), row[3])
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize(
    ("alphabet", "width"), [(2, 1), (2, 10), (3, 2), (5, 4), (50, 3), (2, 300)]
)
def test_search_finds_every_occurrence(alphabet, width):
    rng = np.random.default_rng(width)
    words, text = (
        rng.integers(alphabet, size=size, dtype=np.uint32) for size in (400, 3000)
    )
    text[120:520] = words
    starts = rng.choice(len(words) - width + 1, 25, replace=False)
    windows = np.lib.stride_tricks.sliding_window_view(text, width)
    expected = {
        (pos, start)
        for start in starts
        for pos in np.flatnonzero((windows == words[start:][:width]).all(axis=1))
    }
    positions, patterns = Patterns.of(words, starts, width).search(text)
    assert sorted(zip(positions, patterns, strict=True)) == sorted(expected)


def test_search_skips_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    words, text = (
        rng.integers(5000, size=size, dtype=np.uint32) for size in (20_000, 100_000)
    )
    candidates, num_probes = Patterns.of(words, np.arange(len(words) - 9), 10).halts(
        text
    )
    assert num_probes < len(text) / 6
    assert len(candidates) < len(text) / 50


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, 1 << 20), (4, 900)])
def test_find_contamination_matches_brute_force(
    spark, like_a_cluster, window, shard_bytes
):
    rng = random.Random(window)
    shared_prefix = "Choose the one best answer to the question below from these four"
    items = [
        (item_id, " ".join(random_words(rng, rng.randint(1, 30), 300)))
        for item_id in range(8, 30)
    ]
    items += [(item_id, f"{shared_prefix} {item_id}") for item_id in (2, 100, 11)]
    items += [
        (None, "no id"),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "ÄRGER über_all"),
        (6, "東京 🙂"),
        *items[:3],
    ]

    def make_fragment():
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, rng.randrange(len(words) + 1)])
        excerpt = rng.choice([" ", ", ", "\n-"]).join(
            words[start : start + rng.randint(3, 30)]
        )
        return rng.choice(
            [excerpt, excerpt.upper(), " ".join(random_words(rng, 20, 300))]
        )

    prefix_chunks = [
        " ".join(shared_prefix.split()[:3]),
        " ".join(shared_prefix.split()[3:6]),
        " ".join(shared_prefix.split()[6:9]),
    ]
    texts = [*EDGE_CASE_TEXTS, *prefix_chunks, "ärger über all"]
    texts += [
        " ".join(make_fragment() for _ in range(index % 5)) for index in range(90)
    ]
    texts += [" ".join(make_fragment() for _ in range(2000)), "no id " * 500]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(texts), (20, texts[20]), (None, shared_prefix)]
        )
    )
    expected = {
        doc_id: brute_force(text, items, window)
        for doc_id, text in [*enumerate(texts), (None, shared_prefix)]
    }
    assert (
        collect_contamination(
            find_contamination(
                docs, make_benchmark_df(spark, items), window, shard_bytes
            )
        )
        == expected
    )


def test_drops_contaminated_documents_including_duplicates(spark):
    rows = [
        (1, "a secret answer"),
        (1, "a secret answer"),
        (1, "clean"),
        (None, "Secret, answer!"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (2, "secret answer " + "filler " * 98)])
    )
    findings = find_contamination(
        docs, make_benchmark_df(spark, [(1, "secret answer")])
    )
    clean_df = drop_contaminated(docs, findings)
    assert clean_df.columns == docs.columns
    assert sorted(
        map(tuple, clean_df.select("doc_id", "text").collect()), key=repr
    ) == [(1, "clean"), (None, None)]
    assert drop_contaminated(docs, findings, max_share=0.02).count() == 3
    assert "text:string" not in plan_text(findings)


def remove_word_spans(text, spans, margin):
    removed_positions = {
        pos for start, end in spans for pos in range(start - margin, end + margin)
    }
    word_positions = count()
    word_char = r"[0-9A-Za-z\x80-\U0010FFFF]"
    return text and re.sub(
        rf"{word_char}+(?:(?!{word_char})[\s\S])*",
        lambda match: match[0] * (next(word_positions) not in removed_positions),
        text,
    )


def test_removes_contaminated_spans_and_counts_leaked_items(spark, like_a_cluster):
    rng = random.Random(5)
    items = [
        (1, "secret answer"),
        (2, "東京 🙂 x y"),
        (2, "zz"),
        (3, "never"),
        (None, "no id"),
    ]
    words = ["Secret", "answer", "東京", "🙂", "x", "y", "zz", "no", "id", "ok"]
    separators = [" ", ", ", "\n\n", "_", "\x00["]
    texts = [
        "".join(rng.choice(separators) + rng.choice(words) for _ in range(length))
        for length in [*range(60), 20_000]
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        *[(None, "zz"), (900, "(A secret, ANSWER!) Stays.")] * 2,
        (900, "ok"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS pieces", "1 AS span", "1 AS low"
    )
    findings = find_contamination(docs, make_benchmark_df(spark, items), window=3)
    expected_findings = {row: brute_force(row[1], items, 3) for row in rows}
    for margin in (2, 0):
        clean_df = remove_contaminated_spans(docs, findings, margin)
        row_counts = Counter(map(tuple, clean_df.select("doc_id", "text").collect()))
        assert row_counts == Counter(
            (row[0], remove_word_spans(row[1], expected_findings[row][2], margin))
            for row in rows
        )
    assert row_counts[900, "(A Stays."] == 2 and clean_df.columns == docs.columns
    assert remove_contaminated_spans(docs.limit(0), findings.limit(0)).collect() == []

    doc_ids_by_item = {
        item_id: [
            row[0] for row, result in expected_findings.items() if item_id in result[3]
        ]
        for item_id in "123"
    }
    assert sorted(
        map(
            tuple,
            find_leaked_items(make_benchmark_df(spark, items), findings).collect(),
        )
    ) == [
        (item_id, len(doc_ids), min(set(doc_ids) - {None}, default=None))
        for item_id, doc_ids in doc_ids_by_item.items()
    ]


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    items = make_benchmark_df(spark, [(1, "some words")])
    assert find_contamination(docs.limit(0), items).collect() == []
    for empty_benchmark in (items.limit(0), make_benchmark_df(spark, [(1, "...")])):
        assert collect_contamination(find_contamination(docs, empty_benchmark)) == {
            1: (2, 0, [], [])
        }
