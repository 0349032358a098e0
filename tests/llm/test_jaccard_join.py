import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest

from runprism.llm.components import find_connected_components
from runprism.llm.divide_skip import BlockMember, find_similar_pairs, merge_skip
from runprism.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def similar_pairs(shingle_sets: dict, threshold: Fraction) -> set:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    pairs = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {pair for pair in pairs if pair[2] >= threshold * pair[3]}


def least_ids(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst, *_ in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            roots
            if low == high
            else {node: low if root == high else root for node, root in roots.items()}
        )
    return roots


def make_corpus_with_duplicates(seed: int) -> list[str | None]:
    """Build a shuffled corpus with several kinds of near-duplicates.

    Includes a large cluster with some outliers, a chain of cumulative edits, small clusters,
    texts sharing a passage, texts with a two-word vocabulary, and edge cases.
    """
    rng = random.Random(seed)
    base = random_words(rng, 120)
    passage = random_words(rng, 40)
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 6]))
        for _ in range(110)
    ]
    texts += accumulate(
        range(25),
        lambda words, _: apply_random_edits(rng, words, 1),
        initial=random_words(rng, 90),
    )
    for original in (random_words(rng, rng.randint(12, 200)) for _ in range(20)):
        texts += [original, apply_random_edits(rng, original, rng.randint(1, 4))]
        texts.append(original[: len(original) * rng.randint(80, 95) // 100])
    texts += [passage + random_words(rng, rng.randint(0, 12)) for _ in range(30)]
    texts += [random_words(rng, rng.randint(1, 60), vocabulary=2) for _ in range(50)]
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("page", [1, 7, 128])
@pytest.mark.parametrize("needed", range(1, 15, 2))
def test_merge_skip_finds_values_meeting_weight_threshold(needed, page):
    rng = random.Random(needed)
    posting_lists = [
        (sorted(rng.sample(range(60), rng.randint(1, 50))), rng.randint(1, 3))
        for _ in range(8)
    ]
    candidate_mask = bytearray(rng.random() < 0.8 for _ in range(60))
    end_offsets = accumulate(len(values) for values, _ in posting_lists)
    spans = [
        [end - len(values), end, weight]
        for (values, weight), end in zip(posting_lists, end_offsets, strict=True)
    ]
    pages = merge_skip(
        np.concatenate([values for values, _ in posting_lists]),
        spans,
        needed,
        candidate_mask,
        page,
    )
    actual = [
        (value, n)
        for values, sums in pages
        for value, n in zip(values, sums, strict=True)
        if candidate_mask[value]
    ]
    weights = Counter(
        value for values, weight in posting_lists for value in values * weight
    )
    assert actual == sorted(
        (value, n)
        for value, n in weights.items()
        if n >= needed and candidate_mask[value]
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(text) for text in ("0.1", "0.5", "0.85", "1")]
)
def test_find_similar_pairs_returns_all_edges_or_spanning_forest(threshold):
    rng = random.Random(13)
    shingle_sets = {
        doc_id: frozenset(rng.sample(range(24), rng.randint(1, 24)))
        for doc_id in range(150)
    }
    members = [
        BlockMember(doc_id, np.array(sorted(shingles)), len(shingles), doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]
    all_edges, spanning_edges = (
        [
            (*sorted((left.doc_id, right.doc_id)), overlap)
            for left, right, overlap in find_similar_pairs(
                members, threshold, spanning_only
            )
        ]
        for spanning_only in (False, True)
    )
    assert sorted(all_edges) == sorted(
        pair[:3] for pair in similar_pairs(shingle_sets, threshold)
    )
    assert least_ids(shingle_sets, spanning_edges) == least_ids(shingle_sets, all_edges)
    assert len(spanning_edges) == len(shingle_sets) - len(
        set(least_ids(shingle_sets, all_edges).values())
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(4, "0.85", 8000), (5, "0.8", 1 << 19), (2, "0.5", 20_000)],
)
def test_matches_brute_force_regardless_of_bucket_splits(
    spark, like_a_cluster, width, threshold, block
):
    texts = make_corpus_with_duplicates(width)
    shingle_sets = {
        doc_id: get_shingles(text, width) for doc_id, text in enumerate(texts)
    }
    edges = similar_pairs(shingle_sets, Fraction(threshold))
    join = JaccardJoin.of(
        make_documents_df(spark, enumerate(texts)),
        width,
        float(threshold),
        block,
        shard_postings=3000,
    )
    expected = {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in least_ids(shingle_sets, edges).items()
    }
    assert collect_by_id(join.components(), "n_shingles", "component_id") == expected
    canonical_ids = set(
        {
            shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
        }.values()
    )
    assert sorted(map(tuple, join.pairs().collect())) == sorted(
        edge for edge in edges if canonical_ids >= set(edge[:2])
    )


def test_matches_brute_force_when_frequent_shingles_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr("runprism.llm.shingles._MAX_FREQUENT", 30)
    texts = make_corpus_with_duplicates(6)
    shingle_sets = {doc_id: get_shingles(text, 4) for doc_id, text in enumerate(texts)}
    components_df = JaccardJoin.of(
        make_documents_df(spark, enumerate(texts)), 4, 0.85
    ).components()
    assert collect_by_id(components_df, "component_id") == least_ids(
        shingle_sets, similar_pairs(shingle_sets, Fraction("0.85"))
    )


def test_matches_brute_force_on_templated_documents(spark):
    rng = random.Random(17)
    template = random_words(rng, 300)
    texts = [
        " ".join(
            f"{word}-{rng.randrange(3)}" if i % 15 == 7 else word
            for i, word in enumerate(template)
        )
        for _ in range(600)
    ]
    shingle_sets = {
        doc_id: frozenset(map(hash, get_shingles(text, 4)))
        for doc_id, text in enumerate(texts)
    }
    edges = similar_pairs(shingle_sets, Fraction("0.85"))
    components_df = JaccardJoin.of(
        make_documents_df(spark, enumerate(texts)), 4, 0.85
    ).components()
    assert len(edges) > 100 and collect_by_id(
        components_df, "component_id"
    ) == least_ids(shingle_sets, edges)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(14)
    words = random_words(rng, 103)
    long_doc = random_words(rng, 200_000)
    texts = [
        words,
        words[:88],
        words[16:],
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        long_doc[:160_000] + random_words(rng, 40_000),
    ]
    components_df = JaccardJoin.of(
        make_documents_df(spark, enumerate(map(" ".join, texts))), 4, 0.85
    ).components()
    assert collect_by_id(components_df, "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 3,
        5: 5,
    }


def test_connected_components_of_long_chain_and_large_star_graph(spark, like_a_cluster):
    chain = random.Random(15).sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((node, 9000) for node in range(1000, 3000)),
        (5000, 5000),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(5)
    )
    expected = dict.fromkeys(range(-499, 500), -500) | dict.fromkeys(
        [*range(1001, 3000), 9000], 1000
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_deduplicates_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (3, "same words"),
        (3, "same words"),
        (4, "Same  Words"),
        (None, "same words", None, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, [*rows, (5, ""), (6, None)]))
    )
    assert collect_by_id(deduplicated_df, "component", "root") == dict.fromkeys(
        [3, None, 5, 6], ("extra", "extra")
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin.of(make_documents_df(spark, []))
    assert join.components().collect() == join.pairs().collect() == []
