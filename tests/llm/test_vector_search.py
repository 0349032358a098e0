import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from runprism.llm.mtree import NO_ROW, MTree
from runprism.llm.vector_search import Forest, quantize, top_matches
from tests.llm.corpora import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")


def exact_top_k(
    vectors: np.ndarray, query: np.ndarray, k: int, own: int = NO_ROW
) -> list[int]:
    return [
        row
        for row in np.argsort(-(vectors @ query), kind="stable").tolist()
        if row != own
    ][:k]


@pytest.mark.parametrize(
    ("count", "width", "spread"),
    [(1, 3, 9), (5, 2, 9), (700, 2, 3), (900, 24, 300), (300, 4, 10**9)],
)
def test_mtree_search_matches_brute_force(count, width, spread):
    rng = np.random.default_rng(count)
    vectors = rng.integers(-spread, spread, (count, width)) // rng.integers(
        1, 5, (count, 1)
    )
    vectors[::3] = vectors[0]
    queries = np.vstack(
        [rng.integers(-spread, spread, (40, width)), np.zeros(width, int)]
    )
    rows, _, _ = MTree.build(vectors, page_size=4).search(
        queries, np.zeros(len(queries), int), k=7
    )
    for neighbors, query in zip(rows, queries, strict=True):
        assert neighbors[neighbors != NO_ROW].tolist() == exact_top_k(
            vectors, query, 7, own=0
        )


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(3)
    directions = rng.normal(size=(40, 16))
    centroids = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    vectors = centroids[rng.integers(40, size=8000)] + rng.integers(-20, 20, (8000, 16))
    rows, _, dot_product_count = MTree.build(vectors).search(
        vectors[:50], np.arange(50), k=5
    )
    assert rows.tolist() == [
        exact_top_k(vectors, vectors[query_id], 5, query_id) for query_id in range(50)
    ]
    assert dot_product_count < 0.25 * 50 * 8000


def test_multi_block_search_matches_brute_force(spark, like_a_cluster):
    embeddings = np.random.default_rng(4).normal(size=(400, 6)).astype(np.float32) / 20
    embeddings[::3] = embeddings[0]
    vectors_df = quantize(
        make_embeddings_df(spark, list(enumerate(embeddings.tolist())))
    )
    result_df = top_matches(
        vectors_df, vectors_df.filter("vec_id % 4 = 0"), k=3, block_numbers=300
    )
    quantized = np.floor(embeddings.astype(float) * 256).astype(int)
    assert sorted(map(tuple, result_df.collect())) == [
        (query_id, rank, row, int(quantized[query_id] @ quantized[row]))
        for query_id in range(0, 400, 4)
        for rank, row in enumerate(
            exact_top_k(quantized, quantized[query_id], 3, query_id), 1
        )
    ]


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
        )
    )
    result_df = top_matches(vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=5)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2e7, 0.0]),
        (2, [3.0, 1e30]),
        (3, [2.0, 0.0]),
        (4, [-1e30, 0.0]),
    ]
    vectors_df = quantize(make_embeddings_df(spark, rows))
    result_df = top_matches(vectors_df, vectors_df.filter("vec_id = 0"), k=3)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 65536 * 2 * 10**7),
        (0, 2, 2, 196608),
        (0, 3, 3, 131072),
    ]
    with pytest.raises(PySparkException, match="does not fit"):
        top_matches(vectors_df, vectors_df.filter("vec_id = 0"), k=4).collect()


def test_routing_prunes_most_trees_on_clustered_vectors(spark):
    rng = np.random.default_rng(5)
    embeddings = (
        rng.normal(size=(20, 16))[rng.integers(20, size=3000)]
        + rng.normal(0, 0.02, (3000, 16))
    ).astype("f4")
    vectors_df = quantize(
        make_embeddings_df(spark, list(enumerate(embeddings.tolist())))
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    quantized = np.floor(embeddings.astype(float) * 256).astype(int)
    result = sorted(
        map(
            tuple,
            top_matches(vectors_df, queries_df, k=5, block_numbers=1600).collect(),
        )
    )
    expected = [
        row
        for query_id in range(0, 3000, 50)
        for row in exact_top_k(quantized, quantized[query_id], 5, query_id)
    ]
    assert [vec_id for _, _, vec_id, _ in result] == expected

    forest = Forest.of(vectors_df, width=16, block_rows=100)
    first_pass_df = forest.search(
        forest.routed(
            queries_df.selectExpr("*", "double('-inf') AS floor"), is_first=True
        ),
        5,
        True,
    )
    min_scores_df = (
        first_pass_df.groupBy("query_id")
        .min("score")
        .selectExpr("query_id AS vec_id", "double(`min(score)`) AS floor")
    )
    assert (
        forest.routed(queries_df.join(min_scores_df, "vec_id"), is_first=False).count()
        < 0.2 * 60 * forest.trees.count()
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = quantize(make_embeddings_df(spark, [(0, [1.0])]))
    empty_df = quantize(make_embeddings_df(spark, []))
    assert (
        top_matches(single_df, empty_df, 5).collect()
        == top_matches(empty_df, single_df, 5).collect()
        == []
    )
    assert top_matches(single_df, single_df, 5).collect() == []
    assert top_matches(single_df, single_df, 5, exclude_own_id=False).count() == 1
