"""Distributed connected components for graphs that may not fit on one machine and may have a giant component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from runprism.llm.batches import coalesce_batches
from runprism.llm.frames import settle
from runprism.operators.joins import skew_safe_join

_EDGE_SCHEMA = "node bigint, root bigint"
_EDGES_PER_BATCH = 1 << 20


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Rewrite edges so that each non-root node points directly to the minimum node id in its component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(ids))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return np.array([ids, ids[parent]])[:, ids != ids[parent]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded batches. The last node's edge is carried over, as that node may span batches."""
    carryover = np.empty((2, 0), np.int64)
    for batch in coalesce_batches(batches, _EDGES_PER_BATCH):
        edges = np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
        star_edges = _to_star_edges(np.concatenate([carryover, edges], axis=1))
        is_last_node = star_edges[0] == edges[0, -1]
        carryover = star_edges[:, is_last_node]
        yield pa.record_batch(list(star_edges[:, ~is_last_node]), ["node", "root"])
    yield pa.record_batch(list(carryover), ["node", "root"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node points to a single root and every root points only to itself."""
    assignments = edges.selectExpr(
        "inline(array(struct(node, root), struct(root AS node, root)))"
    )
    return (
        assignments.groupBy("node")
        .agg(expr("min(root) < max(root) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum id in its connected component.

    `input_edges` has two id columns. Each iteration redirects every edge to its root's root (pointer jumping),
    then contracts edges within each partition, halving long chains. To avoid skew, edges are never partitioned
    by root, except in a join that Spark can split.
    """
    edges = settle(
        input_edges.toDF("node", "root").mapInArrow(_contract_edges, _EDGE_SCHEMA)
    )
    while not _is_star_forest(edges):
        parents = edges.groupBy(col("node").alias("via")).agg(
            F.min("root").alias("further")
        )
        joined = skew_safe_join(
            edges.withColumnRenamed("root", "via"), parents, ["via"], "left"
        )
        by_node = joined.selectExpr(
            "node", "coalesce(further, via) AS root"
        ).repartition("node")
        edges = settle(
            by_node.sortWithinPartitions("node", "root").mapInArrow(
                _contract_edges, _EDGE_SCHEMA
            )
        )
    return edges.distinct()
