"""An M-tree over one block of integer vectors, for exact maximum inner product search.

The inner product is not a metric, so each vector is augmented with a component that raises its norm to the maximum
norm, and queries are padded with 0. A higher inner product then always means a smaller Euclidean distance.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

NO_ROW = -1
_NO_SCORE = -np.iinfo(np.int64).max
# Widen distance bounds by this fraction of the vector norms so that floating-point error never prunes a match.
TOLERANCE = 1e-6


class Matches(NamedTuple):
    """Top rows and scores per query, best first and padded with NO_ROW, and the number of inner products computed."""

    rows: np.ndarray
    scores: np.ndarray
    products: int


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_lengths(points - point))


def _order_by_locality(
    points: np.ndarray, rows: np.ndarray, page_size: int
) -> np.ndarray:
    """Order `rows` so that each page, and each run of pages under one node, holds nearby points."""
    if len(rows) <= page_size:
        return rows
    subset = points[rows]
    pivot_distances = _distances(subset, subset[_distances(subset, subset[0]).argmax()])
    rows = rows[
        np.argsort(
            pivot_distances - _distances(subset, subset[pivot_distances.argmax()]),
            kind="stable",
        )
    ]
    middle = page_size << (((len(rows) - 1) // page_size).bit_length() - 1)
    return np.concatenate(
        [
            _order_by_locality(points, half, page_size)
            for half in (rows[:middle], rows[middle:])
        ]
    )


@dataclass(frozen=True)
class MTree:
    """An array-backed M-tree. Each node (page) is a row in the last four arrays, and the root is the last row.

    Each entry stores a vector's row index and its distance to the page's routing vector. Entries in internal
    nodes also reference a child page, whose vectors all lie within the entry's covering radius.
    """

    vectors: np.ndarray
    longest_squared: float
    entry_row: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, page_size: int = 32) -> "MTree":
        """Bulk-load the tree bottom-up. It stays balanced regardless of duplicate vectors."""
        squared_norms = squared_lengths(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        order = _order_by_locality(points, np.arange(len(points)), page_size)
        pages = []

        def add_page(entries: np.ndarray, parent_distances: np.ndarray) -> None:
            page = np.full((page_size, 4), float(NO_ROW))
            page[: len(entries)] = np.column_stack([entries, parent_distances])
            pages.append(page)

        level = np.column_stack(
            [order, np.full(len(order), NO_ROW), np.zeros(len(order))]
        )
        subtree_size = page_size
        while len(level) > page_size:
            parent_entries = []
            for index, start in enumerate(range(0, len(level), page_size)):
                entries, subtree_rows = (
                    level[start : start + page_size],
                    order[index * subtree_size : (index + 1) * subtree_size],
                )
                routing_row = subtree_rows[
                    _distances(
                        points[subtree_rows], points[subtree_rows].mean(axis=0)
                    ).argmin()
                ]
                parent_entries.append(
                    (
                        routing_row,
                        len(pages),
                        _distances(points[subtree_rows], points[routing_row]).max(),
                    )
                )
                add_page(
                    entries,
                    _distances(points[entries[:, 0].astype(int)], points[routing_row]),
                )
            level = np.array(parent_entries)
            subtree_size = subtree_size * page_size
        add_page(level, np.zeros(len(level)))
        entry_row, child, radius, parent_distance = np.moveaxis(pages, 2, 0).copy()
        vectors = (
            vectors.astype(np.int64)
            if squared_norms.max() < float(_NO_SCORE) ** 2
            else vectors
        )
        return cls(
            vectors,
            squared_norms.max(),
            entry_row.astype(int),
            child.astype(int),
            radius,
            parent_distance,
        )

    def search(
        self,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
        min_scores: ArrayLike = -np.inf,
    ) -> Matches:
        """Return each query's top `k` rows by inner product. Rows scoring below `min_scores` may be pruned.

        Each query runs a best-first search on its own frontier until no page can contain a better row. Queries
        advance in lockstep only so that NumPy can vectorize the work. Ties go to the lower row index.
        """
        offset = squared_lengths(queries) + self.longest_squared

        def score_to_distance(query: np.ndarray, score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(offset[query] - 2.0 * score, 0))

        best_rows = np.full((len(queries), k), NO_ROW)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        search_radius = np.minimum(
            score_to_distance(np.arange(len(queries)), min_scores)
            + TOLERANCE * np.sqrt(offset),
            np.finfo(float).max,
        )
        frontier = np.full((len(queries), len(self.child)), np.inf)
        frontier[:, -1] = 0
        routing_distance = np.zeros_like(frontier)
        active, n_products = np.arange(len(queries)), 0
        while len(active):
            node = frontier[active].argmin(axis=1)
            in_range = frontier[active, node] <= search_radius[active]
            active, node = active[in_range], node[in_range]
            frontier[active, node] = np.inf

            # Prune entries with the triangle inequality, using only stored distances.
            lower_bound = (
                np.abs(
                    routing_distance[active, node, None] - self.parent_distance[node]
                )
                - self.radius[node]
            )
            active_index, slot = np.nonzero(
                (self.entry_row[node] != NO_ROW)
                & (lower_bound <= search_radius[active, None])
            )
            query, entry = active[active_index], (node[active_index], slot)
            row = self.entry_row[entry]
            child = self.child[entry]
            score = np.einsum(
                "ij,ij->i", queries.take(query, axis=0), self.vectors.take(row, axis=0)
            )
            n_products += len(score)

            is_internal = child != NO_ROW
            routing_distance[query[is_internal], child[is_internal]] = distance = (
                score_to_distance(query[is_internal], score[is_internal])
            )
            frontier[query[is_internal], child[is_internal]] = (
                distance - self.radius[entry][is_internal]
            )

            is_match = (
                ~is_internal
                & (score >= best_scores[query, -1])
                & (row != excluded_rows[query])
            )
            updated_queries = _merge_top_matches(
                best_rows, best_scores, query[is_match], row[is_match], score[is_match]
            )
            filled_queries = updated_queries[best_rows[updated_queries, -1] != NO_ROW]
            search_radius[filled_queries] = score_to_distance(
                filled_queries, best_scores[filled_queries, -1]
            ) + TOLERANCE * np.sqrt(offset[filled_queries])
        return Matches(best_rows, best_scores, n_products)


def _merge_top_matches(
    best_rows: np.ndarray,
    best_scores: np.ndarray,
    query: np.ndarray,
    row: np.ndarray,
    score: np.ndarray,
) -> np.ndarray:
    """Merge new matches into each query's top k in place, and return the indices of queries with new matches."""
    updated_queries = np.unique(query)
    k = best_rows.shape[1]
    query = np.concatenate([np.repeat(updated_queries, k), query])
    row = np.append(best_rows[updated_queries], row)
    score = np.append(best_scores[updated_queries], score)
    order = np.lexsort((row, -score, query))
    top_indices = order[
        np.searchsorted(query[order], updated_queries)[:, None] + np.arange(k)
    ]
    best_rows[updated_queries], best_scores[updated_queries] = (
        row[top_indices],
        score[top_indices],
    )
    return updated_queries
