"""Exact top-k inner product search over M-trees that are built once and pruned by score bounds.

Vectors are partitioned into cells by nearest pivot. Like an M-tree routing entry, a cell has a covering radius that
bounds the scores within it. Each cell is split into one or more trees, depending on its size. A query first searches
one tree of its most promising cell, and then only the cells whose upper bound reaches the k-th score found there.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, xxhash64

from runprism.functions.columns import literals, named_exprs, with_columns
from runprism.llm.frames import settle
from runprism.llm.mtree import NO_ROW, TOLERANCE, MTree, squared_lengths
from runprism.llm.ragged import to_list_array, lengths_to_bounds
from runprism.operators.ranking import top_rows

_QUERIES_PER_BATCH = 128
_ROWS_PER_BATCH = 1024
_MAX_GROUPS_PER_TASK = 64
# Limits on the pivot sample: total vector components, and vectors per pivot. Pivots do not affect the results.
_SAMPLE_NUMBERS, _SAMPLE_PER_PIVOT = 1 << 21, 16
_PIVOTS_PER_TREE = 2
_MAX_PIVOTS = 2048
_PIVOT_PASSES = 4
# An inner product cannot overflow a bigint if the product of the two norms is below this.
_MAX_SAFE_PRODUCT = 9e18
_BIGINT = np.iinfo(np.int64)
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint, overflow bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x) as a double, returning `vec_id` and `vector`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are dropped.
    """
    scaled = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> {scale:d} * double(x)) AS v",
    )
    valid = scaled.filter(
        "vec_id IS NOT NULL AND forall(v, x -> abs(x) < double('inf'))"
    )
    return valid.groupBy("vec_id").agg(
        expr("min(transform(v, x -> rint(x) - int(rint(x) > x))) AS vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [
            (squared_lengths(pivots) - 2 * chunk @ pivots.T).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _select_pivots(vectors: DataFrame, width: int, n_trees: int) -> np.ndarray:
    """Select pivots from a sample by farthest-first traversal, then refine them with k-means iterations."""
    size = max(
        min(
            min(n_trees * _PIVOTS_PER_TREE, _MAX_PIVOTS) * _SAMPLE_PER_PIVOT,
            _SAMPLE_NUMBERS // width,
        ),
        1,
    )
    sample = _to_matrix(
        vectors.orderBy(xxhash64("vec_id")).limit(size).toArrow()["vector"], width
    )
    pivots = np.empty((math.ceil(len(sample) / _SAMPLE_PER_PIVOT), width))
    min_sq_dist = np.full(len(sample), np.inf)
    for pivot in pivots:
        pivot[:] = sample[min_sq_dist.argmax()]
        min_sq_dist = np.minimum(min_sq_dist, squared_lengths(sample - pivot))
    for _ in range(_PIVOT_PASSES):
        cells = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


class _Cells(NamedTuple):
    """Per-cell metadata: pivot, covering radius, maximum vector norm and number of trees."""

    pivots: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    trees: np.ndarray

    def route(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's most promising cell, and a mask of the cells whose upper bound reaches its threshold."""
        norms = np.sqrt(squared_lengths(queries))[:, None]
        pivot_scores = queries @ self.pivots.T
        upper_bounds = np.minimum(
            pivot_scores + norms * self.radius, norms * self.longest
        )
        is_candidate = (
            upper_bounds + TOLERANCE * norms * (self.radius + self.longest)
            >= thresholds[:, None]
        )
        return np.where(self.trees > 0, pivot_scores, -np.inf).argmax(
            axis=1
        ), is_candidate & (self.trees > 0)


def _build_tree(block: pa.Table, width: int) -> pa.Table:
    block = block.sort_by("vec_id")
    serialized = pickle.dumps(
        (
            block["vec_id"].to_numpy(),
            vars(MTree.build(_to_matrix(block["vector"], width))),
        )
    )
    return block.select(["cell", "tree"])[:1].append_column("packed", [[serialized]])


def _search_with_exact_integers(
    vectors: np.ndarray, query: np.ndarray, excluded: int, k: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the top-k (row, clipped score, overflow sign), using Python integers for products that may overflow."""
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = to_python_int(vectors) @ to_python_int(query)
    for row in sorted(
        set(range(len(scores))) - {excluded}, key=lambda row: (-scores[row], row)
    )[:k]:
        clipped = min(max(scores[row], _BIGINT.min), _BIGINT.max)
        yield row, clipped, (scores[row] > clipped) - (scores[row] < clipped)


def _search_tree(
    tree_table: pa.Table, query_table: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(tree_table):
        ids, fields = pickle.loads(tree_table["packed"][0].as_py())
        tree = MTree(**fields)
        for start in range(0, len(query_table), _QUERIES_PER_BATCH):
            batch = query_table.slice(start, _QUERIES_PER_BATCH)
            query_ids = batch["vec_id"].to_numpy()
            thresholds = batch["floor"].to_numpy()
            queries = _to_matrix(batch["vector"], tree.vectors.shape[1])
            self_rows = np.searchsorted(ids, query_ids)
            excluded = np.where(
                (ids.take(self_rows, mode="clip") == query_ids) & exclude_own_id,
                self_rows,
                NO_ROW,
            )
            is_safe = (squared_lengths(queries) + 1) * (
                tree.longest_squared + 1
            ) < _MAX_SAFE_PRODUCT**2
            rows, scores, _ = tree.search(
                queries[is_safe].astype(np.int64),
                excluded[is_safe],
                k,
                thresholds[is_safe],
            )
            query, rank = np.nonzero(rows != NO_ROW)
            matches.append(
                [
                    query_ids[is_safe][query],
                    ids[rows[query, rank]],
                    scores[query, rank],
                    0 * query,
                ]
            )
            for query in np.flatnonzero(~is_safe):
                for row, *score in _search_with_exact_integers(
                    tree.vectors, queries[query], excluded[query], k
                ):
                    matches.append(
                        np.array([query_ids[query], ids[row], *score], np.int64)[
                            :, None
                        ]
                    )
    return pa.table(
        list(np.concatenate(matches, axis=1)),
        ["query_id", "vec_id", "score", "overflow"],
    )


@dataclass(frozen=True)
class Forest:
    """Index of all vectors: the serialized `trees`, and the small `cells` metadata sent to every task."""

    cells: _Cells
    trees: DataFrame
    block_rows: int

    @classmethod
    def of(cls, vectors: DataFrame, width: int, block_rows: int) -> "Forest":
        """Build the index. Each cell is hash-partitioned by id, so duplicate vectors spread across its trees."""
        pivots = _select_pivots(vectors, width, math.ceil(vectors.count() / block_rows))

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = _find_nearest_pivots(
                    points := _to_matrix(batch["vector"], width), pivots
                )
                dists = [
                    np.sqrt(squared_lengths(points - origin))
                    for origin in (pivots[cells], 0)
                ]
                yield pa.record_batch(
                    [*batch.columns, cells, *dists],
                    ["vec_id", "vector", "cell", "apart", "length"],
                )

        schema = "vec_id bigint, vector array<double>, cell bigint, apart double, length double"
        assigned = settle(
            vectors.select("vec_id", "vector").mapInArrow(assign_cells, schema)
        )
        aggs = {
            "radius": "max(apart)",
            "longest": "max(length)",
            "trees": f"ceil(count(*) / {block_rows:d})",
        }
        stats = assigned.groupBy("cell").agg(*named_exprs(**aggs)).toArrow()
        columns = np.zeros((len(aggs), len(pivots)))
        columns[:, stats["cell"].to_numpy()] = [stats[name].to_numpy() for name in aggs]

        n_trees = columns[-1].astype(int).tolist()
        bucketed = with_columns(
            assigned,
            tree=f"pmod(xxhash64(vec_id), array({literals(n_trees)})[int(cell)])",
        )
        blocks = _repartition_and_group(
            bucketed.select("cell", "tree", "vec_id", "vector"),
            ["cell", "tree"],
            sum(n_trees),
        )
        trees = blocks.applyInArrow(
            lambda block: _build_tree(block, width),
            "cell bigint, tree bigint, packed binary",
        )
        return cls(_Cells(pivots, *columns), settle(trees), block_rows)

    def routed(self, queries: DataFrame, is_first: bool) -> DataFrame:
        """Return one row per query and tree to search.

        If `is_first`, route each query to its initial tree; otherwise to all other trees that may reach its `floor`.
        """
        cells = self.cells

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                chunk
                for source in batches
                for chunk in pa.table(source).to_batches(_ROWS_PER_BATCH)
            ):
                best_cells, is_candidate = cells.route(
                    _to_matrix(batch["vector"], cells.pivots.shape[1]),
                    batch["floor"].to_numpy(),
                )
                is_best_cell = best_cells[:, None] == np.arange(len(cells.pivots))
                is_target = is_best_cell if is_first else is_candidate
                _, cell = np.nonzero(is_target)
                fields = [
                    cell,
                    cells.trees[cell].astype(np.int64),
                    is_best_cell[is_target],
                ]
                targets = pa.StructArray.from_arrays(
                    fields, ["cell", "trees", "is_home"]
                )
                yield batch.append_column(
                    "targets",
                    to_list_array(targets, lengths_to_bounds(is_target.sum(axis=1))),
                )

        targets_schema = (
            "targets array<struct<cell: bigint, trees: bigint, is_home: boolean>>"
        )
        first_tree = "pmod(xxhash64(vec_id), trees)"
        return (
            queries.select("vec_id", "vector", "floor")
            .mapInArrow(
                route,
                f"vec_id bigint, vector array<double>, floor double, {targets_schema}",
            )
            .selectExpr("* EXCEPT (targets)", "inline(targets)")
            .selectExpr(
                "*",
                f"{first_tree if is_first else 'explode(sequence(0, trees - 1))'} AS tree",
            )
            .filter(f"(is_home AND tree = {first_tree}) = {is_first}")
        )

    def search(self, routed: DataFrame, k: int, exclude_own_id: bool) -> DataFrame:
        """Return each tree's top-k matches for its `routed` queries. A task holds one tree and one query block."""
        loads = settle(
            routed.groupBy("cell", "tree").agg(
                *named_exprs(blocks=f"ceil(count(*) / {self.block_rows:d})")
            )
        )
        keys = ["cell", "tree", "block"]
        n_groups = loads.selectExpr("coalesce(sum(blocks), 0)").first()[0]
        salted_queries = with_columns(
            routed.join(loads, keys[:2]), block="pmod(xxhash64(vec_id, cell), blocks)"
        )
        tree_replicas = self.trees.join(loads, keys[:2]).selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )
        sides = tree_replicas.select(*keys, "packed"), salted_queries.select(
            *keys, "vec_id", "vector", "floor"
        )
        tree_groups, query_groups = (
            _repartition_and_group(side, keys, n_groups) for side in sides
        )
        cogrouped = tree_groups.cogroup(query_groups)
        return cogrouped.applyInArrow(
            lambda tree, block: _search_tree(tree, block, k, exclude_own_id),
            _MATCH_SCHEMA,
        )


def _repartition_and_group(
    df: DataFrame, keys: list[str], n_groups: int
) -> GroupedData:
    """Group by `keys` with an explicit partition count, so Spark does not coalesce small but compute-heavy groups."""
    default_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min(n_groups, default_count), n_groups // _MAX_GROUPS_PER_TASK, 1), *keys
    ).groupBy(*keys)


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_numbers: int = 1 << 19,
) -> DataFrame:
    """Return up to `k` matches per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must come from `quantize`, and other columns are dropped. Ties are broken by the smaller `vec_id`,
    shorter vectors are zero-padded, and the result is empty if either input is. Vectors of any magnitude are allowed;
    an error is raised only if a returned score overflows a bigint. Each tree holds about `block_numbers` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = (
        settle(df.select("vec_id", "vector")) for df in (vectors, queries)
    )
    widths = [
        df.selectExpr("max(size(vector))").first()[0] for df in (vectors, queries)
    ]
    matches = vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    if None not in widths:
        width = max(*widths, 1)
        forest = Forest.of(vectors, width, max(block_numbers // width, 1))
        first_pass = forest.routed(
            with_columns(queries, floor="double('-inf')"), is_first=True
        )
        matches = settle(forest.search(first_pass, k, exclude_own_id))
        threshold_exprs = named_exprs(
            floor=f"IF(count_if(overflow >= 0) = {k:d}, double(min(score)), NULL)"
        )
        thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(
            *threshold_exprs
        )
        bounded = with_columns(
            queries.join(thresholds, "vec_id", "left"),
            floor="coalesce(floor, double('-inf'))",
        )
        matches = matches.union(
            forest.search(forest.routed(bounded, is_first=False), k, exclude_own_id)
        )
    score = "IF(overflow = 0, score, raise_error(concat('a score of query ', query_id, ' does not fit a bigint')))"
    top_k = top_rows(matches, ["query_id"], "overflow DESC, score DESC, vec_id", k)
    return top_k.select(
        "query_id",
        *named_exprs(rank="int(row_no)"),
        "vec_id",
        *named_exprs(score=score),
    )
