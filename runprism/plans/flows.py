"""Graph traversals over a single plan. They run as UDFs because Spark SQL has no hash table within a row."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from runprism.workers import pickle_module_by_value

_JOIN_SIDE_TYPE = pa.struct(
    dict.fromkeys(["child_id", "input_rows", "input_bytes"], pa.int64())
)
_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(
        ["segment_id", "node_count", "native_nodes", "boundary_edges"], pa.int64()
    )
)


def _apply_per_plan(
    traverse: Callable, return_type: pa.DataType, array_exprs: Sequence[str]
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def traverse_plans(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(traverse, *(column.to_pylist() for column in columns)), return_type
        )

    return traverse_plans(*map(expr, array_exprs))


def _parents_and_children(
    node_ids: Sequence[int],
    from_ids: Sequence[int] | None,
    to_ids: Sequence[int] | None,
) -> tuple[Mapping[int, set[int]], Mapping[int, set[int]]]:
    """Build the parent and child adjacency sets, ignoring duplicate edges and edges to unknown nodes."""
    known_ids = set(node_ids)
    parents = defaultdict(set)
    children = defaultdict(set)
    for child, parent in zip(from_ids or (), to_ids or (), strict=True):
        if child in known_ids and parent in known_ids:
            parents[child].add(parent)
            children[parent].add(child)
    return parents, children


def _propagate_nearest_amounts(
    amounts: Mapping[int, int | None], parents: Mapping[int, set[int]]
) -> dict[int, int]:
    """Map each node to its own amount or its nearest descendant's non-null amount, breaking ties by lowest ID.

    Amounts propagate upwards by breadth-first search, seeded in ID order, so each edge is visited once.
    """
    nearest_amounts = {
        node: amounts[node] for node in sorted(amounts) if amounts[node] is not None
    }
    queue = list(nearest_amounts)
    for node in queue:
        for parent in parents[node]:
            if parent not in nearest_amounts:
                nearest_amounts[parent] = nearest_amounts[node]
                queue.append(parent)
    return nearest_amounts


def _find_join_sides(
    join_ids: Sequence[int],
    node_ids: Sequence[int],
    from_ids: Sequence[int],
    to_ids: Sequence[int],
    *amounts: Sequence
) -> list[list[tuple]]:
    parents, children = _parents_and_children(node_ids, from_ids, to_ids)
    metrics = [
        _propagate_nearest_amounts(dict(zip(node_ids, values, strict=True)), parents)
        for values in amounts
    ]
    return [
        [
            (child, *(metric.get(child) for metric in metrics))
            for child in sorted(children[join])
        ]
        for join in join_ids
    ]


def join_sides_column(*array_exprs: str) -> Column:
    """Build a column listing each join's children in ID order, with their row and byte counts.

    A missing count is taken from the nearest descendant that reports it. The arguments are per-plan arrays:
    join IDs, node IDs, edge source IDs, edge target IDs, node row counts and node byte counts.
    """
    return _apply_per_plan(
        _find_join_sides, pa.list_(pa.list_(_JOIN_SIDE_TYPE)), array_exprs
    )


def _find_native_segments(
    native_ids: Sequence[int], passing_ids: Sequence[int], *plan: Sequence[int]
) -> list[tuple]:
    parents, children = _parents_and_children(*plan)
    native_nodes = set(native_ids)
    eligible_nodes = {*native_ids, *passing_ids}
    segments, visited = [], set()
    for start in native_ids:
        if start in visited:
            continue
        visited.add(start)
        component, boundary_edges = [start], 0
        for node in component:
            for neighbour in (*parents[node], *children[node]):
                if neighbour not in eligible_nodes:
                    boundary_edges += 1
                elif neighbour not in visited:
                    visited.add(neighbour)
                    component.append(neighbour)
        segments.append(
            (
                min(component),
                len(component),
                len(native_nodes.intersection(component)),
                boundary_edges,
            )
        )
    return segments


def native_segments_column(*array_exprs: str) -> Column:
    """Build a column listing the connected components of a plan's native and pass-through nodes, with their sizes.

    Only components with at least one native node are included. The arguments are per-plan arrays:
    native IDs, pass-through IDs, node IDs, edge source IDs and edge target IDs.
    """
    return _apply_per_plan(_find_native_segments, pa.list_(_SEGMENT_TYPE), array_exprs)


pickle_module_by_value(__name__)
