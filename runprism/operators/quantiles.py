"""Exact quantiles per group, for groups of any size.

Quantile q of n sorted values is the value at zero-based position min(floor(q * n), n - 1), matching
the Spark UI's stage pages. None of the built-in percentile functions returns that value, and the exact
ones hold an entire group in one task's memory.

Rows are counted first to identify large groups. Small groups are collected into sorted arrays of bounded
length and indexed directly. Large groups are never collected: a histogram locates the narrow bucket
containing each target position, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from runprism.functions.columns import literal, named_exprs, with_columns
from runprism.operators.fence import repartition_for_reuse
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import RowPruner, log_bucket, over, sum_before
from runprism.store.folders import materialize

MAX_SORTED_ROWS = 32_768


def group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    columns: Sequence[str],
    levels: Mapping[str, float],
    totals: Mapping[str, str] | None = None,
    sized_by: DataFrame | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
    sizes: DataFrame | None = None,
    thin: RowPruner | None = None,
) -> DataFrame:
    """Return one row per group with quantiles of the bigint `columns` and any `totals` aggregates of other columns.

    Each column is summarised as a struct with `count`, the number of non-null values, and one field per
    entry in `levels`, null if there are no values. Level 1 is the maximum. `row_id` must be unique within its group.
    `sized_by` is an optional table that is cheaper to count than `rows` and has at least as many rows per group.
    To skip counting, pass precomputed `sizes` with the `keys` and `count` of every group.
    If a `thin` pruner is given, the input rows are shuffled once and only those it retains are summarised. A `row_id`
    may then have duplicates, which reach `thin` in the same partition.
    """
    if not levels or not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError(
            f"expected quantiles between 0 and 1, got {list(levels.values())}"
        )
    quantiles = _Quantiles(keys, columns, levels)
    totals = totals or {}
    if sizes is None:
        sizes = (rows if sized_by is None else sized_by).groupBy(*keys).count()
    large_groups_df = sizes.selectExpr(
        *keys, f"ceil(count / {max_sorted_rows:d}) AS _slices"
    ).filter("_slices > 1")
    if large_groups_df.isEmpty():
        return quantiles.by_sorting(
            thin(rows.repartition(*keys), []) if thin else rows, keys, totals
        )

    flagged_df = skew_safe_join(rows, materialize(large_groups_df), keys, "left")
    salted_df = with_columns(
        flagged_df, _slice=f"coalesce(pmod(xxhash64({row_id}), _slices), -1)"
    )
    partitioned_df = repartition_for_reuse(salted_df, [*keys, "_slice"])
    if thin:
        partitioned_df = thin(partitioned_df, ["_slice", "_slices"])
    small_group_stats_df = quantiles.by_sorting(
        partitioned_df.filter("_slices IS NULL"), [*keys, "_slice"], totals
    )
    return small_group_stats_df.unionByName(
        quantiles.by_histogram(partitioned_df.filter("_slices IS NOT NULL"), totals)
    )


class _Quantiles:
    def __init__(
        self, keys: Sequence[str], columns: Sequence[str], levels: Mapping[str, float]
    ):
        self._levels = dict(sorted(levels.items(), key=lambda entry: entry[1]))
        self._columns = list(columns)
        self._keys = list(keys)
        self._series = [*keys, "column_no"]

    def by_sorting(
        self, rows: DataFrame, group_keys: Sequence[str], totals: Mapping[str, str]
    ) -> DataFrame:
        def build_summary(values: str) -> str:
            count = f"size({values})"
            return self._summary(
                count,
                [
                    f"get({values}, int({position}))"
                    for position in self._positions(count)
                ],
            )

        sorted_arrays = {
            name: f"sort_array(collect_list({name}))" for name in self._columns
        }
        grouped_df = rows.groupBy(*group_keys).agg(
            *named_exprs(**totals, **sorted_arrays)
        )
        return grouped_df.select(
            *self._keys,
            *named_exprs(**{name: build_summary(name) for name in self._columns}),
            *totals,
        )

    def by_histogram(self, rows: DataFrame, totals: Mapping[str, str]) -> DataFrame:
        def build_summary(column_no: int, name: str) -> str:
            column_quantiles = f"filter(picks, pick -> pick.column_no = {column_no})"
            return self._summary(
                name,
                [
                    f"get({column_quantiles}, {i}).value"
                    for i in range(len(self._levels))
                ],
            )

        counts_df = rows.groupBy(*self._keys).agg(
            *named_exprs(**totals, **{name: f"count({name})" for name in self._columns})
        )
        quantiles_df = self._within_buckets(rows, self._wanted_buckets(rows))
        summaries = {
            name: build_summary(column_no, name)
            for column_no, name in enumerate(self._columns)
        }
        return counts_df.join(quantiles_df, self._keys, "left").select(
            *self._keys, *named_exprs(**summaries), *totals
        )

    def _positions(self, count: str) -> list[str]:
        return [
            f"least(floor({literal(float(q))} * {count}), {count} - 1)"
            for q in self._levels.values()
        ]

    def _positions_held(self) -> str:
        """Build an expression for the quantile positions, out of `total` values, in `[below, below + count)`."""
        positions = ", ".join(self._positions("total"))
        return f"filter(array({positions}), position -> position >= below AND position < below + count)"

    def _summary(self, count: str, values: Sequence[str]) -> str:
        fields = ", ".join(
            f"{literal(name)}, {value}"
            for name, value in zip(self._levels, values, strict=True)
        )
        return f"named_struct('count', bigint({count}), {fields})"

    def _wanted_buckets(self, rows: DataFrame) -> DataFrame:
        """Return the histogram buckets that contain a quantile position, at most one per group, column and level."""
        unpivot_expr = (
            f"posexplode(array({', '.join(self._columns)})) AS (column_no, value)"
        )
        histogram_df = (
            rows.selectExpr(*self._keys, "_slices", unpivot_expr)
            .filter("value IS NOT NULL")
            .groupBy(*self._series, "_slices", *named_exprs(bucket=log_bucket("value")))
            .agg(*named_exprs(count="count(*)", low="min(value)", high="max(value)"))
        )
        below = sum_before("count", self._series, "bucket")
        total = f"sum(count) {over(self._series)}"
        return with_columns(histogram_df, below=below, total=total).filter(
            f"size({self._positions_held()}) > 0"
        )

    def _within_buckets(self, rows: DataFrame, buckets_df: DataFrame) -> DataFrame:
        """Return each group's quantile values as `picks`, sorted by column and position.

        The buckets are replicated to every salted slice of their group to avoid reshuffling the rows.
        """
        replicated_df = buckets_df.selectExpr(
            "*", "explode(sequence(0L, _slices - 1)) AS _slice"
        )
        joined_df = rows.select(*self._keys, "_slice", *self._columns).join(
            replicated_df, [*self._keys, "_slice"]
        )
        value_expr = f"CASE column_no {' '.join(f'WHEN {i} THEN {name}' for i, name in enumerate(self._columns))} END"
        bucket_keys = [*self._series, "below", "total"]
        in_bucket_df = with_columns(joined_df, value=value_expr).filter(
            "value >= low AND value <= high"
        )
        value_counts_df = in_bucket_df.groupBy(*bucket_keys, "value").count()
        return (
            with_columns(
                value_counts_df,
                below=f"below + {sum_before('count', bucket_keys, 'value')}",
            )
            .selectExpr("*", f"explode({self._positions_held()}) AS position")
            .groupBy(*self._keys)
            .agg(
                *named_exprs(
                    picks="sort_array(collect_list(struct(column_no, position, value)))"
                )
            )
        )
