"""Ranking and window operations that avoid sending an entire group to one task.

For per-group operations, `order_by` is the body of an ORDER BY clause. `band` is a bucketing expression that is
non-decreasing in that order; it splits a group into range buckets that are sorted independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from runprism.functions.columns import named_exprs, with_columns
from runprism.operators.fence import optimizer_barrier
from runprism.store.folders import materialize

# Filters rows after a shuffle. It receives the extra partition columns so that it can avoid another shuffle.
RowPruner = Callable[[DataFrame, Sequence[str]], DataFrame]

_BUCKETS_PER_LOG_UNIT = 4096
_IDS_PER_BAND = 4096


def log_bucket(number: str) -> str:
    """Build an order-preserving log-scale bucket expression.

    Each bucket's width is 0.025% of its value, and 360,000 buckets cover the bigint range.
    """
    return f"floor(signum({number}) * log1p(abs(double({number}))) * {_BUCKETS_PER_LOG_UNIT})"


def amount_band(amount: str, row_id: str) -> str:
    """Build a bucketing expression for integers ordered by `amount ASC NULLS LAST, row_id`.

    Ties are common at null and at small amounts. Each such value has its own `log_bucket`, subdivided by row ID.
    """
    id_bucket = f"IF(abs({amount}) >= {_BUCKETS_PER_LOG_UNIT // 2}, 0, {row_id} DIV {_IDS_PER_BAND})"
    return f"struct({amount} IS NULL, coalesce({log_bucket(amount)}, 0), {id_bucket})"


def over(keys: Sequence[str], order_by: str | None = None, frame: str = "") -> str:
    """Build a SQL OVER clause."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def sum_before(amount: str, keys: Sequence[str], order_by: str) -> str:
    """Build an expression for the running total of `amount` within a group, excluding the current row."""
    return f"coalesce(sum({amount}) {over(keys, order_by, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}, 0)"


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    band: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `row_no`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark also applies the limit before the
    shuffle, so no map task emits more than `limit` rows per group. For larger limits, pass `band`.
    """
    if band and limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, keys, order_by, band).filter(f"row_no <= {limit:d}")
    ranked_df = df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS row_no"
    ).filter(f"row_no <= {limit:d}")
    return with_columns(ranked_df, row_no="bigint(row_no)")


def first_rows(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group, with all columns. Each map task emits at most one row per group."""
    ranked_df = df.selectExpr("*", f"row_number() {over(keys, order_by)} AS _place")
    return ranked_df.filter("_place = 1").drop("_place")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, band: str
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group.

    Rows are numbered within their bucket, then offset by the row count of the preceding buckets.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = optimizer_barrier(with_columns(df, _band=band))
    counts_df = bucketed_df.groupBy(*bucket_keys).count()
    offsets_df = counts_df.select(
        *bucket_keys, *named_exprs(_offset=sum_before("count", keys, "_band"))
    )
    numbered_df = with_columns(
        bucketed_df.join(offsets_df, bucket_keys),
        row_no=f"_offset + row_number() {over(bucket_keys, order_by)}",
    )
    return numbered_df.drop("_band", "_offset")


def number_table(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a global 1-based `row_no`, for when too little is known about the values to define buckets.

    Spark samples the sort keys to build even range partitions. These are materialized so that retries see the same ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", *named_exprs(_offset=sum_before("count", [], "_range")))
    )
    row_no = col("_offset") + row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumn("row_no", row_no)
        .drop("_range", "_offset")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], value: str, band: str
) -> DataFrame:
    """Add `previous`, the next lower `value` in the group, or null for the minimum. Values must be distinct.

    The first row of each bucket takes the maximum value of the preceding bucket.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = optimizer_barrier(with_columns(df, _band=band, _value=value))
    bucket_max_df = bucketed_df.groupBy(*bucket_keys).agg(
        *named_exprs(_last="max(_value)")
    )
    previous_max_df = bucket_max_df.select(
        *bucket_keys, *named_exprs(_carried=f"lag(_last) {over(keys, '_band')}")
    )
    lag_expr = f"coalesce(lag(_value) {over(bucket_keys, '_value')}, _carried)"
    return with_columns(
        bucketed_df.join(previous_max_df, bucket_keys), previous=lag_expr
    ).drop("_band", "_value", "_carried")
