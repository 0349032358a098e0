"""Bucketed Parquet tables that support reading a single group without a full scan.

Bucketing directly by the group column is prone to skew: a group with a third of all rows would land in one file, and
every downstream step would process it in one task. Rows are therefore bucketed by a salted **shard** key. A typical
group has one shard, while a group larger than a bucket is split in proportion to its size. Lookups filter on the
group's shards so that Spark can prune buckets. Other readers can still treat the folder as a plain Parquet table.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from runprism.functions.columns import literal, named_exprs, sum_or_zero, with_columns
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import RowPruner, first_rows
from runprism.store.folders import (
    SMALL_PAGE_OPTIONS,
    exists,
    materialize,
    qualify_path,
    read_text,
    write_text,
)

ROWS_PER_BUCKET = 1 << 20
# Uncompressed size. A write task holds its entire bucket in memory, or two copies if it also prunes rows.
BYTES_PER_BUCKET = 32 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 15

_SHARD_COLUMN = "shard"
_LAYOUT_FILE = "_buckets.json"
# Shards are hashed into buckets, so an even distribution requires several shards per bucket.
_SHARDS_PER_BUCKET = 4


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it preserves the files.
    """
    table_name = f"runprism_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _estimated_size_expr(value_expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in a sort: eight bytes plus any string, struct or array contents."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_expr = _estimated_size_expr("item", data_type.elementType)
        return f"coalesce(aggregate({value_expr}, 24L, (so_far, item) -> so_far + {element_size_expr}), 8L)"
    return (
        f"8L + coalesce(octet_length({value_expr}), 0)"
        if isinstance(data_type, StringType)
        else "8L"
    )


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    prune_rows: RowPruner | None = None,
) -> None:
    """Write a new table with one sorted file per bucket. The first key is the group column and must be a string.

    Group sizes come from row counts in `df`, or from estimated bytes in `sized_by`, which should be cheap to scan.
    The number of oversized groups cannot exceed the bucket count, which bounds the shard mapping that is broadcast
    and stored with the data. `prune_rows` runs within each bucket, where all rows for a key are co-located.
    """
    spark, group_col = df.sparkSession, keys[0]
    if sized_by is None:
        sized_by, row_size_expr, bucket_capacity = df, "1L", ROWS_PER_BUCKET
    else:
        row_size_expr = " + ".join(
            _estimated_size_expr(f"`{field.name}`", field.dataType)
            for field in sized_by.schema
        )
        bucket_capacity = BYTES_PER_BUCKET
    group_sizes_df = materialize(
        sized_by.groupBy(group_col).agg(*named_exprs(size=sum_or_zero(row_size_expr)))
    )
    (total_size,) = group_sizes_df.selectExpr(sum_or_zero("size")).first()
    num_buckets = min(
        max(math.ceil(total_size / bucket_capacity), MIN_BUCKETS), MAX_BUCKETS
    )
    avg_bucket_size = max(total_size / num_buckets, 1)
    shard_count_exprs = named_exprs(
        _shards=f"ceil({_SHARDS_PER_BUCKET} * size / {avg_bucket_size}D)"
    )
    skewed_groups_df = group_sizes_df.filter(f"size > {avg_bucket_size}").select(
        group_col, *shard_count_exprs
    )

    salt_expr = f"coalesce(pmod(xxhash64({', '.join(keys)}), _shards), 0)"
    joined_df = skew_safe_join(df, broadcast(skewed_groups_df), [group_col], "left")
    sharded_df = with_columns(
        joined_df, **{_SHARD_COLUMN: f"concat({salt_expr}, ' ', {group_col})"}
    )
    bucketed_df = sharded_df.drop("_shards").repartition(num_buckets, _SHARD_COLUMN)
    if prune_rows:
        bucketed_df = prune_rows(bucketed_df, [_SHARD_COLUMN])
    with _temporary_table_name(spark) as table_name:
        writer = (
            bucketed_df.write.format("parquet")
            .options(**SMALL_PAGE_OPTIONS)
            .bucketBy(num_buckets, _SHARD_COLUMN)
            .sortBy(*keys)
        )
        writer.saveAsTable(table_name, path=qualify_path(spark, path))
    layout = {
        "columns": bucketed_df.schema.toDDL(),
        "group": group_col,
        "buckets": num_buckets,
        "shards": dict(skewed_groups_df.collect()),
    }
    write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))


def is_bucketed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_LAYOUT_FILE}")


def _read_sharded_rows(
    spark: SparkSession, path: str, group_value: str | None
) -> DataFrame:
    layout = json.loads(read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({layout["columns"]}) USING parquet
                CLUSTERED BY ({_SHARD_COLUMN}) INTO {layout["buckets"]:d} BUCKETS LOCATION {literal(qualify_path(spark, path))}"""
        )
        df = spark.table(table_name)
    if group_value is None:
        return df
    shards = [
        f"{salt} {group_value}" for salt in range(layout["shards"].get(group_value, 1))
    ]
    if len(shards) < layout["buckets"]:
        df = df.filter(col(_SHARD_COLUMN).isin(shards))
    return df.filter(col(layout["group"]) == group_value)


def read_group(spark: SparkSession, path: str, group_value: str) -> DataFrame:
    """Read one group's rows, scanning only the buckets and Parquet pages that contain them."""
    return _read_sharded_rows(spark, path, group_value).drop(_SHARD_COLUMN)


def read_first_per_key(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    order_by: str,
    group_value: str | None = None,
) -> DataFrame:
    """Read the first row per key, optionally for one group. A key's rows share a bucket, so no shuffle is needed."""
    return first_rows(
        _read_sharded_rows(spark, path, group_value), [_SHARD_COLUMN, *keys], order_by
    ).drop(_SHARD_COLUMN)
