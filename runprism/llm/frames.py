"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from runprism.operators.joins import skew_safe_join
from runprism.store.folders import materialize

_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch space and have Spark clean up its upstream shuffle files.

    The files would otherwise remain until garbage collection, so every phase of a job would accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLE_FILES)
    conf.set(_RELEASE_SHUFFLE_FILES, "true")
    try:
        return materialize(df)
    finally:
        if previous_value != "true":
            conf.set(_RELEASE_SHUFFLE_FILES, previous_value)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` evenly if its input files produce fewer splits than there are cores.

    Use this for work that costs far more than a shuffle. It shuffles less than one split per core, and never
    shuffles larger inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        0 < len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() < num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side of a join with documents, at any size, as it grows with the corpus.

    Each partition of `df` becomes a hash table, which the documents probe without being sorted.
    """
    return df.hint("shuffle_hash")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns. The struct is evaluated once, even if the caller then filters on them."""
    struct_col = unique_column_name(df, "fields")
    exploded = df.withColumn(struct_col, explode(array(struct)))
    return exploded.withColumns(
        {
            field: exploded[struct_col][field]
            for field in exploded.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. All rows with a null id are kept.

    The ids are checked for duplicates first, so that a table with unique ids is not shuffled.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(
        desc("text"), xxhash64(F.struct("*").cast("string"))
    )
    deduped = (
        docs_with_id.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return deduped.union(docs.filter("doc_id IS NULL"))


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows where either is null."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )


def find_later_occurrences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys also occur with a smaller `doc_id`.

    Partial aggregation reduces a hot key to one row per task before the shuffle, and Spark splits it in the skew join.
    """
    id_ranges = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_keys = id_ranges.filter("first_id < last_id").drop("last_id")
    return (
        skew_safe_join(df, duplicate_keys, keys)
        .filter("doc_id > first_id")
        .drop("first_id")
    )


def deterministic_rand(*columns: str | Column) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so a retried task produces the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
