"""Optimizer barriers that prevent redundant computation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _apply_generator(df: DataFrame, bypassing: Sequence[str]) -> DataFrame:
    struct_fields = ", ".join(
        f"`{name}`" for name in df.columns if name not in bypassing
    )
    return df.selectExpr(*bypassing, f"inline(array(struct({struct_fields})))")


def optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator, which Catalyst cannot optimize across.

    This has two benefits. A filter on an expensive column no longer evaluates that column twice. And
    when a plan uses `df` in several places, the subplans stay identical instead of being pruned
    differently, so Spark scans and shuffles once and reuses the exchange. Select the required
    columns before the barrier.
    """
    return _apply_generator(df, bypassing=())


def repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null `keys` and repartition by those keys, so that all uses in a plan share one shuffle.

    Joins on the keys would push null checks into only some of the subplans, so they are applied to all of them here.
    """
    non_null_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return _apply_generator(non_null_df.repartition(*keys), bypassing=keys)
