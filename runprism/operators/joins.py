"""Joins between skewed tables and per-key lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df`, whose join keys may be heavily skewed, to `lookup_df`, which has few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if its runtime size allows, and otherwise splits
    skewed partitions. Splitting requires that both sides come directly from a shuffle and that nothing
    downstream relies on the join's partitioning, which does not hold for a lookup table that was just
    grouped by the same keys. Packing the join keys into a single struct meets both conditions.
    """
    key_expr = f"struct({', '.join(keys)})"
    value_columns = [f"`{name}`" for name in lookup_df.columns if name not in keys]
    keyed_lookup_df = lookup_df.selectExpr(f"{key_expr} AS _fact_key", *value_columns)
    return df.join(keyed_lookup_df, expr(f"{key_expr} = _fact_key"), how).drop(
        "_fact_key"
    )
