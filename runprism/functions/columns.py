"""Helpers for converting SQL expressions to named columns and Python values to SQL literals."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `output_name="SQL expression"` arguments."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as `output_name="SQL expression"` arguments."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def literal(value: str | int | float) -> str:
    """Return a string, bigint or double literal that is safe to embed in a SQL expression."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return f"{value}L" if isinstance(value, int) else f"{value!r}D"


def literals(values: Iterable[str | int | float]) -> str:
    """Return comma-separated SQL literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def lookup(
    key: str, mapping: Mapping[str, str | int | float], default: str = "NULL"
) -> str:
    """Build a CASE expression that looks up `key` in `mapping`, falling back to the `default` expression."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {default} END"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within the `body` expression, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sum_or_zero(expression: str) -> str:
    """Sum `expression`, returning 0 if there are no non-null values."""
    return f"coalesce(sum({expression}), 0L)"


def format_template(template: str, *expressions: str) -> str:
    """Replace each `{}` in `template` with the corresponding expression, rendering nulls as `N/A`."""
    prefix, *suffixes = template.split("{}")
    concat_args = (
        f"coalesce(string({expression}), 'N/A'), {literal(suffix)}"
        for expression, suffix in zip(expressions, suffixes, strict=True)
    )
    return f"concat({', '.join([literal(prefix), *concat_args])})"
