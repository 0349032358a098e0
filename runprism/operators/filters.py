"""Optional filters and their validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def filter_by_values(df: DataFrame, /, **column_values: object) -> DataFrame:
    """Return the rows whose columns equal the given values. None values are ignored."""
    for name, value in column_values.items():
        if value is not None:
            df = df.filter(col(name) == lit(value))
    return df


def validate_choice(
    value: str | None, choices: Iterable[str], label: str
) -> str | None:
    """Return the choice matching `value` case-insensitively, or raise ValueError. None is passed through."""
    if value is None:
        return None
    choices_by_lowercase = {choice.lower(): choice for choice in choices}
    if value.lower() not in choices_by_lowercase:
        raise ValueError(
            f"unknown {label} {value!r}; expected one of {', '.join(choices_by_lowercase)}"
        )
    return choices_by_lowercase[value.lower()]
