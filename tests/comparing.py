"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from runprism.tables import SCHEMAS


def run_sql(
    sql: str, folder: str, path_overrides: dict[str, str] | None = None
) -> pa.Table:
    paths = {name: f"{folder}/{name}.parquet" for name in SCHEMAS} | (
        path_overrides or {}
    )
    with duckdb.connect() as db:
        for name, path in paths.items():
            db.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return db.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[list]:
    """Normalize and sort rows, using floats only as tie-breakers so that rounding cannot change the order."""

    def sort_key(row: list) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(
        (
            [_normalize_value(value) for value in row.values()]
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
