import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import asc, desc

from runprism.operators.filters import validate_choice
from runprism.operators.joins import skew_safe_join
from runprism.operators.quantiles import group_quantiles
from runprism.operators.ranking import (
    amount_band,
    first_rows,
    log_bucket,
    number_rows,
    number_table,
    top_rows,
    with_previous,
)
from tests.builders import rows
from tests.sessions import final_plan, settings

QUANTILE_LEVELS = {"max": 1, "p50": 0.5, "min": 0, "p95": 0.95, "p29": 0.29}


def by_sorting(values: list[int | None]) -> dict:
    sorted_values = sorted(value for value in values if value is not None)
    quantiles = {
        name: (
            sorted_values[
                min(math.floor(q * len(sorted_values)), len(sorted_values) - 1)
            ]
            if sorted_values
            else None
        )
        for name, q in QUANTILE_LEVELS.items()
    }
    return {"count": len(sorted_values), **quantiles}


@pytest.fixture(scope="module")
def measurements() -> list[tuple]:
    rng = random.Random(7)
    groups = {
        "wide": [int(rng.lognormvariate(10, 4)) for _ in range(3000)],
        "one bucket": [10**15 + rng.randrange(500) for _ in range(700)],
        "equal": [5] * 300,
        "extreme": [-(2**63), -(2**63) + 1, -7, 0, 2**63 - 2, 2**63 - 1] * 9,
        "gaps": [rng.choice([None, rng.randrange(-50, 50)]) for _ in range(200)],
        "unknown": [None] * 40,
        "single": [3],
    }
    return [
        (name, row_id, value, rng.randrange(10))
        for name, values in groups.items()
        for row_id, value in enumerate(values)
    ]


@pytest.mark.parametrize("max_sorted_rows", [1, 16, 250, 100_000])
def test_quantiles_match_sort_based_reference(spark, measurements, max_sorted_rows):
    df = spark.createDataFrame(
        measurements, "name string, id bigint, a bigint, b bigint"
    )
    quantiles_df = group_quantiles(
        df,
        ["name"],
        "id",
        ["a", "b"],
        QUANTILE_LEVELS,
        {"size": "count(*)"},
        None,
        max_sorted_rows,
    )
    values_by_group = defaultdict(list)
    for name, _, *values in measurements:
        values_by_group[name].append(values)
    expected = {
        name: [by_sorting(column) for column in zip(*values, strict=True)]
        for name, values in values_by_group.items()
    }

    actual = quantiles_df.collect()
    assert {row.name: [row.a.asDict(), row.b.asDict()] for row in actual} == expected
    assert sorted((row.name, row["size"]) for row in actual) == sorted(
        (name, len(group_values)) for name, group_values in values_by_group.items()
    )


def test_quantiles_scan_their_input_once(spark):
    df = spark.range(200_000).selectExpr(
        "least(id % 90, 60) AS name", "id", "id * id % 1009 AS a"
    )
    group_keys_df = spark.range(200_001).selectExpr("least(id % 90, 60) AS name")
    plan = final_plan(
        group_quantiles(
            df, ["name"], "id", ["a"], QUANTILE_LEVELS, sized_by=group_keys_df
        )
    )
    assert plan.count("Range (0, 200000") == 1


@pytest.mark.parametrize("levels", [{}, {"p": 1.5}, {"p": -0.1}])
def test_invalid_quantile_levels_are_rejected(spark, levels):
    with pytest.raises(ValueError, match="between 0 and 1"):
        group_quantiles(spark.range(1), [], "id", ["id"], levels)


def test_banded_row_number_and_lag_match_window_functions(spark):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 6, 3) AS key", "pmod(hash(id), 2000) - 500L AS amount"
    )
    numbered_df = number_rows(
        df, ["key"], "amount DESC, id", band=f"{log_bucket('-amount')} DIV 500"
    )
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY amount DESC, id)"
    assert rows(numbered_df, "id", "row_no") == rows(df, "id", window_expr)

    lagged_df = with_previous(df, ["key"], "struct(amount, id)", band="amount DIV 7")
    assert rows(lagged_df, "id", "previous.id") == rows(
        df, "id", "lag(id) OVER (PARTITION BY key ORDER BY amount, id)"
    )


def test_global_numbering_balances_ranges_despite_ties_and_common_prefixes(spark):
    df = spark.range(8000).selectExpr(
        "concat('ip-10-0-0-', id) AS host", "IF(id % 100 = 0, id % 7, 0) AS rate"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_table(df, desc("rate"), asc("host"))
    assert rows(numbered_df, "host", "row_no") == rows(
        df, "host", "row_number() OVER (ORDER BY rate DESC, host)"
    )
    assert (
        max(
            rows(
                spark.read.parquet(*numbered_df.inputFiles()).groupBy("_range").count(),
                "count",
            )
        )
        < 2000
    )
    assert number_table(df.limit(0), asc("host")).collect() == []


def test_first_and_top_rows_are_limited_before_the_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS key")
    assert rows(first_rows(df, ["key"], "id DESC"), "id") == [998, 999]
    assert rows(top_rows(df, ["key"], "id", 2), "id", "row_no") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert "1, Partial" in final_plan(first_rows(df, ["key"], "id"))
    assert "20, Partial" in final_plan(top_rows(df, ["key"], "id", 20))


def test_skew_safe_join_with_an_aggregate_lets_aqe_split_skewed_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    counts_df = df.groupBy("key").count()
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    with settings(spark, skew_join_config):
        assert "skew=true" in final_plan(
            skew_safe_join(df, counts_df, ["key"]).groupBy("key").sum("id", "count")
        )


def test_validate_choice_ignores_case_and_rejects_unknown_values():
    assert validate_choice("Running", ["RUNNING"], "status") == "RUNNING"
    assert validate_choice(None, ["RUNNING"], "status") is None
    with pytest.raises(ValueError, match="unknown status 'done'"):
        validate_choice("done", ["RUNNING"], "status")


def test_large_top_n_uses_banded_sort_and_matches_window_function(spark):
    amount_expr = "nullif(pmod(hash(id), 9) * (id % 3) * 700, 700) AS amount"
    df = spark.range(12_000).selectExpr("id", "0 AS key", amount_expr)
    order_by = "amount DESC NULLS LAST, id"
    top_df = top_rows(df, ["key"], order_by, 11_900, amount_band("-amount", "id"))
    assert (
        rows(top_df, "row_no", "id")
        == rows(df, f"row_number() OVER (ORDER BY {order_by})", "id")[:11_900]
    )
    assert "_band" in final_plan(top_df)
