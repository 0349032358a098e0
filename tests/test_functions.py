import pytest

from runprism.functions import arrays, display, markdown, units
from runprism.functions.columns import literal, format_template
from runprism.functions.json_shapes import LONG, TEXT, Record, parse_complete
from runprism.functions.units import GB, KB, MB, TB


def assert_expression_results(
    spark, expression: str, data_type: str, expected: dict
) -> None:
    input_df = spark.createDataFrame([(value,) for value in expected], f"x {data_type}")
    assert dict(input_df.selectExpr("x", expression).collect()) == expected


def test_size_formatting(spark):
    expected = {
        None: "N/A",
        -1: "N/A",
        0: "0 B",
        1023: "1023 B",
        KB: "1.0 KB",
        MB - 1: "1024.0 KB",
        MB: "1.0 MB",
    }
    rounding_ties = {1280: "1.2 KB", 1792: "1.8 KB", GB * 9 // 8: "1.12 GB"}
    assert_expression_results(
        spark,
        display.size_text("x"),
        "bigint",
        {**expected, **rounding_ties, 2 * TB: "2048.00 GB"},
    )


def test_duration_formatting(spark):
    short_durations = {
        None: "N/A",
        -1: "N/A",
        0: "0ms",
        999: "999ms",
        1000: "1.0s",
        59_999: "60.0s",
    }
    long_durations = {
        60_000: "1m 0s",
        3_599_999: "59m 59s",
        3_600_000: "1h 0m",
        90_119_999: "25h 1m",
    }
    assert_expression_results(
        spark,
        display.format_duration("x"),
        "bigint",
        {**short_durations, **long_durations},
    )


def test_seconds_rounding_matches_python(spark):
    formatted_rows = (
        spark.range(1000, 60_000)
        .selectExpr("id", display.format_duration("id"))
        .collect()
    )
    assert all(text == f"{ms / 1000:.1f}s" for ms, text in formatted_rows)


def test_timestamps_are_formatted_in_utc(spark):
    invalid_epochs = dict.fromkeys([None, -1, 0], "N/A")
    valid_epochs = {
        1_772_937_000_999: "2026-03-08 02:30:00 UTC",
        253_402_300_800_000: "10000-01-01 00:00:00 UTC",
    }
    assert_expression_results(
        spark,
        display.format_epoch("x"),
        "bigint",
        {**valid_epochs, 2**63 - 1: "292278994-08-17 07:12:55 UTC", **invalid_epochs},
    )
    short_timestamps = {
        "2026-03-05T17:13:28.071GMT": "2026-03-05 17:13:28",
        "v1.2": "v1.2",
        "": "N/A",
        None: "N/A",
    }
    assert_expression_results(
        spark, display.format_short_time("x"), "string", short_timestamps
    )


def test_valid_timestamps_round_trip_and_invalid_ones_parse_to_null(spark):
    valid = "2026-03-08T02:30:00.007GMT"
    invalid = [
        "2026-02-30T00:00:00.000GMT",
        "2026-03-05",
        "2026-03-05T17:13:28.071PST",
        f"{valid}\n",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        units.format_time(units.parse_time("x")),
        "string",
        {valid: valid, **dict.fromkeys(invalid)},
    )


def test_status_label(spark):
    expected = {
        "SUCCEEDED": "✓ SUCCEEDED",
        "failed": "✗ failed",
        None: "? UNKNOWN",
        "ODD": "  ODD",
    }
    assert_expression_results(spark, display.status_label("x"), "string", expected)


def test_config_parsing_is_lenient_but_returns_null_for_invalid_values(spark):
    valid_sizes = {
        "8g": 8 * GB,
        " 8GB ": 8 * GB,
        "512": 512 * MB,
        "3k": 3 * KB,
        "7b": 7,
        "1t": TB,
        "0": 0,
    }
    invalid_sizes = dict.fromkeys(
        ["auto", "1.5g", "8 g", "-1g", "8gib", "", "99999999999t", None]
    )
    assert_expression_results(
        spark, units.parse_memory("x"), "string", {**valid_sizes, **invalid_sizes}
    )
    assert_expression_results(
        spark,
        units.parse_count("x"),
        "string",
        {" 12 ": 12, "-1": None, "1e3": None, "auto": None},
    )
    assert_expression_results(
        spark,
        units.parse_flag("x"),
        "string",
        {" True": True, "FALSE": False, "yes": None},
    )


def test_metric_value_parsing(spark):
    valid_values = {
        "1,204": 1204,
        "8.2 MiB": 8_598_323,
        "0.5 B": 1,
        "1.5 h": 5_400_000,
        "2.5": 3,
        "12 ms (1 ms)": 12,
    }
    totals = {
        "total (min, med, max)\n2.8 s (0 ms, 316 ms, 949 ms)": 2800,
        "9,223,372,036,854,775,807": 2**63 - 1,
    }
    invalid_values = dict.fromkeys(
        [
            "(min, med, max):\n(1, 1, 1)",
            "5 KB",
            "5MiB",
            "5 ",
            "5\n",
            ",",
            "",
            "9" * 30,
            None,
        ]
    )
    assert_expression_results(
        spark,
        units.parse_metric_value("x"),
        "string",
        {**valid_values, **totals, **invalid_values},
    )


@pytest.mark.parametrize(
    "text",
    ["it's", "back\\slash\\n", "${spark.master}", "line\nbreak", "50%_", "ünï 🙂"],
)
def test_literals_round_trip_through_the_sql_parser(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_template_renders_nulls_as_na(spark):
    assert (
        spark.range(1).selectExpr(format_template("{} and {}", "7", "NULL")).first()[0]
        == "7 and N/A"
    )


def test_inline_markdown_escapes_pipes_and_replaces_newlines(spark):
    assert_expression_results(
        spark, markdown.escape_inline("x"), "string", {"a|b\r\n## c": "a\\|b ## c"}
    )


def test_first_and_last_per_key(spark):
    items = [
        [("b", 1), None, (None, 2), ("a", 3), ("b", 4)],
        [("a", 1), None],
        [],
        None,
    ]
    arrays_df = spark.createDataFrame(
        [(value,) for value in items], "x array<struct<key: string, value: int>>"
    )
    result_df = arrays_df.selectExpr(
        f"{arrays.first_per_key('x', 'key')}.value",
        f"{arrays.last_per_key('x', 'key')}.value",
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ([1, 3], [3, 4]),
        ([1], [1]),
        ([], []),
        ([], []),
    ]


def test_only_complete_json_is_parsed_and_type_mismatches_are_null(spark):
    schema = Record(name=("Name", TEXT), size=("Info/Size", LONG))
    well_formed = {
        '{"Name": "a", "Info": {"Size": 1}, "More": [1]}': ("a", 1),
        '{"Name": 5, "Info": []}': (None, None),
    }
    # Intentionally malformed documents.
    malformed = dict.fromkeys(
        [
            '{"Name": "a"',
            '{"Name": "a"} x',
            "{},{}",
            "{}]",
            "{'Name': 'a'}",
            "[]",
            "null",
            "",
        ]
    )
    malformed |= dict.fromkeys(
        ['{"Name": "a"},null]garbage', '{"Name": "a"},{"Name": "b"}]']
    )
    assert_expression_results(
        spark,
        schema.read(parse_complete("x", schema)),
        "string",
        {**well_formed, **malformed},
    )
