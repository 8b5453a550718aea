import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from riskframe.functions import clock, flags, numeric, text
from riskframe.functions.sql_text import to_sql_literal, quoted
from tests.helpers import make_df, rows, session_settings


def evaluate(spark, data_type, values, expression):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results in input order."""
    indexed_df = make_df(spark, f"position int, x {data_type}", enumerate(values))
    return [result for _, result in rows(indexed_df, "position", expression)]


def assert_expression_results(spark, data_type, expression, cases):
    assert evaluate(spark, data_type, cases, expression) == list(cases.values())


def test_binary_label_is_zero_only_for_exact_negative_value(spark):
    cases = {"NO": 0, "<30": 1, ">30": 1, "No": 1, "NO ": 1, None: 1}
    assert_expression_results(spark, "string", flags.binary_label("x", "NO"), cases)


def test_is_one_of_never_returns_null(spark):
    assert_expression_results(
        spark,
        "bigint",
        flags.is_one_of("x", [11, 19]),
        {11: True, 12: False, None: False},
    )


def test_presence_flag(spark):
    assert_expression_results(
        spark, "string", flags.presence_flag("x", "?"), {"?": "N", " ?": "Y", None: "Y"}
    )


def test_usage_count_equals_sum_of_usage_flags(spark):
    values = ["No", "Up", "Steady", "no", "", None]
    pairs = make_df(
        spark, "a string, b string", [(a, b) for a in values for b in values]
    )
    usage_args = ("No", ["Up", "Steady"])
    flag_sum = flags.usage_flag("a", *usage_args) + flags.usage_flag("b", *usage_args)
    results = rows(pairs, flags.usage_count(["a", "b"], *usage_args), flag_sum)
    assert all(count == total for count, total in results)
    assert {count for count, _ in results} == {0, 1, 2, None}


def test_range_midpoint(spark):
    midpoints = {
        "[50-75)": 62.5,
        "(0-100]": 50,
        "(0-10]": 5,
        ">200": 200,
        "[7)": 7,
        "x1-2-6y": 3,
    }
    invalid_ranges = [
        "?",
        "",
        "[",
        "[]",
        "[50-)",
        "80 kg",
        "[1-1234567890)",
        "[1-2\n)",
        "[١-٢)",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        text.range_midpoint("x", {">200": 200}),
        midpoints | dict.fromkeys(invalid_ranges),
    )


def test_code_normalization_and_zero_padding(spark):
    assert_expression_results(
        spark,
        "string",
        text.normalize_code("x"),
        {"250.01": "25001", "?": "", "v4é5": "v45"},
    )
    padding_cases = {
        "38.1": "0381",
        "8": "008",
        "250.1": "2501",
        "V4": "V4",
        ".5": "5",
        " 8": "8",
    }
    assert_expression_results(spark, "string", text.zero_pad_code("x"), padding_cases)


def test_split_words_preserves_empty_tokens_and_unicode_spaces(spark):
    cases = {
        "Mild,  acute": ["Mild", "", "acute"],
        "type\xa0B é": ["type\xa0B", ""],
        "": [""],
    }
    assert_expression_results(spark, "string", text.split_words("x"), cases)


def test_decodes_single_byte_code_pages(spark):
    assert_expression_results(
        spark,
        "binary",
        text.decode_bytes("x", "cp1252"),
        {b"caf\xe9 \x80\x96": "café €–"},
    )
    assert_expression_results(
        spark,
        "binary",
        text.decode_bytes("x", "ISO-8859-1"),
        {b"caf\xe9\x85": "café\x85"},
    )
    assert_expression_results(
        spark, "binary", text.decode_bytes("x", "latin-1"), {b"caf\xe9": "café"}
    )
    with pytest.raises(ValueError, match="single-byte"):
        text.decode_bytes("x", "gbk")


@pytest.mark.parametrize("bins", [3, 5, 10, 15])
def test_equal_width_bins_are_exact_at_and_near_boundaries(spark, bins):
    edges = [i * (1.0 / bins) for i in range(bins + 1)]
    boundary_values = {
        p
        for edge in edges
        for p in (math.nextafter(edge, 0), edge, math.nextafter(edge, 1))
    }
    cases = {p: sum(edge < p for edge in edges) - 1 for p in boundary_values}
    assert_expression_results(
        spark, "double", numeric.equal_width_bin(col("x"), bins), cases
    )


def test_utc_dates_ignore_session_time_zone(spark):
    end_of_day = datetime(2025, 3, 9, 23, 59, 59, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 12, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_expression_results(
            spark,
            "timestamp",
            clock.utc_date("x"),
            {end_of_day: end_of_day.date(), pre_epoch: pre_epoch.date()},
        )
        midnight_cases = {date(2025, 3, 9): datetime(2025, 3, 9, tzinfo=UTC)}
        assert_expression_results(
            spark, "date", clock.utc_midnight("x"), midnight_cases
        )


def test_escapes_special_characters_in_sql_identifiers_and_literals(spark):
    value, name = "it's a \\ test", "a-b `c`.d"
    result = spark.sql(f"SELECT {to_sql_literal(value)} AS {quoted(name)}")
    assert result.first().asDict() == {name: value}
