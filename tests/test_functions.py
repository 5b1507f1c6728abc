"""Edge-case tests for column expressions."""

import textwrap
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.functions import times
from casemart.functions.phones import phone_error_reason, parse_phone_number
from casemart.functions.text import as_markdown_quote
from casemart.functions.vocabulary import is_open, postcode, warehouse_id
from tests.support import at


def evaluate_expressions(spark, schema: str, values, *expressions) -> dict:
    df = spark.createDataFrame([(value,) for value in values], schema).select(
        "*", *expressions
    )
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in df.collect()}


def test_phone_parsing_and_error_reasons(spark):
    # The phone numbers are synthetic.
    expected = {
        "08001": (8001, None),
        "8002": (8002, None),
        "000": (0, None),
        "09223372036854775807": (2**63 - 1, None),
        "09223372036854775808": (None, "overflow"),
        "0800-5": (None, "not_digits"),
        "08001\n": (None, "not_digits"),
        "8e3": (None, "not_digits"),
        "0٨": (None, "not_digits"),
        "+628003": (None, "prefix"),
        " 08001": (None, "prefix"),
        "": (None, "missing"),
        None: (None, "missing"),
    }
    assert (
        evaluate_expressions(
            spark,
            "p string",
            expected,
            parse_phone_number("p"),
            phone_error_reason("p"),
        )
        == expected
    )


def test_warehouse_id_prefix_is_idempotent_and_case_sensitive(spark):
    expected = {
        "C-x": "C-x",
        "x": "C-x",
        "c-x": "C-c-x",
        " C-x": "C- C-x",
        "": "C-",
        None: None,
    }
    assert (
        evaluate_expressions(spark, "id string", expected, warehouse_id("id"))
        == expected
    )
    assert (
        evaluate_expressions(
            spark, "id string", expected, warehouse_id(warehouse_id("id"))
        )
        == expected
    )


def test_status_matching_ignores_case_but_not_whitespace(spark):
    expected = {
        "SELESAI": False,
        "Ditolak": False,
        "Selesai ": True,
        "": True,
        None: True,
    }
    assert evaluate_expressions(spark, "status string", expected, is_open()) == expected


def test_postcode_extracts_five_trailing_ascii_digits(spark):
    unknown_cases = dict.fromkeys(
        ["a 00111 ", "a 00111\n", "0111", "٠٠١١١", None], "unknown"
    )
    expected = {"a 00111": "00111", "900111": "00111", **unknown_cases}
    assert (
        evaluate_expressions(spark, "address string", expected, postcode()) == expected
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = at("2024-03-10 02:30:00.000001")
    end_ts = times.timestamp_literal(at("2024-03-11 00:01"))
    actual = evaluate_expressions(
        spark,
        "t timestamp_ntz",
        [dst_gap_ts],
        times.hour_start("t"),
        times.week_start("t"),
        times.seconds_between("t", end_ts),
        times.days_between("t", end_ts),
    )
    assert actual[dst_gap_ts] == (
        at("2024-03-10 02:00"),
        date(2024, 3, 4),
        77459.999999,
        1,
    )


def test_date_range_includes_full_day_and_excludes_next_midnight(spark):
    day = date(2024, 6, 20)
    expected = {
        at("2024-06-19 23:59:59.999999"): False,
        at("2024-06-20"): True,
        at("2024-06-20 23:59:59.999999"): True,
        at("2024-06-21"): False,
    }
    is_on_day = times.in_date_range("t", day, day)
    assert (
        evaluate_expressions(spark, "t timestamp_ntz", expected, is_on_day) == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("a •$\\\r\n", max_size=8), min_size=60, max_size=60))
def test_markdown_quotes_every_line(spark, texts):
    expected = {
        t: textwrap.indent(t.replace("•", "  *"), "> ", lambda _: True) for t in texts
    }
    assert (
        evaluate_expressions(spark, "text string", texts, as_markdown_quote("text"))
        == expected
    )
