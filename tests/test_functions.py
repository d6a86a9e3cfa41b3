from __future__ import annotations

import sys
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType

from starloom.functions import dates
from starloom.functions.numbers import round_half_up, parse_number
from starloom.functions.text import fingerprint, natural_key, normalized
from starloom.model import PRICE
from tests import by_hand
from tests.support import make_df

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
NON_WHITESPACE_CHARS = [
    "\x00",
    "\x7f",
    "\N{ZERO WIDTH SPACE}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate_column(
    spark, column: Column, inputs: list, sql_type: str = "string"
) -> list:
    df = make_df(spark, list(enumerate(inputs)), f"n int, x {sql_type}")
    return [row[0] for row in df.orderBy("n").select(column).collect()]


def test_trims_all_and_only_whitespace_characters(spark):
    chars = WHITESPACE_CHARS + NON_WHITESPACE_CHARS
    is_space = [char in WHITESPACE_CHARS for char in chars]
    for column, text in [
        (normalized("x") == "a", "A"),
        (parse_number("x", IntegerType()).isNotNull(), "7"),
        (dates.parse_feed_date("x").isNotNull(), "5/14/2021"),
    ]:
        assert (
            evaluate_column(spark, column, [char + text for char in chars]) == is_space
        )
        assert (
            evaluate_column(spark, column, [text + char for char in chars]) == is_space
        )


@few_examples
@given(st.lists(st.text(" \t\xa0~!aZ\x7fÉİΣß|\N{PAW PRINTS}", max_size=5), min_size=50))
def test_normalized_strips_and_lowercases_unicode(spark, texts):
    assert evaluate_column(spark, normalized("x"), texts) == [
        text.strip().lower() for text in texts
    ]


def test_natural_key_does_not_escape_separator(spark):
    df = make_df(
        spark, [("a|b", "c"), (" A", "b|c"), (None, " ")], "x string, y string"
    )
    assert [row[0] for row in df.select(natural_key("x", "y")).collect()] == [
        "a|b|c"
    ] * 2 + ["|"]


def test_fingerprint_distinguishes_null_from_empty_and_preserves_field_boundaries(
    spark,
):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        ("null", ""),
        ("a", "b"),
        ("ab", ""),
        ('a","b', ""),
    ]
    fingerprints = make_df(spark, pairs, "x string, y string").select(
        fingerprint("x", "y")
    )
    assert fingerprints.distinct().count() == len(pairs)


@few_examples
@given(st.lists(st.text("0199+-.eEd _", max_size=12), min_size=50))
@pytest.mark.parametrize("number_type", [IntegerType(), DoubleType()])
def test_numbers_parse_strictly(spark, number_type, texts):
    texts += [
        "2147483647",
        "2147483648",
        "3.0",
        "1e999",
        "NaN",
        "Infinity",
        "0x1p3",
        "1.5f",
        None,
    ]
    texts += ["\N{ARABIC-INDIC DIGIT ONE}", "9" * 400, "0" * 30 + "1", "1\n"]
    expected = [by_hand.number(text, number_type == IntegerType()) for text in texts]
    assert evaluate_column(spark, parse_number("x", number_type), texts) == expected


def test_round_half_up_rounds_ties_away_from_zero_and_returns_null_on_overflow(spark):
    prices = [1.005, -1.005, 2.675, 0.004, 99999999.994, 99999999.995, 1e300]
    expected = [
        *map(Decimal, ("1.01", "-1.01", "2.68", "0", "99999999.99")),
        None,
        None,
    ]
    assert (
        evaluate_column(spark, round_half_up(col("x"), PRICE), prices, "double")
        == expected
    )


def test_parse_feed_date_accepts_only_valid_dates(spark):
    date_parts = product((0, "02", 10, 13), (0, 9, 29, 31), (1582, 1900))
    texts = [f"{month}/{day}/{year}" for month, day, year in date_parts]
    texts += [
        "2/29/2000",
        "1/1/0001",
        "1/1/0000",
        "5/14/21",
        "2021-05-14",
        "5/14/2021 9:00",
    ]
    texts += [
        "005/1/2021",
        "1/1/20210",
        "x1/1/2021",
        "1/1/2021\n1/1/2021",
        "2021",
        "",
        None,
    ]
    parsed = evaluate_column(spark, dates.parse_feed_date("x").cast("string"), texts)
    assert parsed == [by_hand.to_iso_date(text) for text in texts]


def test_iso_dates_parse_strictly(spark):
    texts = [
        "2024-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29T10",
        "2024",
        "0000-01-01",
    ]
    assert (
        evaluate_column(spark, dates.parse_iso_date("x"), texts)
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_format_feed_date_pads_year_to_four_digits(spark):
    days = [date(2023, 5, 4), date(33, 12, 25), None]
    formatted = evaluate_column(spark, dates.format_feed_date(col("x")), days, "date")
    assert formatted == ["5/4/2023", "12/25/0033", None]


def test_timestamp_functions_ignore_session_time_zone(spark, at_scale):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    timestamps = [datetime(2024, 3, 10, 2, 45, 0, 1), datetime(1969, 12, 31, 23, 59)]
    round_trip = dates.from_epoch_micros(dates.epoch_micros("x"))
    assert evaluate_column(spark, round_trip, timestamps, "timestamp_ntz") == timestamps
    hours = evaluate_column(
        spark, dates.hour_start(col("x")), timestamps, "timestamp_ntz"
    )
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
