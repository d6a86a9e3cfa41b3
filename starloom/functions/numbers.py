"""Strict number parsing and exact money arithmetic. Invalid values yield null, never errors."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType

from starloom.functions.text import PADDING_PATTERN
from starloom.model import REVENUE

# Validate with a regex because a cast alone would also accept "1.5d", "0x1p3" and "NaN".
INTEGER_PATTERN = r"[+-]?[0-9]++"
FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def build_safe_number_pattern(number_type: DataType) -> str:
    """Build a regex for plainly formatted numbers that are guaranteed to fit ``number_type``."""
    return r"-?[0-9]{1,9}+" + (r"(?:\.[0-9]++)?" if number_type == DoubleType() else "")


@cache
def parse_number(column: str, number_type: DataType) -> Column:
    """Parse a possibly padded string as a finite double or an integer type; null if invalid."""
    text = col(column)
    is_double = number_type == DoubleType()
    pattern = rf"\A{PADDING_PATTERN}({FLOAT_PATTERN if is_double else INTEGER_PATTERN}){PADDING_PATTERN}\z"
    value = regexp_extract(text, pattern, 1).try_cast(number_type)
    if is_double:
        value = when(F.abs(value) < math.inf, value)
    is_safe_to_cast = text.rlike(rf"\A{build_safe_number_pattern(number_type)}\z")
    return when(is_safe_to_cast, text.cast(number_type)).otherwise(value)


def round_half_up(value: Column, decimal_type: DecimalType) -> Column:
    """Round a double to a decimal using its printed digits (1.005 -> 1.01); null on overflow."""
    return value.try_cast(decimal_type)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are none."""
    return sum_or_zero(value).cast(REVENUE)


def approx_most_frequent(value: Column, k: int, max_items_tracked: int) -> Column:
    """Aggregate the ``k`` most frequent values, each as ``item`` and estimated ``count``."""
    return call_function("approx_top_k", value, lit(k), lit(max_items_tracked))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division drops digits; null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
