"""Pre-load data quality checks for landing files and raw sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count_if,
    explode,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starloom.functions.numbers import round_half_up, parse_number, sum_or_zero
from starloom.functions.text import is_blank
from starloom.model import (
    ARRIVAL_ORDER,
    MEASURES,
    PRICE,
    RAW_FIELDS,
    REVENUE,
    SALE_TOTAL,
)
from starloom.operators.joins import union_all
from starloom.operators.planning import select_with_pushdown_barrier
from starloom.sources import csv_text
from starloom.sources.landing import SALES_FILES


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Compare each ``file_name`` and ``file_text`` header with the expected pattern and columns.

    A load silently skips files with the wrong name and reads missing columns as blank or 0.
    """
    prefix, suffix = SALES_FILES.split("*")
    name = col("file_name")
    header = col("header")
    expected = lit(list(RAW_FIELDS))
    header_fields = csv_text.split_fields(
        csv_text.extract_first_record(col("file_text"))
    )
    # array_intersect preserves the order of its first argument.
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    return files.select(name, header_fields.alias("header")).select(
        name,
        (name.startswith(prefix) & name.endswith(suffix)).alias("is_picked_up"),
        size(header).alias("header_columns"),
        sort_array(array_except(expected, header)).alias("missing"),
        sort_array(array_except(header, expected)).alias("unknown"),
        is_reordered.alias("is_reordered"),
    )


def profile_columns(raw: DataFrame, columns: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Return null, blank and exact distinct counts, the mode and max length per string column."""
    value, row_count = col("value"), col("count")
    unpivoted = raw.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", value).count()
    # Ensure every column has an output row even when the input is empty.
    names = raw.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    is_populated = ~col("is_blank")
    profile = (
        union_all([value_counts, names])
        .withColumn("is_blank", is_blank(value))
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(value.isNull(), row_count)).alias("nulls"),
            sum_or_zero(when(value.isNotNull() & ~is_populated, row_count)).alias(
                "blanks"
            ),
            count_if(is_populated).alias("distinct_values"),
            F.min(when(is_populated, struct(-row_count, value)))["value"].alias(
                "top_value"
            ),
            F.max(when(is_populated, row_count)).alias("top_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    return profile.fillna(0, ["top_count"])


def find_total_mismatches(raw: DataFrame) -> DataFrame:
    """Return sales whose total differs from price times quantity by more than one cent per unit."""

    def parse_measure(name: str) -> Column:
        return parse_number(name, MEASURES[name])

    quantity = col("quantity")
    expected = (col("price") * quantity).cast(REVENUE)
    return (
        select_with_pushdown_barrier(
            raw,
            *ARRIVAL_ORDER,
            round_half_up(parse_measure("product_price"), PRICE).alias("price"),
            parse_measure("sale_quantity").alias("quantity"),
            round_half_up(parse_measure("sale_total_price"), SALE_TOTAL).alias(
                "total_price"
            ),
        )
        .withColumn("expected", expected)
        .withColumn("difference", (col("total_price") - expected).cast(REVENUE))
        .where(F.abs("difference") * 100 > F.abs(quantity.cast("long")))
    )
