"""Build and query the date dimension and the sales fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    get,
    isnotnull,
    lit,
    month,
    quarter,
    struct,
    weekday,
    year,
)

from starloom.functions.numbers import round_half_up, sum_money, sum_or_zero
from starloom.functions.text import normalized
from starloom.model import BLANK_ID, FACT_SALES, ID_COLUMNS, SALE_TOTAL
from starloom.operators.dimensions import with_created_at
from starloom.operators.joins import lookup
from starloom.operators.ordering import number_rows

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def get_max_id(table: DataFrame, id_column: str) -> int:
    """Return the highest id in the table, or 0 if it is empty."""
    return table.agg(F.max(id_column)).first()[0] or 0


def build_new_date_rows(
    sales: DataFrame, order_by: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Build date dimension rows for ``sale_date`` values not already in ``existing``.

    Ids continue from the highest existing id, in first-seen order according to ``order_by``.
    """
    sale_date = col("sale_date")
    # A scalar min can use hash aggregation, whereas a struct min requires sort aggregation.
    if len(order_by) == 1:
        first_sale = struct(F.min(*order_by).alias(*order_by))
    else:
        first_sale = F.min(struct(*order_by))
    dates = (
        sales.where(sale_date.isNotNull())
        .groupBy(sale_date)
        .agg(first_sale.alias("first_sale"))
    )
    dates = dates.select(sale_date, "first_sale.*")
    last_id = 0
    if existing is not None:
        dates = dates.join(existing, "sale_date", "left_anti")
        last_id = get_max_id(existing, "date_id")
    return number_rows(dates, "date_id", order_by, after=last_id).select(
        "date_id",
        sale_date,
        year(sale_date).alias("year"),
        month(sale_date).alias("month"),
        dayofmonth(sale_date).alias("day"),
        quarter(sale_date).alias("quarter"),
        get(lit(DAY_NAMES), weekday(sale_date)).alias("day_of_week"),
    )


def attach_date_ids(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the ``date_id`` for each ``sale_date``, using the lowest id if a date is duplicated."""
    date_ids = dates.groupBy("sale_date").agg(F.min("date_id").alias("date_id"))
    return lookup(sales, date_ids, "sale_date")


def build_fact_rows(
    sales: DataFrame, dates: DataFrame, load_time: datetime, *extra_columns: str
) -> DataFrame:
    """Build fact rows from typed sales with ``sale_id``, ``sale_date`` and five dimension ids."""
    facts = sales.select(
        "sale_id",
        "sale_date",
        *ID_COLUMNS,
        *extra_columns,
        col("sale_quantity").alias("quantity"),
        round_half_up(col("sale_total_price"), SALE_TOTAL).alias("total_price"),
    )
    return with_created_at(attach_date_ids(facts, dates), load_time).select(
        *FACT_SALES.column_names, *extra_columns
    )


def with_sale_date(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the ``sale_date`` for each row's ``date_id``, or null if there is no match."""
    return lookup(fact, dates.select("date_id", "sale_date"), "date_id")


def filter_dated_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``sale_date`` and drop rows whose ``date_id`` does not resolve to a date."""
    return with_sale_date(fact, dates).where(col("sale_date").isNotNull())


def with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Add the normalised product ``category``, or an empty string if it is blank or unknown."""
    categories = products.select("product_id", normalized("category").alias("category"))
    return lookup(fact, categories, "product_id").fillna("", ["category"])


def is_known_customer() -> Column:
    """Check that ``customer_id`` is neither null nor the shared ``BLANK_ID``."""
    return col("customer_id") != BLANK_ID


def sales_totals() -> list[Column]:
    """Build the ``sales``, ``units`` and ``revenue`` aggregates for fact rows.

    Nulls are treated as 0, and product returns are included.
    """
    return [
        count("*").alias("sales"),
        sum_or_zero("quantity").alias("units"),
        sum_money("total_price").alias("revenue"),
    ]


def select_purchases(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Select dated sales with a known customer and product and a positive quantity (no returns)."""
    is_purchase = is_known_customer() & isnotnull("product_id") & (col("quantity") > 0)
    return filter_dated_sales(fact.where(is_purchase), dates)
