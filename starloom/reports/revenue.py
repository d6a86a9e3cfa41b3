"""Revenue by period and category. Window functions run only on monthly or daily aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    make_date,
    quarter,
    sequence,
    trunc,
    when,
    year,
)

from starloom.functions.dates import date_literal
from starloom.functions.numbers import safe_divide, sum_money
from starloom.functions.text import normalized
from starloom.model import REVENUE
from starloom.operators.facts import (
    filter_dated_sales,
    is_known_customer,
    sales_totals,
    with_category,
)
from starloom.operators.joins import lookup_all, union_all
from starloom.operators.planning import get_shuffle_partitions
from starloom.scratch import stage


def compute_calendar_rollup(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll up totals and exact customer counts by month, quarter and year, with a grand total."""
    periods = ["year", "quarter", "month"]
    per_customer = (
        filter_dated_sales(fact, dates)
        .groupBy(
            year("sale_date").alias("year"),
            quarter("sale_date").alias("quarter"),
            F.month("sale_date").alias("month"),
            when(is_known_customer(), col("customer_id")).alias("customer_id"),
        )
        .agg(*sales_totals())
    )
    totals = per_customer.rollup(periods).agg(
        *_reaggregate_totals(), count_distinct("customer_id").alias("customers")
    )
    grains = (when(isnotnull(period), period) for period in reversed(periods))
    return totals.select(coalesce(*grains, lit("total")).alias("grain"), "*")


def sales_cube(
    fact: DataFrame, stores: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Cube sales by store country, pet type and category. Null means all; empty means unknown."""
    cube_dims = {
        "country": (stores, "store_id"),
        "pet_type": (customers, "customer_id"),
        "category": (products, "product_id"),
    }
    lookups = [
        (table.select(key, normalized(attribute).alias(attribute)), key)
        for attribute, (table, key) in cube_dims.items()
    ]
    sales = fact.select(*(key for _, key in lookups), "quantity", "total_price")
    base_totals = (
        lookup_all(sales, lookups).fillna("").groupBy(*cube_dims).agg(*sales_totals())
    )
    return base_totals.cube(*cube_dims).agg(*_reaggregate_totals())


def compute_store_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and year-to-date revenue per store."""
    month = col("month_start")
    revenue = col("revenue")
    previous = col("previous_revenue")
    monthly = (
        filter_dated_sales(fact.where(isnotnull("store_id")), dates)
        .groupBy("store_id", trunc("sale_date", "month").alias("month_start"))
        .agg(sum_money("total_price").alias("revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy(month)
    ytd_window = Window.partitionBy("store_id", year(month)).orderBy(month)
    is_consecutive = lag(month).over(store_window) == add_months(month, -1)
    return (
        monthly.withColumn(
            "previous_revenue", when(is_consecutive, lag(revenue).over(store_window))
        )
        .withColumn(
            "growth", when(previous > 0, safe_divide(revenue - previous, previous))
        )
        .withColumn("year_to_date", F.sum(revenue).over(ytd_window).cast(REVENUE))
    )


def rolling_category_revenue(
    fact: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute gap-filled daily revenue per category, with trailing 7-day and 28-day totals.

    The date spine is partitioned by category and year, with a 27-day lookback, so that an outlier
    date cannot leave a single task with a very long date range.
    """
    sales = filter_dated_sales(
        fact.select("date_id", "product_id", "total_price"), dates
    )
    group_cols = ["category", "sale_date"]
    daily = stage(
        with_category(sales, products)
        .groupBy(group_cols)
        .agg(sum_money("total_price").alias("revenue"))
    )
    date_bounds = F.min("sale_date"), F.max("sale_date")
    min_date, max_date = map(date_literal, daily.agg(*date_bounds).first())
    start = greatest(min_date, date_sub(make_date("year", lit(1), lit(1)), 27))
    end = least(max_date, make_date("year", lit(12), lit(31)))
    date_spine = (
        daily.select("category")
        .distinct()
        .withColumn("year", explode(sequence(year(min_date), year(max_date))))
        .repartition(get_shuffle_partitions(daily), "category", "year")
        .withColumn("sale_date", explode(sequence(start, end)))
    )
    years = sequence(year("sale_date"), year(date_add("sale_date", 27)))
    gap_filled = (
        union_all([daily.withColumn("year", explode(years)), date_spine])
        .repartition("category", "year")
        .groupBy(*group_cols, "year")
        .agg(sum_money("revenue").alias("revenue"))
    )
    base_window = Window.partitionBy("category", "year").orderBy("sale_date")
    windows = {
        f"revenue_{days}d": base_window.rowsBetween(1 - days, 0) for days in (7, 28)
    }
    totals = {
        name: F.sum("revenue").over(window).cast(REVENUE)
        for name, window in windows.items()
    }
    return (
        gap_filled.withColumns(totals)
        .where(year("sale_date") == col("year"))
        .drop("year")
    )


def _reaggregate_totals() -> tuple[Column, ...]:
    """Return expressions that sum pre-aggregated ``sales_totals`` columns."""
    return (
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )
