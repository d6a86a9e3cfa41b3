"""Customer value and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    months_between,
    trunc,
    when,
)

from starloom.functions.dates import date_literal
from starloom.functions.numbers import safe_divide, sum_money
from starloom.operators.facts import (
    filter_dated_sales,
    is_known_customer,
    with_sale_date,
)
from starloom.operators.ordering import range_partition_rows, total
from starloom.scratch import stage


def customer_value(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute RFM metrics, revenue rank and cumulative revenue share for each customer."""
    # Keep anonymous sales for now: recency is relative to the latest date in the whole fact table.
    customer_metrics = stage(
        with_sale_date(fact, dates)
        .groupBy("customer_id")
        .agg(
            count("*").alias("sales"),
            sum_money("total_price").alias("revenue"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            count_distinct("sale_date").cast("int").alias("active_days"),
        )
    )
    revenue = col("revenue")
    as_of_date, total_revenue = customer_metrics.agg(
        F.max("last_date"), F.sum(when(is_known_customer(), revenue))
    ).first()
    customers = customer_metrics.where(is_known_customer()).withColumn(
        "richest_first", -revenue
    )
    ranked = range_partition_rows(
        customers, ["richest_first", "customer_id"]
    ).with_preceding(ahead=total(lit(1)), revenue_ahead=total(revenue))
    return ranked.rows().select(
        *customer_metrics.columns,
        datediff(date_literal(as_of_date), "last_date").alias("recency_days"),
        (col("ahead") + 1).alias("place"),
        safe_divide(col("revenue_ahead") + revenue, lit(total_revenue)).alias(
            "running_share"
        ),
    )


def cohort_retention(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    month = trunc("sale_date", "month").alias("month")
    activity = (
        filter_dated_sales(fact.where(is_known_customer()), dates)
        .select("customer_id", month)
        .distinct()
    )
    active_count = col("active_customers")
    return (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_after", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_after")
        .agg(count("*").alias("active_customers"))
        # Every customer is active in their first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max(active_count).over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", safe_divide(active_count, col("cohort_size")))
    )
