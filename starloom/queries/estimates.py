"""Sketch-based approximations and machine learning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.learning import categories, demand, linkage, offers, segments
from starloom.model import PRODUCT, STORE
from starloom.operators.facts import select_purchases
from starloom.reports import estimates
from starloom.scratch import new_output_path
from starloom.sinks.tables import write_table
from starloom.sources.tables import InputTables


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dimension from the raw sales."""
    return estimates.estimate_dimension_sizes(InputTables(spark, data_dir).raw_sales())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys frequent enough to skew topic partitions or a join."""
    return estimates.find_hot_keys(InputTables(spark, data_dir).raw_sales())


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale totals per category."""
    inputs = InputTables(spark, data_dir)
    return estimates.estimate_sale_quantiles(inputs.fact(), inputs.dimension(PRODUCT))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct-customer sketches per country and month, and merge them for longer periods."""
    inputs = InputTables(spark, data_dir)
    stores = inputs.dimension(STORE)
    monthly_sketches = estimates.build_monthly_reach_sketches(
        inputs.fact(), inputs.dates(), stores
    )
    return estimates.estimate_customer_reach(
        write_table(monthly_sketches, new_output_path(spark, "reach"))
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    inputs = InputTables(spark, data_dir)
    return segments.segment_customers(inputs.fact(), inputs.dates())


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last 60 days from training."""
    inputs = InputTables(spark, data_dir)
    return offers.recommend(
        offers.drop_holdout_days(select_purchases(inputs.fact(), inputs.dates()), 60)
    )


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of daily sales per category against actual sales."""
    inputs = InputTables(spark, data_dir)
    return demand.backtest_demand(
        inputs.fact(), inputs.dates(), inputs.dimension(PRODUCT)
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products, and for the newest 20% as a holdout set."""
    return categories.predict_categories(
        InputTables(spark, data_dir).dimension(PRODUCT)
    )


def link_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw sale to a customer, even when its email is blank or mistyped."""
    return linkage.link_customers(InputTables(spark, data_dir).raw_sales())
