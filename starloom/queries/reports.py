"""Exact reports over the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER
from starloom.reports import customers, partners, products, revenue
from starloom.sources.tables import InputTables


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, units, revenue and customers by month, with quarter, year and grand totals."""
    inputs = InputTables(spark, data_dir)
    return revenue.compute_calendar_rollup(inputs.fact(), inputs.dates())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store country, pet type and product category, with all subtotals."""
    inputs = InputTables(spark, data_dir)
    return revenue.sales_cube(
        inputs.fact(), *map(inputs.dimension, (STORE, CUSTOMER, PRODUCT))
    )


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly revenue, month-over-month growth and year-to-date total."""
    inputs = InputTables(spark, data_dir)
    return revenue.compute_store_growth(inputs.fact(), inputs.dates())


def rolling_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category, with trailing 7-day and 28-day totals."""
    inputs = InputTables(spark, data_dir)
    products_df = inputs.dimension(PRODUCT)
    return revenue.rolling_category_revenue(inputs.fact(), inputs.dates(), products_df)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer, ranked by revenue."""
    inputs = InputTables(spark, data_dir)
    return customers.customer_value(inputs.fact(), inputs.dates())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    inputs = InputTables(spark, data_dir)
    return customers.cohort_retention(inputs.fact(), inputs.dates())


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue within each country."""
    inputs = InputTables(spark, data_dir)
    return partners.seller_ranking(inputs.fact(), inputs.dimension(SELLER))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's revenue, product and store counts, and mean product rating."""
    inputs = InputTables(spark, data_dir)
    return partners.supplier_scorecard(
        inputs.fact(), *map(inputs.dimension, (SUPPLIER, PRODUCT))
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    inputs = InputTables(spark, data_dir)
    return products.get_top_products(inputs.fact(), inputs.dimension(PRODUCT))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same customer in the same store on the same day."""
    inputs = InputTables(spark, data_dir)
    return products.find_copurchased_products(inputs.fact(), inputs.dates())


def sales_outside_shelf_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales before a product's release date or after its expiry date."""
    inputs = InputTables(spark, data_dir)
    return products.find_sales_outside_shelf_life(
        inputs.fact(), inputs.dates(), inputs.dimension(PRODUCT)
    )
