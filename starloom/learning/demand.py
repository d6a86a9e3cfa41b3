"""Forecast and backtest daily sales per product category.

The model is multiplicative. Each category has a *level*: its recent daily sales, adjusted for
day-of-week effects. The *weekday* factors and the *seasonal* factor (the change over the same weeks
a year ago) are pooled across categories, since most have too few sales to estimate their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
)

from starloom.functions.dates import date_literal
from starloom.functions.numbers import sum_or_zero
from starloom.operators.facts import filter_dated_sales, with_category
from starloom.operators.joins import lookup
from starloom.scratch import stage

HALF_LIFE_DAYS = 14

# 52 weeks, so that days a year apart fall on the same weekday.
YEAR_DAYS = 364

# Pseudo-count added to both observed and expected sales to shrink factors toward 1.
PRIOR_SALES = 50


def backtest_demand(
    fact: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    horizon: int = 28,
    outlier_factor: float = 2,
) -> DataFrame:
    """Hold out the last ``horizon`` days and forecast them from earlier sales.

    Returns the ``actual`` count, the ``forecast`` and a ``baseline`` (the mean of the last
    ``horizon`` training days) for each training category and holdout day. Daily training totals
    are capped at ``outlier_factor`` times their 90th percentile.
    """
    keys = ["category", "sale_date"]
    sales = with_category(
        filter_dated_sales(fact.select("date_id", "product_id"), dates), products
    )
    daily = stage(sales.groupBy(keys).agg(count("*").alias("actual")))
    max_date, span_days = daily.agg(
        F.max("sale_date"), datediff(F.max("sale_date"), F.min("sale_date"))
    ).first()
    cutoff = date_sub(date_literal(max_date), horizon)
    training_days = max((span_days or 0) - horizon + 1, 1)

    # ``lag`` is the number of days before the training cutoff; ``lag`` mod 7 indexes the weekday.
    lag = datediff(cutoff, "sale_date")
    actual = col("actual")
    train_df = _with_outlier_adjusted_sales(daily.where(lag >= 0), outlier_factor)
    dow_factors = _compute_weekday_factors(train_df, lag, training_days)
    dow_factor = get(lit(dow_factors), pmod(lag, lit(7)))
    seasonality = _compute_seasonal_factor(
        train_df, lag, training_days, dow_factors, horizon
    )
    categories = train_df.groupBy("category").agg(
        _estimate_level(lag, training_days, dow_factors).alias("level"),
        (sum_or_zero(when(lag < horizon, actual)) / horizon).alias("baseline"),
    )
    forecast_dates = sequence(date_add(cutoff, 1), date_add(cutoff, horizon))
    return (
        categories.withColumn("sale_date", explode(forecast_dates))
        .join(daily.where(lag < 0), keys, "left")
        .fillna(0, ["actual"])
        .select(
            *keys,
            "actual",
            "baseline",
            (col("level") * dow_factor * seasonality).alias("forecast"),
        )
    )


def _with_outlier_adjusted_sales(
    train_df: DataFrame, outlier_factor: float
) -> DataFrame:
    """Add the training target ``usual``: sales with outlier days scaled down."""
    totals = train_df.groupBy("sale_date").agg(F.sum("actual").alias("day_total"))
    p90_total = totals.agg(percentile_approx("day_total", 0.9)).first()[0] or 0
    scale = least(lit(1.0), outlier_factor * p90_total / col("day_total"))
    return lookup(train_df, totals, "sale_date").withColumn(
        "usual", col("actual") * scale
    )


def _compute_weekday_factors(
    train_df: DataFrame, lag: Column, num_days: int
) -> list[float]:
    """Compute each weekday's sales relative to the daily mean, including days with no sales."""
    weekday_sales = (when(pmod(lag, lit(7)) == n, col("usual")) for n in range(7))
    totals = train_df.agg(*map(sum_or_zero, weekday_sales)).first()
    daily_mean = sum(totals) / num_days
    return [
        _smoothed_ratio(total, daily_mean * len(range(n, num_days, 7)))
        for n, total in enumerate(totals)
    ]


def _estimate_level(lag: Column, num_days: int, dow_factors: list[float]) -> Column:
    """Aggregate sales into an exponentially weighted daily mean, adjusted for day of week."""
    exposure = sum(
        0.5 ** (n / HALF_LIFE_DAYS) * dow_factors[n % 7] for n in range(num_days)
    )
    weighted_sales = when(lag >= 0, col("usual") * F.pow(0.5, lag / HALF_LIFE_DAYS))
    return sum_or_zero(weighted_sales) / exposure


def _compute_seasonal_factor(
    train_df: DataFrame,
    lag: Column,
    num_days: int,
    dow_factors: list[float],
    horizon: int,
) -> float:
    """Return the smoothed actual-to-forecast ratio a year ago, or 1 if history is too short."""
    if num_days < YEAR_DAYS + horizon:
        return 1.0
    prior_year_lag = lag - YEAR_DAYS
    level, sales = train_df.agg(
        _estimate_level(prior_year_lag, num_days - YEAR_DAYS, dow_factors),
        sum_or_zero(when(prior_year_lag.between(-horizon, -1), col("usual"))),
    ).first()
    return _smoothed_ratio(
        sales, level * sum(dow_factors[n % 7] for n in range(-horizon, 0))
    )


def _smoothed_ratio(observed: float, expected: float) -> float:
    return (observed + PRIOR_SALES) / (expected + PRIOR_SALES)
