"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starloom.functions.dates import date_literal
from starloom.functions.numbers import sum_money
from starloom.operators.facts import filter_dated_sales, is_known_customer
from starloom.scratch import cached, stage
from starloom.session import run_concurrently

FEATURES = ("recency_days", "sales", "revenue")

# k-means only finds a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4


def segment_customers(
    fact: DataFrame, dates: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return the RFM features and ``segment`` of each known customer with a dated sale."""
    totals = stage(
        filter_dated_sales(fact.where(is_known_customer()), dates)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_date"),
            count("*").alias("sales"),
            sum_money("total_price").alias("revenue"),
        )
    )
    max_date = date_literal(totals.agg(F.max("last_date")).first()[0])
    points = _with_scaled_features(
        totals.withColumn("recency_days", datediff(max_date, "last_date"))
    )
    centroids = _fit_centroids(points, num_segments)
    return points.select(
        "customer_id", *FEATURES, _find_nearest_centroid(centroids).alias("segment")
    )


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``point``: the log-transformed features, standardized to mean 0 and variance 1."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES
    ]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    scaled_features = (
        (feature - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    return customers.withColumn("point", array(*scaled_features))


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means centroids on deduplicated points, weighted by customer count."""
    distinct_points = stage(points.groupBy("point").agg(count("*").alias("weight")))
    if distinct_points.count() <= num_segments:
        return sorted(row.point for row in distinct_points.collect())

    train_df = (
        distinct_points.repartition(
            points.sparkSession.sparkContext.defaultParallelism, "point"
        )
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "weight")
    )
    estimators = (
        KMeans(k=num_segments, weightCol="weight", seed=seed, maxIter=100, tol=0.005)
        for seed in range(NUM_INITIALIZATIONS)
    )
    with cached(train_df):
        models = run_concurrently(
            points.sparkSession, (partial(e.fit, train_df) for e in estimators)
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to ``point``."""
    if not centroids:
        return lit(0)

    def squared_distance(centroid: list[float]) -> Column:
        return sum((col("point")[n] - value) ** 2 for n, value in enumerate(centroid))

    candidates = (
        struct(squared_distance(centroid).alias("distance"), lit(n).alias("segment"))
        for n, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))["segment"]
