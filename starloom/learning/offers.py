"""Product recommendations based on customer preference groups.

Customers and products are clustered by label propagation over the purchase graph, alternately
assigning each product to the group that buys it most and each customer to the group whose products
they buy most. Customers are recommended their group's top products that they have not yet bought.
Every step is linear in the number of purchases; no customer is scored against all products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    datediff,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from starloom.functions.dates import date_literal
from starloom.operators.joins import lookup, lookup_all, union_all
from starloom.operators.ordering import range_partition_rows, total
from starloom.scratch import stage

PROPAGATION_PASSES = 2

# Each customer's candidate ranks are distributed across tasks in pages of this size.
PAGE = 4096

BOUGHT = ["customer_id", "product_id"]


def drop_holdout_days(purchases: DataFrame, days: int) -> DataFrame:
    """Drop purchases from the last ``days`` days, which are held out for backtesting."""
    max_date = date_literal(purchases.agg(F.max("sale_date")).first()[0])
    return purchases.where(datediff(max_date, "sale_date") >= days)


def recommend(
    purchases: DataFrame, top_k: int = 10, outlier_factor: float = 20
) -> DataFrame:
    """Return ``customer_id``, ``place`` and ``product_id`` for each customer's top unseen products.

    If the group yields fewer than ``top_k``, backfill with the products that have the most buyers
    overall. Customers and products with over ``outlier_factor`` times the mean purchase count
    carry little preference signal and are downweighted during clustering.
    """
    interactions = stage(purchases.groupBy(BOUGHT).agg(count("*").alias("times")))
    customers = _cluster_by_preference(interactions, outlier_factor)
    rankings = _rank_products_by_group(lookup(interactions, customers, "customer_id"))
    group_offers = stage(_select_top_unseen(customers, rankings, interactions, top_k))

    offer_counts = group_offers.groupBy("customer_id").agg(count("*").alias("offered"))
    underfilled = customers.join(offer_counts, "customer_id", "left").fillna(
        0, ["offered"]
    )
    underfilled = stage(
        underfilled.where(col("offered") < top_k).withColumn("group", lit(0))
    )
    global_ranking = _rank_products_by_group(interactions.withColumn("group", lit(0)))
    fallback_offers = (
        _select_top_unseen(
            underfilled, global_ranking, union_all([interactions, group_offers]), top_k
        )
        .withColumn("place", (col("place") + col("offered")).cast("int"))
        .where(col("place") <= top_k)
    )
    return union_all([group_offers, fallback_offers]).select(
        "customer_id", "place", "product_id"
    )


def _cluster_by_preference(interactions: DataFrame, outlier_factor: float) -> DataFrame:
    """Return each customer's ``group`` and ``products`` count, seeding with their top product."""
    interactions = _with_vote_weights(interactions, outlier_factor)
    top_product = F.max(struct("weight", "product_volume", "product_id"))["product_id"]
    customers = stage(
        interactions.groupBy("customer_id").agg(
            top_product.alias("group"), count("*").alias("products")
        )
    )
    for _ in range(PROPAGATION_PASSES):
        votes = lookup(interactions, customers, "customer_id")
        products = stage(_assign_group_by_vote(votes, "product_id").drop("products"))
        # Downweight products bought across many groups, as they are a weak preference signal.
        weight = col("weight") * col("percent")
        votes = lookup(interactions, products, "product_id").withColumn(
            "weight", weight
        )
        customers = stage(_assign_group_by_vote(votes, "customer_id").drop("percent"))
    return customers


def _with_vote_weights(interactions: DataFrame, outlier_factor: float) -> DataFrame:
    """Add the ``weight`` of each vote. Integer weights keep group assignment deterministic.

    Very high-volume products or customers would collapse all groups into one, so their votes get
    a minimal weight and effectively only count when there are no other votes.
    """
    volume_lookups, is_outlier = [], lit(False)
    for entity in ("customer", "product"):
        volume = f"{entity}_volume"
        totals = interactions.groupBy(f"{entity}_id").agg(F.sum("times").alias(volume))
        is_outlier |= col(volume) > outlier_factor * (
            totals.agg(avg(volume)).first()[0] or 0
        )
        volume_lookups.append((totals, f"{entity}_id"))
    weight = when(is_outlier, 1).otherwise(col("times") * 1000).alias("weight")
    return stage(
        lookup_all(interactions, volume_lookups).select(
            *BOUGHT, "product_volume", weight
        )
    )


def _assign_group_by_vote(votes: DataFrame, key_col: str) -> DataFrame:
    """Return each key's highest-weighted ``group`` and its ``percent`` of the total weight."""
    group_totals = votes.groupBy(key_col, "group").agg(
        F.sum("weight").alias("weight"), count("*").alias("products")
    )
    return group_totals.groupBy(key_col).agg(
        F.max(struct("weight", "group"))["group"].alias("group"),
        ceil(100 * F.max("weight") / F.sum("weight")).alias("percent"),
        F.sum("products").alias("products"),
    )


def _rank_products_by_group(interactions: DataFrame) -> DataFrame:
    """Compute each product's ``rank`` within each group by descending buyer count."""
    buyers = interactions.groupBy("group", "product_id").agg(
        (-count("*")).alias("most_first")
    )
    ordered = range_partition_rows(buyers, ["most_first", "product_id"], ["group"])
    ranked = ordered.with_preceding(ahead=total(lit(1))).rows()
    return stage(ranked.select("group", "product_id", (col("ahead") + 1).alias("rank")))


def _select_top_unseen(
    customers: DataFrame, rankings: DataFrame, seen: DataFrame, top_k: int
) -> DataFrame:
    """Select each customer's ``top_k`` highest-ranked products that are not in ``seen``.

    Only a customer's own products can be excluded, so scanning that many extra ranks is exact.
    """
    max_rank = col("products") + top_k
    page = col("page")
    ranks = (
        customers.withColumn("page", explode(sequence(lit(1), max_rank, lit(PAGE))))
        .repartition("customer_id", "page")
        .withColumn("rank", explode(sequence(page, least(page + PAGE - 1, max_rank))))
    )
    candidates = lookup(ranks, rankings, ["group", "rank"], "inner")
    offer_rank = row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    return (
        candidates.join(seen.select(BOUGHT), BOUGHT, "left_anti")
        .withColumn("place", offer_rank)
        .where(col("place") <= top_k)
    )
