"""Test that models outperform their baselines on held-out data and handle edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from starloom.functions.text import normalized
from starloom.learning import offers
from starloom.learning.categories import predict_categories
from starloom.learning.demand import backtest_demand
from starloom.learning.linkage import link_customers
from starloom.learning.segments import segment_customers
from starloom.model import ARRIVAL_ORDER, DIM_DATE, FACT_SALES, PRODUCT
from starloom.queries import estimates, shared_sql
from starloom.sources.tables import InputTables
from tests.awkward import write_tables
from tests.support import data_dir, make_df, raw_sales, fetch_sql_rows, values


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def compute_centroids(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    return np.array([points[segments == n].mean(axis=0) for n in range(5)])


def compute_inertia(points: np.ndarray, segments: np.ndarray) -> float:
    return ((points - compute_centroids(points, segments)[segments]) ** 2).sum()


def run_reference_kmeans(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(200):
        centroids = compute_centroids(points, assign_clusters(points, centroids))
    return assign_clusters(points, centroids)


def test_segment_features_match_sql(spark, tables_dir):
    sql = f"""
        WITH {shared_sql.SALES_CTES}
        SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date), count(*),
               {shared_sql.REVENUE}
        FROM dated WHERE customer_id <> 0 GROUP BY 1 ORDER BY 1"""
    features = estimates.segment_customers(spark, tables_dir).drop("segment")
    assert values(features) == fetch_sql_rows(sql, tables_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, scale):
    rows = np.array(
        values(estimates.segment_customers(spark, data_dir(scale))), dtype=float
    )
    log_features = np.log1p(rows[:, 1:4].clip(0))
    segments = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    assert (
        assign_clusters(points, compute_centroids(points, segments)) == segments
    ).mean() >= 0.98
    best_inertia = min(
        compute_inertia(points, run_reference_kmeans(points, seed))
        for seed in range(10)
    )
    assert compute_inertia(points, segments) <= 1.1 * best_inertia


def test_identical_customers_share_one_segment(spark):
    fact = make_df(
        spark,
        [{"customer_id": n, "date_id": 1} for n in (1, 2, 3)],
        FACT_SALES.schema(),
    )
    dates = make_df(spark, [(1, date(2024, 1, 1))], DIM_DATE.schema())
    assert values(segment_customers(fact, dates), "segment") == [0, 0, 0]


def split_purchase_history(input_dir: str) -> tuple[dict, dict]:
    """Split each customer's purchased products into training and holdout (last 60 days) sets."""
    sql = f"""
        WITH {shared_sql.SALES_CTES}
        SELECT customer_id, product_id, max(sale_date) OVER () - sale_date < 60
        FROM dated WHERE quantity > 0 AND customer_id <> 0 AND product_id IS NOT NULL"""
    history = defaultdict(set), defaultdict(set)
    for customer, product, is_held_out in fetch_sql_rows(sql, input_dir):
        history[is_held_out][customer].add(product)
    return history


def validate_recommendations(result, purchases: dict, top_k: int = 10) -> dict:
    recommended = defaultdict(list)
    catalogue = set().union(*purchases.values())
    for customer, rank, product in values(result):
        recommended[customer].append(product)
        assert rank == len(recommended[customer]) and customer in purchases
    for customer, seen in purchases.items():
        unseen = (set(recommended[customer]) - seen) & catalogue
        assert (
            len(recommended[customer])
            == len(unseen)
            == min(top_k, len(catalogue) - len(seen))
        )
    return recommended


def write_skewed_star(output_dir: Path, **hot_ids: int) -> str:
    """Write the largest sample star schema, assigning about a third of sales to each hot ID."""
    tables = {
        name: pq.read_table(f"{data_dir('sf0.1')}/{name}.parquet").to_pylist()
        for name in ("star_fact", "star_date", "star_product")
    }
    rng = Random(5)
    for sale in tables["star_fact"]:
        sale.update(
            {name: hot_id for name, hot_id in hot_ids.items() if rng.random() < 1 / 3}
        )
    return write_tables(output_dir, **tables)


@pytest.mark.parametrize(
    ("hot_ids", "gain"), [({}, 3), ({"product_id": 7, "customer_id": 9}, 1.5)]
)
def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, tmp_path, hot_ids, gain
):
    input_dir = write_skewed_star(tmp_path, **hot_ids)
    training, holdout = split_purchase_history(input_dir)
    recommended = validate_recommendations(
        estimates.recommend_products(spark, input_dir), training
    )
    buyer_counts = Counter(product for seen in training.values() for product in seen)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [
            product for product in best_sellers[: len(seen) + 10] if product not in seen
        ][:10]
        for customer, seen in training.items()
    }

    def count_hits(rankings: dict) -> int:
        return sum(
            not holdout[customer].isdisjoint(products)
            for customer, products in rankings.items()
        )

    assert count_hits(recommended) > gain * count_hits(baseline)


def test_recommendations_are_complete_when_few_unseen_products_remain(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(offers, "PAGE", 4)
    purchases = {
        1: set(range(30)),
        2: set(range(28)),
        3: set(range(15)),
        4: {29},
        5: {29, 3},
    }
    rows = [
        (customer, product) for customer, seen in purchases.items() for product in seen
    ]
    purchases_df = make_df(spark, rows, "customer_id bigint, product_id bigint")
    validate_recommendations(offers.recommend(purchases_df), purchases)


@pytest.mark.parametrize("hot_ids", [{}, {"date_id": 100}])
def test_forecast_beats_trailing_mean_baseline(spark, tmp_path, hot_ids):
    rows = estimates.forecast_category_sales(
        spark, write_skewed_star(tmp_path, **hot_ids)
    ).collect()
    errors = [
        sum(abs(row[name] - row.actual) for row in rows)
        for name in ("forecast", "baseline")
    ]
    assert errors[0] < 0.9 * errors[1]


def test_actuals_and_baselines_match_sql(spark, tables_dir):
    sql = f"""
        WITH {shared_sql.SALES_CTES}, labelled AS (
            SELECT {shared_sql.normalized("category")} AS name, sale_date,
                   max(sale_date) OVER () - 28 AS cutoff
            FROM dated LEFT JOIN star_product USING (product_id)
        )
        SELECT name, cutoff + ahead::INTEGER AS day, count(*) FILTER (sale_date - cutoff = ahead),
               count(*) FILTER (cutoff - sale_date BETWEEN 0 AND 27) / 28
        FROM labelled, range(1, 29) days(ahead)
        GROUP BY name, cutoff, ahead HAVING min(sale_date) <= cutoff ORDER BY 1, 2"""
    rows = values(estimates.forecast_category_sales(spark, tables_dir))
    assert [row[:4] for row in rows] == fetch_sql_rows(sql, tables_dir)
    assert all(0 <= row[4] < 1000 for row in rows)


def test_held_out_sales_do_not_leak_into_forecast(spark):
    days = [(n, date(2022, 1, 1) + timedelta(days=n)) for n in range(450)]

    def run_forecast(holdout_spike: int) -> list:
        sales = [{"date_id": n} for n, _ in days for _ in range(n % 7)]
        fact = make_df(
            spark, sales + [{"date_id": 422}] * holdout_spike, FACT_SALES.schema()
        )
        products = make_df(spark, [], PRODUCT.table.schema())
        result = backtest_demand(
            fact, make_df(spark, days, DIM_DATE.schema()), products
        )
        return [value for _, value in values(result, "sale_date", "forecast")]

    assert run_forecast(500) == pytest.approx(run_forecast(0))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_predictions_beat_majority_class_on_holdout(spark, scale):
    sql = f"SELECT product_id, nullif({shared_sql.normalized('category')}, '') FROM star_product"
    labels = dict(sorted(fetch_sql_rows(sql, data_dir(scale))))
    labelled = [product for product, label in labels.items() if label]
    training = set(labelled[: len(labelled) - len(labelled) // 5])
    rows = values(estimates.predict_product_category(spark, data_dir(scale)))
    assert [row[:2] for row in rows] == [
        pair for pair in labels.items() if pair[0] not in training
    ]

    ((majority_class, _),) = Counter(
        labels[product] for product in training
    ).most_common(1)
    num_errors = sum(label not in (None, predicted) for _, label, predicted in rows)
    assert num_errors <= 0.3 * sum(
        label not in (None, majority_class) for _, label, _ in rows
    )


def test_held_out_labels_do_not_leak_and_featureless_products_get_majority_class(
    spark, at_scale
):
    labelled = [
        ("ball", "Toy"),
        ("stew", "food"),
        ("stew", " FOOD"),
        (None, "food"),
        ("ball", "new"),
    ]
    rows = [(n, *product) for n, product in enumerate([*labelled, (None, " ")])]
    predicted = predict_categories(make_df(spark, rows, PRODUCT.table.schema()))
    assert values(predicted, "product_id", "label") == [(4, "new"), (5, None)]
    assert (
        values(predicted)[0][2] in ("toy", "food") and values(predicted)[1][2] == "food"
    )
    unlabelled = predict_categories(make_df(spark, rows[-1:], PRODUCT.table.schema()))
    assert values(unlabelled) == [(5, None, None)]


def test_linkage_recovers_masked_emails(spark):
    raw = InputTables(spark, data_dir("sf0.1")).raw_sales()
    is_masked = (pmod(F.hash(*ARRIVAL_ORDER), lit(20)) == 0) & (
        normalized("customer_email") != ""
    )
    ground_truth = raw.where(is_masked).select(
        *ARRIVAL_ORDER, normalized("customer_email").alias("hidden")
    )
    masked = raw.withColumn("customer_email", when(~is_masked, col("customer_email")))
    linked = link_customers(masked)
    assert linked.count() == raw.count()

    person_by_email = dict(
        linked.select("email_key", "person_key").distinct().collect()
    )
    recovered = (
        linked.join(ground_truth, list(ARRIVAL_ORDER))
        .where("link = 'recovered'")
        .collect()
    )
    num_correct = sum(
        person_by_email.get(row.hidden) == row.person_key for row in recovered
    )
    assert (
        num_correct >= 0.98 * len(recovered)
        and num_correct >= 0.9 * ground_truth.count()
    )


def test_links_misspelled_and_blank_emails_but_not_name_only_matches(spark, at_scale):
    def make_record(email: str | None, postal_code: str, pet_name: str) -> dict:
        attributes = {
            "first_name": "Ada",
            "last_name": "Vale",
            "postal_code": postal_code,
        }
        fields = {"email": email, "pet_name": pet_name, **attributes}
        return {f"customer_{name}": value for name, value in fields.items()}

    raw = raw_sales(
        spark,
        make_record("ada@one.example", "11", "Rex"),
        make_record("ADA@one.example", "11", "Rex"),
        make_record("ada@oen.example", "11", "Rex"),
        make_record(" ", "11", "rex"),
        make_record("vale@elsewhere.example", "22", "Tom"),
        make_record(None, "33", "Kit"),
        {},
    )
    canonical_email = "ada@one.example"
    assert [
        row[1:] for row in values(link_customers(raw), "row_no", "person_email", "link")
    ] == [
        *(
            (canonical_email, link)
            for link in ("email", "email", "spelling", "recovered")
        ),
        ("vale@elsewhere.example", "email"),
        *[(None, "anonymous")] * 2,
    ]


def test_unrelated_customer_sorted_between_email_variants_is_not_linked(spark):
    field_names = "email", "postal_code", "pet_name", "age", "first_name", "last_name"
    customers = [
        ("john.smith@x.example", "11", "Rex", "30", "John", "Smith"),
        ("mr.smith77@other.example", "22", "Tom", "70", "John", "Smith"),
        ("ohn.smith@x.example", "11", "Rex", "30", "John", "Smith"),
    ]
    sales = (
        {f"customer_{name}": value for name, value in zip(field_names, row)}
        for row in customers
    )
    linked = link_customers(raw_sales(spark, *sales))
    original_key, unrelated_key, typo_key = (
        key for _, key in values(linked, "row_no", "person_key")
    )
    assert original_key == typo_key != unrelated_key
