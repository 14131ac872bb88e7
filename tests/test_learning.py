"""Tests for the ML models: holdout accuracy, data leakage and very small inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderlake.learning import queries
from orderlake.learning.categories import predict_categories
from orderlake.learning.churn import score_churn
from orderlake.learning.clusters import cluster_customers
from orderlake.learning.demand import forecast_demand
from orderlake.learning.recommendations import PRIOR_PURCHASES, recommend_products
from orderlake.models.queries import load_snapshot_models
from orderlake.schemas import DIMENSIONS
from tests.compare import records, fetch_sql_records, collect_tuples
from tests.samples import (
    make_catalog_line,
    customer,
    make_df,
    march,
    models,
    make_order,
)


@pytest.fixture
def folder(exports) -> str:
    return f"{exports}/sf0.01"


def test_clusters_are_compact_and_ordered_by_lifetime_value(spark, folder):
    rows = np.array(collect_tuples(queries.customer_clusters(spark, folder)))
    features = rows[:, 1:4]
    labels = rows[:, 4].astype(int)
    sql = """SELECT days_since_last_order, total_orders, greatest(lifetime_value_usd, 0)
        FROM dim_customers WHERE total_orders > 0 ORDER BY customer_id"""
    log_features = np.log1p(
        [list(row.values()) for row in fetch_sql_records(folder, sql)]
    )
    assert features == pytest.approx(
        (log_features - log_features.mean(0)) / log_features.std(0)
    )

    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_customers_share_one_cluster(spark):
    orders = [make_order(n, customer_id=n, quantity=-1) for n in range(7)]
    star_schema = models(
        spark, raw_orders=orders, raw_customers=[customer(n) for n in range(8)]
    )
    assert collect_tuples(cluster_customers(star_schema.dim_customers)) == [
        (n, 0, 0, 0, 0) for n in range(7)
    ]


def test_churn_scores_outperform_base_rate(spark, folder):
    rows = collect_tuples(queries.customer_churn_scores(spark, folder))
    sql = """SELECT customer_id, count(*) FILTER (order_date <= DATE '2026-01-30') AS earlier,
        count(*) = earlier FROM fact_orders WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING earlier > 0 ORDER BY customer_id"""
    assert [row[:3] for row in rows] == [
        tuple(row.values()) for row in fetch_sql_records(folder, sql)
    ]
    churned, predicted = np.array([row[2:] for row in rows]).T
    assert ((predicted - churned) ** 2).mean() <= 0.85 * churned.var()


def test_orders_after_cutoff_do_not_leak_into_churn_scores(spark, exports):
    facts_df = load_snapshot_models(spark, f"{exports}/sf0.001").fact_orders
    cutoff = date(2026, 1, 30)
    full_scores, cutoff_scores = (
        dict(
            collect_tuples(score_churn(df, cutoff), "customer_id", "churn_probability")
        )
        for df in (facts_df, facts_df.filter(col("order_date") <= cutoff))
    )
    assert full_scores == pytest.approx(cutoff_scores)


def test_churn_probability_defaults_to_half_without_training_data(spark):
    facts_df = models(
        spark, raw_orders=[make_order(1, order_date=march(1))]
    ).fact_orders
    assert collect_tuples(score_churn(facts_df, date(2026, 3, 1))) == [
        (1, 1, True, 0.5)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, folder):
    rows = collect_tuples(queries.store_demand_forecast(spark, folder))
    sql = "SELECT store_key, timezone('UTC', order_date)::DATE FROM stg_orders"
    order_counts = Counter(
        tuple(row.values()) for row in fetch_sql_records(folder, sql)
    )
    stores = {
        store
        for store, day in order_counts
        if store is not None and day < date(2026, 3, 4)
    }
    assert [row[:4] for row in rows] == [
        (
            store,
            day,
            order_counts[store, day],
            order_counts[store, day - timedelta(weeks=offset // 7 + 1)],
        )
        for store in sorted(stores)
        for offset, day in enumerate(
            date(2026, 3, day_of_month) for day_of_month in range(4, 32)
        )
    ]
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() < 0.8 * ((naive - actual) ** 2).sum()


def test_constant_demand_is_forecast_exactly_regardless_of_holdout_orders(spark):
    orders = [make_order(day, order_date=march(day)) for day in range(1, 15)]
    orders += [
        make_order(100 + n, order_date=march(15), store_key=f"S-{n % 2}")
        for n in range(10)
    ]
    forecast_df = forecast_demand(
        models(spark, raw_orders=orders).stg_orders, date(2026, 3, 15), days=2
    )
    assert collect_tuples(forecast_df) == [
        ("S-1", date(2026, 3, 15), 5, 1, pytest.approx(1)),
        ("S-1", date(2026, 3, 16), 0, 1, pytest.approx(1)),
    ]


def test_category_predictions_meet_holdout_accuracy_threshold(spark, folder):
    rows = records(queries.product_category_fill(spark, folder))
    test_rows = [row for row in rows if row["split"] == "test"]
    is_correct = [
        row["predicted_category"] == row["known_category"] for row in test_rows
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.7
    train_categories = {
        row["known_category"] for row in rows if row["split"] == "train"
    }
    assert {row["predicted_category"] for row in rows} <= train_categories


def test_products_without_features_get_most_frequent_category(spark):
    product_rows = [
        make_catalog_line(1),
        make_catalog_line(2, category=" Garden"),
        make_catalog_line(3, product_name="Dog Lead", brand="Wuf", category="Pets"),
        make_catalog_line(4, product_name="LEAD, long", brand=None, category="\t"),
        make_catalog_line(5, product_name=None, brand=None, category="Never taught"),
    ]
    products_df = make_df(spark, DIMENSIONS["dim_products"], product_rows)
    assert collect_tuples(
        predict_categories(products_df, held_out=col("product_id") == 5)
    )[3:] == [
        (4, None, "unlabelled", "Pets"),
        (5, "Never taught", "test", "Garden"),
    ]
    untrained_predictions_df = predict_categories(products_df, held_out=lit(True))
    assert (
        collect_tuples(untrained_predictions_df, "predicted_category") == [(None,)] * 5
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    subcategories = {
        product: rng.choice(["a", "b", "c", "all", None]) for product in range(40)
    }
    purchases = {
        customer_id: set(rng.sample(range(40), rng.randint(1, 12)))
        for customer_id in range(30)
    }
    purchases |= {30: set(range(40)), 31: set(range(37))}
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    subcategory_counts = Counter(
        subcategories[product] for product in buyer_counts.elements()
    )

    expected = []
    for customer_id, purchased in purchases.items():
        affinity = Counter(subcategories[product] for product in purchased)
        scores = {
            product: affinity[subcategories[product]]
            * (count / subcategory_counts[subcategories[product]])
            + PRIOR_PURCHASES * (count / buyer_counts.total())
            for product, count in buyer_counts.items()
            if product not in purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (customer_id, rank, product, scores[product])
            for rank, product in enumerate(top_products, start=1)
        ]

    orders = [
        make_order(0, customer_id=customer_id, product_id=product, order_date=march(1))
        for customer_id, purchased in purchases.items()
        for product in purchased
    ]
    orders += [
        make_order(0, customer_id=31, product_id=product) for product in (39, 99)
    ]
    product_rows = [
        {"product_id": product, "subcategory": name}
        for product, name in subcategories.items()
    ]
    recommendations_df = recommend_products(
        make_df(spark, "raw_orders", orders),
        make_df(spark, DIMENSIONS["dim_products"], product_rows),
        first_day=date(2026, 3, 2),
    )
    rows = collect_tuples(recommendations_df)
    assert [row[:4] for row in rows] == expected
    assert [(row[0], row[2]) for row in rows if row[4]] == [(31, 39)]


def test_recommendation_hit_rate_exceeds_best_seller_baseline(spark, folder):
    sql = """SELECT customer_id, product_id,
        order_date < TIMESTAMPTZ '2026-03-01 00:00:00+00' AS old
        FROM stg_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL"""
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for row in fetch_sql_records(folder, sql):
        (train_purchases if row["old"] else test_purchases)[row["customer_id"]].add(
            row["product_id"]
        )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not test_purchases[customer_id].isdisjoint(
            [product for product in best_sellers if product not in purchased][:5]
        )
        for customer_id, purchased in train_purchases.items()
    )
    recommendations = records(queries.product_recommendations(spark, folder))
    customers_with_hits = {
        rec["customer_id"] for rec in recommendations if rec["bought_later"]
    }
    assert len(customers_with_hits) > baseline_hits
