"""Test that the models beat their baselines on a holdout period without leaking holdout data into training."""

from collections import Counter
from datetime import date, timedelta
from itertools import permutations
from unittest.mock import patch

import numpy as np
import pytest

from ordermill.learning import recommendations
from ordermill.learning.clusters import customer_value_clusters
from ordermill.learning.customer_outlook import (
    customer_ltv_forecast,
    repeat_purchase_model,
)
from ordermill.learning.forecast import revenue_forecast
from ordermill.learning.recommendations import product_recommendations
from ordermill.learning.router import question_router_model
from ordermill.operators.routing import TOOLS
from ordermill.plans.shared_sql import FACT_CTE, MONTH
from tests import shops
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql

MODELS = [
    customer_value_clusters,
    customer_ltv_forecast,
    repeat_purchase_model,
    revenue_forecast,
    product_recommendations,
    question_router_model,
]


def split_orders(data_dir, condition, holdout_days):
    """Split orders matching ``condition`` into (train, holdout) at ``holdout_days`` before their latest date."""
    query = f"FROM incremental_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND {condition}"
    orders = run_sql(data_dir, query).to_pandas()
    is_holdout = orders.order_date > orders.order_date.max() - timedelta(
        days=holdout_days
    )
    return orders[~is_holdout], orders[is_holdout]


def collect_by_customer(df):
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


def test_clusters_are_converged_compact_and_ordered_by_value(spark, sample_dir):
    customers = collect_by_customer(customer_value_clusters(spark, sample_dir))
    features = [
        customers.recency_days,
        np.log(customers.total_orders),
        np.log1p(customers.lifetime_value.clip(lower=0)),
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    labels = customers.cluster.to_numpy() - 1
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert customers.groupby("cluster").lifetime_value.mean().is_monotonic_increasing


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_distinct_customer_profiles_get_separate_clusters_despite_duplicates(
    spark, tmp_path, kinds
):
    orders = [
        shops.make_order(str(n), n, amount=10.0 ** (n if n < kinds else 0))
        for n in range(200)
    ]
    clusters_df = customer_value_clusters(
        spark, shops.write(tmp_path, incremental_orders=orders)
    )
    assert_rows_equal(
        clusters_df.select("lifetime_value", "cluster").distinct(),
        [(10.0**n, n + 1) for n in range(kinds)],
    )


def test_repeat_purchase_model_separates_returning_from_churned_customers(
    spark, sample_dir
):
    customers = collect_by_customer(repeat_purchase_model(spark, sample_dir))
    train, holdout = split_orders(sample_dir, "quantity > 0", 90)
    repurchased = customers.ordered_again
    assert customers.past_orders.to_dict() == train.customer_id.value_counts().to_dict()
    assert (repurchased == customers.index.isin(holdout.customer_id)).all()
    auc = (
        customers.probability.rank()[repurchased].mean() - (repurchased.sum() + 1) / 2
    ) / (~repurchased).sum()
    assert auc >= 0.8
    assert ((customers.probability - repurchased) ** 2).mean() < repurchased.var(ddof=0)


def test_ltv_forecast_beats_mean_baseline(spark, sample_dir):
    customers = collect_by_customer(customer_ltv_forecast(spark, sample_dir))
    train, holdout = (
        orders.groupby("customer_id").amount.sum()
        for orders in split_orders(sample_dir, "true", 180)
    )
    actual = customers.actual_value
    predicted = customers.predicted_value
    assert np.allclose(customers.past_value, train) and np.allclose(
        actual, holdout.reindex(train.index, fill_value=0)
    )
    assert predicted.rank().corr(actual.rank()) >= 0.6
    assert (predicted - actual).abs().mean() < (actual - actual.mean()).abs().mean()


def test_revenue_forecast_beats_last_month_baseline(spark, sample_dir):
    query = f"WITH {FACT_CTE} SELECT category, {MONTH}, sum(amount) FROM fact WHERE order_date IS NOT NULL GROUP BY ALL"
    revenue = {
        row[:2]: row[2] or 0.0
        for row in collect_sorted_rows(run_sql(sample_dir, query))
    }
    cutoff_month, *holdout_months = sorted({month for _, month in revenue})[-4:]
    categories = {category for category, month in revenue if month <= cutoff_month}
    result = revenue_forecast(spark, sample_dir).toArrow()
    expected = [
        (category, month, revenue.get((category, month), 0.0))
        for category in categories
        for month in holdout_months
    ]
    assert_rows_equal(result.drop_columns("forecast_revenue"), expected)
    error = sum(
        abs(actual - forecast) for _, _, actual, forecast in collect_sorted_rows(result)
    )
    assert error < sum(
        abs(actual - revenue.get((category, cutoff_month), 0.0))
        for category, _, actual in expected
    )


def test_revenue_forecast_uses_full_history(spark, tmp_path):
    def run_forecast(first_amount):
        days = [
            f"{year}-{month:02}-01"
            for year in (2022, 2023, 2024)
            for month in range(1, 13)
        ]
        orders = [
            shops.make_order(
                day, amount=100.0 if day > days[0] else first_amount, day=day
            )
            for day in days
        ]
        data_dir = shops.write(tmp_path / str(first_amount), incremental_orders=orders)
        return [
            row.forecast_revenue for row in revenue_forecast(spark, data_dir).collect()
        ]

    assert run_forecast(100.0) == pytest.approx([100] * 3) != run_forecast(10_000.0)


def test_recommendations_are_independent_of_block_size(spark, odd_dir, monkeypatch):
    expected = collect_sorted_rows(product_recommendations(spark, odd_dir, top=2))
    monkeypatch.setattr(recommendations, "VOTES_PER_BLOCK", 24)
    assert_rows_equal(product_recommendations(spark, odd_dir, top=2), expected)


@pytest.mark.parametrize(("votes", "purchases"), [(1000, 1000), (24, 4)])
def test_recommendations_match_exact_scoring_without_collect_or_broadcast(
    spark, monkeypatch, votes, purchases
):
    rng = np.random.default_rng(5)
    baskets = [
        rng.choice(12, rng.integers(1, 6), replace=False).tolist() for _ in range(30)
    ] + [[99], list(range(12))]
    buyer_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for customer, basket in enumerate(baskets):
        scores = {
            candidate: sum(
                pair_counts[item, candidate] ** 2 / buyer_counts[item]
                for item in basket
            )
            for candidate in buyer_counts.keys() - basket
        }
        ranked = sorted(
            (
                -score / buyer_counts[candidate] ** 0.8,
                -buyer_counts[candidate],
                candidate,
            )
            for candidate, score in scores.items()
        )
        expected += [
            (customer, rank, candidate)
            for rank, (_, _, candidate) in enumerate(ranked[:3], 1)
        ]
    rows = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    purchases_df = spark.createDataFrame(rows, "customer_id bigint, product_id bigint")
    monkeypatch.setattr(recommendations, "VOTES_PER_BLOCK", votes)
    monkeypatch.setattr(recommendations, "PURCHASES_PER_BLOCK", purchases)
    with (
        patch.object(
            type(purchases_df),
            "toArrow",
            side_effect=AssertionError("a table was collected"),
        ),
        patch.object(
            spark.sparkContext,
            "broadcast",
            side_effect=AssertionError("a value was broadcast"),
        ),
    ):
        recommendations_df = recommendations.recommend_products(purchases_df, 3)
    assert_rows_equal(recommendations_df, expected)


@pytest.mark.parametrize("shop", ["sample_dir", "odd_dir"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    train, holdout = split_orders(
        data_dir, "quantity > 0 AND product_id IS NOT NULL", 90
    )
    train_items, holdout_items = (
        orders.groupby("customer_id").product_id.agg(set).to_dict()
        for orders in (train, holdout)
    )
    buyer_counts = train.groupby("product_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    recommended_items = {customer: [] for customer in train_items}
    for customer, rank, product, was_bought in sorted(
        collect_sorted_rows(product_recommendations(spark, data_dir))
    ):
        recommended_items[customer].append(product)
        assert rank == len(recommended_items[customer]) and was_bought == (
            product in holdout_items.get(customer, ())
        )
    hits = baseline_hits = 0
    for customer, products in recommended_items.items():
        eligible = [
            product for product in best_sellers if product not in train_items[customer]
        ]
        assert (
            len(products)
            == len(set(products).intersection(eligible))
            == min(5, len(eligible))
        )
        hits += bool(holdout_items.get(customer, set()).intersection(products))
        baseline_hits += bool(
            holdout_items.get(customer, set()).intersection(eligible[:5])
        )
    assert shop == "odd_dir" or hits > baseline_hits


def test_router_beats_keyword_baseline(spark, sample_dir):
    labelled = (
        question_router_model(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="label")
    )
    accuracy = (labelled.predicted_tool == labelled.label).mean()
    assert (
        accuracy >= 0.7 and accuracy > (labelled.keyword_tool == labelled.label).mean()
    )


def test_router_predicts_valid_tool_for_edge_case_questions(spark, odd_dir):
    assert {
        row.predicted_tool for row in question_router_model(spark, odd_dir).collect()
    } <= set(TOOLS)


@pytest.mark.parametrize(
    "model", [customer_ltv_forecast, repeat_purchase_model, revenue_forecast]
)
def test_predictions_are_finite_and_independent_of_holdout_data(
    spark, odd_dir, tmp_path, model
):
    tables = shops.make_edge_case_tables()
    dated_orders = [row for row in tables["incremental_orders"] if row["order_date"]]
    cutoff_date = max(row["order_date"] for row in dated_orders) - timedelta(days=50)
    for row in dated_orders:
        if row["order_date"] > cutoff_date:
            row.update(amount=999.0, customer_id=row["customer_id"] and 2)
    original, perturbed = (
        model(spark, data_dir).toArrow()
        for data_dir in (odd_dir, shops.write(tmp_path, **tables))
    )
    assert all(0 <= row[-1] < float("inf") for row in collect_sorted_rows(original))
    assert_rows_equal(
        perturbed.select([0, 1, 3]), collect_sorted_rows(original.select([0, 1, 3]))
    )


@pytest.mark.parametrize(
    ("model", "tested_days", "outcome"),
    [
        (customer_ltv_forecast, 180, "actual_value"),
        (repeat_purchase_model, 90, "ordered_again"),
        (revenue_forecast, 90, "actual_revenue"),
        (product_recommendations, 90, "bought_later"),
    ],
)
def test_predictions_match_later_backtest_of_same_period(
    spark, tmp_path, model, tested_days, outcome
):
    cutoff_date = date(2025, 11, 30)
    tables = shops.make_edge_case_tables()
    tables["incremental_orders"].append(
        shops.make_order("last", day=cutoff_date.isoformat())
    )
    data_dir = shops.write(tmp_path, **tables)
    predicted = collect_sorted_rows(model(spark, data_dir, backtest=False))

    holdout_order = shops.make_order(
        "later", day=(cutoff_date + timedelta(days=tested_days)).isoformat()
    )
    shops.write_part_file(data_dir, "incremental_orders", [holdout_order])
    assert predicted
    assert_rows_equal(model(spark, data_dir).drop(outcome), predicted)


@pytest.mark.concurrent
@pytest.mark.parametrize("model", MODELS)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
