"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from ordermill.operators import sketches
from ordermill.plans.customers import approx_active_customers, approx_heavy_hitters
from ordermill.plans.revenue import approx_order_value_quantiles
from ordermill.plans.shared_sql import FACT_CTE, MONTH
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_tolerance(spark, data_dir):
    query = f"""
    SELECT category, period, count(DISTINCT customer_id) FROM (
        SELECT *, unnest([{MONTH}, strftime(order_date, '%Y'), 'all']) AS period
        FROM incremental_orders LEFT JOIN products USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in collect_sorted_rows(run_sql(data_dir, query))}
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_active_customers(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.04)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    query = f"WITH {FACT_CTE} SELECT segment, {MONTH}, list(amount) FROM fact WHERE amount IS NOT NULL GROUP BY ALL"
    groups = {
        row[:2]: sorted(row[2]) for row in collect_sorted_rows(run_sql(data_dir, query))
    }
    estimates = collect_sorted_rows(approx_order_value_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for segment, month, count, *quantiles in estimates:
        amounts, tolerance = groups[segment, month], 0.005 * count + 1
        for q, amount in zip(sketches.QUANTILES.values(), quantiles, strict=True):
            assert amount in amounts
            assert (
                bisect_left(amounts, amount) + 1 - tolerance
                <= q * count
                <= bisect_right(amounts, amount) + tolerance
            )


def test_heavy_hitters(spark, data_dir):
    heavy_hitters = collect_sorted_rows(approx_heavy_hitters(spark, data_dir))
    for kind in ("customer", "product"):
        query = f"SELECT {kind}_id, count(*) FROM incremental_orders WHERE {kind}_id IS NOT NULL GROUP BY ALL"
        exact = dict(collect_sorted_rows(run_sql(data_dir, query)))
        total = sum(exact.values())
        estimates = {
            key: count
            for row_kind, key, count, row_total in heavy_hitters
            if row_kind == kind and row_total == total
        }
        assert {
            key for key, count in exact.items() if count >= 0.002 * total
        } <= estimates.keys()
        for key, count in estimates.items():
            assert exact[key] >= 0.001 * total >= abs(count - exact[key])


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    ids = when(row_id % 500 == 0, -1).when(row_id % 1100 == 1, -2).otherwise(row_id)
    orders = spark.range(0, 400_000, numPartitions=8).select(
        ids.alias("customer_id"), row_id.alias("product_id")
    )
    ((kind, key, estimate, total),) = sketches.find_heavy_hitters(orders).collect()
    assert (kind, key, total) == ("customer", -1, 400_000)
    assert estimate == pytest.approx(800, abs=400)
