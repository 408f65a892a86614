"""Tests for marts and KPIs against hand-calculated values for a small dataset."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from ordermill.operators.marts import HEADLINE_MARTS
from ordermill.plans import kpis, marts, revenue, serving
from ordermill.sources.warehouse import Warehouse
from tests import shops
from tests.compare import assert_matches_sql, assert_rows_equal, get_reference_sql
from tests.shops import make_order


def test_top_products(spark, small_dir):
    assert_rows_equal(
        marts.top_products(spark, small_dir),
        [
            ("Laptop", 2, 2400.0, 1),
            ("Monitor", 4, 1700.0, 2),
            ("Chair", 2, 1550.0, 3),
            ("Desk", 1, 500.0, 4),
            ("Keyboard", 3, 300.0, 5),
        ],
    )


def test_customer_lifetime_values(spark, small_dir):
    ltv_df = marts.customer_ltv(spark, small_dir).select(
        "customer_id", "lifetime_value", "total_orders"
    )
    assert_rows_equal(
        ltv_df,
        [(1, 1600.0, 3), (2, 1400.0, 2), (3, 1550.0, 2), (4, 500.0, 1), (5, 1400.0, 1)],
    )


def test_executive_summary_reports_revenue_decrease(spark, small_dir):
    assert kpis.executive_summary(spark, small_dir).first().summary.splitlines() == [
        "Revenue decreased from $4,950 to $1,500, a change of -69.7%.",
        "Top product: Laptop, with $2,400 or 37.2% of revenue.",
        "Top customer segment: Consumer, with 48.8% of revenue.",
        "Unusual months: 1.",
    ]


def test_month_exactly_at_lower_threshold_is_not_an_anomaly(spark, tmp_path):
    orders = [
        make_order("a", amount=0.28, day="2025-01-01"),
        make_order("b", amount=0.42, day="2025-02-01"),
    ]
    assert kpis.sales_anomalies(
        spark, shops.write(tmp_path, incremental_orders=orders)
    ).isEmpty()


def test_fully_refunded_month_gives_zero_revenue_baseline(spark, tmp_path):
    january = [
        make_order("a", amount=amount, day="2025-01-01") for amount in (0.1, 0.2, -0.3)
    ]
    data_dir = shops.write(
        tmp_path,
        incremental_orders=[*january, make_order("b", amount=5.0, day="2025-04-01")],
    )
    assert_rows_equal(
        kpis.revenue_delta(spark, data_dir),
        [("2025-04", "2025-01", 5.0, 0.0, 5.0, 0.0)],
    )


def test_mart_is_fully_overwritten(spark, small_dir, odd_dir, warehouse):
    marts.monthly_revenue(spark, odd_dir, warehouse.root)
    marts.monthly_revenue(spark, small_dir, warehouse.root)
    assert_rows_equal(
        warehouse.read("monthly_revenue"), [("2025-01", 4950.0), ("2026-05", 1500.0)]
    )


def test_kpis_from_published_marts_match_kpis_from_orders(spark, odd_dir):
    warehouse = Warehouse.on_top_of(spark, odd_dir)
    marts.publish_marts(warehouse, HEADLINE_MARTS)
    for name, compute_kpi in serving.PUBLISHED_KPIS.items():
        assert_matches_sql(
            compute_kpi(warehouse), odd_dir, get_reference_sql(getattr(kpis, name))
        )


def test_revenue_cube_counts_distinct_customer_ids_exactly(spark, tmp_path):
    customer_ids = [0, 63, 64, 127, -1, -64, -65, 2**63 - 1, -(2**63)]
    data_dir = shops.write(
        tmp_path,
        incremental_orders=[make_order("a", cid) for cid in [*customer_ids, None] * 2],
    )
    assert_rows_equal(
        revenue.revenue_cube(spark, data_dir).select("buyers", "fact_rows").distinct(),
        [(9, 20)],
    )


@pytest.mark.parametrize(
    "name", ["customers", "mart_customer_ltv", "Top_Products", "../top_products", ""]
)
def test_read_mart_rejects_names_not_in_allowlist(spark, small_dir, name):
    with pytest.raises(serving.MartNotAllowedError):
        serving.read_mart(Warehouse(spark, small_dir), name)


def test_export_writes_full_marts_and_skips_disallowed_or_missing_ones(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse.on_top_of(spark, small_dir)
    marts.publish_marts(warehouse, HEADLINE_MARTS[:1])
    export_report = serving.export_marts(
        warehouse, ["customers", "top_products", "monthly_revenue"], str(tmp_path)
    )
    assert_rows_equal(
        export_report,
        [
            ("customers", "refused", None, None),
            ("top_products", "missing", None, None),
            ("monthly_revenue", "served", 2, 6450.0),
        ],
    )
    lines = sorted(
        line
        for part in tmp_path.glob("*/part-*")
        for line in Path(part).read_text().splitlines()
    )
    records = [json.loads(line) for line in lines]
    assert records == [
        {"month": "2025-01", "revenue": 4950},
        {"month": "2026-05", "revenue": 1500},
    ]


def test_export_overwrites_existing_output_only_when_requested(
    spark, small_dir, warehouse, tmp_path
):
    marts.monthly_revenue(spark, small_dir, warehouse.root)
    existing_export = tmp_path / "monthly_revenue.json"
    existing_export.write_text("{}")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        serving.export_marts(warehouse, ["monthly_revenue"], str(tmp_path))
    assert existing_export.read_text() == "{}"
    assert (
        serving.export_marts(
            warehouse, ["monthly_revenue"], str(tmp_path), overwrite=True
        )
        .first()
        .row_count
        == 2
    )
