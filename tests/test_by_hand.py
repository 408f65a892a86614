"""Test the jobs against hand-calculated results for a five-order dataset. All data and questions are synthetic.

Customer 2 and product 102 are duplicated, so the joins fan out order 8 to four rows and order 10 to two. The fact
table therefore has nine rows totalling 200, while the source orders total 150.
"""

from datetime import date, datetime

import pytest

from ordermill.jobs import discover_jobs
from tests import shops
from tests.compare import assert_rows_equal
from tests.shops import HEADER, make_order

JOBS = discover_jobs()
JAN_1, JAN_15, JAN_29 = (date(2025, 1, day) for day in (1, 15, 29))
FEB_1, MAR_1 = date(2025, 2, 1), date(2025, 3, 1)
FIRST_LOAD = datetime(2025, 1, 2)
SECOND_LOAD = datetime(2025, 2, 2)
ANN = {"customer_id": 1, "name": "Ann", "segment": "Retail"}
BO = {"customer_id": 2, "name": "Bo", "segment": "Trade"}
DESK = {"product_id": 101, "product_name": "Desk", "category": "Office", "price": 5.0}
LAMP = {"product_id": 102, "product_name": "Lamp", "category": "Home", "price": 30.0}


def make_timestamp(hour, minute=0):
    return datetime(2025, 1, 1, hour, minute)


def request(request_id, asked_at, *field_values):
    fields = dict(
        zip(
            ("question", "planner_reply", "analyst_status", "analyst_reply"),
            field_values,
        )
    )
    return {"request_id": request_id, "session_id": "s", "asked_at": asked_at, **fields}


def visit(user_id, *hours):
    event_types = ("view", "click", "purchase")
    return [
        {"user_id": user_id, "event_type": event, "ts": make_timestamp(hour)}
        for event, hour in zip(event_types, hours)
    ]


SHOP = {
    "customers": [ANN, BO, BO],
    "products": [DESK, LAMP, LAMP],
    "incremental_orders": [
        make_order("7", 1, 101, 2, 100.0, "2025-01-01", created_at=FIRST_LOAD),
        make_order("8", 2, 102, 1, 10.0, "2025-01-01", created_at=FIRST_LOAD),
        make_order("10", 1, 102, 1, 20.0, "2025-01-15", created_at=SECOND_LOAD),
        make_order("7", 9, 101, -1, -10.0, "2025-02-01", created_at=SECOND_LOAD),
        make_order(None, 1, 101, 1, 30.0, "2025-02-01", created_at=SECOND_LOAD),
    ],
    "processed_files": [{"file_name": "a.csv"}],
    "daily_orders": shops.delivery(
        {
            "a.csv": [make_order("lost", 1, 101, 1, 5.0)],
            "b.csv": [
                make_order("8", 2, 102, 1, 15.0, "2025-01-01"),
                make_order("X", 3, 101, 1, 8.0, "2025-02-01"),
            ],
            "c.csv": [make_order("X", 3, 101, 1, 9.0, "2025-02-01")],
            "d.csv": [
                make_order(
                    "x ", 1, 101, 2, 6.0, "2025-03-01", created_at=datetime(2025, 5, 1)
                )
            ],
        }
    ),
    "order_file_lines": [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in {
            "a.csv": [HEADER],
            "b.csv": [HEADER, "1", ""],
            "c.CSV": ["x"],
        }.items()
        for line_no, line in enumerate(lines, 1)
    ],
    "customer_exports": [
        {**customer, "export_date": day}
        for day, customers in {
            JAN_1: [{**ANN, "segment": "Old"}, BO],
            FEB_1: [ANN],
            MAR_1: [ANN, BO],
        }.items()
        for customer in customers
    ],
    "order_snapshot": [make_order(8, 2, 102, 1, 10.0, "2025-01-01")] * 2
    + [make_order(10, amount=25.0), make_order(11)],
    "ask_requests": [
        request(
            3,
            make_timestamp(10),
            "PRODUCT by segment?",
            " anomalies_sales\n,x,top_products,anomalies_sales",
            "ok",
            "Desk.",
        ),
        request(1, make_timestamp(10, 1), "productivity", "Top_Products", "error"),
        request(2, make_timestamp(11), "", None, "quota"),
    ],
    "events": visit(1, 1, 2, 3) + visit(2, 1, 1, 2) + visit(3, 1, 3, 2) + visit(4, 1),
}

# Job name -> (columns to select, expected rows).
EXPECTED = {
    "stg_customers": ("*", [(1, "Ann", "Retail"), *[(2, "Bo", "Trade")] * 2]),
    "stg_products": ("*", [(101, "Desk", "Office"), *[(102, "Lamp", "Home")] * 2]),
    "stg_orders": (
        "order_id amount",
        [("7", 100.0), ("8", 10.0), ("10", 20.0), ("7", -10.0), (None, 30.0)],
    ),
    "sales_enriched": (
        "computed_unit_price",
        [(50.0,), *[(10.0,)] * 5, *[(20.0,)] * 2, (30.0,)],
    ),
    "incremental_load": (
        "file_name order_id unit_price",
        [("b.csv", "X", 8.0), ("d.csv", "x ", 3.0)],
    ),
    "indexed_load": (
        "file_name order_id unit_price",
        [("b.csv", "X", 8.0), ("d.csv", "x ", 3.0)],
    ),
    "load_audit": (
        "file_name rows_read rows_after",
        [("b.csv", 2, 6), ("c.csv", 1, 6), ("d.csv", 1, 7)],
    ),
    "unstored_orders": ("file_name order_id", [("a.csv", "lost")]),
    "redelivery_conflicts": (
        "*",
        [("b.csv", 2, "8", 15.0, None, 10.0), ("c.csv", 2, "X", 9.0, "b.csv", 8.0)],
    ),
    "pending_order_files": (
        "*",
        [
            ("a.csv", "processed", None, 1),
            ("b.csv", "pending", 1, 3),
            ("c.CSV", "ignored", None, 1),
        ],
    ),
    "order_file_layouts": ("*", [(HEADER.split(","), True, 2, 1, "a.csv", "b.csv")]),
    "customer_history": (
        "customer_id version segment valid_from valid_to",
        [
            (1, 1, "Old", JAN_1, FEB_1),
            (1, 2, "Retail", FEB_1, None),
            (2, 1, "Trade", JAN_1, FEB_1),
            (2, 2, "Trade", MAR_1, None),
        ],
    ),
    "fct_sales_as_loaded": (
        "amount segment",
        [
            (100.0, "Old"),
            (10.0, "Trade"),
            (20.0, "Retail"),
            (-10.0, None),
            (30.0, "Retail"),
        ],
    ),
    "segment_restatement": (
        "*",
        [("Old", "Retail", 1, 100.0), ("Trade", "Trade", 1, 10.0)]
        + [("Retail", "Retail", 2, 50.0), (None, None, 1, -10.0)],
    ),
    "watermark_missed_orders": (
        "*",
        [(FIRST_LOAD.date(), None, 2, 0, 0.0), (SECOND_LOAD.date(), "8", 3, 3, 40.0)],
    ),
    "revenue_by_segment": ("*", [("Retail", 170.0), ("Trade", 40.0), (None, -10.0)]),
    "revenue_by_segment_by_day": (
        "order_date revenue",
        [(JAN_1, 100.0), (JAN_1, 40.0), (JAN_15, 40.0), (FEB_1, -10.0), (FEB_1, 30.0)],
    ),
    "top_products_by_day": (
        "order_date product_name units_sold revenue_rank",
        [
            (JAN_1, "Desk", 2, 1),
            (JAN_1, "Lamp", 4, 2),
            (JAN_15, "Lamp", 2, 2),
            (FEB_1, "Desk", 0, 4),
        ],
    ),
    "mart_refresh_preview": (
        "position group_key",
        [
            (1, "2025-01"),
            (2, "2025-02"),
            (1, "Retail"),
            (2, "Trade"),
            (3, None),
            (1, "Desk"),
            (2, "Lamp"),
        ],
    ),
    "warehouse_model_build": (
        "row_count total_amount",
        [
            (3, None),
            (3, None),
            (5, 150.0),
            *[(rows, 200.0) for rows in (9, 9, 2, 3, 5, 2, 4, 3)],
        ],
    ),
    "warehouse_model_update": (
        "row_count total_amount",
        [
            (3, None),
            (3, None),
            (7, 164.0),
            *[(rows, 214.0) for rows in (11, 11, 3, 3, 6, 2, 5, 4)],
        ],
    ),
    "daily_mart_refresh": (
        "revenue refreshed",
        [
            (100.0, False),
            (40.0, False),
            (40.0, False),
            (-2.0, True),
            (30.0, True),
            (6.0, True),
        ],
    ),
    "customer_ltv_merge": (
        "customer_id lifetime_value change",
        [
            (1, 156.0, "updated"),
            (2, 10.0, "kept"),
            (3, 8.0, "inserted"),
            (9, -10.0, "kept"),
        ],
    ),
    "fct_sales_upsert": (
        "amount change",
        [(amount, "kept") for amount in (100.0, 20.0, 20.0, -10.0, 30.0)]
        + [*[(15.0, "updated")] * 4, (9.0, "inserted"), (6.0, "inserted")],
    ),
    "order_quality_checks": ("*", [(5, 1, 1, FEB_1)]),
    "duplicate_orders": ("*", [("7", 2)]),
    "data_test_report": (
        "test failures",
        [("not_null", 0)] * 9
        + [
            *[("not_null", 1)] * 2,
            *[("unique", 1)] * 3,
            ("unique", 3),
            ("relationships", 0),
            ("relationships", 1),
        ],
    ),
    "data_test_failures": (
        "model test value row_count",
        [
            ("stg_customers", "unique", "2", 2),
            ("stg_products", "unique", "102", 2),
            ("stg_orders", "not_null", None, 1),
            ("stg_orders", "unique", "7", 2),
            ("stg_orders", "relationships", "9", 1),
            ("fct_sales", "not_null", None, 1),
            *[
                ("fct_sales", "unique", value, rows)
                for value, rows in (("7", 2), ("8", 4), ("10", 2))
            ],
        ],
    ),
    "daily_run_status": (
        "status measure",
        [("ok", 2), ("warned", 3), ("ok", 11), ("failed", 7)],
    ),
    "quarantine_and_publish": (
        "order_id status customer_name",
        [
            ("7", "published", "Ann"),
            ("8", "published", "Bo"),
            ("10", "published", "Ann"),
        ]
        + [("7", "unknown_customer", None), (None, "null_value", None)],
    ),
    "load_quality_trend": (
        "total_rows null_order_ids unknown_customers faulty_rows",
        [(2, 0, 0, 0), (3, 1, 1, 2)],
    ),
    "orphan_orders": ("*", [("7", 9, 101, -10.0, FEB_1, True, False)]),
    "dimension_fanout": (
        "*",
        [("customers", 2, 2, 1, 10.0), ("products", 102, 2, 2, 40.0)],
    ),
    "order_id_variants": ("*", [("x", 2, 3)]),
    "snapshot_reconciliation": (
        "*",
        [
            ("8", "equal", 2, 1, 20.0, 10.0),
            ("10", "different", 1, 1, 25.0, 20.0),
            ("11", "missing", 1, 0, 10.0, None),
        ],
    ),
    "product_share": ("*", [("Desk", 120.0, 60.0), ("Lamp", 80.0, 40.0)]),
    "segment_share": (
        "*",
        [("Retail", 170.0, 85.0), ("Trade", 40.0, 20.0), (None, -10.0, -5.0)],
    ),
    "segment_month_growth": (
        "segment month absolute_change",
        [("Retail", "2025-01", None), ("Retail", "2025-02", -110.0)]
        + [("Trade", "2025-01", None), (None, "2025-02", None)],
    ),
    "revenue_change_drivers": (
        "previous_revenue current_revenue contribution_points",
        [
            (100.0, 30.0, -70 / 1.8),
            *[(40.0, 0.0, -40 / 1.8)] * 2,
            (0.0, -10.0, -10 / 1.8),
        ],
    ),
    "daily_revenue_anomalies": (
        "*",
        [("Office", JAN_29, 0.0, 25.0), ("Home", JAN_29, 0.0, 20.0)],
    ),
    "refund_rates": (
        "gross_revenue refunded refund_rate",
        [(100.0, 0.0, 0.0), (80.0, 0.0, 0.0), (30.0, 10.0, 100 / 3)],
    ),
    "late_order_restatement": (
        "order_month months_late added_revenue reported_revenue",
        [
            ("2025-01", 0, 110.0, 110.0),
            ("2025-01", 1, 20.0, 130.0),
            ("2025-02", 0, 20.0, 20.0),
        ],
    ),
    "top_products_per_month": (
        "product_name share revenue_rank",
        [("Desk", 100 / 1.8, 1), ("Lamp", 80 / 1.8, 2), ("Desk", 100.0, 1)],
    ),
    "product_abc_classes": (
        "*",
        [("Desk", 120.0, 1, 60.0, "A"), ("Lamp", 80.0, 2, 100.0, "A")],
    ),
    "price_realisation": (
        "paid_unit_price realisation",
        [(50.0, 1000.0), (15.0, 50.0), (30.0, 600.0)],
    ),
    "products_bought_together": ("*", [(101, 1, 102, 1, 1.0), (102, 1, 101, 1, 1.0)]),
    "top_customers_per_segment": (
        "*",
        [
            ("Retail", 1, 170.0, 4, 1, 100.0),
            ("Trade", 2, 40.0, 4, 1, 100.0),
            (None, 9, -10.0, 1, 1, 100.0),
        ],
    ),
    "customer_rfm_scores": (
        "*",
        [
            (1, 0, 3, 150.0, 2, 4, 4),
            (2, 31, 1, 10.0, 1, 1, 2),
            (9, 0, 1, -10.0, 2, 1, 1),
        ],
    ),
    "cohort_ltv_curve": (
        "cohort_month month_offset retention cumulative_value_per_customer",
        [
            ("2025-01", 0, 100.0, 65.0),
            ("2025-01", 1, 50.0, 80.0),
            ("2025-02", 0, 100.0, -10.0),
        ],
    ),
    "sales_funnel": ("*", [(JAN_1, 4, 2, 1, 25.0)]),
    "route_questions": (
        "*",
        [
            (3, "revenue_by_segment", "segment"),
            (1, "top_products", "product"),
            (2, "monthly_revenue", None),
        ],
    ),
    "parse_tool_list": (
        "*",
        [
            (3, 1, "anomalies_sales", "planner"),
            (3, 2, "top_products", "planner"),
            (1, 1, "top_products", "keyword"),
            (2, 1, "monthly_revenue", "planner_error"),
        ],
    ),
    "llm_tool_planning": (
        "decided_by replayed",
        [("planner", True), ("keyword", True), ("planner_error", True)],
    ),
    "agent_usage_daily": (
        "tool requests sessions fallback_plans quota_answers failed_answers",
        [
            ("anomalies_sales", 1, 1, 0, 0, 0),
            ("top_products", 2, 1, 1, 0, 1),
            ("monthly_revenue", 1, 1, 1, 1, 0),
        ],
    ),
    "session_transcript": (
        "turn request_id role",
        [
            (1, 3, "user"),
            (2, 3, "assistant"),
            (3, 1, "user"),
            (4, 2, "user"),
            (5, 2, "assistant"),
        ],
    ),
    "session_context": (
        "earlier_questions seconds_since_previous",
        [
            ([], None),
            (["PRODUCT by segment?"], 60),
            (["PRODUCT by segment?", "productivity"], 3540),
        ],
    ),
    "stream_fact_append": (
        "order_id amount segment",
        [("X", 8.0, None), ("x ", 6.0, "Retail")],
    ),
    "stream_order_dedup": (
        "amount deliveries",
        [(5.0, 1), (15.0, 1), (8.0, 2), (6.0, 1)],
    ),
    "stream_hourly_orders": (
        "order_rows late_rows revenue",
        [(4, 0, 37.0), (1, 1, 6.0)],
    ),
    "stream_quality_monitor": (
        "total_rows passed",
        [(1, True), (2, False), (1, False), (1, True)],
    ),
    "stream_chat_sessions": (
        "*",
        [
            ("s", make_timestamp(10), make_timestamp(10, 1), 2, 1),
            ("s", make_timestamp(11), make_timestamp(11), 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return shops.write(tmp_path_factory.mktemp("shop"), **SHOP)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert_rows_equal(
        JOBS[name](spark, shop_dir).select(columns.split()), expected_rows
    )


def test_iterative_low_months_recomputes_mean_after_excluding_outliers(spark, tmp_path):
    orders = [
        make_order("a", amount=amount, day=f"2025-0{n}-01")
        for n, amount in enumerate((100.0, 100.0, 70.0, 10.0), 1)
    ]
    low_months_df = JOBS["iterative_low_months"](
        spark, shops.write(tmp_path, incremental_orders=orders)
    )
    assert_rows_equal(
        low_months_df,
        [(101, "2025-04", 10.0, 1, 70.0), (101, "2025-03", 70.0, 2, 90.0)],
    )


def test_amount_outliers_flags_sales_and_refunds_at_exactly_ten_times_list_price(
    spark, tmp_path
):
    cases = {
        "exact": (1, 10.70),
        "refund": (-3, -32.10),
        "below": (1, 10.69),
        "free": (0, 99.0),
        "signs": (-1, 99.0),
    }
    orders = [
        make_order(name, quantity=quantity, amount=amount)
        for name, (quantity, amount) in cases.items()
    ]
    data_dir = shops.write(
        tmp_path, incremental_orders=orders, products=[{**DESK, "price": 1.07}]
    )
    assert_rows_equal(
        JOBS["amount_outliers"](spark, data_dir).select("order_id"),
        [("exact",), ("refund",)],
    )
