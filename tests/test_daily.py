"""Tests for the daily job's stages, retries, resume behaviour and CLI."""

import logging
from unittest.mock import patch

import pytest

from ordermill.cli import main
from ordermill.plans import daily
from ordermill.plans.daily import DailyJob, Delivery
from ordermill.plans.loading import OrderLoader
from ordermill.plans.quality import (
    MAX_REPORTED_DUPLICATES,
    check_orders,
    duplicate_orders,
    order_quality_checks,
)
from ordermill.sources.warehouse import Warehouse
from tests import shops
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.crashes import SimulatedCrash, crash_before_write
from tests.shops import HEADER, write_landing_files, make_order


@pytest.fixture
def job(spark, tmp_path):
    pending_orders = shops.delivery(
        {"a.csv": [make_order("new"), make_order("7"), make_order(None)]}
    )
    warehouse = Warehouse.on_top_of(
        spark, shops.write(tmp_path, **shops.SMALL_SHOP, daily_orders=pending_orders)
    )
    return DailyJob(warehouse, Delivery(warehouse.read("daily_orders")))


def test_resumes_after_crash_and_partial_run_and_publishes_before_data_tests_fail(job):
    with crash_before_write("processed_files"), pytest.raises(SimulatedCrash):
        job.run()
    assert_rows_equal(
        job.run(until="validate"), [("load", 1, "ok", 2), ("validate", 2, "warned", 1)]
    )
    assert not job.warehouse.exists("top_products")

    with patch.object(OrderLoader, "load_deliveries", side_effect=SimulatedCrash):
        report_df = DailyJob(job.warehouse, job.delivery).run()
    assert_rows_equal(
        report_df,
        [
            ("load", 1, "ok", 2),
            ("validate", 2, "warned", 1),
            ("transform", 3, "ok", 11),
            ("test", 4, "failed", 2),
        ],
    )
    assert_rows_equal(
        job.warehouse.read("monthly_revenue"),
        [("2025-01", 4970.0), ("2026-05", 1500.0)],
    )
    assert_rows_equal(
        job.warehouse.read("data_test_runs").select("status", "failed_tests"),
        [("failed", 2)],
    )


def test_incremental_checks_skip_only_previously_checked_orders(spark, tmp_path):
    history = [make_order("1"), make_order("1"), make_order(None)]
    data_dir = shops.write(
        tmp_path, **{**shops.SMALL_SHOP, "incremental_orders": history}
    )
    warehouse = Warehouse.on_top_of(spark, data_dir)

    def run_and_get_check_results():
        report_df = DailyJob(
            warehouse, Delivery(warehouse.read("daily_orders")), check_new_only=True
        ).run()
        return report_df.filter("stage IN ('validate', 'test')").select(
            "stage", "measure"
        )

    assert_rows_equal(run_and_get_check_results(), [("validate", 3), ("test", 4)])

    shops.write_part_file(
        data_dir,
        "daily_orders",
        shops.delivery({"between.csv": [make_order("2", customer_id=99)]}),
    )
    OrderLoader(warehouse).load_deliveries(warehouse.read("daily_orders"))
    shops.write_part_file(
        data_dir,
        "daily_orders",
        shops.delivery({"next.csv": [make_order("3", quantity=None)]}),
    )
    assert_rows_equal(run_and_get_check_results(), [("validate", 0), ("test", 2)])
    failed_tests_df = (
        warehouse.read("data_test_report")
        .filter("NOT passed")
        .select("model", "column_name")
    )
    assert_rows_equal(
        failed_tests_df, [("stg_orders", "customer_id"), ("fct_sales", "quantity")]
    )


def test_load_stage_is_not_retried(job):
    with (
        patch.object(
            OrderLoader, "load_deliveries", side_effect=SimulatedCrash
        ) as mock_load,
        pytest.raises(SimulatedCrash),
    ):
        job.run()
    assert mock_load.call_count == 1
    assert_rows_equal(
        job.warehouse.read("run_log").select("stage", "status"), [("load", "error")]
    )


def test_validate_and_transform_stages_are_retried_once(job):
    check_results = check_orders(job.warehouse.read("incremental_orders"))
    with (
        patch.object(OrderLoader, "load_deliveries"),
        patch.object(
            daily, "check_orders", side_effect=[SimulatedCrash, check_results]
        ),
        patch.object(daily, "build_models", side_effect=SimulatedCrash) as mock_build,
        pytest.raises(SimulatedCrash),
    ):
        job.run()
    assert mock_build.call_count == 2
    run_log_df = job.warehouse.read("run_log").select("stage", "status")
    assert_rows_equal(
        run_log_df, [("load", "ok"), ("validate", "ok"), ("transform", "error")]
    )


def test_warning_includes_path_to_full_duplicate_report(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING, "ordermill"):
        order_quality_checks(spark, odd_dir)
    assert "'hot' (" in caplog.text
    report_df = spark.read.parquet(caplog.text.split("All are listed in ")[1].strip())
    assert report_df.count() > MAX_REPORTED_DUPLICATES
    assert_rows_equal(report_df, collect_sorted_rows(duplicate_orders(spark, odd_dir)))


def test_cli_end_to_end_over_two_daily_runs(warehouse, tmp_path, capsys):
    dimensions = {
        "customers.csv": [
            "customer_id,name,segment,country",
            "1,Customer 1,Consumer,Nowhere",
        ],
        "products.csv": [
            "product_id,product_name,category,price",
            "101,Desk,Office,500",
        ],
    }
    write_landing_files(tmp_path, dimensions)
    landing_dir = write_landing_files(
        tmp_path / "landing", {"day1.csv": [HEADER, "9,1,101,1,500,2025-01-10"]}
    )
    warehouse_args = ["--warehouse", warehouse.root]
    input_args = [
        f"--landing={landing_dir}",
        f"--customers={tmp_path}/customers.csv",
        f"--products={tmp_path}/products.csv",
    ]
    assert main(["daily", *warehouse_args, *input_args]) == 0
    assert main(["index", *warehouse_args, "--buckets", "2"]) == 0

    second_day_lines = [HEADER, "9,1,101,1,1,2025-01-10", "10,2,101,3,1500,2025-02-01"]
    write_landing_files(
        tmp_path / "landing",
        {"day2.csv": ["not an order file"], "day3.csv": second_day_lines},
    )
    assert main(["daily", *warehouse_args, *input_args]) == 1
    second_run_df = (
        warehouse.read("run_log").filter("run = 2").select("stage", "status", "measure")
    )
    expected_stages = [
        ("load", "warned", 1),
        ("validate", "ok", 0),
        ("transform", "ok", 2),
        ("test", "failed", 1),
    ]
    assert_rows_equal(second_run_df, expected_stages)

    assert main(["ask", *warehouse_args, "How did sales go?", "Best product?"]) == 0
    answers = capsys.readouterr().out
    assert "Revenue increased from $500 to $1,500, a change of 200.0%." in answers
    assert "Top product: Desk, with $2,000 or 100.0% of revenue." in answers
    assert main(["ask", *warehouse_args, "--session", "board", "Any anomalies?"]) == 0
    requests_df = warehouse.read("ask_requests").select("request_id", "session_id")
    assert_rows_equal(requests_df, [(1, "default"), (2, "default"), (3, "board")])

    assert (
        main(
            [
                "sql",
                *warehouse_args,
                "SELECT sum(computed_unit_price) + 0.5 FROM int_sales_enriched",
            ]
        )
        == 0
    )
    assert "1000.5" in capsys.readouterr().out


def test_cli_lists_and_runs_job_by_name(spark, small_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "sales_anomalies" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "sales_anomalies",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/low",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/low"),
        [("2026-05", 1500.0, "Below expected range")],
    )


def test_cli_passes_parameters_to_job(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "top_products_per_month",
                "--data",
                small_dir,
                "--set=top=1",
                f"--output={tmp_path}/top",
            ]
        )
        == 0
    )
    top_products_df = spark.read.parquet(f"{tmp_path}/top").select(
        "month", "product_name"
    )
    assert_rows_equal(top_products_df, [("2025-01", "Laptop"), ("2026-05", "Chair")])
