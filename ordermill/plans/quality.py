"""Warn-only quality checks, data tests that can fail a run, and reports of the offending rows."""

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.operators import quality
from ordermill.operators.data_tests import DataTest, count_failures, failing_values
from ordermill.operators.sales import Star
from ordermill.plans.fact import FACT_TABLE, get_staging_models
from ordermill.scratch import get_shared_folder
from ordermill.sources.warehouse import Warehouse, read_orders, read_star, read_table

log = logging.getLogger(__name__)

UNIQUE_ORDER_ID_TEST = DataTest("stg_orders", "order_id", "unique")
DATA_TESTS = (
    DataTest("stg_customers", "customer_id", "not_null"),
    DataTest("stg_customers", "customer_id", "unique"),
    DataTest("stg_customers", "customer_name", "not_null"),
    DataTest("stg_products", "product_id", "not_null"),
    DataTest("stg_products", "product_id", "unique"),
    DataTest("stg_products", "product_name", "not_null"),
    DataTest("stg_orders", "order_id", "not_null"),
    UNIQUE_ORDER_ID_TEST,
    DataTest("stg_orders", "customer_id", "not_null"),
    DataTest("stg_orders", "customer_id", "relationships", parent="stg_customers"),
    DataTest("stg_orders", "product_id", "not_null"),
    DataTest("stg_orders", "product_id", "relationships", parent="stg_products"),
    DataTest("stg_orders", "amount", "not_null"),
    DataTest(FACT_TABLE, "order_id", "not_null"),
    DataTest(FACT_TABLE, "order_id", "unique"),
    DataTest(FACT_TABLE, "amount", "not_null"),
    DataTest(FACT_TABLE, "quantity", "not_null"),
)
# Limits the duplicate ids shown in the warning. The report lists all of them.
MAX_REPORTED_DUPLICATES = 20

_CHECKS_SCHEMA = schemas.table(
    total_rows=schemas.BIGINT,
    null_order_ids=schemas.BIGINT,
    duplicate_ids=schemas.BIGINT,
    latest_order_date=schemas.DATE,
)
_TEST_RUNS_SCHEMA = schemas.table(
    tested_at=schemas.TIMESTAMP, status=schemas.TEXT, failed_tests=schemas.BIGINT
)


def check_orders(orders: DataFrame) -> quality.OrderProfile:
    """Profile the stored orders and log warnings for quality issues, without modifying the orders or raising.

    All duplicate ids and their counts are written to a Parquet report in the shared folder. The warning gives its path.
    """
    report_path = (
        f"{get_shared_folder(orders.sparkSession)}/reports/duplicate-ids-{uuid4().hex}"
    )
    profile = quality.profile_orders(orders, report_path)
    log.info(
        "Checked %d orders, the latest of %s",
        profile.total_rows,
        profile.latest_order_date,
    )
    log.log(
        logging.WARNING if profile.null_order_ids else logging.INFO,
        "%d orders have no id",
        profile.null_order_ids,
    )
    if profile.duplicate_ids:
        top_duplicates = profile.duplicates.orderBy(desc("row_count"), "order_id").take(
            MAX_REPORTED_DUPLICATES
        )
        summary = ", ".join(
            f"{order_id!r} ({count} rows)" for order_id, count in top_duplicates
        )
        log.warning(
            "%d order ids repeat, most often %s. All are listed in %s",
            profile.duplicate_ids,
            summary,
            report_path,
        )
    else:
        log.info("No order id repeats")
    return profile


def run_data_tests(
    warehouse: Warehouse,
    star: Star,
    fact: DataFrame,
    profile: quality.OrderProfile | None = None,
) -> tuple[DataFrame, int]:
    """Run all data tests without stopping on failure, and return the report and the number of failed tests.

    The report overwrites the ``data_test_report`` table, and the run status is appended to ``data_test_runs``. Pass a
    ``profile`` of the same orders to avoid grouping them by id again.
    """
    models = {**get_staging_models(star), FACT_TABLE: fact}
    precomputed_failures = (
        {UNIQUE_ORDER_ID_TEST: profile.duplicates} if profile else None
    )
    report = warehouse.replace(
        "data_test_report", count_failures(models, DATA_TESTS, precomputed_failures)
    )
    failed_tests = report.filter(~col("passed")).collect()
    for test in failed_tests:
        log.error(
            "Test %s on %s.%s has %d failures",
            test.test,
            test.model,
            test.column_name,
            test.failures,
        )
    run_record = (
        datetime.now(UTC),
        "failed" if failed_tests else "ok",
        len(failed_tests),
    )
    warehouse.batch_table("data_test_runs", _TEST_RUNS_SCHEMA).append(
        create_literal_df(warehouse.spark, _TEST_RUNS_SCHEMA, [run_record])
    )
    return report, len(failed_tests)


def order_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warn-only post-load checks: row count, null ids, duplicate ids and the latest order date.

    Logs the metrics and writes a report of all duplicate ids. No table is modified, and quality issues never fail the job.
    """
    profile = check_orders(read_orders(spark, data_dir))
    return create_literal_df(
        spark,
        _CHECKS_SCHEMA,
        [[getattr(profile, name) for name in _CHECKS_SCHEMA.names]],
    )


def data_test_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 17 not-null, uniqueness and relationship tests on the staging models and the fact table.

    The run is recorded as failed if any test has failures, but the report is returned either way.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    star = warehouse.star()
    report, _ = run_data_tests(warehouse, star, star.fact())
    return report


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail each data test, with their row counts, for debugging a failed run."""
    star = read_star(spark, data_dir)
    return failing_values(
        {**get_staging_models(star), FACT_TABLE: star.fact()}, DATA_TESTS
    )


def load_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per load day, the stored orders with a null id, a missing value, or an unknown customer or product.

    The data tests cover the full history at once. This shows when an issue started and whether it is getting worse.
    """
    star = read_star(spark, data_dir).with_orders(read_orders(spark, data_dir))
    return quality.count_violations_by_load_day(quality.with_quality_flags(star))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in the stored orders, including null, with their row counts."""
    return quality.find_duplicate_values(read_orders(spark, data_dir), "order_id")


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders that reference an unknown customer or product.

    These are the rows that fail the two relationship tests. A null foreign key counts as missing, not unknown.
    """
    flagged_orders = quality.with_orphan_flags(read_star(spark, data_dir))
    return flagged_orders.filter(
        col("unknown_customer") | col("unknown_product")
    ).select(
        "order_id",
        "customer_id",
        "product_id",
        "amount",
        "order_date",
        "unknown_customer",
        "unknown_product",
    )


def dimension_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer and product keys, with the revenue that their join fan-out adds to the marts."""
    return quality.find_duplicate_dimension_keys(read_star(spark, data_dir))


def order_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored or delivered ids that differ only in case or surrounding whitespace but load as distinct orders."""
    deliveries = read_table(spark, data_dir, "daily_orders")
    return quality.find_order_id_variants(
        read_orders(spark, data_dir)
        .select("order_id")
        .union(deliveries.select("order_id"))
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the one-off snapshot against the stored orders, marking each order as missing, equal or different.

    The snapshot's numeric ids are cast to strings and must match exactly. Duplicate rows don't affect the status.
    """
    return quality.reconcile_snapshot(
        read_table(spark, data_dir, "order_snapshot"), read_orders(spark, data_dir)
    )
