"""Test that every job with a reference SQL query matches its results and has a scalable query plan."""

import re

import pytest

from ordermill.jobs import discover_jobs
from tests.compare import assert_matches_sql, get_reference_sql
from tests.crashes import simulate_executor_loss

JOBS = discover_jobs()
SQL_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]
# Together, these jobs cover every large-table code path.
LARGE_TABLE_JOBS = [
    "customer_ltv",
    "fct_sales_as_loaded",
    "fct_sales_upsert",
    "redelivery_conflicts",
    "session_context",
    "top_products_by_day",
]
SAMPLE_JOBS = [
    "customer_rfm_scores",
    "iterative_low_months",
    "order_file_parse",
    "products_bought_together",
    "top_customers_per_segment",
    "top_products_per_month",
    "warehouse_model_build",
]
EMPTY_INPUT_JOBS = [
    "agent_batch_run",
    "customer_rfm_scores",
    "daily_run_status",
    "executive_summary",
    "order_quality_checks",
    "quarantine_and_publish",
    "revenue_change_drivers",
    "serve_marts",
]


def check(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(JOBS[job_name]))
    return result_df


def get_query_plan(df):
    return (
        df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM {result}", result=df)
        .first()
        .plan
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql_on_edge_cases_with_scalable_plan(spark, odd_dir, name):
    plan = get_query_plan(check(spark, name, odd_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", SAMPLE_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.concurrent
@pytest.mark.parametrize("name", LARGE_TABLE_JOBS)
def test_large_table_path_matches_sql_before_and_after_executor_loss(
    spark, odd_dir, name
):
    result_df = check(spark, name, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, odd_dir, get_reference_sql(JOBS[name]))


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


def test_revenue_delta_prunes_unused_columns(spark, sample_dir):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(JOBS["revenue_delta"](spark, sample_dir)),
    )
    columns = {field.split(":")[0] for scan in scans for field in scan.split(",")}
    assert columns == {"customer_id", "product_id", "amount", "order_date"}
