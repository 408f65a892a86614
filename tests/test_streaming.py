"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.plans.loading import incremental_load
from ordermill.streaming import ingest, monitors, totals
from ordermill.streaming.runner import Pace
from tests import shops
from tests.compare import assert_matches_sql, assert_rows_equal, get_reference_sql
from tests.crashes import crash_after_write
from tests.shops import HEADER, write_landing_files

ONE_FILE_AT_A_TIME = Pace(max_files_per_batch=1)


def in_any_order(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return shuffled[::2], shuffled[1::2]


def as_whole_files(rows):
    return [row for row in rows if row["file_name"] < "d"], [
        row for row in rows if row["file_name"] > "d"
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("job", "source", "split", "last_table"),
    [
        (
            ingest.stream_fact_append,
            "daily_orders",
            as_whole_files,
            "fct_sales_streamed",
        ),
        (ingest.stream_order_dedup, "daily_orders", in_any_order, "first_deliveries"),
        (
            totals.stream_monthly_revenue,
            "incremental_orders",
            in_any_order,
            "monthly_segment_sales",
        ),
        (totals.stream_hourly_orders, "daily_orders", as_whole_files, "hourly_orders"),
        (
            totals.stream_customer_ltv,
            "daily_orders",
            in_any_order,
            "counted_order_versions",
        ),
        (
            monitors.stream_quality_monitor,
            "daily_orders",
            in_any_order,
            "file_findings",
        ),
        (monitors.stream_chat_sessions, "ask_requests", in_any_order, "chat_visits"),
    ],
)
def test_stream_handles_restart_backdated_file_and_replay(
    spark, warehouse, tmp_path, job, source, split, last_table
):
    tables = shops.make_edge_case_tables(seed=3)
    first_batch, second_batch = split(tables[source])
    data_dir = shops.write(tmp_path / "data", **{**tables, source: first_batch})
    job(spark, data_dir, warehouse.root)

    shops.backdate(shops.write_part_file(data_dir, source, second_batch), days=30)
    with crash_after_write(last_table), pytest.raises(StreamingQueryException):
        job(spark, data_dir, warehouse.root)

    assert_matches_sql(
        job(spark, data_dir, warehouse.root), data_dir, get_reference_sql(job)
    )


def test_customer_ltv_reassigns_updated_order_and_ignores_stale_update(spark, tmp_path):
    versions = shops.delivery(
        {
            name: [shops.make_order("x", n, amount=n * 10.0)]
            for n, name in enumerate("abc", 1)
        }
    )
    data_dir = shops.write(tmp_path, daily_orders=versions[1:2])
    shops.write_part_file(data_dir, "daily_orders", versions[2:])
    shops.write_part_file(data_dir, "daily_orders", versions[:1])
    assert_rows_equal(
        totals.stream_customer_ltv(spark, data_dir, pace=ONE_FILE_AT_A_TIME),
        [(3, 1, 30.0)],
    )


def test_landing_files_are_ingested_exactly_once(warehouse, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a.csv": [HEADER, "1,1,1,1,1,", ",1,1,1,2,"], "b.csv": [HEADER, "2,x"]},
    )
    ingest.ingest_order_files(warehouse, landing_dir)

    reordered = [
        "amount,order_date,quantity,product_id,customer_id,order_id",
        "3,,1,1,1,1",
        "4,,1,1,1,2",
        "5,,1,1,1,",
    ]
    write_landing_files(
        tmp_path / "landing", {"c.csv": reordered, "d.txt": [HEADER, "9,1,1,1,9,"]}
    )
    shops.backdate(tmp_path / "landing" / "c.csv", days=30)
    with crash_after_write("incremental_orders"), pytest.raises(
        StreamingQueryException
    ):
        ingest.ingest_order_files(warehouse, landing_dir)

    assert_rows_equal(
        ingest.ingest_order_files(warehouse, landing_dir).select(
            "file_name", "order_id", "amount"
        ),
        [
            ("a.csv", "1", 1.0),
            ("a.csv", None, 2.0),
            ("c.csv", "2", 4.0),
            ("c.csv", None, 5.0),
        ],
    )
    assert_rows_equal(
        warehouse.read("streamed_quarantine").select("file_name", "reason"),
        [("b.csv", "bad_number")],
    )


def test_deduplication_prefers_first_file_name_regardless_of_mtime_and_batch_size(
    warehouse, tmp_path
):
    names = ["a.csv", "b.csv", "c 10:00.csv"]
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {name: [HEADER, "same,1,1,1,1,", f"{name},1,1,1,1,"] for name in names},
    )
    for age_days, name in enumerate(names):
        shops.backdate(tmp_path / "landing" / name, days=age_days)
    ingest.ingest_order_files(warehouse, landing_dir, Pace(max_files_per_batch=2))
    write_landing_files(
        tmp_path / "landing",
        {"_hidden.csv": [HEADER, "same,1,1,1,1,", "_hidden.csv,1,1,1,1,"]},
    )
    orders = ingest.ingest_order_files(warehouse, landing_dir).select(
        "order_id", "file_name"
    )
    assert_rows_equal(
        orders, [("same", "a.csv"), *((name, name) for name in (*names, "_hidden.csv"))]
    )


def test_stream_from_warehouse_includes_inherited_order_history(
    spark, warehouse, tmp_path
):
    pending = shops.delivery({"a.csv": [shops.make_order("new")]})
    incremental_load(
        spark,
        shops.write(tmp_path / "data", **shops.SMALL_SHOP, daily_orders=pending),
        warehouse.root,
    )
    assert_rows_equal(
        totals.stream_monthly_revenue(spark, warehouse.root).groupBy().sum("revenue"),
        [(6460.0,)],
    )
