"""Tests for incremental table updates."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, udf

from ordermill import schemas
from ordermill.plans import marts, marts_sql, merges
from ordermill.plans.compaction import (
    compact_orders,
    merge_past_months,
    read_orders_by_stored_batch,
)
from ordermill.plans.fact import (
    FactUpdate,
    get_fact_id_index,
    get_fact_table,
    read_fact,
    update_fact,
)
from ordermill.plans.loading import OrderLoader
from ordermill.sources.warehouse import Warehouse, read_orders
from tests import shops
from tests.compare import assert_matches_sql, assert_rows_equal, get_reference_sql
from tests.crashes import SimulatedCrash, crash_before_write
from tests.shops import make_order


@pytest.fixture
def grown_shop(spark, tmp_path):
    """Return a warehouse whose fact table predates new orders and a segment change for every customer."""
    initial_orders = [make_order("1001"), make_order("7"), make_order(None)]
    data_dir = shops.write(
        tmp_path, **{**shops.SMALL_SHOP, "incremental_orders": initial_orders}
    )
    warehouse = Warehouse.on_top_of(spark, data_dir)
    update_fact(warehouse, FactUpdate.NEW_KEYS)
    new_orders = [
        make_order(order_id, created_at=datetime(2025, 6, 2))
        for order_id in ("1008", "7", "8", None)
    ]
    shops.write_part_file(data_dir, "incremental_orders", new_orders)
    warehouse.replace(
        "customers", warehouse.read("customers").withColumn("segment", lit("New"))
    )
    return warehouse


@pytest.mark.parametrize(
    ("how", "new"),
    [(FactUpdate.GREATEST_ID, ["8"]), (FactUpdate.NEW_KEYS, ["1008", "8", None])],
)
def test_append_preserves_existing_attributes_and_is_idempotent(grown_shop, how, new):
    update_fact(grown_shop, how)
    assert_rows_equal(
        update_fact(grown_shop, how).select("order_id", "segment", "load_run"),
        [(order_id, "Consumer", 1) for order_id in ("1001", "7", None)]
        + [(order_id, "New", 2) for order_id in new],
    )


def test_full_refresh_overwrites_previous_runs(grown_shop):
    update_fact(grown_shop, FactUpdate.GREATEST_ID)
    assert_rows_equal(
        update_fact(grown_shop, FactUpdate.FULL).select("segment", "load_run"),
        [("New", 1)] * 7,
    )


def test_failed_full_refresh_preserves_fact_table(grown_shop):
    failing_df = grown_shop.read_with_batch("incremental_orders").withColumn(
        "amount", raise_error(col("order_id"))
    )
    with pytest.raises(PySparkException):
        update_fact(
            grown_shop,
            FactUpdate.FULL,
            failing_df.withColumn("amount", col("amount").isNull().cast("double")),
        )
    assert_rows_equal(
        read_fact(grown_shop).select("order_id"), [("1001",), ("7",), (None,)]
    )


def test_new_keys_mode_loads_backfilled_and_previously_skipped_orders(grown_shop):
    update_fact(grown_shop, FactUpdate.GREATEST_ID)
    backdated_ts = datetime(2020, 1, 1)
    backfill = [
        make_order("earlier", created_at=backdated_ts),
        make_order("equal"),
        make_order(None, created_at=backdated_ts),
    ]
    shops.write_part_file(grown_shop.base.root, "incremental_orders", backfill)
    update_fact(grown_shop, FactUpdate.NEW_KEYS)
    appended_df = (
        update_fact(grown_shop, FactUpdate.NEW_KEYS)
        .filter("load_run > 2")
        .select("order_id", "load_run")
    )
    assert_rows_equal(
        appended_df,
        [(order_id, 3) for order_id in ("earlier", "equal", None, "1008", None)],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_new_keys_mode_scans_orders_once_and_preserves_duplicates_and_nulls(
    spark, grown_shop
):
    edge_cases = [
        make_order("8"),
        make_order(""),
        make_order("7 ", customer_id=None),
        make_order(None, amount=None),
        make_order(None, amount=None),
    ]
    shops.write_part_file(grown_shop.base.root, "incremental_orders", edge_cases)
    orders_df = grown_shop.read_with_batch("incremental_orders")
    rows_read = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_reads(customer_id):
        rows_read.add(1)
        return customer_id

    fact_df = update_fact(
        grown_shop,
        FactUpdate.NEW_KEYS,
        orders_df.withColumn("customer_id", count_reads("customer_id")),
    )
    expected_ids = ["1008", "8", "8", "", "7 ", None, None, None]
    assert_rows_equal(
        fact_df.filter("load_run = 2").select("order_id"),
        [(order_id,) for order_id in expected_ids],
    )
    assert update_fact(grown_shop, FactUpdate.NEW_KEYS).filter("load_run > 2").isEmpty()
    assert rows_read.value == orders_df.count()


def test_compaction_merges_past_months_and_allows_subsequent_loads(
    spark, warehouse, tmp_path
):
    load_times = [
        datetime(2025, month, day)
        for month, day in ((1, 1), (1, 31), (2, 5), (3, 1), (3, 2))
    ]
    orders = [
        make_order(str(i), quantity=i, created_at=load_time)
        for i, load_time in enumerate(load_times, 1)
    ]
    pending_orders = shops.delivery({"a.csv": [make_order("1"), make_order("6")]})
    data_dir = shops.write(
        tmp_path / "data", incremental_orders=orders, daily_orders=pending_orders
    )
    table = warehouse.batch_table("incremental_orders", schemas.STORED_ORDERS)
    table.replace(read_orders(spark, data_dir), col("quantity"))
    loader = OrderLoader(warehouse)
    merge_past_months(loader, at_most=1)
    assert warehouse.read("incremental_orders").count() == 5
    compact_orders(loader)
    batch_labels = ["2025-01", "2025-01", "2025-02", "2025-03-01", "2025-03-02"]
    assert_rows_equal(
        read_orders_by_stored_batch(loader).select("quantity", "batch"),
        enumerate(batch_labels, 1),
    )
    assert table.batches() == [2, 3, 4, 5] and not table.superseded()
    loader.load_deliveries(Warehouse(spark, data_dir).read("daily_orders"))
    assert_rows_equal(table.read(since=6).select("order_id"), [("6",)])


def test_new_keys_mode_supports_bucketed_id_index(grown_shop):
    get_fact_id_index(grown_shop).build(buckets=2)
    appended_df = update_fact(grown_shop, FactUpdate.NEW_KEYS).filter("load_run = 2")
    assert_rows_equal(appended_df.select("order_id"), [("1008",), ("8",), (None,)])


def test_future_load_timestamp_does_not_block_later_fact_updates(spark, tmp_path):
    history = [make_order("early", created_at=datetime(2999, 1, 1))]
    pending_orders = shops.delivery({"a.csv": [make_order("new"), make_order(None)]})
    warehouse = Warehouse.on_top_of(
        spark,
        shops.write(tmp_path, incremental_orders=history, daily_orders=pending_orders),
    )
    update_fact(warehouse, FactUpdate.NEW_KEYS)
    OrderLoader(warehouse).load_deliveries(warehouse.read("daily_orders"))
    update_fact(warehouse, FactUpdate.NEW_KEYS)
    fact_df = update_fact(warehouse, FactUpdate.NEW_KEYS)
    assert_rows_equal(
        fact_df.select("order_id", "load_run"), [("early", 1), ("new", 2), (None, 2)]
    )


def get_segment_totals(warehouse):
    return (
        marts.update_totals(warehouse)
        .filter("grain = 'order_date,segment'")
        .select("segment", "amount")
    )


def test_totals_update_incrementally_unless_fact_is_rebuilt(grown_shop):
    marts.update_totals(grown_shop)
    update_fact(grown_shop, FactUpdate.NEW_KEYS)
    fact_table = get_fact_table(grown_shop)
    fact_table.write(1, fact_table.read(since=2).limit(0))
    assert_rows_equal(
        get_segment_totals(grown_shop), [("Consumer", 30.0), ("New", 30.0)]
    )

    update_fact(grown_shop, FactUpdate.FULL)
    assert_rows_equal(get_segment_totals(grown_shop), [("New", 70.0)])


def test_totals_do_not_double_count_after_crash(grown_shop):
    marts.update_totals(grown_shop)
    update_fact(grown_shop, FactUpdate.NEW_KEYS)
    with patch.object(
        Warehouse, "set_notes", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        marts.update_totals(grown_shop)
    assert_rows_equal(
        get_segment_totals(grown_shop), [("Consumer", 30.0), ("New", 30.0)]
    )


def test_incremental_model_updates_match_full_rebuild(spark, warehouse, tmp_path):
    tables = shops.make_edge_case_tables(seed=4)
    daily_orders = tables.pop("daily_orders")
    data_dir = shops.write(
        tmp_path / "data",
        **tables,
        daily_orders=[r for r in daily_orders if r["file_name"] < "d"],
    )
    marts.warehouse_model_update(spark, data_dir, warehouse.root)

    shops.write_part_file(
        data_dir,
        "daily_orders",
        [row for row in daily_orders if row["file_name"] > "d"],
    )
    updated_df = marts.warehouse_model_update(spark, data_dir, warehouse.root)
    assert_matches_sql(updated_df, data_dir, marts_sql.WAREHOUSE_MODEL_UPDATE)


@pytest.mark.parametrize(
    ("job", "last_table", "mark"),
    [
        (merges.daily_mart_refresh, "daily_segment_revenue", "refreshed"),
        (merges.customer_ltv_merge, "lifetime_values", "change"),
        (merges.fct_sales_upsert, "fct_sales_latest_files", "change"),
    ],
)
def test_incremental_merge_matches_full_rebuild_after_crash(
    spark, warehouse, tmp_path, job, last_table, mark
):
    tables = shops.make_edge_case_tables(seed=2)
    daily_orders = tables.pop("daily_orders")
    data_dir = shops.write(
        tmp_path / "data",
        **tables,
        daily_orders=[r for r in daily_orders if r["file_name"] < "d"],
    )
    job(spark, data_dir, warehouse.root)

    shops.write_part_file(
        data_dir,
        "daily_orders",
        [row for row in daily_orders if row["file_name"] > "d"],
    )
    with crash_before_write(last_table), pytest.raises(SimulatedCrash):
        job(spark, data_dir, warehouse.root)
    job(spark, data_dir, warehouse.root)

    with crash_before_write(last_table):
        rerun_df = job(spark, data_dir, warehouse.root)
    assert_matches_sql(
        rerun_df.drop(mark),
        data_dir,
        f"SELECT * EXCLUDE ({mark}) FROM ({get_reference_sql(job)})",
    )
