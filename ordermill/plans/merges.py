"""Jobs that maintain tables with incremental merges instead of full rebuilds.

The daily segment mart and the lifetime values are derived from the order table. Each of their batches takes the
number of the last order batch it includes, so updates are idempotent and no load is merged twice or skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill import schemas
from ordermill.functions.money import total
from ordermill.operators import customers, deliveries, increments, marts
from ordermill.plans.loading import OrderLoader
from ordermill.scratch import materialize
from ordermill.sources.upserts import UpsertTable
from ordermill.sources.warehouse import Warehouse

_DAILY_MART_SCHEMA = schemas.table(
    order_date=schemas.DATE,
    segment=schemas.TEXT,
    revenue=schemas.DOUBLE,
    refreshed=schemas.BOOLEAN,
)
_LIFETIME_VALUES_SCHEMA = schemas.table(
    customer_id=schemas.BIGINT,
    lifetime_value=schemas.DOUBLE,
    total_orders=schemas.BIGINT,
    last_order_date=schemas.DATE,
    change=schemas.TEXT,
)
_MERGED_FACT_SCHEMA = schemas.table(schemas.SALES_FACT, change=schemas.TEXT)


def update_daily_mart(warehouse: Warehouse) -> DataFrame:
    """Build the mart of revenue per day and segment, or rewrite the days affected by loads since the last update."""
    grain = marts.REVENUE_BY_SEGMENT_DAY.grain

    def aggregate_orders(orders: DataFrame, is_initial_build: bool) -> DataFrame:
        daily_revenue = marts.daily_segment_revenue(
            warehouse.star().with_orders(orders).sales(*grain)
        )
        return daily_revenue.withColumn("refreshed", lit(not is_initial_build))

    def merge_totals(daily_revenue: DataFrame) -> DataFrame:
        return daily_revenue.groupBy(*grain).agg(
            total("revenue").alias("revenue"), lit(True).alias("refreshed")
        )

    mart = warehouse.upsert_table(
        "daily_segment_revenue", _DAILY_MART_SCHEMA, ["order_date"]
    )
    return _merge_new_order_totals(warehouse, mart, aggregate_orders, merge_totals)


def update_lifetime_values(warehouse: Warehouse) -> DataFrame:
    """Build the customer lifetime value table, or merge in the orders loaded since the last update."""

    def aggregate_orders(orders: DataFrame, is_initial_build: bool) -> DataFrame:
        return customers.lifetime_values(orders).withColumn(
            "change", lit("kept" if is_initial_build else "inserted")
        )

    table = warehouse.upsert_table(
        "lifetime_values", _LIFETIME_VALUES_SCHEMA, ["customer_id"]
    )
    return _merge_new_order_totals(
        warehouse, table, aggregate_orders, customers.merged_lifetime_values
    )


def merge_into_fact(warehouse: Warehouse, incoming_orders: DataFrame) -> DataFrame:
    """Upsert new files into a fact table in which the latest version of an order replaces all earlier ones.

    The table is initialized from the stored orders and the ledger. After that it tracks its merged files separately,
    because the order table is first-write-wins.
    """
    star = warehouse.star()
    fact = warehouse.upsert_table(
        "fct_sales_latest", _MERGED_FACT_SCHEMA, ["order_id"], nulls_match=False
    )
    merged_files = warehouse.batch_table(
        "fct_sales_latest_files", schemas.table(file_name=schemas.TEXT)
    )
    if not merged_files.batches():
        fact.upsert(0, star.fact().withColumn("change", lit("kept")))
        merged_files.write(0, warehouse.read("processed_files"))
    pending_orders = deliveries.filter_not_in_ledger(
        incoming_orders, merged_files.read()
    )
    if not pending_orders.isEmpty():
        batch = merged_files.last_batch() + 1
        orders = materialize(
            increments.build_upsert_batch(
                pending_orders, fact.rows_for(pending_orders, before=batch)
            )
        )
        fact.upsert(batch, star.with_orders(orders).fact("change"))
        merged_files.write(batch, pending_orders.select("file_name").distinct())
    return fact.read()


def daily_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pending files and rewrite only the affected days of the daily segment mart.

    Late-arriving orders affect earlier days. ``refreshed`` flags the rows rewritten since the initial build.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    update_daily_mart(warehouse)
    OrderLoader(warehouse).load_deliveries(warehouse.read("daily_orders"))
    return update_daily_mart(warehouse)


def customer_ltv_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pending files and merge their orders into each customer's lifetime value.

    ``change`` is the last operation on a row: ``kept`` (unchanged since the build), ``updated`` or ``inserted``.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    update_lifetime_values(warehouse)
    OrderLoader(warehouse).load_deliveries(warehouse.read("daily_orders"))
    return update_lifetime_values(warehouse)


def fct_sales_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the pending orders into the sales fact table by order id, so that corrections are applied.

    ``change`` is ``kept``, ``updated`` or ``inserted``. Orders with a null id never match and are always inserted.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    return merge_into_fact(warehouse, warehouse.read("daily_orders"))


def _merge_new_order_totals(
    warehouse: Warehouse,
    target: UpsertTable,
    aggregate_orders: Callable[[DataFrame, bool], DataFrame],
    merge_totals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the unmerged order batches and merge them into ``target``, without reading earlier batches."""
    order_table = OrderLoader(warehouse).orders
    merged_batches = target.batches()
    if (latest_batch := order_table.last_batch()) not in merged_batches:
        new_orders = order_table.read(
            since=max(merged_batches, default=-1) + 1, before=latest_batch + 1
        )
        target.merge(
            latest_batch, aggregate_orders(new_orders, not merged_batches), merge_totals
        )
    return target.read()
