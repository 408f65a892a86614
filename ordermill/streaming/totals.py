"""Streaming aggregations that maintain running totals without dropping late data.

The target table serves as the state. Each micro-batch is aggregated with the batch operators, which, unlike a
stream-static join, can spread a skewed customer key across tasks. The result is then merged into the affected rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from ordermill import schemas
from ordermill.functions import money
from ordermill.operators import arrivals, deliveries, marts
from ordermill.operators.sales import roll_up, roll_up_by_month
from ordermill.scratch import materialize
from ordermill.sources.warehouse import Warehouse, read_table_stream
from ordermill.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_MONTHLY_TOTALS_SCHEMA = schemas.table(
    order_date=schemas.DATE,
    segment=schemas.TEXT,
    quantity=schemas.BIGINT,
    amount=schemas.DOUBLE,
    fact_rows=schemas.BIGINT,
)
_HOURLY_TOTALS_SCHEMA = schemas.table(
    hour_start=schemas.TIMESTAMP,
    order_rows=schemas.BIGINT,
    late_rows=schemas.BIGINT,
    revenue=schemas.DOUBLE,
    late_revenue=schemas.DOUBLE,
    last_placed_at=schemas.TIMESTAMP,
)
_ORDER_VERSIONS_SCHEMA = schemas.table(
    order_id=schemas.TEXT,
    file_name=schemas.TEXT,
    line_no=schemas.BIGINT,
    customer_id=schemas.BIGINT,
    amount=schemas.DOUBLE,
)
_CUSTOMER_TOTALS_SCHEMA = schemas.table(
    customer_id=schemas.BIGINT,
    amount=schemas.DOUBLE,
    orders=schemas.BIGINT,
    priced_orders=schemas.BIGINT,
)


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate revenue by month and segment as orders are stored. Late orders update closed months."""
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    monthly_table = warehouse.upsert_table(
        "monthly_segment_sales", _MONTHLY_TOTALS_SCHEMA, ["order_date", "segment"]
    )

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        totals_df = roll_up_by_month(
            warehouse.star().with_orders(batch_df).sales(*monthly_table.key), "segment"
        )
        monthly_table.merge(
            batch_number, totals_df, lambda df: roll_up(df, *monthly_table.key)
        )

    stream_df = read_table_stream(
        spark, data_dir, "incremental_orders", pace.max_files_per_batch
    )
    run_stream(
        stream_df.select(*deliveries.ORDER_VALUE_COLUMNS),
        warehouse,
        "monthly_segment_sales",
        merge_batch,
        pace,
    )
    return monthly_table.read().select(
        marts.month(), "segment", "fact_rows", marts.revenue()
    )


def stream_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate order counts and revenue by event-time hour, with subtotals for late orders.

    An order is late if it was placed more than 48 hours before the latest order in all earlier files. Files must
    arrive whole and in name order. Spark's built-in watermark is unsuitable: it drops late rows and advances once
    per micro-batch, so the result would depend on how the files are batched.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    hourly_table = warehouse.upsert_table(
        "hourly_orders", _HOURLY_TOTALS_SCHEMA, ["hour_start"]
    )

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        max_event_time = (
            hourly_table.read(before=batch_number).agg(F.max("last_placed_at")).scalar()
        )
        hourly_table.merge(
            batch_number,
            arrivals.aggregate_hourly(arrivals.with_lateness(batch_df, max_event_time)),
            arrivals.add_hours,
        )

    stream_df = read_table_stream(
        spark, data_dir, "daily_orders", pace.max_files_per_batch
    ).dropna(subset="created_at")
    run_stream(
        stream_df.select("file_name", "created_at", "amount"),
        warehouse,
        "hourly_orders",
        merge_batch,
        pace,
    )
    return hourly_table.read().drop("last_placed_at")


def stream_customer_ltv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's order count and lifetime value. A re-sent order supersedes its earlier version.

    A separate table tracks the current version of each order id. A newer version is added to its customer's totals
    and the superseded one is retracted, so a customer's order history is never rescanned.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    versions_table = warehouse.upsert_table(
        "counted_order_versions",
        _ORDER_VERSIONS_SCHEMA,
        ["order_id"],
        nulls_match=False,
    )
    balances_table = warehouse.upsert_table(
        "customer_balances", _CUSTOMER_TOTALS_SCHEMA, ["customer_id"]
    )

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        keyed_df = batch_df.dropna(subset="order_id")
        changes_df = materialize(
            deliveries.find_superseding_versions(
                keyed_df, versions_table.rows_for(keyed_df, before=batch_number)
            )
        )
        current_df = changes_df.select("current.*")
        retracted_df = changes_df.dropna(subset="withdrawn").select("withdrawn.*")
        added_df = current_df.unionByName(batch_df.filter(isnull("order_id")))
        balances_table.merge(
            batch_number,
            _sum_deltas_by_customer(
                _to_signed_deltas(added_df, 1).union(
                    _to_signed_deltas(retracted_df, -1)
                )
            ),
            _sum_deltas_by_customer,
        )
        versions_table.upsert(batch_number, current_df)

    stream_df = read_table_stream(
        spark, data_dir, "daily_orders", pace.max_files_per_batch
    )
    run_stream(
        stream_df.select(_ORDER_VERSIONS_SCHEMA.names),
        warehouse,
        "customer_balances",
        merge_batch,
        pace,
    )
    lifetime_value = when(
        col("priced_orders") > 0, money.round_to_cents("amount")
    ).alias("lifetime_value")
    customers_with_orders_df = balances_table.read().filter(col("orders") > 0)
    return customers_with_orders_df.select(
        "customer_id", col("orders").alias("total_orders"), lifetime_value
    )


def _to_signed_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    return orders_df.select(
        "customer_id",
        (col("amount") * sign).alias("amount"),
        lit(sign).alias("orders"),
        (isnotnull("amount").cast("int") * sign).alias("priced_orders"),
    )


def _sum_deltas_by_customer(entries: DataFrame) -> DataFrame:
    count_aggs = [F.sum(name).alias(name) for name in ("orders", "priced_orders")]
    return entries.groupBy("customer_id").agg(
        money.total("amount").alias("amount"), *count_aggs
    )
