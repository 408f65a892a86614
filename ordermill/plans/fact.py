"""Staging views, the sales fact table built from them, and the enriched view that adds the unit price."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill import schemas
from ordermill.operators import deliveries, increments
from ordermill.operators.sales import (
    Star,
    stage_customers,
    stage_orders,
    stage_products,
    with_unit_price,
)
from ordermill.scratch import materialize, short_lived_intermediates
from ordermill.sources.batches import BATCH_COLUMN, BatchTable
from ordermill.sources.id_index import IdIndex
from ordermill.sources.warehouse import Warehouse, read_orders, read_star, read_table

FACT_TABLE = "fct_sales"
ENRICHED_MODEL = "int_sales_enriched"

# Lineage columns stored on each fact row: the source order's load timestamp and its batch in the order table.
_LINEAGE_SCHEMA = schemas.table(created_at=schemas.TIMESTAMP, order_batch=schemas.INT)


class FactUpdate(StrEnum):
    """Strategy for updating an existing fact table.

    ``FULL`` rebuilds the table with current dimension attributes. The other two modes are append-only:
    ``NEW_KEYS`` adds every order missing from the table, ``GREATEST_ID`` only those above its ID high watermark.
    The latter avoids a join with the fact table, but misses orders unless their IDs increase lexicographically.
    """

    FULL = "full"
    NEW_KEYS = "new-keys"
    GREATEST_ID = "greatest-id"


def get_staging_models(star: Star) -> dict[str, DataFrame]:
    return {
        "stg_customers": star.customers,
        "stg_products": star.products,
        "stg_orders": star.orders,
    }


def register_temp_views(views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each model as a session-scoped temporary view under its name."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def get_fact_table(warehouse: Warehouse) -> BatchTable:
    return warehouse.batch_table(
        FACT_TABLE, schemas.table(schemas.SALES_FACT, _LINEAGE_SCHEMA)
    )


def get_fact_id_index(warehouse: Warehouse) -> IdIndex:
    return IdIndex(warehouse, "fct_sales_ids", get_fact_table(warehouse))


def read_star_with_lineage(
    warehouse: Warehouse, orders: DataFrame | None = None
) -> Star:
    """Read the star schema with order lineage columns. ``orders`` overrides the stored orders and needs ``batch``."""
    orders = (
        warehouse.read_with_batch("incremental_orders") if orders is None else orders
    )
    return warehouse.star().with_orders(
        stage_orders(
            orders.withColumnRenamed(BATCH_COLUMN, "order_batch"),
            *_LINEAGE_SCHEMA.names
        )
    )


def build_fact_rows(star: Star, *, rescan: bool = False) -> DataFrame:
    """Build fact table rows from the result of ``read_star_with_lineage``."""
    return star.fact(*_LINEAGE_SCHEMA.names, rescan=rescan)


@short_lived_intermediates()
def update_fact(
    warehouse: Warehouse, how: FactUpdate, orders: DataFrame | None = None
) -> DataFrame:
    """Create or update the fact table, and return the full table.

    If provided, ``orders`` is used instead of the stored orders and must also have a ``batch`` column.
    """
    table = get_fact_table(warehouse)
    star = read_star_with_lineage(warehouse, orders)
    table_exists = bool(table.batches())
    if table_exists and how == FactUpdate.GREATEST_ID:
        warehouse.set_notes(FACT_TABLE)
        table.append(
            build_fact_rows(
                star.with_orders(
                    increments.filter_above_id_watermark(star.orders, table.read())
                )
            )
        )
        return read_fact(warehouse)

    history_fingerprint = increments.fingerprint(
        star.orders.filter(col("order_batch") == 0)
    )
    if table_exists and how == FactUpdate.NEW_KEYS:
        table.append(
            build_fact_rows(
                star.with_orders(
                    _find_new_orders(warehouse, star.orders, history_fingerprint)
                )
            )
        )
    else:
        table.replace(build_fact_rows(star, rescan=True))
    warehouse.set_notes(FACT_TABLE, complete_for=history_fingerprint)
    return read_fact(warehouse)


def read_fact(warehouse: Warehouse, from_order_batch: int = 0) -> DataFrame:
    """Read the fact table, optionally from an order batch onward, with the ``load_run`` that added each row."""
    fact_df = get_fact_table(warehouse).read()
    if from_order_batch:
        fact_df = fact_df.filter(col("order_batch") >= from_order_batch)
    return fact_df.select(
        *schemas.SALES_FACT.names, col(BATCH_COLUMN).alias("load_run")
    )


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers staging model: ID, ``customer_name`` and segment."""
    return stage_customers(read_table(spark, data_dir, "customers"))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products staging model, which excludes the list price."""
    return stage_products(read_table(spark, data_dir, "products"))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders staging model, which excludes the load timestamp."""
    return stage_orders(read_orders(spark, data_dir))


def fct_sales_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact table by joining all stored orders to current customer and product attributes.

    No orders are dropped: an unmatched join key yields null attributes, and a duplicate key yields one row per match.
    """
    return update_fact(
        Warehouse.on_top_of(spark, data_dir, warehouse_dir), FactUpdate.FULL
    ).drop("load_run")


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows enriched with the unit price paid.

    The unit price is amount divided by quantity, or null if the quantity is 0. Stored and list prices are not used.
    """
    return with_unit_price(read_star(spark, data_dir).fact())


def watermark_missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and revenue per load date that an ID high-watermark update of the fact table would miss.

    IDs compare as strings, so a watermark of ``7`` skips ``1001`` and most UUIDs. Run this before choosing that mode.
    """
    return increments.missed_by_id_watermark(read_orders(spark, data_dir))


def _find_new_orders(
    warehouse: Warehouse, orders: DataFrame, history_fingerprint: str
) -> DataFrame:
    """Find the orders to append. If the fact table is complete for ``history_fingerprint``, check only later batches.

    The filtered orders are materialized so that hot key detection in the dimension joins does not recompute them.
    """
    fact_df = get_fact_table(warehouse).read()
    was_complete = (
        warehouse.notes(FACT_TABLE).get("complete_for") == history_fingerprint
    )
    candidates = (
        increments.filter_new_batches(orders, fact_df) if was_complete else orders
    )
    new_orders = materialize(
        deliveries.filter_not_stored(
            candidates, get_fact_id_index(warehouse).stored_among(candidates)
        )
    )
    return (
        new_orders
        if was_complete
        else increments.find_upsert_candidates(new_orders, fact_df)
    )
