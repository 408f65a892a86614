"""Publish the fact table and the six marts together: stage all of them, then commit only if every write succeeds."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.operators.deliveries import ORDER_VALUE_COLUMNS
from ordermill.operators.marts import ALL_MARTS
from ordermill.operators.sales import RollUps, Star, stage_customers, stage_products
from ordermill.operators.screening import (
    PUBLISHED,
    is_published,
    validate_dimension,
    validate_orders,
)
from ordermill.plans.fact import (
    FACT_TABLE,
    get_fact_table,
    read_fact,
    read_star_with_lineage,
    build_fact_rows,
)
from ordermill.plans.quality import run_data_tests
from ordermill.scratch import materialize, short_lived_intermediates
from ordermill.session import run_in_parallel
from ordermill.sources.versions import Version, publish
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_fact_model(star: Star) -> dict[str, DataFrame]:
    """Return the fact DataFrame keyed by table name, given a star schema from ``read_star_with_lineage``."""
    return {FACT_TABLE: build_fact_rows(star, rescan=True)}


def build_mart_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the mart DataFrames keyed by name, aggregated from the staged fact to avoid joining the orders again.

    The aggregates are persisted with the staged fact so that a retry of the marts can reuse them.
    """
    roll_ups = RollUps([mart.grain for mart in ALL_MARTS])
    totals = get_fact_table(warehouse).derived_from_staged("totals", roll_ups.totals)
    return {
        mart.name: mart.build(roll_ups.covering(totals, mart.grain))
        for mart in ALL_MARTS
    }


def stage_models(
    warehouse: Warehouse, models: Mapping[str, DataFrame]
) -> list[Version]:
    """Write the next version of each model without exposing it to readers. Log every failure and raise the first."""

    def stage_model(name: str) -> Version:
        try:
            return (
                get_fact_table(warehouse).stage(models[name])
                if name == FACT_TABLE
                else warehouse.stage(name, models[name])
            )
        except Exception as error:
            log.error(
                "%s could not be replaced and stays as it was: %s",
                name,
                str(error).partition("\n")[0],
            )
            raise

    return list(run_in_parallel(warehouse.spark, stage_model, models).values())


@short_lived_intermediates()
def publish_models(warehouse: Warehouse, star: Star) -> None:
    staged_versions = stage_models(warehouse, build_fact_model(star))
    staged_versions += stage_models(warehouse, build_mart_models(warehouse))
    for version in staged_versions:
        publish(warehouse.spark, version)


@short_lived_intermediates()
def quarantine_and_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows, publish and test the models built from the valid ones, and return each order's status.

    Rejected rows are written to ``quarantined_orders``, ``quarantined_customers`` and ``quarantined_products``, with
    the rejection reason in ``status``. Only published orders include customer and product attributes.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    customers = validate_dimension(
        warehouse.read("customers"), "customer_id", "name", "segment"
    )
    products = validate_dimension(
        warehouse.read("products"), "product_id", "product_name", "category"
    )
    star = Star(
        read_star_with_lineage(warehouse).orders,
        materialize(stage_customers(customers.filter(is_published()))),
        materialize(stage_products(products.filter(is_published()))),
    )
    orders = validate_orders(star)
    validated = {
        "quarantined_orders": orders,
        "quarantined_customers": customers,
        "quarantined_products": products,
    }
    quarantined = warehouse.replace_all(
        validated, lambda name: validated[name].filter(~is_published())
    )

    star = star.with_orders(orders.filter(is_published()))
    publish_models(warehouse, star)
    fact = read_fact(warehouse)
    run_data_tests(warehouse, star, fact)
    published = fact.withColumn("status", lit(PUBLISHED))
    return published.unionByName(
        quarantined["quarantined_orders"], allowMissingColumns=True
    ).select(
        "order_id",
        *ORDER_VALUE_COLUMNS,
        "status",
        "customer_name",
        "segment",
        "product_name",
        "category"
    )
