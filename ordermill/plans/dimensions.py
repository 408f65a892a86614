"""Full-refresh loads from CSV snapshots, and the customer history that overwriting would otherwise lose."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.operators import history
from ordermill.sources.csv_tables import read_csv_table
from ordermill.sources.warehouse import Warehouse

# A path to a CSV file or a directory of part files, or an already typed DataFrame.
Source = str | DataFrame

_SCHEMAS = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDER_SNAPSHOT,
}


def refresh_dimensions(
    warehouse: Warehouse, customers: Source, products: Source
) -> dict[str, DataFrame]:
    """Overwrite the ``customers`` and ``products`` tables, and return them keyed by name."""
    return _replace_tables(warehouse, {"customers": customers, "products": products})


def load_snapshot(
    warehouse: Warehouse, customers_csv: str, products_csv: str, orders_csv: str
) -> dict[str, DataFrame]:
    """Overwrite ``customers``, ``products`` and ``orders`` from a one-off export, and return them keyed by name.

    ``orders`` is a separate table. The incrementally loaded orders are neither read nor modified.
    """
    return _replace_tables(
        warehouse,
        {"customers": customers_csv, "products": products_csv, "orders": orders_csv},
    )


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with a validity date range for each version.

    ``valid_to`` is exclusive and null for current versions. Absence from a snapshot also closes a customer's version.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    return warehouse.replace(
        "customer_history",
        history.customer_versions(warehouse.read("customer_exports")),
    )


def fct_sales_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer attributes as of its load date.

    This reconstructs a fact table built by daily appends. Only the snapshot in effect on that date is used.
    """
    warehouse = Warehouse(spark, data_dir)
    return history.with_attributes_as_of_load(
        warehouse.read("incremental_orders"), warehouse.read("customer_exports")
    )


def segment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how revenue would move between segments if the fact table were rebuilt from current customer data.

    Each order is counted once. If a customer has multiple segments, the minimum value is used.
    """
    warehouse = Warehouse(spark, data_dir)
    return history.segment_transitions(
        *map(warehouse.read, ("incremental_orders", "customer_exports", "customers"))
    )


def _replace_tables(
    warehouse: Warehouse, sources: Mapping[str, Source]
) -> dict[str, DataFrame]:
    """Replace the tables together, so that one malformed file leaves all of them unchanged."""

    def read_source(name: str) -> DataFrame:
        source, schema = sources[name], _SCHEMAS[name]
        if isinstance(source, str):
            return read_csv_table(warehouse.spark, source, schema)
        return schemas.conform_to_schema(source, schema)

    return warehouse.replace_all(sources, read_source)
