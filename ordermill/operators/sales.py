"""Staging models and the sales fact table: orders enriched with customer and product attributes.

Null or unknown join keys match nothing and leave the attributes null. A duplicate dimension key fans out into
multiple fact rows; the data tests report such keys, and the fact table doesn't deduplicate them.

Throughout the library, *sales* are fact rows or aggregates of them. Aggregates carry their row count in ``fact_rows``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    grouping,
    isnotnull,
    lit,
    when,
)

from ordermill import schemas
from ordermill.functions.dates import month_start
from ordermill.functions.money import multiply_amount, total, unit_price
from ordermill.operators.joins import (
    fits_broadcast,
    lookup,
    materialize_if_large,
    split_lookup,
)


def stage_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", col("name").alias("customer_name"), "segment"
    )


def stage_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category")


def stage_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return orders.select(*schemas.ORDER.names, *extra_columns)


@dataclass(frozen=True)
class Star:
    """A star schema of staged orders and their staged customer and product dimensions."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def staged(
        cls, orders: DataFrame, customers: DataFrame, products: DataFrame
    ) -> "Star":
        return cls(
            stage_orders(orders), stage_customers(customers), stage_products(products)
        )

    def with_orders(self, orders: DataFrame) -> "Star":
        return replace(self, orders=orders)

    def fact(self, *extra_columns: str, rescan: bool = False) -> DataFrame:
        """Build the sales fact table, keeping ``extra_columns`` from the orders.

        Use ``rescan`` for stored orders: it adds scans but avoids shuffling the orders of skewed customer keys.
        """
        with_customers = (split_lookup if rescan else lookup)(
            self.orders, self.customers, "customer_id"
        )
        return lookup(with_customers, self.products, "product_id").select(
            *schemas.SALES_FACT.names, *extra_columns
        )

    def sales(self, *keys: str) -> DataFrame:
        """Return sales with enough detail to roll up by ``keys``.

        The dimensions are pruned to the attributes in ``keys``, and their duplicate rows become weights
        instead of fanning out the orders. If all keys belong to a customer table too large to broadcast,
        the orders are pre-aggregated so that the join sees one row per customer.
        """
        customers = _count_dimension_rows(
            self.customers, "customer_id", keys, "_customer_copies"
        )
        products = _count_dimension_rows(
            self.products, "product_id", keys, "_product_copies"
        )
        if set(keys) <= set(self.customers.columns) and not fits_broadcast(customers):
            weighted = _apply_fanout_weights(
                lookup(self.orders, products, "product_id"), "_product_copies"
            )
            return _apply_fanout_weights(
                roll_up(weighted, "customer_id").join(customers, "customer_id", "left"),
                "_customer_copies",
            )
        joined = lookup(
            lookup(self.orders, customers, "customer_id"), products, "product_id"
        )
        return _apply_fanout_weights(joined, "_customer_copies", "_product_copies")


def with_unit_price(fact: DataFrame) -> DataFrame:
    return fact.withColumn("computed_unit_price", unit_price("amount", "quantity"))


def sales_aggregates(sales: DataFrame) -> list[Column]:
    """Return the aggregate expressions for summing sales. A sum is null if its group has no non-null values."""
    fact_rows = F.sum("fact_rows") if "fact_rows" in sales.columns else count("*")
    return [
        F.sum("quantity").alias("quantity"),
        total("amount").alias("amount"),
        fact_rows.alias("fact_rows"),
    ]


def roll_up(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate sales by ``keys``. Null keys form their own group."""
    return sales.groupBy(*keys).agg(*sales_aggregates(sales))


def roll_up_by_month(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by month and ``keys``, truncating ``order_date`` to the first day of the month."""
    return roll_up(sales, month_start("order_date").alias("order_date"), *keys)


class RollUps:
    """Roll-ups at several grains, computed in a single pass and stored in one *totals* table.

    Only the finest grains are kept. The ``grain`` column identifies the grain of each row.
    """

    def __init__(self, grains: Sequence[tuple[str, ...]]):
        self._finest = [
            grain
            for grain in dict.fromkeys(grains)
            if not any(set(grain) < set(other) for other in grains)
        ]
        self.keys = sorted(set().union(*grains))

    def totals(
        self, sales: DataFrame, previous_totals: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate ``sales`` and merge in any ``previous_totals``. Partitions are sorted by grain for data skipping."""
        grain = concat_ws(
            ",", *[when(grouping(key) == 0, key) for key in self.keys]
        ).alias("grain")
        aggregated = sales.groupingSets(
            [list(columns) for columns in self._finest], *self.keys
        ).agg(grain, *sales_aggregates(sales))
        if previous_totals is not None:
            aggregated = roll_up(
                aggregated.unionByName(previous_totals), *self.keys, "grain"
            )
        return aggregated.sortWithinPartitions("grain")

    def covering(self, totals: DataFrame, grain: tuple[str, ...]) -> DataFrame:
        """Filter ``totals`` to a stored grain that is fine enough to roll up to ``grain``."""
        source_grain = next(
            candidate for candidate in self._finest if set(grain) <= set(candidate)
        )
        return totals.filter(col("grain") == ",".join(sorted(source_grain)))


def _count_dimension_rows(
    dimension: DataFrame, key: str, group_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Count dimension rows by ``key`` and any attributes in ``group_columns``, storing the count in ``count_column``.

    With no attributes, only duplicate keys affect the result. These are rare, so the orders don't need a shuffle.
    """
    attributes = [
        name for name in dimension.columns if name in group_columns and name != key
    ]
    row_counts = (
        dimension.filter(isnotnull(key))
        .groupBy(key, *attributes)
        .agg(count("*").alias(count_column))
    )
    return (
        row_counts
        if attributes
        else materialize_if_large(row_counts.filter(col(count_column) > 1))
    )


def _apply_fanout_weights(sales: DataFrame, *weight_columns: str) -> DataFrame:
    """Multiply the sales measures by the product of ``weight_columns``, treating a null weight as 1."""
    weight = reduce(mul, [coalesce(name, lit(1)) for name in weight_columns])
    fact_rows = col("fact_rows") * weight if "fact_rows" in sales.columns else weight
    measures = {
        "quantity": col("quantity") * weight,
        "amount": multiply_amount("amount", weight),
        "fact_rows": fact_rows,
    }
    return sales.withColumns(measures).drop(*weight_columns)
