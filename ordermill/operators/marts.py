"""Data marts that aggregate sales at common reporting grains."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    grouping,
    lit,
    rank,
    row_number,
    when,
)

from ordermill import schemas
from ordermill.functions.dates import month_start, format_month
from ordermill.functions.money import round_to_cents, total
from ordermill.literals import create_literal_df
from ordermill.operators.ordering import with_rank
from ordermill.operators.sales import Star, sales_aggregates, roll_up, roll_up_by_month

MONEY_COLUMNS = ("amount", "revenue", "lifetime_value")


def month() -> Column:
    return format_month("order_date").alias("month")


def units_sold() -> Column:
    return col("quantity").alias("units_sold")


def revenue() -> Column:
    return col("amount").alias("revenue")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    return roll_up_by_month(sales).select(month(), revenue())


def segment_revenue(sales: DataFrame) -> DataFrame:
    return roll_up(sales, "segment").select("segment", revenue())


def daily_segment_revenue(sales: DataFrame) -> DataFrame:
    return roll_up(sales, "order_date", "segment").select(
        "order_date", "segment", revenue()
    )


def aggregate_product_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue by product name. Distinct products that share a name are combined."""
    return roll_up(sales, "product_name").select(
        "product_name", units_sold(), revenue()
    )


def ranked_products(sales: DataFrame) -> DataFrame:
    """Return ``aggregate_product_revenue`` with a rank, since stored tables don't preserve row order.

    The product catalogue is small enough to rank in a single task.
    """
    revenue_window = Window.orderBy(round_to_cents("revenue").desc_nulls_last())
    return aggregate_product_revenue(sales).withColumn(
        "revenue_rank", rank().over(revenue_window)
    )


def ranked_product_days(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue by day and product name, ranked by revenue across all days."""
    keys = ["order_date", "product_name"]
    daily_df = roll_up(sales, *keys).select(*keys, units_sold(), revenue())
    return with_rank(daily_df, "revenue_rank", round_to_cents("revenue"), keys)


def customer_value(sales: DataFrame) -> DataFrame:
    keys = ["customer_id", "customer_name", "segment"]
    return roll_up(sales, *keys).select(
        *keys,
        col("amount").alias("lifetime_value"),
        col("fact_rows").alias("total_orders")
    )


@dataclass(frozen=True)
class Mart:
    """A mart definition: its table name, the function that builds it from sales, and the fact columns it groups by."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    grain: tuple[str, ...]


MONTHLY_REVENUE = Mart("monthly_revenue", monthly_revenue, ("order_date",))
REVENUE_BY_SEGMENT = Mart("revenue_by_segment", segment_revenue, ("segment",))
TOP_PRODUCTS = Mart("top_products", ranked_products, ("product_name",))
CUSTOMER_LTV = Mart(
    "mart_customer_ltv", customer_value, ("customer_id", "customer_name", "segment")
)
# These two tables have a daily grain, but consumers depend on their names ending in "month".
REVENUE_BY_SEGMENT_DAY = Mart(
    "revenue_by_segment_month", daily_segment_revenue, ("order_date", "segment")
)
TOP_PRODUCTS_DAY = Mart(
    "top_products_month", ranked_product_days, ("order_date", "product_name")
)

HEADLINE_MARTS = (MONTHLY_REVENUE, REVENUE_BY_SEGMENT, TOP_PRODUCTS)
SERVED_MARTS = (*HEADLINE_MARTS, REVENUE_BY_SEGMENT_DAY, TOP_PRODUCTS_DAY)
ALL_MARTS = (*SERVED_MARTS, CUSTOMER_LTV)


def build_headline_mart_rows(star: Star) -> DataFrame:
    """Build the headline marts in one pass, as rows of ``mart``, ``group_key``, ``units_sold`` and ``revenue``."""
    group_keys = {
        MONTHLY_REVENUE: format_month("order_date"),
        REVENUE_BY_SEGMENT: "segment",
        TOP_PRODUCTS: "product_name",
    }
    columns = [mart.grain[0] for mart in group_keys]
    mart_name = coalesce(
        *[when(grouping(mart.grain[0]) == 0, mart.name) for mart in group_keys]
    )
    sales = star.sales(*columns).withColumn("order_date", month_start("order_date"))
    grouped_df = sales.groupingSets([[column] for column in columns], *columns).agg(
        mart_name.alias("mart"), *sales_aggregates(sales)
    )
    units = when_mart(TOP_PRODUCTS, col("quantity")).alias("units_sold")
    return grouped_df.select(
        "mart", coalesce(*group_keys.values()).alias("group_key"), units, revenue()
    )


def when_mart(mart: Mart, value: Column) -> Column:
    """Return ``value`` for the ``build_headline_mart_rows`` rows that belong to ``mart``, and null otherwise."""
    return when(col("mart") == mart.name, value)


def union_headline_marts(headline_marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the stored headline marts, keyed by name, into the schema of ``build_headline_mart_rows``."""

    def align_schema(name: str, mart_df: DataFrame) -> DataFrame:
        units = (
            col("units_sold")
            if "units_sold" in mart_df.columns
            else lit(None).cast("bigint")
        )
        key = col(mart_df.columns[0])
        return mart_df.select(
            lit(name).alias("mart"),
            key.alias("group_key"),
            units.alias("units_sold"),
            "revenue",
        )

    return reduce(
        DataFrame.union,
        [align_schema(name, mart_df) for name, mart_df in headline_marts.items()],
    )


def top_rows_per_mart(mart_rows: DataFrame, top_n: int) -> DataFrame:
    """Return each mart's ``top_n`` rows by revenue. Spark applies the limit in every task before the shuffle."""
    order_by = [
        round_to_cents("revenue").desc_nulls_last(),
        asc_nulls_last("group_key"),
    ]
    position = row_number().over(Window.partitionBy("mart").orderBy(*order_by))
    ranked_df = mart_rows.select(
        "mart", position.alias("position"), "group_key", "units_sold", "revenue"
    )
    return ranked_df.filter(col("position") <= top_n)


def summarize_tables(
    tables: Mapping[tuple[str, ...], DataFrame], label_cols: Sequence[str]
) -> DataFrame:
    """Return each table's key (in ``label_cols``), its ``row_count`` and the ``total`` of its money column."""
    spark = next(iter(tables.values())).sparkSession
    labels_df = create_literal_df(
        spark, schemas.table(**dict.fromkeys(label_cols, schemas.TEXT)), list(tables)
    )
    dfs = [
        labels_df.select(
            "*", lit(0).alias("rows"), lit(None).cast("double").alias("money")
        )
    ]
    for key, table in tables.items():
        money_col = next(
            (name for name in MONEY_COLUMNS if name in table.columns), lit(None)
        )
        dfs.append(table.select(*map(lit, key), lit(1), money_col))
    unioned_df = reduce(DataFrame.union, dfs)
    return unioned_df.groupBy(*label_cols).agg(
        F.sum("rows").alias("row_count"), total("money").alias("total")
    )
