"""Product performance reports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import baskets, products, trends
from ordermill.sources.warehouse import read_orders, read_star, read_table


def top_products_per_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each month's top product names by revenue, with their share of monthly revenue.

    Revenues equal to the cent share a rank, so a month can have more than ``top`` rows.
    """
    return products.rank_products_by_month(
        read_star(spark, data_dir).sales("order_date", "product_name"), top
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product names to ABC classes: the top 80 percent of revenue, the next 15 percent and the remainder.

    Only names with positive revenue are included. The class depends on the cumulative share of higher-ranked names.
    """
    return products.classify_products_abc(
        read_star(spark, data_dir).sales("product_name")
    )


def price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average unit price paid with the list price, per product and month.

    A ``realisation`` below 100 indicates a discount. Refunds are excluded, and the average is weighted by quantity.
    """
    return products.compute_realised_prices(
        read_orders(spark, data_dir), read_table(spark, data_dir, "products")
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10
) -> DataFrame:
    """Return orders with a unit price of at least ``factor`` times the list price, e.g. cents recorded as dollars."""
    return products.find_overpriced_orders(
        read_orders(spark, data_dir), read_table(spark, data_dir, "products"), factor
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each product's top co-purchased products by number of common buyers, with the lift of each pair.

    Counts are exact and cover all customers. Ties are broken by ascending product id.
    """
    return baskets.bought_together(read_orders(spark, data_dir), top)


def iterative_low_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each product's months below 80 percent of its mean revenue, iterating so outliers can't mask others.

    Each row includes the iteration that flagged the month and the mean used as that iteration's baseline.
    """
    return trends.find_low_months_iteratively(read_orders(spark, data_dir))
