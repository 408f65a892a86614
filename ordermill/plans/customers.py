"""Customer analytics reports on activity, purchase frequency and value."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import customers, funnel, sketches
from ordermill.sources.warehouse import read_orders, read_star, read_table


def top_customers_per_segment(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the top customers by lifetime value in each segment, with their share of segment revenue.

    Values that tie when rounded to the cent share a rank, so a segment can have more than ``top_n`` rows.
    """
    return customers.best_of_each_segment(read_star(spark, data_dir), top_n)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, order count and lifetime value (RFM).

    Each score is the customer's quintile, with 5 being the best. Tied values get the same score.
    """
    return customers.rfm_scores(read_orders(spark, data_dir))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative value per customer for each first-order cohort.

    Months in which a cohort has no orders are included so that the curves have no gaps.
    """
    return customers.cohort_curves(read_orders(spark, data_dir))


def sales_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily site visitors at each funnel step: view, click and purchase.

    Each step must occur strictly after the previous one, on the same calendar day.
    """
    return funnel.daily_funnel(read_table(spark, data_dir, "events"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product category by month, by year and over all time.

    The error is about 1%. Buyers are counted once per period, so monthly counts are not additive across a year.
    """
    return sketches.active_customers(
        read_orders(spark, data_dir), read_table(spark, data_dir, "products")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for a large share of all orders.

    Every ID in at least 0.2% of the rows is detected, such as a guest account that would skew customer metrics.
    """
    return sketches.find_heavy_hitters(read_orders(spark, data_dir))
