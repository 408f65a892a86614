"""Revenue trend reports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import sketches, trends
from ordermill.sources.warehouse import read_orders, read_star


def segment_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per segment, with its share of the monthly total and change from the previous month.

    The previous month is the segment's most recent earlier month with sales. The change is null for its first month.
    """
    return trends.compute_segment_growth(
        read_star(spark, data_dir).sales("order_date", "segment")
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue change between the two latest months by segment and product name.

    Contributions are in percentage points and sum to the overall percent change.
    """
    return trends.compute_change_contributions(read_star(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a category's revenue was below 80 percent of its same-weekday mean over the prior four weeks.

    Detects an outage the next day, even if there were no sales at all, whereas a monthly check would take weeks.
    """
    return trends.find_low_revenue_days(
        read_star(spark, data_dir).sales("order_date", "category")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and distinct buyers by month, segment and category, with all subtotals.

    Buyer counts are non-additive, so each subtotal has its own exact distinct count. ``level`` is the grouping id,
    which distinguishes a rolled-up column from a null in the data.
    """
    return trends.build_sales_cube(
        read_star(spark, data_dir).sales(
            "order_date", "segment", "category", "customer_id"
        )
    )


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refunded share of gross revenue per category and month, which the marts' net revenue doesn't show."""
    return trends.compute_refund_rates(
        read_star(spark, data_dir).sales("order_date", "category")
    )


def late_order_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving orders restated each month's reported revenue in subsequent loads.

    ``reported_percent`` indicates how long a month's revenue takes to stabilize.
    """
    return trends.compute_restatements(read_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts per segment and month.

    Each estimate is an observed amount, with a rank error of at most 0.1 percent of the group's row count.
    """
    return sketches.estimate_amount_quantiles(read_star(spark, data_dir).fact())
