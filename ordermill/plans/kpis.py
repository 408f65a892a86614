"""KPIs computed directly from the source tables, without materializing a mart.

If the marts are already published, ``serving.PUBLISHED_KPIS`` provides the same KPIs without scanning the orders.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import kpis, marts
from ordermill.sources.warehouse import read_star


def revenue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percentage change in revenue between the two latest months.

    The months need not be consecutive or complete. Fewer than two months yields no rows, and a change from 0 is 0%.
    """
    return kpis.latest_monthly_change(
        marts.monthly_revenue(read_star(spark, data_dir).sales("order_date"))
    )


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage share of total revenue per product name.

    Refunds can make a share negative. If total revenue is 0, all shares are 0.
    """
    return kpis.product_shares(
        marts.aggregate_product_revenue(
            read_star(spark, data_dir).sales("product_name")
        )
    )


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage share of total revenue per customer segment."""
    return kpis.segment_shares(
        marts.segment_revenue(read_star(spark, data_dir).sales("segment"))
    )


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months with revenue below 80% of the mean monthly revenue.

    The mean covers all months with a non-null amount, including the month being evaluated and the null month.
    """
    return kpis.find_low_revenue_months(
        marts.monthly_revenue(read_star(spark, data_dir).sales("order_date"))
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive summary as KPIs and text: revenue change, top product, top segment and anomalous months.

    It requires no LLM, so it also serves as the fallback answer when the model quota is exhausted.
    """
    return kpis.with_summary(
        kpis.headline_figures(
            marts.build_headline_mart_rows(read_star(spark, data_dir))
        )
    )
