"""Approximate aggregations using fixed-size sketches. Tasks shuffle only the sketches, never the rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from ordermill.functions.dates import month_start, format_month
from ordermill.operators.joins import lookup
from ordermill.operators.marts import month

# 2^14 registers give distinct counts a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_MIN_SHARE = 0.002


def active_customers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, year and ``all``. Longer periods merge the monthly HLL sketches."""
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    monthly_sketches = (
        lookup(
            valid_orders,
            products.select("product_id", "category").distinct(),
            "product_id",
        )
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("sketch"))
    )
    periods = array(format_month("month"), date_format("month", "yyyy"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts per segment and month."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantiles = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        fact.filter(isnotnull("amount"))
        .groupBy("segment", month_start("order_date").alias("order_date"))
        .agg(count("*").alias("order_rows"), estimates.alias("estimates"))
        .select("segment", month(), "order_rows", *quantiles)
    )


def find_heavy_hitters(
    orders: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find customers and products with roughly ``min_share`` of the orders or more, with no false negatives.

    Each task keeps a frequent-items sketch. Its count error is less than a quarter of ``min_share`` of the rows,
    regardless of input order.
    """

    def find_frequent_items(kind: str, column: str) -> DataFrame:
        sketch = call_function(
            "approx_top_k", column, lit(ceil(2 / min_share)), lit(ceil(12 / min_share))
        )
        summary = orders.filter(isnotnull(column)).agg(
            sketch.alias("items"), count("*").alias("total_rows")
        )
        return summary.select(
            lit(kind).alias("kind"),
            inline("items").alias("id", "estimated_rows"),
            "total_rows",
        )

    candidates = find_frequent_items("customer", "customer_id").union(
        find_frequent_items("product", "product_id")
    )
    return candidates.filter(
        col("estimated_rows") >= col("total_rows") * min_share * 0.75
    )
