"""KPIs derived from the marts: monthly change, revenue shares, low-revenue months and the management summary.

Months are collected into a single array, whose size is bounded by the date range regardless of order volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from ordermill.functions import money
from ordermill.functions.text import nulls_last
from ordermill.operators.marts import (
    MONTHLY_REVENUE,
    REVENUE_BY_SEGMENT,
    TOP_PRODUCTS,
    when_mart,
)

LOW_MONTH_REASON = "Below expected range"

# The headline figures and the defaults that the summary uses when they are null.
FIGURE_DEFAULTS = {
    "previous_revenue": 0.0,
    "current_revenue": 0.0,
    "percent_change": 0.0,
    "top_product": "N/A",
    "top_product_revenue": 0.0,
    "top_product_share": 0.0,
    "top_segment": "N/A",
    "top_segment_share": 0.0,
    "anomaly_count": 0,
}


def latest_monthly_change(monthly_revenue: DataFrame) -> DataFrame:
    """Return one row comparing the two latest months, or no rows if there are fewer than two."""
    change_df = monthly_revenue.agg(
        _latest_change_agg(col("month"), col("revenue")).alias("change")
    )
    return change_df.dropna().select("change.*")


def product_shares(top_products: DataFrame) -> DataFrame:
    return _with_share(
        top_products.select(col("product_name").alias("product"), "revenue")
    )


def segment_shares(revenue_by_segment: DataFrame) -> DataFrame:
    return _with_share(revenue_by_segment.select("segment", "revenue"))


def find_low_revenue_months(monthly_revenue: DataFrame) -> DataFrame:
    """Return the months whose revenue is low relative to the mean of all months with non-null revenue."""
    return monthly_revenue.agg(
        collect_low_revenue_months(col("month"), col("revenue")).alias("low")
    ).select(inline("low"))


def collect_low_revenue_months(month: Column, revenue: Column) -> Column:
    """Aggregate the low-revenue months into an array of ``month``, ``revenue`` and ``reason`` structs."""
    entry = struct(
        month.alias("month"),
        revenue.alias("revenue"),
        lit(LOW_MONTH_REASON).alias("reason"),
    )
    months = sort_array(collect_list(when(revenue.isNotNull(), entry)))
    total_cents = F.sum(money.cents(revenue))
    return F.filter(
        months,
        lambda x: money.is_low(money.cents(x["revenue"]), total_cents, count(revenue)),
    )


def headline_figures(mart_rows: DataFrame) -> DataFrame:
    """Return exactly one row with the KPIs quoted in answers, ignoring groups with null revenue.

    A KPI that can't be computed, such as the change when there is only one month, is null.
    """
    key = col("group_key")
    revenue = col("revenue")
    aggregated_df = mart_rows.filter(revenue.isNotNull()).agg(
        _latest_change_agg(when_mart(MONTHLY_REVENUE, key), revenue).alias("change"),
        _top_group_agg(when_mart(TOP_PRODUCTS, revenue)).alias("product"),
        _top_group_agg(when_mart(REVENUE_BY_SEGMENT, revenue)).alias("segment"),
        size(collect_low_revenue_months(key, when_mart(MONTHLY_REVENUE, revenue)))
        .cast("bigint")
        .alias("anomaly_count"),
    )
    return aggregated_df.select(
        "change.previous_revenue",
        "change.current_revenue",
        "change.percent_change",
        col("product.name").alias("top_product"),
        col("product.revenue").alias("top_product_revenue"),
        col("product.share").alias("top_product_share"),
        col("segment.name").alias("top_segment"),
        col("segment.share").alias("top_segment_share"),
        "anomaly_count",
    )


def with_summary(figures: DataFrame) -> DataFrame:
    """Fill null ``headline_figures`` with their defaults and add a ``summary`` text column."""
    summary = concat_ws("\n", *summary_lines().values())
    return figures.select(
        *[_figure_or_default(name).alias(name) for name in FIGURE_DEFAULTS],
        summary.alias("summary")
    )


def summary_lines() -> dict[str, Column]:
    """Return expressions that format a row's ``headline_figures`` as summary lines, keyed by tool name."""

    def format_dollars(figure: str) -> Column:
        return money.format_money(_figure_or_default(figure))

    def format_percent(figure: str) -> Column:
        return money.format_percent(_figure_or_default(figure))

    change = _figure_or_default("current_revenue") - _figure_or_default(
        "previous_revenue"
    )
    return {
        "monthly_revenue": format_string(
            "Revenue %s from %s to %s, a change of %s.",
            when(change > 0, "increased")
            .when(change < 0, "decreased")
            .otherwise("went"),
            format_dollars("previous_revenue"),
            format_dollars("current_revenue"),
            format_percent("percent_change"),
        ),
        "top_products": format_string(
            "Top product: %s, with %s or %s of revenue.",
            _figure_or_default("top_product"),
            format_dollars("top_product_revenue"),
            format_percent("top_product_share"),
        ),
        "revenue_by_segment": format_string(
            "Top customer segment: %s, with %s of revenue.",
            _figure_or_default("top_segment"),
            format_percent("top_segment_share"),
        ),
        "anomalies_sales": format_string(
            "Unusual months: %s.", _figure_or_default("anomaly_count")
        ),
    }


def _figure_or_default(figure: str) -> Column:
    return coalesce(figure, lit(FIGURE_DEFAULTS[figure]))


def _with_share(mart_df: DataFrame) -> DataFrame:
    """Add each row's percentage ``share`` of the mart's revenue. The total reuses the shuffle that built the mart."""
    return mart_df.withColumn(
        "share",
        money.percent_of(col("revenue"), mart_df.agg(money.total("revenue")).scalar()),
    )


def _latest_change_agg(month: Column, revenue: Column) -> Column:
    """Build an aggregate comparing the two latest months; null if there are fewer than two."""
    entry = when(
        month.isNotNull(), struct(month.alias("month"), revenue.alias("revenue"))
    )
    months_desc = sort_array(collect_list(entry), asc=False)
    current = get(months_desc, 0)
    previous = get(months_desc, 1)
    change = money.subtract_amounts(current["revenue"], previous["revenue"])
    comparison = struct(
        current["month"].alias("current_month"),
        previous["month"].alias("previous_month"),
        current["revenue"].alias("current_revenue"),
        previous["revenue"].alias("previous_revenue"),
        change.alias("absolute_change"),
        money.percent_of(change, previous["revenue"]).alias("percent_change"),
    )
    return when(previous.isNotNull(), comparison)


def _top_group_agg(revenue: Column) -> Column:
    """Build an aggregate with the ``name``, ``revenue`` and ``share`` of the highest-revenue ``group_key``."""
    rounded = money.round_to_cents(revenue)
    top_group = F.min(
        when(
            revenue.isNotNull(),
            struct(-rounded, *nulls_last("group_key"), revenue.alias("revenue")),
        )
    )
    return struct(
        top_group["group_key"].alias("name"),
        F.max(rounded).alias("revenue"),
        money.percent_of(top_group["revenue"], money.total(revenue)).alias("share"),
    )
