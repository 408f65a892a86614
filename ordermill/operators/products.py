"""Product performance: monthly top products, ABC classification and realised prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    rank,
    signum,
    when,
)

from ordermill.functions import money
from ordermill.operators.joins import lookup
from ordermill.operators.marts import month, revenue, units_sold
from ordermill.operators.ordering import (
    rows_before,
    sum_preceding,
    with_running_aggregates,
)
from ordermill.operators.sales import roll_up, roll_up_by_month

# A product is in class A, or else B, if the cumulative revenue share of higher-ranked products is below this threshold.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_products_by_month(sales: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` product names by revenue, including ties, with their share of monthly revenue."""
    monthly_df = roll_up_by_month(
        sales.dropna(subset="order_date"), "product_name"
    ).filter(isnotnull("amount"))
    month_window = Window.partitionBy("order_date")
    return monthly_df.select(
        month(),
        "product_name",
        units_sold(),
        revenue(),
        money.percent_of(col("amount"), money.total("amount", month_window)).alias(
            "share"
        ),
        rank()
        .over(month_window.orderBy(money.round_to_cents("amount").desc()))
        .alias("revenue_rank"),
    ).filter(col("revenue_rank") <= top_n)


def classify_products_abc(sales: DataFrame) -> DataFrame:
    """Rank product names with positive revenue, highest first, and add their cumulative share and ABC class."""
    revenue_df = (
        roll_up(sales, "product_name")
        .select("product_name", money.round_to_cents("amount").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    revenue_cents = money.cents("revenue")
    order_by = [desc("revenue"), asc_nulls_last("product_name")]
    ranked_df = with_running_aggregates(
        revenue_df, order_by, ahead=rows_before(), before=sum_preceding(revenue_cents)
    )
    preceding_cents = col("before")
    total_cents = col("overall")
    return ranked_df.withColumn(
        "overall", ranked_df.agg(F.sum(revenue_cents)).scalar()
    ).select(
        "product_name",
        "revenue",
        (col("ahead") + 1).cast("int").alias("position"),
        money.percent_of(preceding_cents + revenue_cents, total_cents).alias(
            "cumulative_share"
        ),
        when(preceding_cents * 100 < total_cents * CLASS_A_PERCENT, "A")
        .when(preceding_cents * 100 < total_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_realised_prices(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the unit price paid per product and month, also as a percentage of the product's highest list price."""
    valid_orders = orders.filter(col("quantity") > 0).dropna(
        subset=["amount", "order_date", "product_id"]
    )
    paid_price = money.unit_price("amount", "quantity")
    return lookup(
        roll_up_by_month(valid_orders, "product_id"),
        _get_max_list_prices(products),
        "product_id",
    ).select(
        "product_id",
        month(),
        units_sold(),
        revenue(),
        paid_price.alias("paid_unit_price"),
        "list_price",
        when(
            col("list_price") > 0, money.percent_of(paid_price, col("list_price"))
        ).alias("realisation"),
    )


def find_overpriced_orders(
    orders: DataFrame, products: DataFrame, factor: float
) -> DataFrame:
    """Return the orders whose unit price is at least ``factor`` times the product's highest list price.

    The comparison multiplies cents instead of dividing, so an order exactly at the threshold is always included.
    """
    priced_df = lookup(
        orders,
        _get_max_list_prices(products).filter(col("list_price") > 0),
        "product_id",
        "inner",
    )
    paid_cents = money.cents("amount") * signum("quantity")
    threshold_cents = (
        money.cents("list_price") * F.abs(col("quantity").cast("bigint")) * factor
    )
    ratio = money.unit_price("amount", "quantity") / col("list_price")
    return priced_df.filter(
        (col("quantity") != 0) & (paid_cents >= threshold_cents)
    ).select(
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        "amount",
        "list_price",
        ratio.alias("price_ratio"),
    )


def _get_max_list_prices(products: DataFrame) -> DataFrame:
    return products.groupBy("product_id").agg(F.max("price").alias("list_price"))
