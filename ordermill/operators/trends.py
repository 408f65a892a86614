"""Revenue trends: growth and its drivers, low-revenue days and months, and restatements from late-arriving orders.

All windows here run over monthly or daily aggregates, so their size depends on the date range, not the order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    lag,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions import money
from ordermill.functions.bits import bit_mask
from ordermill.functions.dates import (
    timestamp_to_date,
    month_start,
    format_month,
    calendar_months_between,
)
from ordermill.operators.marts import month, revenue, units_sold
from ordermill.operators.partitioning import repartition_for_explode
from ordermill.operators.sales import Star, sales_aggregates, roll_up, roll_up_by_month
from ordermill.scratch import checkpoint

LOOKBACK_WEEKS = 4


def compute_segment_growth(sales: DataFrame) -> DataFrame:
    """Compute each segment's monthly revenue, share of the monthly total and change from its previous month."""
    monthly_sales = roll_up_by_month(
        sales.dropna(subset=["order_date", "amount"]), "segment"
    )
    segment_window = Window.partitionBy("segment").orderBy("month")
    previous_revenue = lag("revenue").over(segment_window)
    change = money.subtract_amounts("revenue", previous_revenue)
    return monthly_sales.select(
        "segment", month(), money.round_to_cents("amount").alias("revenue")
    ).withColumns(
        {
            "share": money.percent_of(
                col("revenue"), money.total("revenue", Window.partitionBy("month"))
            ),
            "previous_month": lag("month").over(segment_window),
            "absolute_change": change,
            "percent_change": money.percent_of(change, previous_revenue),
        }
    )


def compute_change_contributions(star: Star) -> DataFrame:
    """Break down the revenue change between the two latest months by segment and product name.

    The two months are found first, so only their orders are joined to the dimensions.
    """
    months = (
        star.orders.select(month_start("order_date").alias("start")).dropna().distinct()
    )
    latest_months = [row.start for row in months.orderBy(desc("start")).take(2)]
    current_month, previous_month = [
        lit(start).cast("date")
        for start in (latest_months if len(latest_months) == 2 else [None, None])
    ]
    recent_star = star.with_orders(
        star.orders.filter(col("order_date") >= previous_month)
    )

    def sum_revenue_if(condition: Column) -> Column:
        return money.round_to_cents(money.total_or_zero(when(condition, col("amount"))))

    group_columns = ["segment", "product_name"]
    group_revenue = checkpoint(
        recent_star.sales(*group_columns)
        .groupBy(group_columns)
        .agg(
            sum_revenue_if(col("order_date") < current_month).alias("previous_revenue"),
            sum_revenue_if(col("order_date") >= current_month).alias("current_revenue"),
        )
    )
    change = money.subtract_amounts("current_revenue", "previous_revenue")
    previous_total = group_revenue.agg(money.total("previous_revenue")).scalar()
    return group_revenue.withColumns(
        {
            "absolute_change": change,
            "contribution_points": money.percent_of(change, previous_total),
        }
    )


def find_low_revenue_days(sales: DataFrame) -> DataFrame:
    """Find the days on which a category's revenue is low compared with the same weekday in the preceding weeks.

    Each day's revenue is exploded onto the later days that use it as a baseline, which also covers days without sales.
    """
    daily_sales = checkpoint(
        roll_up(sales.dropna(subset="order_date"), "category", "order_date").drop(
            "quantity"
        )
    )
    start_date = daily_sales.agg(
        date_add(F.min("order_date"), 7 * LOOKBACK_WEEKS)
    ).scalar()
    end_date = daily_sales.agg(F.max("order_date")).scalar()
    cents = coalesce(money.cents(money.round_to_cents("amount")), lit(0.0))
    is_current_week = col("weeks") == 0
    return (
        daily_sales.withColumn("cents", cents)
        .withColumn("weeks", explode(sequence(lit(0), lit(LOOKBACK_WEEKS))))
        .withColumn("day", date_add("order_date", col("weeks") * 7))
        .filter(col("day").between(start_date, end_date))
        .groupBy("category", "day")
        .agg(
            F.sum(when(is_current_week, col("cents")).otherwise(0.0)).alias("own"),
            F.sum(when(~is_current_week, col("cents"))).alias("earlier"),
        )
        .filter(
            (col("earlier") > 0)
            & money.is_low(col("own"), col("earlier"), lit(LOOKBACK_WEEKS))
        )
        .select(
            "category",
            "day",
            (col("own") / 100).alias("revenue"),
            (col("earlier") / (100 * LOOKBACK_WEEKS)).alias("expected_revenue"),
        )
    )


def find_low_months_iteratively(orders: DataFrame) -> DataFrame:
    """Find each product's low-revenue months, excluding them from the mean and retesting the rest until convergence.

    Months are flagged in ascending revenue order, so all iterations reduce to one pass over a product's sorted months.
    """
    monthly_sales = roll_up_by_month(
        orders.dropna(subset=["product_id", "order_date", "amount"]), "product_id"
    )
    month_entry = struct(
        money.cents(money.round_to_cents("amount")).alias("cents"), "order_date"
    )
    product_months = (
        monthly_sales.repartition("product_id")
        .groupBy("product_id")
        .agg(sort_array(collect_list(month_entry)).alias("m"))
    )
    flagged = product_months.select(
        "product_id",
        "m",
        posexplode(_flag_low_months(col("m.cents"))).alias("index", "flag"),
    )
    low_month = col("m")[col("index")]
    return flagged.select(
        "product_id",
        format_month(low_month["order_date"]).alias("month"),
        (low_month["cents"] / 100).alias("revenue"),
        col("flag.number").alias("flagged_round"),
        (col("flag.total") / (col("flag.months") * 100)).alias("baseline"),
    )


def compute_restatements(orders: DataFrame) -> DataFrame:
    """Compute each order month's incremental and cumulative revenue by load month."""
    monthly_loads = (
        orders.dropna(subset="order_date")
        .groupBy(
            month_start("order_date").alias("ordered"),
            month_start(timestamp_to_date("created_at")).alias("loaded"),
        )
        .agg(
            count("*").alias("order_rows"),
            money.total_or_zero("amount").alias("added_revenue"),
        )
    )
    order_month_window = Window.partitionBy("ordered")
    cumulative_revenue = money.total(
        "added_revenue", order_month_window.orderBy("loaded")
    )
    return monthly_loads.select(
        format_month("ordered").alias("order_month"),
        format_month("loaded").alias("load_month"),
        calendar_months_between("ordered", "loaded").alias("months_late"),
        "order_rows",
        "added_revenue",
        cumulative_revenue.alias("reported_revenue"),
        money.percent_of(
            cumulative_revenue, money.total("added_revenue", order_month_window)
        ).alias("reported_percent"),
    )


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of sales and exact distinct buyer counts by month, segment and category, with all subtotals.

    ``level`` is a grouping id: 4, 2 and 1 mark month, segment and category as rolled up. A plain cube with a
    distinct count would shuffle every order eight times. Instead, each block of 64 consecutive customer ids is a
    bitmap with one bit per customer. Partial aggregates are repartitioned by block first, so the eight copies are
    exploded and re-aggregated within one task. A group's buyer count is the number of set bits.
    """
    level_bits = {"order_date": 4, "segment": 2, "category": 1}

    def aggregate_by_block(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("block", *keys).agg(
            bit_or("members").alias("members"), *sales_aggregates(df)
        )

    customer_id = col("customer_id")
    with_bitmaps = sales.withColumns(
        {
            "order_date": month_start("order_date"),
            "block": shiftright(customer_id, 6),
            "members": bit_mask(customer_id),
        }
    )
    cells = (
        repartition_for_explode(aggregate_by_block(with_bitmaps, *level_bits), "block")
        .withColumn("level", explode(sequence(lit(0), lit(sum(level_bits.values())))))
        .withColumns(
            {
                key: when(col("level").bitwiseAND(bit) == 0, col(key))
                for key, bit in level_bits.items()
            }
        )
    )
    return (
        aggregate_by_block(cells, "level", *level_bits)
        .groupBy("level", *level_bits)
        .agg(
            zeroifnull(F.sum(bit_count("members"))).alias("buyers"),
            *sales_aggregates(cells)
        )
        .select(
            "level",
            month(),
            "segment",
            "category",
            "fact_rows",
            "buyers",
            units_sold(),
            revenue(),
        )
    )


def compute_refund_rates(sales: DataFrame) -> DataFrame:
    """Compute gross revenue, refunds and refunds as a percentage of gross revenue, per month and category."""
    amount = col("amount")
    monthly_totals = sales.groupBy(
        month_start("order_date").alias("order_date"), "category"
    ).agg(
        money.total_or_zero(when(amount > 0, amount)).alias("gross_revenue"),
        money.total_or_zero(when(amount < 0, -amount)).alias("refunded"),
    )
    rate = money.percent_of(col("refunded"), col("gross_revenue"))
    return monthly_totals.select(
        month(), "category", "gross_revenue", "refunded", rate.alias("refund_rate")
    )


def _flag_low_months(ascending_cents: Column) -> Column:
    """Return the baseline that flagged each low month, in order: its iteration ``number``, ``total`` and ``months``."""

    def make_baseline(
        iteration: Column, total_cents: Column, month_count: Column
    ) -> Column:
        return struct(
            iteration.alias("number"),
            total_cents.alias("total"),
            month_count.alias("months"),
        )

    def make_state(baseline: Column, remaining_cents: Column, flags: Column) -> Column:
        return struct(
            baseline.alias("current"),
            remaining_cents.alias("rest"),
            flags.alias("flags"),
        )

    def update_state(acc: Column, cents: Column) -> Column:
        def is_low_against(baseline: Column) -> Column:
            return money.is_low(cents, baseline["total"], baseline["months"])

        def flag_month(baseline: Column) -> Column:
            return make_state(
                baseline, acc["rest"] - cents, array_append(acc["flags"], baseline)
            )

        current_baseline = acc["current"]
        next_baseline = make_baseline(
            current_baseline["number"] + 1,
            acc["rest"],
            size(ascending_cents) - size(acc["flags"]),
        )
        return (
            when(is_low_against(current_baseline), flag_month(current_baseline))
            .when(is_low_against(next_baseline), flag_month(next_baseline))
            .otherwise(acc)
        )

    grand_total = aggregate(ascending_cents, lit(0.0), lambda acc, cents: acc + cents)
    empty_flags = array().cast("array<struct<number:int,total:double,months:int>>")
    initial_state = make_state(
        make_baseline(lit(1), grand_total, size(ascending_cents)),
        grand_total,
        empty_flags,
    )
    return aggregate(
        ascending_cents, initial_state, update_state, lambda acc: acc["flags"]
    )
