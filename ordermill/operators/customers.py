"""Customer value: top customers per segment, RFM scores, cohorts and an incrementally merged lifetime value table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    lit,
    rank,
    sequence,
    when,
)

from ordermill.functions import money
from ordermill.functions.dates import format_month, calendar_months_between
from ordermill.operators.ordering import sum_preceding, with_running_aggregates
from ordermill.operators.sales import Star, roll_up, roll_up_by_month
from ordermill.scratch import checkpoint, materialize

TOP_SCORE = 5


def best_of_each_segment(star: Star, top: int) -> DataFrame:
    """Return the customers ranked ``top`` or better by lifetime value in their segment, with their revenue share.

    Spark applies the rank limit in each task before the shuffle, so a large segment isn't sent whole to one partition.
    """
    sales = star.with_orders(
        star.orders.dropna(subset=["customer_id", "amount"])
    ).sales("segment", "customer_id")
    customers = materialize(
        roll_up(sales, "segment", "customer_id").select(
            "segment",
            "customer_id",
            col("amount").alias("lifetime_value"),
            col("fact_rows").alias("total_orders"),
        )
    )
    rank_window = Window.partitionBy("segment").orderBy(
        money.round_to_cents("lifetime_value").desc()
    )
    top_customers = customers.withColumn("value_rank", rank().over(rank_window)).filter(
        col("value_rank") <= top
    )
    totals = customers.groupBy(col("segment").alias("totalled")).agg(
        money.total("lifetime_value").alias("total")
    )
    share = money.percent_of(col("lifetime_value"), col("total")).alias("segment_share")
    return top_customers.join(
        totals, col("segment").eqNullSafe(col("totalled"))
    ).select(*top_customers.columns, share)


def build_customer_profiles(orders: DataFrame) -> DataFrame:
    """Compute each customer's ``recency_days``, ``total_orders`` and ``lifetime_value``, ignoring undated orders."""
    customers = materialize(
        lifetime_values(orders.dropna(subset=["customer_id", "order_date"]))
    )
    (as_of_date,) = customers.agg(F.max("last_order_date")).first()
    return customers.select(
        "customer_id",
        date_diff(lit(as_of_date), "last_order_date").alias("recency_days"),
        "total_orders",
        coalesce("lifetime_value", lit(0.0)).alias("lifetime_value"),
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each ``build_customer_profiles`` measure from 1 to 5, by the share of customers who rank strictly lower.

    Only the distinct values are sorted, to find the threshold for each score. Customers are then compared
    against these twelve thresholds, without being sorted or shuffled.
    """
    customers = build_customer_profiles(orders).withColumn(
        "lifetime_value", money.round_to_cents("lifetime_value")
    )
    measures = {
        "recency_score": -col("recency_days").cast("double"),
        "frequency_score": col("total_orders").cast("double"),
        "value_score": col("lifetime_value"),
    }
    grouped = (
        customers.withColumns(measures)
        .unpivot([], list(measures), "measure", "merit")
        .groupBy("measure", "merit")
    )
    ranked = with_running_aggregates(
        grouped.count(),
        ["measure", "merit"],
        worse=sum_preceding(col("count"), within=["measure"]),
    )
    customer_count = customers.count()
    threshold_aggs = [
        F.min(when(col("worse") * TOP_SCORE >= customer_count * step, col("merit")))
        for step in range(1, TOP_SCORE)
    ]
    thresholds = dict(
        ranked.groupBy("measure").agg(array_compact(array(*threshold_aggs))).collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (measures[name] >= threshold).cast("int")
                for threshold in thresholds.get(name, ())
            ),
            lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in measures})


def cohort_curves(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and value per customer for each first-order cohort, up to the latest month overall."""
    monthly_activity = roll_up_by_month(
        orders.dropna(subset=["customer_id", "order_date"]), "customer_id"
    )
    cohort_months = checkpoint(
        monthly_activity.withColumn(
            "cohort", F.min("order_date").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            calendar_months_between("cohort", "order_date").alias("month_offset"),
        )
        .agg(
            count("*").alias("active_customers"), money.total("amount").alias("revenue")
        )
    )
    latest_month = cohort_months.agg(
        F.max(add_months("cohort", "month_offset"))
    ).scalar()
    calendar = (
        cohort_months.filter(col("month_offset") == 0)
        .select(
            "cohort",
            col("active_customers").alias("cohort_size"),
            calendar_months_between("cohort", latest_month).alias("age"),
        )
        .withColumn("month_offset", explode(sequence(lit(0), "age")))
    )
    cumulative_revenue = money.total(
        "revenue", Window.partitionBy("cohort").orderBy("month_offset")
    )
    return (
        calendar.join(cohort_months, ["cohort", "month_offset"], "left")
        .fillna(0, ["active_customers", "revenue"])
        .select(
            format_month("cohort").alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "active_customers",
            money.percent_of(col("active_customers"), col("cohort_size")).alias(
                "retention"
            ),
            "revenue",
            (cumulative_revenue / col("cohort_size")).alias(
                "cumulative_value_per_customer"
            ),
        )
    )


def lifetime_values(orders: DataFrame) -> DataFrame:
    """Aggregate ``lifetime_value``, ``total_orders`` and ``last_order_date`` by ``customer_id``, including null."""
    return orders.groupBy("customer_id").agg(
        money.total("amount").alias("lifetime_value"),
        count("*").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
    )


def merged_lifetime_values(held_and_added: DataFrame) -> DataFrame:
    """Merge existing and new ``lifetime_values`` per customer, setting ``change`` to updated or inserted."""
    return held_and_added.groupBy("customer_id").agg(
        money.total("lifetime_value").alias("lifetime_value"),
        F.sum("total_orders").alias("total_orders"),
        F.max("last_order_date").alias("last_order_date"),
        when(count("*") > 1, "updated").otherwise("inserted").alias("change"),
    )
