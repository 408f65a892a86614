"""Predict each customer's repeat purchase probability and future spend.

Both models train on customer features as of one horizon before the cutoff, labelled with the outcomes up to the
cutoff, and then score customers as of the cutoff. Data after the cutoff never leaks into the models; it only
provides the actuals returned alongside the predictions.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    exp,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from ordermill.functions.money import total_or_zero
from ordermill.learning.holdout import days_before_latest
from ordermill.scratch import materialize
from ordermill.sources.warehouse import read_orders

REPEAT_HORIZON_DAYS = 90
SPEND_HORIZON_DAYS = 180
RECENT_DAYS = (90, 365)
L2_PENALTY = 0.001
# Added to tenure when computing order frequency, so a new customer's single order doesn't imply one order per day.
TENURE_SMOOTHING_DAYS = 60
# Each customer's average order value is shrunk towards the global mean, which is weighted as this many orders.
PRIOR_ORDERS = 10


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days, backtested on the latest 90 days.

    A low ``probability`` despite many ``past_orders`` indicates a customer who is about to churn.
    """
    orders = _filter_valid_orders(read_orders(spark, data_dir)).filter(
        col("quantity") > 0
    )
    cutoff = days_before_latest(
        orders, "order_date", REPEAT_HORIZON_DAYS if backtest else 0
    )
    predictions = predict_repeat_probability(orders, cutoff, REPEAT_HORIZON_DAYS)
    return predictions if backtest else predictions.drop("ordered_again")


def customer_ltv_forecast(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Predict each customer's spend over the next 180 days, backtested on the latest 180 days."""
    orders = _filter_valid_orders(read_orders(spark, data_dir))
    cutoff = days_before_latest(
        orders, "order_date", SPEND_HORIZON_DAYS if backtest else 0
    )
    predictions = predict_spend(orders, cutoff, SPEND_HORIZON_DAYS)
    return predictions if backtest else predictions.drop("actual_value")


def predict_repeat_probability(
    orders: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Predict the ``probability`` of an order within the horizon after ``cutoff`` using logistic regression."""
    train_df, scoring_df = _build_customer_snapshots(orders, cutoff, horizon_days)
    return scoring_df.select(
        "customer_id",
        col("orders").alias("past_orders"),
        _has_repeat_order().alias("ordered_again"),
        _fit_repeat_probability(train_df).alias("probability"),
    )


def predict_spend(orders: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """Predict each customer's spend over the horizon after ``cutoff`` as ``predicted_value``.

    The prediction is the product of repeat purchase probability, order frequency and smoothed average order value,
    calibrated so that the same formula matches the total spend of the previous horizon.
    """
    train_df, scoring_df = _build_customer_snapshots(orders, cutoff, horizon_days)
    (global_mean,) = scoring_df.agg(F.sum("value") / F.sum("orders")).first()
    order_value = (col("value") + PRIOR_ORDERS * (global_mean or 0.0)) / (
        col("orders") + PRIOR_ORDERS
    )
    expected_spend = (
        _fit_repeat_probability(train_df)
        * _orders_per_day()
        * horizon_days
        * greatest(order_value, lit(0.0))
    )
    (scale,) = train_df.agg(
        try_divide(F.sum("next_value"), F.sum(expected_spend))
    ).first()
    return scoring_df.select(
        "customer_id",
        col("value").alias("past_value"),
        col("next_value").alias("actual_value"),
        (expected_spend * (1.0 if scale is None else max(scale, 0.0))).alias(
            "predicted_value"
        ),
    )


def _filter_valid_orders(orders: DataFrame) -> DataFrame:
    return orders.dropna(subset=["customer_id", "order_date"])


def _build_customer_snapshots(
    orders: DataFrame, cutoff: Column, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots for training (one horizon before the cutoff) and scoring (at the cutoff) in one pass."""

    def aggregate_snapshot(age_days: Column) -> Column:
        in_history = age_days >= 0
        in_horizon = age_days.between(-horizon_days, -1)
        return struct(
            count_if(in_history).alias("orders"),
            total_or_zero(when(in_history, col("amount"))).alias("value"),
            F.min(when(in_history, age_days)).alias("idle_days"),
            F.max(when(in_history, age_days)).alias("tenure_days"),
            *[
                count_if(age_days.between(0, days - 1)).alias(f"orders_{days}")
                for days in RECENT_DAYS
            ],
            count_if(in_horizon).alias("next_orders"),
            total_or_zero(when(in_horizon, col("amount"))).alias("next_value"),
        )

    snapshots = materialize(
        orders.withColumn("age", date_diff(cutoff, "order_date"))
        .groupBy("customer_id")
        .agg(
            aggregate_snapshot(col("age") - horizon_days).alias("past"),
            aggregate_snapshot(col("age")).alias("present"),
        )
    )
    train_df, scoring_df = (
        snapshots.select("customer_id", f"{name}.*").filter("orders > 0")
        for name in ("past", "present")
    )
    return train_df, scoring_df


def _has_repeat_order() -> Column:
    return col("next_orders") > 0


def _orders_per_day() -> Column:
    return col("orders") / (col("tenure_days") + TENURE_SMOOTHING_DAYS)


def _fit_repeat_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression, or a constant if there is only one class."""
    num_customers, num_repeat_customers = train_df.agg(
        count("*"), count_if(_has_repeat_order())
    ).first()
    if num_repeat_customers in (0, num_customers):
        return lit((num_repeat_customers + 1) / (num_customers + 2))
    orders_overdue = _orders_per_day() * col("idle_days")
    raw_features = [
        "orders",
        "idle_days",
        "tenure_days",
        *[f"orders_{days}" for days in RECENT_DAYS],
        orders_overdue,
    ]
    features = [log1p(raw_feature) for raw_feature in raw_features]
    examples = train_df.select(
        array_to_vector(array(*features)), _has_repeat_order().cast("double")
    ).toDF("features", "label")
    model = GeneralizedLinearRegression(family="binomial", regParam=L2_PENALTY).fit(
        examples
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
