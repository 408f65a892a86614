"""Forecast monthly revenue per product category.

The categories share the same seasonality, and the small ones are too noisy to estimate it from. The forecast is
therefore top-down: total revenue is modelled as a growth rate and a seasonal factor per calendar month, then allocated
by category share. Both steps use the full history, with older months down-weighted.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from ordermill.functions.dates import month_start, format_month, calendar_months_between
from ordermill.functions.money import total, total_or_zero
from ordermill.learning.holdout import latest_day
from ordermill.operators.sales import roll_up_by_month
from ordermill.scratch import materialize
from ordermill.sources.warehouse import read_star

HORIZON_MONTHS = 3
SEASON_MONTHS = 12
HALF_LIFE_MONTHS = 12
# Months with a relative error above roughly this value are down-weighted, so outliers like outages don't skew the fit.
HUBER_DELTA = 0.05
# L2 penalty that shrinks trend and seasonality towards zero, stabilizing the fit when the history is too short to
# separate them.
SHRINKAGE = 0.1
IRLS_ITERATIONS = 30


def revenue_forecast(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Forecast each category's revenue three months ahead, backtested on the latest three months.

    With ``backtest=False`` the forecast starts at the first incomplete month, since training on a partial month
    would look like a drop in revenue.
    """
    star = read_star(spark, data_dir)
    monthly_df = aggregate_monthly_sales(star.sales("order_date", "category"))
    if backtest:
        return forecast(
            monthly_df,
            add_months(latest_day(monthly_df, "order_date"), 1 - HORIZON_MONTHS),
        )
    return forecast(
        monthly_df, month_start(date_add(latest_day(star.orders, "order_date"), 1))
    ).drop("actual_revenue")


def aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    return materialize(roll_up_by_month(sales.dropna(subset="order_date"), "category"))


def forecast(monthly_df: DataFrame, first_month: Column) -> DataFrame:
    """Forecast revenue from ``first_month`` onwards using earlier monthly sales, and return it with the actuals."""
    step = calendar_months_between(first_month, "order_date")
    amount = col("amount")
    actuals = [
        total_or_zero(when(step == offset, amount)) for offset in range(HORIZON_MONTHS)
    ]
    weight = greatest(
        F.sum(when(step < 0, amount * F.pow(2.0, step / HALF_LIFE_MONTHS))), lit(0.0)
    )
    categories = (
        monthly_df.groupBy("category")
        .agg(
            F.min(step).alias("first"),
            weight.alias("weight"),
            array(*actuals).alias("actuals"),
        )
        .filter(col("first") < 0)
    )
    share = coalesce(
        try_divide("weight", categories.agg(F.sum("weight")).scalar()), lit(0.0)
    )
    forecast_totals = lit(
        _forecast_monthly_totals(monthly_df.select(step.alias("step"), "amount"))
    )
    return categories.select(
        "category", share.alias("share"), posexplode("actuals")
    ).select(
        "category",
        format_month(add_months(first_month, "pos")).alias("month"),
        col("col").alias("actual_revenue"),
        (col("share") * forecast_totals[col("pos")]).alias("forecast_revenue"),
    )


def _forecast_monthly_totals(history: DataFrame) -> list[float]:
    """Forecast total revenue by fitting a Huber regression to the log of the monthly totals before ``step`` 0."""
    monthly_totals = (
        history.filter(col("step") < 0)
        .groupBy("step")
        .agg(total("amount").alias("amount"))
    )
    positive_totals = sorted(monthly_totals.filter(col("amount") > 0).collect())
    if not positive_totals:
        return [0.0] * HORIZON_MONTHS
    steps, amounts = map(np.array, zip(*positive_totals))
    features = _build_features(steps)
    target = np.log(amounts)
    decay = 2.0 ** ((steps - steps[-1]) / HALF_LIFE_MONTHS)
    penalty = np.diag([0.0] + [SHRINKAGE] * (1 + SEASON_MONTHS))
    weights = decay
    for _ in range(IRLS_ITERATIONS):
        coefficients = np.linalg.solve(
            features.T * weights @ features + penalty, features.T * weights @ target
        )
        weights = (
            decay
            * HUBER_DELTA
            / np.maximum(np.abs(target - features @ coefficients), HUBER_DELTA)
        )
    return np.exp(_build_features(np.arange(HORIZON_MONTHS)) @ coefficients).tolist()


def _build_features(steps: np.ndarray) -> np.ndarray:
    """Build the design matrix: intercept, linear trend in years and one-hot encoded calendar month."""
    return np.column_stack(
        [
            np.ones(len(steps)),
            steps / SEASON_MONTHS,
            np.eye(SEASON_MONTHS)[steps % SEASON_MONTHS],
        ]
    )
