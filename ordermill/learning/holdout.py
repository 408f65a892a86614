"""Helpers for time-based train/test splits, so that models are evaluated on unseen dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit


def latest_day(df: DataFrame, date_col: Column | str) -> Column:
    """Return the maximum of ``date_col`` as a literal, so that filters on it can be pushed down to the scan."""
    (max_date,) = df.agg(F.max(date_col)).first()
    return lit(max_date).cast("date")


def days_before_latest(df: DataFrame, date_col: Column | str, days: int) -> Column:
    return date_sub(latest_day(df, date_col), days)
