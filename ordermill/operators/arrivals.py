"""Hourly order aggregates and detection of late-arriving orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, make_dt_interval, when

from ordermill.functions.dates import hour_start
from ordermill.functions.money import total_or_zero
from ordermill.operators.joins import lookup, materialize_if_large
from ordermill.operators.ordering import max_preceding, with_running_aggregates

LATE_AFTER_HOURS = 48


def with_lateness(deliveries: DataFrame, prior_max_created_at: Column) -> DataFrame:
    """Add ``is_late``: the order was placed over ``LATE_AFTER_HOURS`` before the latest order in all earlier files.

    ``prior_max_created_at`` is the latest ``created_at`` in the files that precede all of ``deliveries``.
    """
    files = deliveries.groupBy("file_name").agg(F.max("created_at").alias("newest"))
    watermarks = with_running_aggregates(
        files, ["file_name"], _seen=max_preceding(col("newest"))
    ).drop("newest")
    cutoff = greatest("_seen", prior_max_created_at) - make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )
    is_late = coalesce(col("created_at") < cutoff, lit(False))
    return (
        lookup(deliveries, materialize_if_large(watermarks), "file_name")
        .withColumn("is_late", is_late)
        .drop("_seen")
    )


def aggregate_hourly(deliveries: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue by hour, overall and for the rows flagged by ``with_lateness``."""
    return add_hours(
        deliveries.select(
            hour_start("created_at").alias("hour_start"),
            lit(1).alias("order_rows"),
            col("is_late").cast("int").alias("late_rows"),
            col("amount").alias("revenue"),
            when(col("is_late"), col("amount")).alias("late_revenue"),
            col("created_at").alias("last_placed_at"),
        )
    )


def add_hours(hours: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per ``hour_start``."""
    return hours.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in ("order_rows", "late_rows")],
        *[total_or_zero(name).alias(name) for name in ("revenue", "late_revenue")],
        F.max("last_placed_at").alias("last_placed_at"),
    )
