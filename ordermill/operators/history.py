"""Customer history derived from past exports of the customer file.

Each export is a full snapshot, valid from its ``export_date`` until the next export.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    get,
    lag,
    least,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from ordermill.functions.dates import timestamp_to_date
from ordermill.functions.money import total
from ordermill.functions.text import nulls_last
from ordermill.operators.joins import lookup

CUSTOMER_ATTRIBUTES = ("name", "segment", "country")


def export_periods(exports: DataFrame) -> DataFrame:
    """Return each ``export_date`` with its ``next_export_date``, null for the latest. At most one row per day."""
    dates = exports.agg(sort_array(collect_set("export_date")).alias("dates"))
    return dates.select(
        "dates", posexplode("dates").alias("index", "export_date")
    ).select("export_date", get("dates", col("index") + 1).alias("next_export_date"))


def with_export_date(orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Add the ``export_date`` in effect on each order's load date, or null before the first export.

    Exploding each period into days turns the as-of join into an equi-join against a small calendar table.
    """
    period_end = coalesce(date_sub("next_export_date", 1), "export_date")
    days = explode(sequence("export_date", period_end)).alias("_day")
    calendar = export_periods(exports).select(days, "export_date")
    as_of_date = least(
        timestamp_to_date("created_at"), exports.agg(F.max("export_date")).scalar()
    )
    return lookup(orders.withColumn("_day", as_of_date), calendar, "_day").drop("_day")


def with_attributes_as_of_load(orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Enrich orders with customer attributes from the export in effect at load time."""
    return lookup(
        with_export_date(orders, exports), exports, ["export_date", "customer_id"]
    ).select(
        "order_id",
        "order_date",
        "customer_id",
        "amount",
        "export_date",
        col("name").alias("customer_name"),
        "segment",
        "country",
    )


def segment_transitions(
    orders: DataFrame, exports: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate order counts and revenue by the customer's segment at load time and their current segment."""
    join_keys = ["export_date", "customer_id"]
    sales = (
        with_export_date(orders, exports)
        .groupBy(join_keys)
        .agg(count("*").alias("rows"), total("amount").alias("sum"))
    )
    historical_segments = exports.groupBy(join_keys).agg(
        F.min("segment").alias("loaded_segment")
    )
    current_segments = customers.groupBy("customer_id").agg(
        F.min("segment").alias("current_segment")
    )
    return (
        sales.join(historical_segments, join_keys, "left")
        .join(current_segments, "customer_id", "left")
        .groupBy("loaded_segment", "current_segment")
        .agg(F.sum("rows").alias("order_rows"), total("sum").alias("revenue"))
    )


def customer_versions(exports: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per customer and run of consecutive exports with the same attributes.

    Rows are deduplicated first, so a customer's window partition has at most one row per export.
    """
    first_attributes = min_by(
        struct(*CUSTOMER_ATTRIBUTES), struct(*nulls_last(*CUSTOMER_ATTRIBUTES))
    )
    snapshots = (
        exports.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "export_date")
        .agg(first_attributes.alias("attributes"))
        .join(broadcast(export_periods(exports)), "export_date")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("export_date")
    is_same_version = (
        lag("next_export_date").over(customer_window) == col("export_date")
    ) & (lag("attributes").over(customer_window) == col("attributes"))
    return (
        snapshots.withColumn("starts", when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(customer_window).cast("int"))
        .select(
            "customer_id", "version", "attributes.*", "export_date", "next_export_date"
        )
        .groupBy("customer_id", "version", *CUSTOMER_ATTRIBUTES)
        .agg(
            F.min("export_date").alias("valid_from"),
            max_by("next_export_date", "export_date").alias("valid_to"),
        )
    )
