"""Data quality checks: post-load metrics, per-file violations, suspect rows and reconciliations."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    when,
)

from ordermill.functions.dates import timestamp_to_date
from ordermill.functions.money import percent_of, multiply_amount, total, total_or_zero
from ordermill.functions.text import strip
from ordermill.operators.deliveries import ORDER_VALUE_COLUMNS
from ordermill.operators.joins import (
    lookup,
    semi_join,
    materialize_if_large,
    prefilter_by_keys,
)
from ordermill.operators.sales import Star

FILE_QUALITY_METRICS = (
    "null_order_ids",
    "incomplete_rows",
    "duplicate_ids",
    "unknown_customers",
    "unknown_products",
)

_METRIC_FLAG_COLUMNS = {
    "incomplete_rows": "incomplete",
    "unknown_customers": "unknown_customer",
    "unknown_products": "unknown_product",
}


@dataclass(frozen=True)
class OrderProfile:
    """Order table metrics. ``suspect_rows`` counts rows with a null or duplicate id; ``duplicates`` lists duplicate ids."""

    total_rows: int
    null_order_ids: int
    duplicate_ids: int
    suspect_rows: int
    latest_order_date: date | None
    duplicates: DataFrame


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur more than once, including null, with their ``row_count``."""
    return (
        df.groupBy(column)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def profile_orders(orders: DataFrame, report_path: str) -> OrderProfile:
    """Profile the orders and write all duplicate ids to ``report_path`` in a single pass. The path must not exist."""
    observation = Observation()
    is_duplicate = col("rows") > 1
    id_stats = orders.groupBy("order_id").agg(
        count("*").alias("rows"), F.max("order_date").alias("latest")
    )
    observed = id_stats.observe(
        observation,
        _sum_row_counts_if(lit(True)).alias("total_rows"),
        _sum_row_counts_if(isnull("order_id")).alias("null_order_ids"),
        count_if(is_duplicate).alias("duplicate_ids"),
        _sum_row_counts_if(isnull("order_id") | is_duplicate).alias("suspect_rows"),
        F.max("latest").alias("latest_order_date"),
    )
    duplicates = observed.filter(is_duplicate).select(
        "order_id", col("rows").alias("row_count")
    )
    duplicates.write.parquet(report_path)
    return OrderProfile(
        **observation.get,
        duplicates=orders.sparkSession.read.schema(duplicates.schema).parquet(
            report_path
        ),
    )


def with_orphan_flags(star: Star) -> DataFrame:
    """Add ``unknown_customer`` and ``unknown_product`` flags to the orders without fan-out. Null ids aren't flagged."""
    orders = star.orders
    for dimension, key, flag in (
        (star.customers, "customer_id", "unknown_customer"),
        (star.products, "product_id", "unknown_product"),
    ):
        known_keys = dimension.select(key).distinct().withColumn("_known", lit(True))
        orders = (
            lookup(orders, known_keys, key)
            .withColumn(flag, isnotnull(key) & isnull("_known"))
            .drop("_known")
        )
    return orders


def with_quality_flags(star: Star) -> DataFrame:
    """Apply ``with_orphan_flags`` and add an ``incomplete`` flag for orders with a null required value."""
    null_checks = [
        isnull(name) for name in ("customer_id", "product_id", "quantity", "amount")
    ]
    return with_orphan_flags(star).withColumn("incomplete", greatest(*null_checks))


def file_findings(flagged_orders: DataFrame, *min_columns: str) -> DataFrame:
    """Summarize ``with_quality_flags`` output per file: violation counts and the minimum of each of ``min_columns``."""
    min_aggregates = [F.min(name).alias(name) for name in min_columns]
    id_stats = flagged_orders.groupBy("file_name", "order_id").agg(
        count("*").alias("rows"),
        F.max("order_date").alias("latest"),
        *[count_if(flag).alias(name) for name, flag in _METRIC_FLAG_COLUMNS.items()],
        *min_aggregates,
    )
    file_stats = id_stats.groupBy("file_name").agg(
        F.sum("rows").alias("total_rows"),
        _sum_row_counts_if(isnull("order_id")).alias("null_order_ids"),
        count_if(isnotnull("order_id") & (col("rows") > 1)).alias("duplicate_ids"),
        F.max("latest").alias("latest_order_date"),
        *[F.sum(name).alias(name) for name in _METRIC_FLAG_COLUMNS],
        *min_aggregates,
    )
    return file_stats.withColumn("passed", greatest(*FILE_QUALITY_METRICS) == 0)


def count_violations_by_load_day(flagged_orders: DataFrame) -> DataFrame:
    """Count the ``with_quality_flags`` rows with each violation, and with any violation, per ``created_at`` date."""
    flags = {
        "null_order_ids": isnull("order_id"),
        **{name: col(flag) for name, flag in _METRIC_FLAG_COLUMNS.items()},
    }
    daily_counts = flagged_orders.groupBy(
        timestamp_to_date("created_at").alias("load_day")
    ).agg(
        count("*").alias("total_rows"),
        *[count_if(flag).alias(name) for name, flag in flags.items()],
        count_if(greatest(*flags.values())).alias("faulty_rows"),
    )
    return daily_counts.withColumn(
        "faulty_percent", percent_of(col("faulty_rows"), col("total_rows"))
    )


def find_duplicate_dimension_keys(star: Star) -> DataFrame:
    """Return duplicate dimension keys with the revenue that each one overcounts in the fact table.

    A duplicate product key also multiplies the rows fanned out by a duplicate customer key, and that surplus is
    attributed to the product. The surpluses therefore sum to the fact total minus the orders total.
    """
    duplicate_customers, duplicate_products = (
        materialize_if_large(
            find_duplicate_values(dimension.filter(isnotnull(key)), key)
        )
        for dimension, key in (
            (star.customers, "customer_id"),
            (star.products, "product_id"),
        )
    )

    def compute_surplus(
        dimension_name: str, duplicates: DataFrame, key: str, orders: DataFrame
    ) -> DataFrame:
        order_totals = orders.groupBy(key).agg(
            count("*").alias("order_rows"), total_or_zero("amount").alias("amount")
        )
        return duplicates.join(order_totals, key, "left").select(
            lit(dimension_name).alias("dimension"),
            col(key).alias("id"),
            col("row_count").alias("listings"),
            "order_rows",
            multiply_amount("amount", col("row_count") - 1).alias("surplus_revenue"),
        )

    weighted_orders = lookup(star.orders, duplicate_customers, "customer_id")
    weighted_orders = weighted_orders.withColumn(
        "amount", multiply_amount("amount", coalesce("row_count", lit(1)))
    )
    customer_surplus = compute_surplus(
        "customers", duplicate_customers, "customer_id", star.orders
    )
    return customer_surplus.union(
        compute_surplus("products", duplicate_products, "product_id", weighted_orders)
    ).fillna(0)


def find_order_id_variants(orders: DataFrame) -> DataFrame:
    """Return order ids with multiple variants that differ only in case or surrounding whitespace.

    Of any two variants, at least one isn't normalized. Such ids are rare, so only they and their normalized
    counterparts are shuffled.
    """
    ids = orders.select("order_id", lower(strip(col("order_id"))).alias("plain_id"))
    return (
        semi_join(ids, ids.filter(col("order_id") != col("plain_id")), "plain_id")
        .groupBy("plain_id")
        .agg(
            count_distinct("order_id").alias("spellings"), count("*").alias("row_count")
        )
        .filter(col("spellings") > 1)
    )


def reconcile_snapshot(snapshot: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Classify each snapshot order id as ``missing``, ``equal`` or ``different`` in the stored orders.

    Both sides are unioned and counted per distinct order version, which avoids join fan-out on duplicate ids.
    """
    snapshot_orders = snapshot.select(
        col("order_id").cast("string"),
        *ORDER_VALUE_COLUMNS,
        lit(True).alias("in_snapshot"),
    )
    candidates = prefilter_by_keys(
        stored_orders.filter(col("order_id").rlike(r"\A-?[0-9]+\z")),
        snapshot_orders,
        "order_id",
    )
    in_snapshot = col("in_snapshot")
    versions = (
        snapshot_orders.filter(col("order_id").isNotNull())
        .union(candidates.select("order_id", *ORDER_VALUE_COLUMNS, lit(False)))
        .groupBy("order_id", *ORDER_VALUE_COLUMNS)
        .agg(
            count_if(in_snapshot).alias("exported"),
            count_if(~in_snapshot).alias("stored"),
        )
    )

    def sum_weighted_amount(count_column: str) -> Column:
        return total(
            when(col(count_column) > 0, multiply_amount("amount", col(count_column)))
        )

    on_both_sides = bool_and(least("exported", "stored") > 0)
    status = (
        when(F.sum("stored") == 0, "missing")
        .when(on_both_sides, "equal")
        .otherwise("different")
    )
    return (
        versions.groupBy("order_id")
        .agg(
            status.alias("status"),
            F.sum("exported").alias("snapshot_rows"),
            F.sum("stored").alias("stored_rows"),
            sum_weighted_amount("exported").alias("snapshot_amount"),
            sum_weighted_amount("stored").alias("stored_amount"),
        )
        .filter(col("snapshot_rows") > 0)
    )


def _sum_row_counts_if(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("rows"))), lit(0))
