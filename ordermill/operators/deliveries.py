"""Deduplication of delivered orders when the same order id arrives more than once.

Files are applied in name order. The result of loading them sequentially is computed for all files at once by
aggregating per order id, so an id with millions of duplicates causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ordermill.functions.money import unit_price
from ordermill.operators.joins import lookup, semi_join, prefilter_by_keys, anti_join
from ordermill.operators.ordering import sum_preceding, with_running_aggregates
from ordermill.scratch import materialize

ORDER_VALUE_COLUMNS = ("customer_id", "product_id", "quantity", "amount", "order_date")
NOTHING_INSERTED = "already_loaded_or_duplicate_data"


def delivery_position() -> Column:
    return struct("file_name", "line_no")


def filter_not_in_ledger(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``file_name`` is not in the ledger."""
    return anti_join(df, ledger, "file_name")


def filter_not_stored(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the orders whose id is null or not in ``stored``."""
    stored_ids = prefilter_by_keys(stored.select("order_id"), orders, "order_id")
    return anti_join(orders, stored_ids, "order_id", mostly_unique=True)


def find_missing_orders(
    deliveries: DataFrame, ledger: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return orders from files in the ledger that aren't in ``stored``. Null ids can't be matched and are excluded."""
    return filter_not_stored(
        semi_join(deliveries.dropna(subset="order_id"), ledger, "file_name"), stored
    )


def find_conflicting_ids(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the delivered ids that are already stored or appear in multiple files, usually a small fraction.

    ``kept_file`` is the first of those files, or null when the stored rows take precedence. The inputs are
    unioned and grouped rather than joined, which avoids a join explosion on duplicate ids.
    """
    stored_ids = prefilter_by_keys(
        stored.select("order_id"), deliveries, "order_id"
    ).withColumn("stored", lit(True))
    first_file = col("first")
    last_file = col("last")
    is_stored = col("stored_rows") > 0
    return materialize(
        deliveries.select("order_id", "file_name")
        .unionByName(stored_ids, allowMissingColumns=True)
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.min("file_name"), F.max("file_name"), count("stored"))
        .toDF("order_id", "first", "last", "stored_rows")
        .filter(first_file.isNotNull() & (is_stored | (first_file != last_file)))
        .select("order_id", when(~is_stored, first_file).alias("kept_file"))
    )


def new_orders(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows to append: each new id's rows from its first file, duplicates included, and all null-id rows."""
    conflicts = find_conflicting_ids(deliveries, stored).withColumn(
        "_contested", lit(True)
    )
    is_new = isnull("_contested") | (col("kept_file") == col("file_name"))
    return (
        lookup(deliveries, conflicts, "order_id")
        .filter(is_new)
        .select(deliveries.columns)
    )


def with_paid_unit_price(deliveries: DataFrame) -> DataFrame:
    """Replace the source file's pre-discount ``unit_price`` with the price paid per unit."""
    return deliveries.withColumn("unit_price", unit_price("amount", "quantity"))


def get_first_versions(deliveries: DataFrame) -> DataFrame:
    """Return the first delivered row for each non-null order id, with its ``deliveries`` count."""
    first_version = min_by(
        struct("file_name", "line_no", *ORDER_VALUE_COLUMNS), delivery_position()
    )
    return (
        deliveries.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(first_version.alias("first"), count("*").alias("deliveries"))
        .select("order_id", "first.*", "deliveries")
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the last delivered row for each non-null order id."""
    non_key_columns = [name for name in deliveries.columns if name != "order_id"]
    return (
        deliveries.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(max_by(struct(*non_key_columns), delivery_position()).alias("last"))
        .select("order_id", "last.*")
    )


def find_superseding_versions(deliveries: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the ``current`` and ``withdrawn`` rows for each id with a later delivery than its ``applied`` version."""
    version = struct(*applied.columns)
    current = max_by(version, delivery_position())
    superseded = F.max(when(col("_counted"), version))
    return (
        applied.withColumn("_counted", lit(True))
        .unionByName(deliveries.withColumn("_counted", lit(False)))
        .groupBy("order_id")
        .agg(current.alias("current"), superseded.alias("withdrawn"))
        .filter(~equal_null("current", "withdrawn"))
        .drop("order_id")
    )


def rows_read(records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Count records per ``file_name``. Every file in ``files`` is included, even if it has no records."""
    entries = records.select("file_name", lit(1).alias("rows"))
    if files is not None:
        entries = entries.union(files.select("file_name", lit(0)))
    return entries.groupBy("file_name").agg(F.sum("rows").alias("rows_read"))


def with_rows_inserted(files: DataFrame, inserted: DataFrame) -> DataFrame:
    counts = inserted.groupBy("file_name").agg(count("*").alias("rows_inserted"))
    return files.join(counts, "file_name", "left").fillna(0, "rows_inserted")


def load_summary(
    counts: DataFrame, load_order: Sequence[str], initial_row_count: int
) -> DataFrame:
    """Return the per-file ``counts`` with the order table's row count before and after each file."""
    running_totals = with_running_aggregates(
        counts, load_order, inserted_before=sum_preceding(col("rows_inserted"))
    )
    return running_totals.withColumn(
        "rows_before", col("inserted_before") + initial_row_count
    ).select(
        "file_name",
        "rows_read",
        "rows_inserted",
        "rows_before",
        (col("rows_before") + col("rows_inserted")).alias("rows_after"),
        when(col("rows_inserted") == 0, NOTHING_INSERTED).alias("reason"),
    )


def dropped_corrections(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows a load would drop as duplicates although they differ from every row kept for their order id."""
    conflicts = find_conflicting_ids(deliveries, stored)
    conflicting_rows = materialize(lookup(deliveries, conflicts, "order_id", "inner"))
    is_retained = equal_null("kept_file", "file_name")
    match_columns = ["order_id", *ORDER_VALUE_COLUMNS]
    candidates = prefilter_by_keys(
        stored.select(match_columns), conflicts, "order_id"
    ).union(conflicting_rows.filter(is_retained).select(match_columns))
    retained = materialize(candidates.distinct())
    corrections = lookup(
        conflicting_rows.filter(~is_retained),
        retained,
        match_columns,
        "left_anti",
        nulls_match=True,
    )
    retained_amounts = retained.groupBy("order_id").agg(
        F.max("amount").alias("kept_amount")
    )
    return lookup(corrections, retained_amounts, "order_id").select(
        "file_name", "line_no", "order_id", "amount", "kept_file", "kept_amount"
    )
