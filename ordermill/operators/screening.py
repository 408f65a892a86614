"""Row-level validation: separate the rows that pass all data tests from those to quarantine.

Validated rows are partitioned by ``status``, so either set can be read without scanning the other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ordermill.operators.deliveries import ORDER_VALUE_COLUMNS
from ordermill.operators.joins import lookup, materialize_if_large
from ordermill.operators.quality import find_duplicate_values, with_quality_flags
from ordermill.operators.sales import Star
from ordermill.scratch import materialize

PUBLISHED = "published"

# Interim status of a valid row that is pending deduplication by key.
_UNDECIDED = "undecided"


def is_published() -> Column:
    return col("status") == PUBLISHED


def validate_dimension(
    dimension: DataFrame, key: str, name: str, group: str
) -> DataFrame:
    """Add ``status``: ``null_value`` for a null key or name, ``duplicate`` for all but a key's first row by name and group."""
    status = when(isnull(key) | isnull(name), "null_value").otherwise(_UNDECIDED)
    return _mark_duplicates(dimension.withColumn("status", status), key, [name, group])


def validate_orders(star: Star) -> DataFrame:
    """Add the first ``status`` that applies: ``null_value``, ``unknown_customer``, ``unknown_product``, ``duplicate``.

    The earliest-loaded valid row for each id is published. Duplicate ids are usually rare, so only their rows are
    compared. Candidates are found by a hash, which is more compact than the id; deduplication uses the id itself.
    """
    id_hash = xxhash64("order_id").alias("_id_hash")
    duplicate_hashes = materialize_if_large(
        find_duplicate_values(star.orders.select(id_hash), "_id_hash")
    )
    flagged = lookup(
        with_quality_flags(star).select("*", id_hash),
        duplicate_hashes,
        "_id_hash",
        counted=duplicate_hashes,
    )
    status = (
        when(isnull("order_id") | col("incomplete"), "null_value")
        .when(col("unknown_customer"), "unknown_customer")
        .when(col("unknown_product"), "unknown_product")
        .when(col("row_count") > 1, _UNDECIDED)
        .otherwise(PUBLISHED)
    )
    validated = flagged.select(*star.orders.columns, status.alias("status"))
    return _mark_duplicates(validated, "order_id", ["created_at", *ORDER_VALUE_COLUMNS])


def _mark_duplicates(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Publish each key's first undecided row and mark the rest as duplicates, using ``min`` with a row id tiebreaker."""
    is_undecided = col("status") == _UNDECIDED
    row_id = when(is_undecided, monotonically_increasing_id())
    with_row_ids = materialize(df.withColumn("_row", row_id), partition_by="status")
    undecided = with_row_ids.filter(is_undecided)
    nulls_last_keys = [
        expr
        for name in dict.fromkeys([*order_by, *df.columns])
        for expr in (isnull(name), col(name))
    ]
    first_row_id = F.min(struct(*nulls_last_keys, "_row"))["_row"].alias("_first")
    duplicate_keys = materialize_if_large(
        undecided.groupBy(key)
        .agg(first_row_id, count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    status = when(col("_row") != col("_first"), "duplicate").otherwise(PUBLISHED)
    resolved = (
        lookup(undecided, duplicate_keys, key, counted=duplicate_keys)
        .withColumn("status", status)
        .select(df.columns)
    )
    return materialize(resolved, partition_by="status", append_to=with_row_ids).filter(
        ~is_undecided
    )
