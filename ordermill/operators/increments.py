"""Selection of orders for incremental loads into an existing sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from ordermill.functions.dates import timestamp_to_date
from ordermill.functions.money import total_or_zero
from ordermill.operators.deliveries import ORDER_VALUE_COLUMNS, get_latest_versions
from ordermill.operators.joins import (
    lookup,
    materialize_if_large,
    prefilter_by_keys,
    anti_join,
)
from ordermill.operators.ordering import max_preceding, with_running_aggregates


def filter_new_batches(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the orders whose ``order_batch`` is greater than every ``order_batch`` in the fact table.

    The filter prunes earlier loads from the scan. Batch numbers don't depend on any clock.
    """
    (last_batch,) = fact.agg(F.max("order_batch")).first()
    return orders.filter(col("order_batch") > (last_batch or 0))


def find_upsert_candidates(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return all orders with an id, plus null-id orders missing from the fact table, regardless of load time.

    Orders with a null id are matched on their values, load time and batch.
    """
    has_id = isnotnull("order_id")
    join_keys = [*ORDER_VALUE_COLUMNS, "created_at", "order_batch"]
    unmatched = anti_join(
        orders.filter(~has_id), fact.filter(~has_id), join_keys, nulls_match=True
    )
    return orders.filter(has_id).unionByName(unmatched)


def fingerprint(orders: DataFrame) -> str:
    """Compute a checksum of order ids and load times. Scans only these two columns and doesn't shuffle the rows."""
    return str(
        orders.agg(
            F.sum(xxhash64("order_id", "created_at").cast("decimal(38, 0)"))
        ).first()[0]
    )


def filter_above_id_watermark(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return orders whose id is lexicographically greater than every id in the fact table, or none if it has no ids."""
    return orders.filter(col("order_id") > fact.agg(F.max("order_id")).scalar())


def build_upsert_batch(deliveries: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the latest version of each id and all null-id rows, with ``change`` set to updated or inserted."""
    existing_ids = (
        prefilter_by_keys(fact.select("order_id"), deliveries, "order_id")
        .distinct()
        .withColumn("change", lit("updated"))
    )
    return (
        get_latest_versions(deliveries)
        .join(existing_ids, "order_id", "left")
        .unionByName(deliveries.filter(isnull("order_id")), allowMissingColumns=True)
        .fillna("inserted", "change")
    )


def missed_by_id_watermark(orders: DataFrame) -> DataFrame:
    """Report, per load day, the rows and revenue that ``filter_above_id_watermark`` would miss in a daily load."""
    loaded = orders.select(
        timestamp_to_date("created_at").alias("load_day"), "order_id", "amount"
    )
    daily_max_ids = loaded.groupBy("load_day").agg(F.max("order_id").alias("max_id"))
    watermarks = with_running_aggregates(
        daily_max_ids, ["load_day"], prior_max_id=max_preceding(col("max_id"))
    ).drop("max_id")
    prior_max_id = col("prior_max_id")
    is_missed = prior_max_id.isNotNull() & (
        isnull("order_id") | (col("order_id") <= prior_max_id)
    )
    return (
        lookup(loaded, materialize_if_large(watermarks), "load_day")
        .groupBy("load_day", "prior_max_id")
        .agg(
            count("*").alias("loaded_rows"),
            count_if(is_missed).alias("missed_rows"),
            total_or_zero(when(is_missed, col("amount"))).alias("missed_revenue"),
        )
    )
