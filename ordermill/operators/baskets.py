"""Market basket analysis: products bought by the same customers.

A customer with ``n`` products yields ``n * n`` pairs, and the guest checkout's basket contains every product, so
pairs are never generated per customer. Instead, each task counts co-occurrences across its baskets in memory and
emits one row per product, with the co-occurring products and their counts. Spark then sums these partial counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    row_number,
)

from ordermill.operators.joins import lookup, materialize_if_large
from ordermill.operators.partitioning import repartition_for_explode
from ordermill.scratch import materialize
from ordermill.session import pickle_module_by_value

# Each task processes its baskets in chunks of about this many purchases to bound memory usage.
PORTION_PURCHASES = 4_000_000

_TALLY = "product_id bigint, others array<bigint>, counts array<bigint>"

pickle_module_by_value(__name__)


def purchases(orders: DataFrame) -> DataFrame:
    """Return orders with a positive quantity and non-null customer and product ids. Refunds don't cancel purchases."""
    return orders.filter(col("quantity") > 0).dropna(
        subset=["customer_id", "product_id"]
    )


def build_baskets(purchases_df: DataFrame) -> DataFrame:
    """Collect each customer's distinct products into a ``basket``, whose size is bounded by the catalogue."""
    return materialize(
        purchases_df.groupBy("customer_id").agg(
            collect_set("product_id").alias("basket")
        )
    )


def count_buyers(baskets: DataFrame) -> DataFrame:
    products = baskets.select(explode("basket").alias("product_id"))
    return materialize_if_large(
        products.groupBy("product_id").agg(count("*").alias("buyers"))
    )


def common_buyers(baskets: DataFrame) -> DataFrame:
    """Count ``common_buyers`` for each ``product_id`` and ``other_product_id`` pair that has at least one."""
    partial_counts = baskets.select("basket").mapInArrow(tally_baskets, _TALLY)
    return (
        repartition_for_explode(partial_counts, "product_id")
        .select("product_id", inline(arrays_zip("others", "counts")))
        .filter(col("others") != col("product_id"))
        .groupBy("product_id", col("others").alias("other_product_id"))
        .agg(F.sum("counts").alias("common_buyers"))
    )


def top_copurchased_products(
    baskets: DataFrame, buyers: DataFrame, top: int
) -> DataFrame:
    """Return each product's ``top`` pairs by ``common_buyers``, with the ``buyers`` and ``other_buyers`` counts."""
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("common_buyers"), "other_product_id"
    )
    ranked = common_buyers(baskets).withColumn(
        "position", row_number().over(rank_window)
    )
    top_pairs = ranked.filter(col("position") <= top)
    other_buyers = buyers.toDF("other_product_id", "other_buyers")
    return lookup(
        top_pairs.join(buyers, "product_id"), other_buyers, "other_product_id", "inner"
    )


def bought_together(orders: DataFrame, top: int) -> DataFrame:
    """Return ``top_copurchased_products`` with ``lift``: observed co-purchases divided by those expected by chance."""
    baskets = build_baskets(purchases(orders))
    customer_count = baskets.agg(count("*").cast("double")).scalar()
    lift = (
        col("common_buyers")
        * customer_count
        / (col("buyers").cast("double") * col("other_buyers"))
    )
    return top_copurchased_products(baskets, count_buyers(baskets), top).select(
        "product_id",
        "position",
        "other_product_id",
        "common_buyers",
        lift.alias("lift"),
    )


def tally_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, purchase_count = [], 0
    for batch in batches:
        chunk.append(batch["basket"])
        purchase_count += len(batch["basket"].flatten())
        if purchase_count >= PORTION_PURCHASES:
            yield from _count_cooccurrences(pa.concat_arrays(chunk))
            chunk, purchase_count = [], 0
    if purchase_count:
        yield from _count_cooccurrences(pa.concat_arrays(chunk))


def _count_cooccurrences(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """For each product, count the baskets it shares with each co-occurring product, including itself."""
    items = baskets.flatten().to_numpy()
    sort_indices = np.argsort(items, kind="stable")
    products, offsets = np.unique(items[sort_indices], return_index=True)
    baskets_by_product = np.split(
        baskets.value_parent_indices().to_numpy()[sort_indices], offsets[1:]
    )
    for product, basket_indices in zip(products, baskets_by_product, strict=True):
        counts = pc.value_counts(baskets.take(basket_indices).flatten())
        list_arrays = [
            pa.ListArray.from_arrays([0, len(counts)], field)
            for field in counts.flatten()
        ]
        yield pa.record_batch(
            [pa.array([product]), *list_arrays], ["product_id", "others", "counts"]
        )
