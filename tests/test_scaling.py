"""Tests that operators for large and skewed data return the same rows as their standard Spark equivalents."""

from collections import Counter
from itertools import product
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    nullif,
    rank,
    spark_partition_id,
    when,
)

from ordermill.operators import baskets, deliveries, joins, ordering
from ordermill.operators.quality import find_duplicate_values
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.settings import settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 1).when(row_id % 3 == 1, row_id % 1000)
    return spark.range(0, 30_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(600).select(
        nullif(col("id") % 500, lit(7)).alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(skewed, table, how):
    salted = joins.lookup(skewed, table, "key", how)
    expected = skewed.join(table, "key", how)
    assert_rows_equal(
        salted.groupBy(salted.columns).count(),
        collect_sorted_rows(expected.groupBy(expected.columns).count()),
    )


def test_hot_keys_are_distributed_across_partitions(skewed, table):
    sizes = [
        size
        for _, size in joins.lookup(skewed, table, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(sizes) < 0.4 * sum(sizes)


def test_lookup_with_precomputed_key_counts_salts_without_sampling(skewed, table):
    with patch.object(type(skewed), "sample", side_effect=AssertionError):
        joined = joins.lookup(
            skewed, table, "key", counted=find_duplicate_values(skewed, "key")
        )
    sizes = [size for _, size in joined.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == skewed.join(table, "key", "left").count() and max(
        sizes
    ) < 0.4 * sum(sizes)


def test_hot_key_in_single_partition_is_salted_by_another_column(spark, table):
    df = spark.range(0, 30_000, numPartitions=1).withColumn(
        "key", lit(200).cast("long")
    )
    joined = joins.lookup(df, table, "key", spread_by="id")
    partitions = joined.groupBy(spark_partition_id(), "value").count().collect()
    assert {row.value for row in partitions} == {200}
    assert (
        sum(row["count"] for row in partitions) == 30_000
        and max(row["count"] for row in partitions) < 10_000
    )


@pytest.mark.parametrize(
    "limit, kept, shuffled",
    [
        ("4k", "true", 19_990),
        ("4k", "key IS DISTINCT FROM 1", 19_990),
        ("4k", "false", 0),
        ("100", "true", 30_000),
        ("-1", "true", 30_000),
    ],
)
def test_split_lookup_returns_all_rows_without_shuffling_broadcast_keys(
    spark, skewed, table, limit, kept, shuffled
):
    df = skewed.filter(kept)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        with patch.object(joins, "lookup", wraps=joins.lookup) as lookup_spy:
            actual = joins.split_lookup(df, table, "key")
            expected = df.join(table, "key", "left")
        join_inputs = [call.args[:2] for call in lookup_spy.call_args_list]
        assert [
            left.count()
            for left, right in join_inputs
            if not joins.fits_broadcast(right)
        ] == [shuffled]
        assert_rows_equal(
            actual.groupBy(actual.columns).count(),
            collect_sorted_rows(expected.groupBy(expected.columns).count()),
        )


@pytest.mark.parametrize("limit, hot_key", [("4k", None), ("4k", 9999), ("100", 1)])
def test_split_lookup_distributes_null_unmatched_and_hot_keys_without_sampling(
    spark, skewed, table, limit, hot_key
):
    df = skewed.select(coalesce("key", lit(hot_key)).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        with patch.object(type(df), "sample", side_effect=AssertionError):
            actual = joins.split_lookup(df, table, "key")
            expected = df.join(table, "key", "left")
        rows = actual.withColumn("partition", spark_partition_id()).collect()
    assert Counter((row.key, row.value) for row in rows) == Counter(
        collect_sorted_rows(expected)
    )
    hot_rows_per_partition = Counter(
        row.partition for row in rows if row.key == hot_key
    )
    assert max(hot_rows_per_partition.values()) < 0.4 * hot_rows_per_partition.total()


def test_semi_join_is_null_safe_only_when_requested(skewed, table):
    assert joins.semi_join(skewed, table, "key").filter("key IS NULL").isEmpty()
    assert (
        joins.semi_join(skewed, table, "key", nulls_match=True)
        .filter("key IS NULL")
        .count()
        == 10_000
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_semi_and_anti_joins_are_exact_with_different_key_types(
    spark, skewed, nulls_match
):
    keys = spark.range(0, 900, 3).select(
        nullif(col("id"), lit(0)).cast("int").alias("key")
    )
    has_match = coalesce(
        (col("key") % 3 == 0) & col("key").between(3, 897), lit(nulls_match)
    )
    assert_rows_equal(
        joins.semi_join(skewed, keys, "key", nulls_match=nulls_match),
        collect_sorted_rows(skewed.filter(has_match)),
    )
    assert_rows_equal(
        joins.anti_join(skewed, keys, "key", nulls_match=nulls_match),
        collect_sorted_rows(skewed.filter(~has_match)),
    )


@pytest.mark.parametrize("kept", ["true", "key > 500", "false"])
def test_filter_not_stored_matches_anti_join_with_hot_and_null_ids(skewed, kept):
    orders = skewed.withColumn("order_id", col("key").cast("string"))
    actual = deliveries.filter_not_stored(orders, orders.filter(kept))
    expected = orders.join(orders.filter(kept), "order_id", "anti")
    assert_rows_equal(
        actual.groupBy("order_id").count(),
        collect_sorted_rows(expected.groupBy("order_id").count()),
    )


def test_filter_not_stored_shuffles_each_side_once_without_materializing(spark):
    orders, stored = (
        spark.range(size).select(col("id").cast("string").alias("order_id"))
        for size in (9000, 8000)
    )
    with patch.object(joins, "materialize", wraps=joins.materialize) as materialize_spy:
        new_orders = deliveries.filter_not_stored(orders, stored)
    materialize_spy.assert_not_called()
    assert (
        new_orders._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert new_orders.count() == 1000


def test_distributed_rank_matches_global_window(spark):
    score = when(col("id") % 2 == 0, 5).otherwise(nullif(col("id") % 9, lit(1)))
    df = spark.range(500).withColumn("score", score)
    expected = df.withColumn(
        "rank", rank().over(Window.orderBy(desc_nulls_last("score")))
    )
    assert_rows_equal(
        ordering.with_rank(df, "rank", col("score"), ["id"]),
        collect_sorted_rows(expected),
    )


def test_distributed_running_aggregates_match_window_functions(spark):
    group = when(col("id") % 3 > 0, col("id") % 7)
    value = nullif(col("id") * 37 % 101, lit(0))
    df = spark.range(500).withColumn("group", group)
    preceding_window = Window.orderBy("group", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = coalesce(F.sum(value).over(preceding_window.partitionBy("group")), lit(0))
    actual = ordering.with_running_aggregates(
        df,
        ["group", "id"],
        total=ordering.sum_preceding(value, ["group"]),
        peak=ordering.max_preceding(value),
    )
    assert_rows_equal(
        actual,
        collect_sorted_rows(df.select("*", total, F.max(value).over(preceding_window))),
    )


def test_chunked_basket_counts_sum_to_full_pair_counts(monkeypatch):
    monkeypatch.setattr(baskets, "PORTION_PURCHASES", 3)
    input_baskets = [[5, -1, 2**40], [5], [2**40, 5], [9], [-1, 9, 5]]
    pair_counts = Counter()
    for batch in baskets.tally_baskets(
        pa.record_batch({"basket": [basket]}) for basket in input_baskets
    ):
        for row in batch.to_pylist():
            for other_id, count in zip(row["others"], row["counts"], strict=True):
                pair_counts[row["product_id"], other_id] += count
    assert pair_counts == Counter(
        pair for basket in input_baskets for pair in product(basket, basket)
    )
