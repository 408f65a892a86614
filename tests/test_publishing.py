"""Tests for publishing the fact table and marts together."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    input_file_name,
    isnull,
    length,
    raise_error,
    udf,
)

from ordermill import schemas
from ordermill.operators import screening
from ordermill.operators.marts import ALL_MARTS
from ordermill.plans.fact import read_fact, read_star_with_lineage
from ordermill.plans.publishing import (
    build_fact_model,
    build_mart_models,
    publish_models,
    quarantine_and_publish,
    stage_models,
)
from ordermill.plans.publishing_sql import QUARANTINE_AND_PUBLISH
from ordermill.sources.batches import BatchTable
from ordermill.sources.versions import publish
from ordermill.sources.warehouse import Warehouse
from tests import shops
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.settings import settings
from tests.shops import make_order

NUMBERS = schemas.table(id=schemas.BIGINT)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fact_and_marts_are_built_from_a_single_orders_join(spark, odd_dir):
    warehouse = Warehouse.on_top_of(spark, odd_dir)
    star = read_star_with_lineage(warehouse)
    read_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(amount):
        read_count.add(1)
        return amount

    publish_models(
        warehouse,
        star.with_orders(star.orders.withColumn("amount", count_reads("amount"))),
    )
    assert read_count.value == star.orders.count()
    assert_rows_equal(
        read_fact(warehouse).drop("load_run"), collect_sorted_rows(star.fact())
    )
    for mart in ALL_MARTS:
        assert_rows_equal(
            warehouse.read(mart.name),
            collect_sorted_rows(mart.build(star.sales(*mart.grain))),
        )


@pytest.fixture
def resent(spark, tmp_path):
    """Return a star schema with valid and edge-case orders, and the expected (order_id, amount, status) rows."""
    cases = [(make_order(str(i)), "published") for i in range(50)] + [
        (make_order(""), "published"),
        (make_order("7 "), "published"),
        (make_order("copied"), "published"),
        (make_order("copied"), "duplicate"),
        (make_order("changed", amount=20.0), "duplicate"),
        (make_order("changed", amount=5.0), "published"),
        (make_order("mended", amount=None), "null_value"),
        (make_order("mended", customer_id=-5), "unknown_customer"),
        (make_order("mended", amount=30.0), "published"),
        (make_order(None), "null_value"),
        (make_order(None), "null_value"),
    ]
    data_dir = shops.write(
        tmp_path,
        **{**shops.SMALL_SHOP, "incremental_orders": [row for row, _ in cases]},
    )
    expected = [(row["order_id"], row["amount"], status) for row, status in cases]
    return read_star_with_lineage(Warehouse.on_top_of(spark, data_dir)), expected


def test_validation_compares_only_duplicate_ids_and_separates_files_by_status(resent):
    star, expected = resent
    with patch.object(screening, "lookup", wraps=screening.lookup) as lookup_spy:
        validated = screening.validate_orders(star)
    assert_rows_equal(validated.select("order_id", "amount", "status"), expected)
    assert [
        call.args[0].count()
        for call in lookup_spy.call_args_list
        if call.args[2] == "order_id"
    ] == [5]
    file_statuses = (
        validated.select(input_file_name().alias("file"), "status").distinct().collect()
    )
    assert len({row.file for row in file_statuses}) == len(file_statuses)


def test_id_hash_collisions_are_not_treated_as_duplicates(resent):
    star, expected = resent
    with patch.object(F, "xxhash64", length):
        validated = screening.validate_orders(star)
    assert_rows_equal(validated.select("order_id", "amount", "status"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_quarantines_all_invalid_rows_with_broadcast_disabled(
    spark, warehouse, odd_dir
):
    result = quarantine_and_publish(spark, odd_dir, warehouse.root)
    assert_matches_sql(result, odd_dir, QUARANTINE_AND_PUBLISH)
    assert_rows_equal(
        warehouse.read("data_test_report").select("passed"), [(True,)] * 17
    )
    for table, key, name_col in (
        ("customers", "customer_id", "name"),
        ("products", "product_id", "product_name"),
    ):
        source = Warehouse(spark, odd_dir).read(table)
        valid_keys = source.dropna(subset=[key, name_col]).select(key).distinct()
        assert (
            warehouse.read(f"quarantined_{table}").count()
            == source.count() - valid_keys.count()
        )


def test_read_staged_requires_complete_unpublished_version(spark, warehouse):
    table = warehouse.batch_table("numbers", NUMBERS)
    table.replace(spark.range(1))
    version = table.stage(spark.range(5, 6))
    assert_rows_equal(warehouse.batch_table("numbers", NUMBERS).read_staged(), [(5, 1)])
    assert_rows_equal(table.read(), [(0, 1)])

    publish(spark, version)
    with pytest.raises(ValueError, match="No whole version"):
        table.read_staged()
    with pytest.raises(SparkRuntimeException):
        table.stage(spark.range(5).filter(isnull(assert_true(col("id") < 3))))
    with pytest.raises(ValueError, match="No whole version"):
        table.read_staged()
    assert_rows_equal(table.read(), [(5, 1)])

    table.stage(spark.range(0))
    assert table.read_staged().isEmpty()


def test_mart_retry_does_not_rescan_staged_fact(spark, odd_dir):
    warehouse = Warehouse.on_top_of(spark, odd_dir)
    star = read_star_with_lineage(warehouse)
    original_read_staged = BatchTable.read_staged
    (version,) = stage_models(warehouse, build_fact_model(star))
    build_mart_models(warehouse)

    def fail_on_scan(table):
        return original_read_staged(table).filter(isnull(raise_error(col("order_id"))))

    with patch.object(BatchTable, "read_staged", fail_on_scan):
        retried_marts = build_mart_models(Warehouse(spark, warehouse.root, odd_dir))
    for mart in ALL_MARTS:
        assert_rows_equal(
            retried_marts[mart.name], collect_sorted_rows(mart.build(star.fact()))
        )
    publish(spark, version)
    assert warehouse.read("fct_sales").count() == star.fact().count()


def test_derived_from_staged_never_returns_partial_or_stale_results(spark, warehouse):
    table = warehouse.batch_table("numbers", NUMBERS)
    for size, total in ((3, 3), (5, 10), (0, None)):
        version = table.stage(spark.range(size))
        with pytest.raises(SparkRuntimeException):
            table.derived_from_staged(
                "total",
                lambda df: df.selectExpr("assert_true(count(id) < 0) IS NULL AS ok"),
            )
        assert_rows_equal(
            table.derived_from_staged("total", lambda df: df.agg(F.sum("id"))),
            [(total,)],
        )
    publish(spark, version)
    with pytest.raises(ValueError, match="No whole version"):
        table.derived_from_staged("total", lambda df: df.agg(F.sum("id")))


@pytest.mark.parametrize(
    "given, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_staged_table_uses_zstd_unless_session_sets_codec(
    spark, warehouse, given, codec
):
    with settings(spark, given):
        version = warehouse.batch_table("numbers", NUMBERS).stage(spark.range(5))
    files = Path(version.folder.removeprefix("file:")).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {codec}
