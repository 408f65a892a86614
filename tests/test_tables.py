"""Tests for warehouse tables and scratch storage."""

import re
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, isnull, lit, when

from ordermill import filesystem, schemas, scratch
from ordermill.literals import create_literal_df
from ordermill.sources.upserts import UpsertTable
from ordermill.sources.versions import publish
from ordermill.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal

PAIRS = schemas.table(key=schemas.TEXT, value=schemas.INT)


def test_rewritten_batch_is_read_once_and_uncommitted_batch_is_ignored(
    spark, warehouse
):
    table = warehouse.batch_table("pairs", PAIRS)
    for value in (1, 2):
        table.write(1, create_literal_df(spark, PAIRS, [("a", value)]))
    writer = create_literal_df(spark, PAIRS, [("b", 3)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table.path}/batch=2"
    )
    assert_rows_equal(table.read(), [("a", 2, 1)])


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIRS, ["key"], snapshot_every=2)
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [(None, 6), ("c", 7)],
        [("c", 8)],
    ]
    for batch_id, rows in enumerate(batches, 1):
        table.upsert(batch_id, create_literal_df(spark, PAIRS, rows))
    table.upsert(4, create_literal_df(spark, PAIRS, [("b", 9)]))
    assert (tmp_path / "snapshots").exists()
    assert_rows_equal(table.read(), [("a", 5), (None, 6), ("b", 9), ("c", 7)])
    assert_rows_equal(table.read(before=2), batches[0])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_bucketed_base_is_scanned_once_without_shuffle_despite_hot_keys(
    spark, tmp_path, capsys
):
    table = UpsertTable(
        spark, str(tmp_path), PAIRS, ["key"], nulls_match=False, snapshot_every=2
    )
    key = (
        when(col("id") % 3 == 0, "hot")
        .when(col("id") % 3 == 1, col("id").cast("string"))
        .alias("key")
    )
    table.upsert(
        0, spark.range(0, 9000, numPartitions=8).select(key, lit(0).alias("value"))
    )
    table.upsert(1, create_literal_df(spark, PAIRS, [("hot", 1), ("1", 1), (None, 1)]))
    table.read().explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Bucketed: true") == 1
        and "Exchange" not in re.search(r"(?s).*Bucketed: true", plan)[0]
    )
    assert_rows_equal(table.read().groupBy("value").count(), [(0, 5999), (1, 3)])

    for batch_id, key_value in ((2, "4"), (3, "1")):
        table.upsert(batch_id, create_literal_df(spark, PAIRS, [(key_value, batch_id)]))
    lookup_keys = create_literal_df(
        spark, PAIRS, [(key_value, None) for key_value in ("hot", "1", "4", "7", None)]
    )
    assert_rows_equal(
        table.rows_for(lookup_keys, before=4),
        [("hot", 1), ("1", 3), ("4", 2), ("7", 0)],
    )


def test_staged_version_is_invisible_until_published_and_previous_version_stays_readable(
    spark, warehouse
):
    previous_df = warehouse.replace("numbers", spark.range(1))
    version = warehouse.stage("numbers", spark.range(5, 6))
    assert_rows_equal(warehouse.read("numbers"), [(0,)])
    publish(spark, version)
    assert_rows_equal(warehouse.read("numbers"), [(5,)])
    assert_rows_equal(previous_df, [(0,)])
    assert_rows_equal(
        warehouse.replace("numbers", spark.range(7, 8)).union(
            warehouse.read("numbers")
        ),
        [(7,), (7,)],
    )


def test_compaction_preserves_batch_ids_and_removes_only_current_application_batches(
    spark, warehouse
):
    table = warehouse.batch_table("pairs", PAIRS)
    for value in range(1, 5):
        table.append(create_literal_df(spark, PAIRS, [("a", value)]))
    filesystem.write_text(
        spark, f"{table.folder(2)}/_SUCCESS", "an earlier application"
    )
    table.merge(table.parts()[:3])
    assert_rows_equal(table.read(), [("a", n, n) for n in range(1, 5)])
    table.remove_superseded()
    assert [part.first for part in table.superseded()] == [2] and table.batches() == [
        3,
        4,
    ]
    assert_rows_equal(
        table.read(since=2, before=3).union(table.read(since=3)),
        [("a", n, n) for n in range(2, 5)],
    )


def test_replace_all_leaves_tables_unchanged_if_any_write_fails(spark, warehouse):
    warehouse.replace_all(["sound", "failing"], lambda _: spark.range(1))
    replacements = {
        "sound": spark.range(5),
        "failing": spark.range(5).filter(isnull(assert_true(col("id") < 3))),
    }
    with pytest.raises(SparkRuntimeException):
        warehouse.replace_all(replacements, replacements.get)
    for name in replacements:
        assert_rows_equal(warehouse.read(name), [(0,)])


def test_replace_can_read_from_target_table_and_clears_metadata(spark, warehouse):
    numbers = warehouse.replace("numbers", spark.range(2))
    warehouse.set_notes("numbers", checked=1)
    assert warehouse.notes("numbers") == {"checked": 1}
    assert_rows_equal(
        warehouse.replace("numbers", numbers.withColumn("id", col("id") + 1)),
        [(1,), (2,)],
    )
    assert warehouse.notes("numbers") == {}


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="not a valid table name"):
        warehouse.path("../elsewhere")


def test_layered_warehouse_inherits_base_tables_transitively(
    spark, small_dir, tmp_path
):
    parent = Warehouse.on_top_of(spark, small_dir, str(tmp_path))
    parent.batch_table("incremental_orders", schemas.STORED_ORDERS).append(
        parent.read("incremental_orders")
    )
    child = Warehouse.on_top_of(spark, str(tmp_path))
    assert child.read("incremental_orders").count() == 18
    assert child.read("customers").count() == 5


def test_plain_table_cannot_be_opened_as_batch_table(spark, small_dir):
    with pytest.raises(ValueError, match="plain table"):
        Warehouse(spark, small_dir).batch_table(
            "incremental_orders", schemas.STORED_ORDERS
        )


def test_intermediates_use_shared_folder_and_only_short_lived_ones_are_deleted(spark):
    def get_input_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    long_lived_dir = get_input_dir(scratch.materialize(spark.range(1)))
    with scratch.short_lived_intermediates():
        short_lived_dir = get_input_dir(scratch.materialize(spark.range(1)))
    assert long_lived_dir.parent == Path(
        scratch.get_shared_folder(spark).removeprefix("file:")
    )
    assert long_lived_dir.exists() and not short_lived_dir.exists()
