"""Test that the bucketed order ID index stays in sync with its source table and is not shuffled in joins."""

import re
from unittest.mock import patch

import pytest

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.sources import id_index
from ordermill.sources.batches import BatchTable
from ordermill.sources.id_index import IdIndex
from ordermill.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.crashes import SimulatedCrash

IDS = schemas.table(order_id=schemas.TEXT)


def ids(spark, *values):
    return create_literal_df(spark, IDS, [(value,) for value in values])


@pytest.fixture
def index(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's warehouse"))
    orders_table = warehouse.batch_table("orders", IDS)
    orders_table.replace(ids(spark, "7", "7", "x", "", None))
    order_index = IdIndex(warehouse, "ids", orders_table)
    order_index.build(buckets=3)
    return order_index


def test_lookup_matches_ids_exactly_and_ignores_nulls(spark, index):
    assert_rows_equal(
        index.stored_among(ids(spark, "7", "7", "7 ", "X", "", None)), [("7",), ("",)]
    )


def test_index_syncs_appended_ids_after_crash(spark, index):
    index.source.append(ids(spark, "8"))
    lookup_df = ids(spark, "7", "8", "9")
    with patch.object(
        Warehouse, "set_notes", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        index.stored_among(lookup_df)
    assert_rows_equal(index.stored_among(lookup_df).distinct(), [("7",), ("8",)])


def test_index_drops_stale_ids_when_source_is_replaced(spark, index):
    index.source.replace(ids(spark, "9"))
    assert_rows_equal(index.stored_among(ids(spark, "7", "9")), [("9",)])


def test_index_detects_new_rows_in_base_history(spark, warehouse):
    def make_index(*history_ids):
        return IdIndex(
            warehouse,
            "ids",
            BatchTable(spark, warehouse.path("orders"), IDS, ids(spark, *history_ids)),
        )

    make_index("7").build(buckets=2)
    assert_rows_equal(make_index("7", "8").stored_among(ids(spark, "8", "9")), [("8",)])


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("buckets", [2, 7])
def test_lookup_shuffles_only_incoming_ids(spark, index, capsys, buckets):
    index.build(buckets)
    with patch.object(id_index, "materialize", lambda df: df):
        matched_df = index.stored_among(ids(spark, "7", "8", "x"))
    matched_df.explain()
    plan_above_scan = re.search(
        r"(?s).*FileScan.*?Bucketed: true", capsys.readouterr().out
    )[0]
    assert "Exchange" not in plan_above_scan
    assert_rows_equal(matched_df, [("7",), ("x",)])
