"""Tests for full table refreshes from CSV."""

import csv
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermill.plans.dimensions import load_snapshot, refresh_dimensions
from ordermill.schemas import CUSTOMERS
from ordermill.sources.csv_tables import read_csv_table
from tests.compare import assert_rows_equal
from tests.settings import settings

# Synthetic names that cover CSV parsing edge cases.
NAMES = [
    " Ann ",
    'Bo "B", Jr.',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "#hash",
    "名前",
    "NULL",
    '"',
    "x" * 5000,
]


def write_csv(path, rows, line_terminator="\n"):
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


@pytest.fixture
def products_csv(tmp_path):
    rows = [
        ("price", "stock", "category", "product_name", "product_id"),
        (0.1 + 0.2, 3, "", "Desk", 1),
        [None] * 5,
    ]
    return write_csv(tmp_path / "products.csv", rows, "\r\n")


@pytest.fixture
def customers_csv(tmp_path):
    rows = [
        ("customer_id", "name", "segment", "country"),
        *[(7, name, "", None) for name in NAMES],
    ]
    return write_csv(tmp_path / "customers.csv", rows)


def test_refresh_overwrites_tables_and_preserves_special_characters(
    spark, warehouse, customers_csv, products_csv
):
    warehouse.replace("customers", spark.range(3).toDF("customer_id"))
    refresh_dimensions(warehouse, customers_csv, products_csv)
    assert_rows_equal(
        warehouse.read("customers"), [(7, name, None, None) for name in NAMES]
    )
    assert_rows_equal(
        warehouse.read("products"),
        [(1, "Desk", None, 0.1 + 0.2), (None, None, None, None)],
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("customer_id", "name", "segment")], "lacks the columns country"),
        (
            [("customer_id", "name", "segment", "country"), ("one", "a", "b", "c")],
            "FAILED_READ_FILE",
        ),
    ],
)
def test_malformed_csv_preserves_existing_table(
    warehouse, customers_csv, products_csv, tmp_path, rows, complaint
):
    refresh_dimensions(warehouse, customers_csv, products_csv)
    with pytest.raises(Exception, match=complaint):
        refresh_dimensions(
            warehouse, write_csv(tmp_path / "broken.csv", rows), products_csv
        )
    assert warehouse.read("customers").count() == len(NAMES)


def test_large_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    customers = [(7, name, None, None) for name in NAMES if "\n" not in name] * 3
    path = write_csv(tmp_path / "large.csv", [CUSTOMERS.names, *customers])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_csv_table(spark, path, CUSTOMERS)
        assert df.select(spark_partition_id()).distinct().count() > 1
        assert_rows_equal(df, customers)


def test_load_snapshot_is_idempotent(warehouse, customers_csv, products_csv, tmp_path):
    orders = [(2**62 + 1, 1, None, -2, 1234567.891, date(2024, 2, 29))] * 2 + [
        (None,) * 6
    ]
    header = (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "amount",
        "order_date",
    )
    orders_csv = write_csv(tmp_path / "orders.csv", [header, *orders])
    for _ in range(2):
        load_snapshot(warehouse, customers_csv, products_csv, orders_csv)
    assert_rows_equal(warehouse.read("orders"), orders)
    assert not warehouse.exists("incremental_orders")
