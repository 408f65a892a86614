"""Tests that order files are loaded exactly once and atomically, and that loads recover from crashes."""

from datetime import UTC, date, datetime
from unittest.mock import patch

import pytest

from ordermill.plans import loading, loading_sql
from ordermill.plans.loading import OrderLoader
from ordermill.sources import landing
from ordermill.sources.id_index import IdIndex
from ordermill.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.crashes import SimulatedCrash, crash_before_write
from tests.settings import settings
from tests.shops import HEADER, EDGE_CASE_FILES, write_landing_files, write


def test_each_file_is_parsed_using_its_own_header(spark, odd_dir):
    parsed = loading.order_file_parse(spark, odd_dir).filter(
        "file_name IN ('b.csv', 'c.csv', 'e.csv', 'g.CSV')"
    )
    assert_rows_equal(
        parsed,
        [
            ("b.csv", ' x,"y" ', 17, 4, 3.6, 2, 9.0, date(2024, 2, 29)),
            ("c.csv", "back\\", None, -2, None, 0, -0.1, None),
            ("c.csv", "1", 9007199254740993, 2, 5.0, 0, 2.0, date(2025, 1, 11)),
        ],
    )


def test_invalid_line_gets_first_matching_reject_reason(spark, odd_dir):
    reasons = [
        "surplus_fields",
        "bad_number",
        "bad_number",
        "bad_number",
        "bad_date",
        "bad_date",
    ]
    assert_rows_equal(
        loading.order_file_rejects(spark, odd_dir).drop("line"),
        [
            *(("e.csv", line_no, reason) for line_no, reason in enumerate(reasons, 2)),
            ("f.csv", 1, "missing_column"),
        ],
    )


def test_numeric_columns_accept_only_plain_decimals(spark, tmp_path):
    # Deliberately corrupted fields.
    invalid_values = [
        '"1,2"',
        "+1",
        ".5",
        "5.",
        "-",
        "NaN",
        "1d",
        "1 ",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "9" * 400,
    ]
    records = [
        f"x,{',' * column}{text}" for text in invalid_values for column in range(4)
    ]
    lines = [
        {"file_name": "a.csv", "line_no": n, "line": line}
        for n, line in enumerate([HEADER, *records], 1)
    ]
    rejects = loading.order_file_rejects(spark, write(tmp_path, order_file_lines=lines))
    assert_rows_equal(
        rejects.select("line", "reason"), [(record, "bad_number") for record in records]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "large 100%+ü.csv": [f"line {n}" for n in range(1, 400)],
        **{f"{n:02}.csv": ["x"] for n in range(70)},
    }
    landing_dir = write_landing_files(tmp_path / "landing", files)
    selected_files = landing.list_order_files(spark, landing_dir).filter(
        "file_name NOT IN ('03.csv', '68.csv')"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = landing.read_order_files(spark, landing_dir, selected_files)
    del files["03.csv"], files["68.csv"]
    assert_rows_equal(
        lines,
        [(name, n, line) for name in files for n, line in enumerate(files[name], 1)],
    )


def test_malformed_file_blocks_later_files_until_fixed(warehouse, tmp_path):
    landing_dir = write_landing_files(tmp_path / "landing", EDGE_CASE_FILES)
    loader = OrderLoader(warehouse)
    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)

    assert loader.load_folder(landing_dir) == "e.csv"
    expected_processed = [
        ("a.csv", 4, 4),
        ("b.csv", 1, 1),
        ("c.csv", 2, 1),
        ("d.csv", 0, 0),
    ]
    assert_rows_equal(warehouse.read("processed_files"), expected_processed)
    assert_rows_equal(
        warehouse.read(loading.QUARANTINE_TABLE).select("file_name").distinct(),
        [("e.csv",), ("f.csv",)],
    )

    write_landing_files(
        tmp_path / "landing", {"e.csv": [HEADER, "11,1,1,1,1,2025-01-05"]}
    )
    assert loader.load_folder(landing_dir, skip_malformed=True) == "f.csv"
    assert loader.load_folder(landing_dir, skip_malformed=True) == "f.csv"
    assert_rows_equal(
        loader.audit(),
        [
            ("a.csv", 4, 4, 0, 4, None),
            ("b.csv", 1, 1, 4, 5, None),
            ("c.csv", 2, 1, 5, 6, None),
            ("d.csv", 0, 0, 6, 6, "already_loaded_or_duplicate_data"),
            ("e.csv", 1, 1, 6, 7, None),
            ("é.csv", 2, 0, 7, 7, "already_loaded_or_duplicate_data"),
        ],
    )
    stored_orders = warehouse.read("incremental_orders").collect()
    assert len(stored_orders) == 7
    assert all(
        started_at <= row.created_at <= datetime.now(UTC).replace(tzinfo=None)
        for row in stored_orders
    )


def test_loads_special_file_names_and_logs_every_malformed_file(
    warehouse, tmp_path, caplog
):
    names = [".a.csv", "2026-01-01T10:00.csv", "_b:[1].csv", "c*.csv"]
    files = {name: [HEADER, "same,1,1,1,1,", f"{name},1,1,1,1,"] for name in names}
    # Deliberately corrupted files.
    files |= {
        "many.csv": [HEADER, *["1,x"] * 60],
        "next.csv": [HEADER, "1,x"],
        "_empty.csv": [],
    }
    assert (
        OrderLoader(warehouse).load_folder(
            write_landing_files(tmp_path / "landing", files)
        )
        == "many.csv"
    )
    orders = warehouse.read("incremental_orders").select("order_id", "file_name")
    assert_rows_equal(orders, [("same", ".a.csv"), *zip(names, names)])
    assert_rows_equal(warehouse.read("processed_files").select("file_name"), zip(names))
    assert (
        "first of 60 faulty lines" in caplog.text
        and "next.csv is malformed" in caplog.text
    )


def test_persistent_warehouse_builds_id_index_once(spark, odd_dir, warehouse):
    loading.incremental_load(spark, odd_dir, warehouse.root)
    with patch.object(IdIndex, "build", side_effect=SimulatedCrash):
        assert loading.indexed_load(spark, odd_dir, warehouse.root).isEmpty()


def test_empty_landing_folder_creates_empty_orders_table(warehouse, tmp_path):
    assert (
        OrderLoader(warehouse).load_folder(
            write_landing_files(tmp_path / "landing", {})
        )
        is None
    )
    assert warehouse.read("incremental_orders").isEmpty()


@pytest.mark.parametrize(
    "table", ["loaded_files", "incremental_orders", "processed_files"]
)
def test_load_recovers_from_crash_before_any_table_write(
    spark, odd_dir, warehouse, table
):
    with crash_before_write(table), pytest.raises(SimulatedCrash):
        loading.load_audit(spark, odd_dir, warehouse.root)

    assert_matches_sql(
        loading.load_audit(spark, odd_dir, warehouse.root),
        odd_dir,
        loading_sql.LOAD_AUDIT,
    )
    appended = OrderLoader(Warehouse(spark, warehouse.root, odd_dir)).orders.read(
        since=1
    )
    assert_matches_sql(
        appended.select("order_id"),
        odd_dir,
        f"SELECT order_id FROM ({loading_sql.INCREMENTAL_LOAD})",
    )
    assert loading.incremental_load(spark, odd_dir, warehouse.root).isEmpty()
