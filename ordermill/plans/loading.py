"""Incremental load that applies each daily file to the order table exactly once, in file name order."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ordermill import schemas
from ordermill.functions.dates import utc_now
from ordermill.operators import deliveries
from ordermill.operators.order_files import (
    ParsedFiles,
    faulty_lines,
    classify_files,
    summarize_header_layouts,
)
from ordermill.scratch import materialize, short_lived_intermediates
from ordermill.sources import landing
from ordermill.sources.batches import BATCH_COLUMN
from ordermill.sources.id_index import IdIndex
from ordermill.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_lines"

_LOADED_FILES_SCHEMA = schemas.table(file_name=schemas.TEXT, rows_read=schemas.BIGINT)


class OrderLoader:
    """Appends daily files to a warehouse's order table, creating the table if it doesn't exist.

    An order is dropped if its id was stored before its file was loaded. Duplicates within a file and orders with
    a null id are kept.

    Each load writes one batch in three steps: the file manifest, the orders, and the ledger entries. Writing the
    orders is the commit point. A load interrupted before it has no effect, and a load interrupted after it is
    completed by the next load from the manifest.
    """

    def __init__(self, warehouse: Warehouse, quarantine: str = QUARANTINE_TABLE):
        self.warehouse = warehouse
        self.quarantine = quarantine
        self.orders = warehouse.batch_table("incremental_orders", schemas.STORED_ORDERS)
        self.ledger = warehouse.batch_table("processed_files", schemas.LEDGER)
        self.ids = IdIndex(warehouse, "order_ids", self.orders)
        self.loaded_files = warehouse.batch_table("loaded_files", _LOADED_FILES_SCHEMA)
        self.orders.create_if_absent()
        self.ledger.create_if_absent()

    def pending(self, files: DataFrame) -> DataFrame:
        """Complete any interrupted load, then return the ``files`` not yet loaded. ``files`` must be distinct."""
        self.record_stored_files()
        return materialize(
            files.join(
                self.ledger.read().select("file_name").distinct(),
                "file_name",
                "left_anti",
            )
        )

    def load_deliveries(self, incoming_orders: DataFrame) -> None:
        """Load the pending files from rows that are already parsed into typed columns."""
        self.store_deliveries(incoming_orders)
        self.record_stored_files()

    @short_lived_intermediates()
    def store_deliveries(self, incoming_orders: DataFrame) -> None:
        """Load the pending files like ``load_deliveries``, without writing their ledger entries."""
        self.record_stored_files()
        self._store(
            deliveries.with_paid_unit_price(
                deliveries.filter_not_in_ledger(incoming_orders, self.ledger.read())
            )
        )

    @short_lived_intermediates()
    def load_folder(
        self,
        landing_dir: str,
        *,
        skip_malformed: bool = False,
        up_to: str | None = None
    ) -> str | None:
        """Load the pending CSV files in the landing folder, and return the name of the first malformed one, if any.

        A malformed file is neither loaded nor recorded in the ledger, so it is picked up once fixed. Its invalid
        lines go to the quarantine table. It also blocks all later files to preserve the load order, unless
        ``skip_malformed`` is set. Files whose names sort after ``up_to`` are left for a later load.
        """
        spark = self.warehouse.spark
        file_name = col("file_name")
        landed_files = landing.list_order_files(spark, landing_dir)
        pending_files = self.pending(
            landed_files if up_to is None else landed_files.filter(file_name <= up_to)
        )
        parsed = ParsedFiles(
            landing.read_order_files(spark, landing_dir, pending_files)
        )
        first_malformed = log_malformed_files(
            self.warehouse.replace(self.quarantine, parsed.faulty_lines())
        )

        def filter_loadable(df: DataFrame) -> DataFrame:
            if first_malformed is None:
                return df
            return (
                parsed.well_formed(df)
                if skip_malformed
                else df.filter(file_name < first_malformed)
            )

        self._store(filter_loadable(parsed.records()), filter_loadable(pending_files))
        self.record_stored_files()
        return first_malformed

    def record_stored_files(self) -> None:
        """Write ledger entries for the files of every committed order batch that is missing from the ledger."""
        last_recorded = self.ledger.last_batch()
        last_stored = self.orders.last_batch()
        for batch in (
            batch
            for batch in self.loaded_files.batches()
            if last_recorded < batch <= last_stored
        ):
            files, orders = (
                table.read(since=batch, before=batch + 1)
                for table in (self.loaded_files, self.orders)
            )
            self.ledger.write(batch, deliveries.with_rows_inserted(files, orders))

    def audit(self) -> DataFrame:
        """Overwrite and return the audit table, with row counts for each file loaded into this warehouse."""
        files = self.ledger.read(since=1)
        initial_row_count = self.orders.read(before=1).count()
        return self.warehouse.replace(
            "load_audit",
            deliveries.load_summary(
                files, [BATCH_COLUMN, "file_name"], initial_row_count
            ),
        )

    def _store(self, records: DataFrame, files: DataFrame | None = None) -> None:
        """Append the new orders in ``records``. Pass ``files`` to also track files that have no records."""
        batch = self.orders.last_batch() + 1
        if self.loaded_files.write(
            batch, deliveries.rows_read(records, files)
        ).isEmpty():
            log.info("No new files to load")
            return
        new_orders = deliveries.new_orders(records, self.ids.stored_among(records))
        self.orders.write(batch, new_orders.withColumn("created_at", utc_now()))
        log.info("Stored batch %d of the order table", batch)


def log_malformed_files(quarantined_lines: DataFrame) -> str | None:
    """Log each malformed file with its first error, and return the file name that sorts first, if any."""
    file_errors = quarantined_lines.groupBy("file_name").agg(
        F.min(struct("line_no", "reason")), count("*")
    )
    first_malformed = None
    for file_name, (line_no, reason), error_count in file_errors.toLocalIterator():
        log.error(
            "%s is malformed: %s in line %d, the first of %d faulty lines",
            file_name,
            reason,
            line_no,
            error_count,
        )
        first_malformed = min(file_name, first_malformed or file_name)
    return first_malformed


def incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pending files and return the inserted orders, each with its source file name.

    The unit price is computed from amount and quantity, because the price in the file is before discounts.
    """
    return _load_pending_files(
        OrderLoader(Warehouse.on_top_of(spark, data_dir, warehouse_dir))
    )


def indexed_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the bucketed order id index if it doesn't exist, then load the pending files, deduplicating against it.

    This inserts the same orders as ``incremental_load``. Later loads into this warehouse avoid shuffling the history.
    """
    loader = OrderLoader(Warehouse.on_top_of(spark, data_dir, warehouse_dir))
    loader.ids.build_if_absent()
    return _load_pending_files(loader)


def load_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pending files and report the rows read, rows inserted and table row count for each.

    A file with no inserted rows gets a ``reason``, which helps identify a shop that keeps resending the same data.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    loader = OrderLoader(warehouse)
    loader.load_deliveries(warehouse.read("daily_orders"))
    return loader.audit()


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections the next load would drop: redelivered orders that differ from the retained version.

    Each row includes the retained version's source file (null if it is already stored) and maximum amount.
    """
    sources = Warehouse(spark, data_dir)
    pending_orders = deliveries.filter_not_in_ledger(
        sources.read("daily_orders"), sources.read("processed_files")
    )
    return deliveries.dropped_corrections(
        pending_orders, sources.read("incremental_orders")
    )


def unstored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders missing from the order table that will never load because their file is already in the ledger.

    The ledger tracks files by name only, so this detects files that were loaded partially written or modified later.
    """
    sources = Warehouse(spark, data_dir)
    missing_orders = deliveries.find_missing_orders(
        *map(sources.read, ("daily_orders", "processed_files", "incremental_orders"))
    )
    return missing_orders.select(
        "file_name", "line_no", "order_id", *deliveries.ORDER_VALUE_COLUMNS
    )


def pending_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed files as ignored, processed or pending, and report the load order of the pending ones.

    Only names that end in lowercase ``.csv`` count as order files. File content is not inspected.
    """
    sources = Warehouse(spark, data_dir)
    return classify_files(
        sources.read("order_file_lines"), sources.read("processed_files")
    )


def order_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed order files into a single typed schema, regardless of their header layout.

    Ids and quantities are rounded half-even to integers, and the unit price is computed before that rounding.
    The ledger is ignored, so the result includes files that have already been loaded.
    """
    parsed = ParsedFiles(read_table(spark, data_dir, "order_file_lines"))
    return parsed.well_formed(parsed.records())


def order_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct header layouts of the order files, with file and record counts.

    Each layout's first and last file name help trace schema drift: when a sender added, renamed or reordered columns.
    """
    return summarize_header_layouts(read_table(spark, data_dir, "order_file_lines"))


def order_file_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that prevent an order file from loading, each with a reason, so the file can be fixed.

    The reason is the first of ``missing_column``, ``surplus_fields``, ``bad_number`` and ``bad_date`` that applies.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    return warehouse.replace(
        QUARANTINE_TABLE, faulty_lines(warehouse.read("order_file_lines"))
    )


def _load_pending_files(loader: OrderLoader) -> DataFrame:
    next_batch = loader.orders.last_batch() + 1
    loader.load_deliveries(loader.warehouse.read("daily_orders"))
    return loader.orders.read(since=next_batch).select(
        "file_name", *schemas.ORDER.names
    )
