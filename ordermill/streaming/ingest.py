"""Streaming order ingestion: load raw files, append to the fact table, and deduplicate by order ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill import schemas
from ordermill.operators import deliveries
from ordermill.plans.loading import OrderLoader
from ordermill.scratch import short_lived_intermediates
from ordermill.sources import landing
from ordermill.sources.batches import BATCH_COLUMN
from ordermill.sources.id_index import IdIndex
from ordermill.sources.warehouse import Warehouse, read_table_stream
from ordermill.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_STREAMED_FACT_SCHEMA = schemas.table(
    schemas.table(file_name=schemas.TEXT), schemas.SALES_FACT
)


def ingest_order_files(
    warehouse: Warehouse, landing_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Watch a landing folder, load each CSV file into the order table exactly once, and return that table.

    The stream acts only as a trigger. Each micro-batch loads all files missing from the ledger in name order, so
    deduplication doesn't depend on file timestamps or batch boundaries. Spark doesn't detect files whose names start
    with ``_`` or ``.``; they are loaded with the next non-hidden file or on the next start.

    The table and ledger are shared with the batch load, so either can take over from the other. A malformed file is
    skipped without failing the stream. Its invalid lines stay in ``streamed_quarantine`` until the file is fixed.
    """
    spark = warehouse.spark
    loader = OrderLoader(warehouse, quarantine="streamed_quarantine")
    batch_size = pace.max_files_per_batch

    @short_lived_intermediates()
    def load_pending() -> None:
        pending_files_df = loader.pending(landing.list_order_files(spark, landing_dir))
        while True:
            batch_files_df = (
                pending_files_df.orderBy("file_name").limit(batch_size)
                if batch_size
                else pending_files_df
            )
            (last_file_name,) = batch_files_df.agg(F.max("file_name")).first()
            if last_file_name is None:
                return
            loader.load_folder(landing_dir, skip_malformed=True, up_to=last_file_name)
            pending_files_df = pending_files_df.filter(
                col("file_name") > last_file_name
            )

    if landing.hidden_order_files(spark, landing_dir):
        load_pending()
    run_stream(
        landing.read_order_file_stream(spark, landing_dir),
        warehouse,
        "order_files",
        lambda *_: load_pending(),
        pace,
    )
    return loader.orders.read().drop(BATCH_COLUMN)


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append new orders from incoming files to a fact table, enriched with customer and product attributes.

    Files must arrive complete and in name order. Files already in the ledger and orders already stored are skipped.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    fact_table = warehouse.batch_table("fct_sales_streamed", _STREAMED_FACT_SCHEMA)
    streamed_id_index = IdIndex(warehouse, "fct_sales_streamed_ids", fact_table)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= fact_table.last_batch():
            return
        pending_df = deliveries.filter_not_in_ledger(
            batch_df, warehouse.read("processed_files")
        )
        order_id_index = IdIndex(
            warehouse, "order_ids", warehouse.as_batches("incremental_orders")
        )
        # A second batch suggests more will follow, so the indexes are worth building even in a temporary warehouse.
        if batch_id > 1:
            order_id_index.build_if_absent()
            streamed_id_index.build_if_absent()
        existing_ids_df = order_id_index.stored_among(pending_df).union(
            streamed_id_index.stored_among(pending_df)
        )
        fact_table.write(
            batch_id,
            warehouse.star()
            .with_orders(deliveries.new_orders(pending_df, existing_ids_df))
            .fact("file_name"),
        )

    stream_df = read_table_stream(
        spark, data_dir, "daily_orders", pace.max_files_per_batch
    )
    run_stream(
        stream_df.select("file_name", "order_id", *deliveries.ORDER_VALUE_COLUMNS),
        warehouse,
        "fact",
        append_batch,
        pace,
    )
    return fact_table.read().drop(BATCH_COLUMN)


def stream_order_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate by order ID, keeping the first delivered row and counting occurrences in ``deliveries``.

    IDs are held in Spark's state store and never evicted, since an order can be redelivered at any time.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    updates_df = deliveries.get_first_versions(
        read_table_stream(spark, data_dir, "daily_orders", pace.max_files_per_batch)
    )
    table = warehouse.upsert_table("first_deliveries", updates_df.schema, ["order_id"])
    run_stream(
        updates_df,
        warehouse,
        "first_deliveries",
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
        pace,
    )
    return table.read()
