"""Monitoring streams: data quality checks on incoming files and sessionization of requests to the agent."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill import schemas
from ordermill.operators import deliveries, quality, sessions
from ordermill.operators.joins import semi_join
from ordermill.sources.batches import BATCH_COLUMN
from ordermill.sources.warehouse import Warehouse, read_table_stream
from ordermill.streaming.runner import AVAILABLE_NOW, Pace, run_stream

log = logging.getLogger(__name__)

_CHECKED_ROWS_SCHEMA = schemas.table(
    file_name=schemas.TEXT,
    order_id=schemas.TEXT,
    order_date=schemas.DATE,
    incomplete=schemas.BOOLEAN,
    unknown_customer=schemas.BOOLEAN,
    unknown_product=schemas.BOOLEAN,
)
_FILE_QUALITY_SCHEMA = schemas.table(
    file_name=schemas.TEXT,
    **dict.fromkeys(("total_rows", *quality.FILE_QUALITY_METRICS), schemas.BIGINT),
    latest_order_date=schemas.DATE,
    passed=schemas.BOOLEAN,
    first_batch=schemas.INT,
)
_VISITS_SCHEMA = schemas.table(
    session_id=schemas.TEXT,
    first_asked_at=schemas.TIMESTAMP,
    last_asked_at=schemas.TIMESTAMP,
    requests=schemas.BIGINT,
    failed_requests=schemas.BIGINT,
)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Check each incoming file for nulls, duplicate ids and unknown customers or products. Failures only log a warning.

    A file may span micro-batches. Its earlier rows are then reread to detect duplicate ids across batches.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    checked_table = warehouse.batch_table("checked_deliveries", _CHECKED_ROWS_SCHEMA)
    findings_table = warehouse.upsert_table(
        "file_findings", _FILE_QUALITY_SCHEMA, ["file_name"]
    )

    def check_batch(batch_df: DataFrame, batch_number: int) -> None:
        flagged_df = checked_table.write(
            batch_number,
            quality.with_quality_flags(warehouse.star().with_orders(batch_df)),
        )
        (first_batch,) = (
            findings_table.rows_for(flagged_df, before=batch_number)
            .agg(F.min("first_batch"))
            .first()
        )
        checked_df = checked_table.read(
            since=first_batch or batch_number
        ).withColumnRenamed(BATCH_COLUMN, "first_batch")
        if first_batch:
            checked_df = semi_join(
                checked_df, flagged_df.select("file_name").distinct(), "file_name"
            )
        findings_df = findings_table.upsert(
            batch_number, quality.file_findings(checked_df, "first_batch")
        )
        if failed_file_count := findings_df.filter(~col("passed")).count():
            log.warning(
                "%d files of batch %d have faults; see the table file_findings",
                failed_file_count,
                batch_number,
            )

    stream_df = read_table_stream(
        spark, data_dir, "daily_orders", pace.max_files_per_batch
    )
    orders_df = stream_df.select(
        "file_name", "order_id", *deliveries.ORDER_VALUE_COLUMNS
    )
    run_stream(orders_df, warehouse, "file_findings", check_batch, pace)
    return findings_table.read().drop("first_batch")


def stream_chat_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize agent requests into visits with a 30-minute inactivity gap, including visits that are still open.

    Spark's ``session_window`` would withhold open visits and drop late requests. Instead, each micro-batch is merged
    with the stored visits for its session ids, so a late request can still merge two visits into one.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    visits_table = warehouse.upsert_table("chat_visits", _VISITS_SCHEMA, ["session_id"])

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        visits_table.merge(
            batch_number,
            sessions.visits(sessions.preaggregate_visits(batch_df)),
            sessions.visits,
        )

    stream_df = read_table_stream(
        spark, data_dir, "ask_requests", pace.max_files_per_batch
    )
    run_stream(
        stream_df.select("session_id", "asked_at", "analyst_status"),
        warehouse,
        "chat_visits",
        merge_batch,
        pace,
    )
    return visits_table.read()
