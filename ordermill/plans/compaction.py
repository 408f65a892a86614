"""Compaction of small load batches into one per past month, to keep file listing cheap."""

from bisect import bisect_left
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordermill.functions.dates import timestamp_to_date, month_start, format_month
from ordermill.plans.loading import OrderLoader
from ordermill.session import run_in_parallel
from ordermill.sources.batches import BATCH_COLUMN, BatchTable, BatchRange


def compact_orders(loader: OrderLoader) -> None:
    """Compact the order, ledger and loaded-files tables for every load month except the latest.

    If interrupted, readers still see each row exactly once and the next call resumes the work. Superseded batches
    written by this application are deleted; older ones are no longer read and are logged so they can be archived.
    """
    merge_past_months(loader)
    for table in _get_tables_to_compact(loader):
        table.remove_superseded()


def merge_past_months(loader: OrderLoader, at_most: int | None = None) -> None:
    """Run the merge step of ``compact_orders``, optionally limited to ``at_most`` unmerged months per table."""
    loader.record_stored_files()
    month_end_batches = _last_batches_of_past_months(loader.orders)
    for table in _get_tables_to_compact(loader):
        run_in_parallel(
            table.spark,
            table.merge,
            _find_unmerged_months(table, month_end_batches)[:at_most],
        )


def read_orders_by_stored_batch(loader: OrderLoader) -> DataFrame:
    """Read the order table with ``batch`` set to the load month for compacted rows and the load date otherwise."""
    merged_predicates = (
        col(BATCH_COLUMN).between(part.first, part.last)
        for part in loader.orders.parts()
        if part.is_merged
    )
    load_date = timestamp_to_date("created_at")
    batch_label = when(
        reduce(or_, merged_predicates, lit(False)), format_month(load_date)
    ).otherwise(load_date.cast("string"))
    return loader.orders.read().withColumn(BATCH_COLUMN, batch_label)


def _get_tables_to_compact(loader: OrderLoader) -> list[BatchTable]:
    return [loader.orders, loader.ledger, loader.loaded_files]


def _last_batches_of_past_months(orders: BatchTable) -> list[int]:
    monthly_ranges = (
        orders.read(since=1)
        .groupBy(month_start(timestamp_to_date("created_at")))
        .agg(F.min(BATCH_COLUMN), F.max(BATCH_COLUMN))
    )
    *past_months, (_, first_open_batch, _) = sorted(monthly_ranges.collect()) or [
        (None, 0, 0)
    ]
    return sorted(
        {
            last_batch
            for _, _, last_batch in past_months
            if last_batch < first_open_batch
        }
    )


def _find_unmerged_months(
    table: BatchTable, month_end_batches: list[int]
) -> list[tuple[BatchRange, ...]]:
    past_parts = [
        part
        for part in table.parts()
        if 0 < part.last <= max(month_end_batches, default=0)
    ]
    parts_by_month = (
        tuple(parts)
        for _, parts in groupby(
            past_parts, lambda part: bisect_left(month_end_batches, part.last)
        )
    )
    return [
        parts for parts in parts_by_month if len(parts) > 1 or not parts[0].is_merged
    ]
