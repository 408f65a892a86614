"""An index of the order IDs in an append-only table, stored as a bucketed Spark table.

To identify new orders, a load joins its IDs against the full history. The bucketed IDs are already partitioned by the
join key, so only the incoming IDs are shuffled.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from ordermill import schemas
from ordermill.scratch import materialize
from ordermill.session import get_shuffle_partitions
from ordermill.sources.batches import BatchTable
from ordermill.sources.buckets import register_bucketed_table
from ordermill.sources.warehouse import Warehouse


class IdIndex:
    """An index of the order IDs in ``source_table``, stored as the table ``name``.

    A persistent warehouse builds the index on first use. A temporary one reads the source directly, since building
    the index requires the same shuffle that it would only save in later runs.

    The index keeps a bookmark into the source and is updated incrementally on each lookup. The bookmark is written
    last, so a crash can at worst insert duplicate IDs, which doesn't affect results. The index is rebuilt if the
    source was replaced or the row count of its base history has changed.
    """

    def __init__(self, warehouse: Warehouse, name: str, source_table: BatchTable):
        self.warehouse = warehouse
        self.name = name
        self.source = source_table

    def build(self, buckets: int) -> None:
        """Create or rebuild the index. Rebuilding also compacts the files that every load adds to each bucket."""
        self.warehouse.set_notes(self.name, buckets=buckets)
        self._enter(self.source.read(), buckets, overwrite=True)

    def build_if_absent(self) -> None:
        if not self.warehouse.notes(self.name):
            self.build(get_shuffle_partitions(self.warehouse.spark))

    def stored_among(self, orders: DataFrame) -> DataFrame:
        """Return the stored ``order_id`` values that occur in ``orders``, possibly along with other stored IDs."""
        metadata = self.warehouse.notes(self.name)
        if not metadata and not self.warehouse.is_lasting:
            return self.source.read().select("order_id")
        buckets = metadata.get("buckets") or get_shuffle_partitions(
            self.warehouse.spark
        )
        bookmark = (
            metadata["covers"]
            if metadata.get("adopted_rows") == self._adopted_rows
            else None
        )
        if bookmark != self.source.bookmark():
            if (appended_df := self.source.appended_since(bookmark)) is None:
                self.build(buckets)
            else:
                self._enter(appended_df, buckets, overwrite=False)
        index_df = self.warehouse.spark.table(self._declare(buckets))
        return materialize(
            index_df.join(
                _bucket_distinct_ids(orders, buckets), "order_id", "left_semi"
            )
        )

    @cached_property
    def _adopted_rows(self) -> int:
        return self.source.read(before=1).count()

    def _enter(self, orders: DataFrame, buckets: int, *, overwrite: bool) -> None:
        _bucket_distinct_ids(orders, buckets).write.insertInto(
            self._declare(buckets), overwrite
        )
        bookmark = self.source.bookmark()
        self.warehouse.set_notes(
            self.name, buckets=buckets, covers=bookmark, adopted_rows=self._adopted_rows
        )

    def _declare(self, buckets: int) -> str:
        folder = self.warehouse.path(self.name)
        schema = schemas.table(order_id=schemas.TEXT)
        return register_bucketed_table(
            self.warehouse.spark, folder, schema, schema.names, buckets
        )


def _bucket_distinct_ids(orders: DataFrame, buckets: int) -> DataFrame:
    """Repartition the non-null order IDs, deduplicating first so that a hot key doesn't skew its bucket."""
    return (
        orders.select("order_id").dropna().distinct().repartition(buckets, "order_id")
    )
