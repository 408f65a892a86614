"""Merge-on-read tables that support upserts by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from ordermill.operators.joins import select_join_keys, lookup, materialize_if_large
from ordermill.scratch import materialize
from ordermill.sources.batches import BATCH_COLUMN, BatchTable
from ordermill.sources.buckets import SaltedBuckets

SNAPSHOT_INTERVAL = 30


class UpsertTable:
    """A table in which the rows written for a key replace all existing rows for that key.

    An upsert writes only the changed keys, regardless of table size, and reads resolve the latest rows for each key.
    Periodic full snapshots keep reads cheap.

    If ``nulls_match`` is false, rows with a null key are appended without replacing anything. Spark can use bucketed
    joins only in that mode, so such tables bucket their first batch and snapshots by key and never shuffle them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        *,
        nulls_match: bool = True,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.key = list(key)
        self._nulls_match = nulls_match
        self._snapshot_every = snapshot_every
        self._updates = BatchTable(spark, f"{path}/updates", schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)

    def batches(self, *, before: int | None = None) -> list[int]:
        """Return the update batch IDs from the latest snapshot onward. The snapshot supersedes earlier ones."""
        return self._updates.batches(
            since=self._last_snapshot(before) or 0, before=before
        )

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the given batch and return the stored rows. It may be replayed, so no snapshot includes it yet."""
        prior_batch_ids = self.batches(before=batch_id)
        last_snapshot_id = self._snapshots.last_batch()
        if not prior_batch_ids:
            return self._write_in_full(self._updates, batch_id, df)
        if (
            sum(prior_id > last_snapshot_id for prior_id in prior_batch_ids)
            >= self._snapshot_every
        ):
            self._write_in_full(
                self._snapshots, prior_batch_ids[-1], self._current(prior_batch_ids)
            )
        return self._updates.write(batch_id, df)

    def merge(
        self, batch_id: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``df``, first combining it with the existing rows for its keys if there are prior batches."""
        if prior_batch_ids := self.batches(before=batch_id):
            df = materialize(df)
            df = combine(
                df.unionByName(
                    self._current(prior_batch_ids, select_join_keys(df, self.key))
                )
            )
        self.upsert(batch_id, df)

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self._current(self.batches(before=before))

    def rows_for(self, changes_df: DataFrame, *, before: int) -> DataFrame:
        """Return the rows for the keys in ``changes_df`` as they were before the given batch."""
        prior_batch_ids = self.batches(before=before)
        return self._current(
            prior_batch_ids,
            select_join_keys(changes_df, self.key) if prior_batch_ids else None,
        )

    def _last_snapshot(self, before: int | None) -> int | None:
        return max(self._snapshots.batches(before=before), default=None)

    def _current(
        self, batch_ids: list[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply each key's latest update to the last snapshot, or to the first batch if there is no snapshot."""
        end_batch_id = max(batch_ids, default=-1) + 1
        snapshot_id = self._last_snapshot(end_batch_id)
        table, start_batch_id = (
            (self._updates, min(batch_ids, default=-1))
            if snapshot_id is None
            else (self._snapshots, snapshot_id)
        )
        update_batch_ids = [
            batch_id for batch_id in batch_ids if batch_id > start_batch_id
        ]
        if not update_batch_ids:
            return self._starting_rows(table, start_batch_id, keys_df, "left_semi")
        updates_df = self._filtered(
            self._updates.read(since=update_batch_ids[0], before=end_batch_id),
            keys_df,
            "left_semi",
        )
        updated_keys_df = select_join_keys(updates_df, self.key)
        if keys_df is None:
            unchanged_df = self._starting_rows(
                table, start_batch_id, updated_keys_df, "left_anti"
            )
        else:
            unchanged_df = self._starting_rows(
                table,
                start_batch_id,
                self._filtered(keys_df, updated_keys_df, "left_anti"),
                "left_semi",
            )
        return unchanged_df.unionByName(
            (
                self._newest(updates_df) if len(update_batch_ids) > 1 else updates_df
            ).drop(BATCH_COLUMN)
        )

    def _starting_rows(
        self, table: BatchTable, batch_id: int, keys_df: DataFrame | None, how: str
    ) -> DataFrame:
        if (
            keys_df is not None
            and not self._nulls_match
            and (buckets := self._buckets(table, batch_id)).exists()
        ):
            return buckets.join(keys_df, how)
        return self._filtered(
            table.read(since=batch_id, before=batch_id + 1), keys_df, how
        ).select(table.schema.names)

    def _filtered(
        self, df: DataFrame, keys_df: DataFrame | None, how: str
    ) -> DataFrame:
        return (
            df
            if keys_df is None
            else lookup(df, keys_df, self.key, how, nulls_match=self._nulls_match)
        )

    def _write_in_full(
        self, table: BatchTable, batch_id: int, df: DataFrame
    ) -> DataFrame:
        if self._nulls_match:
            return table.write(batch_id, df)
        self._buckets(table, batch_id).write(df)
        return table.finish(table.folder(batch_id))

    def _buckets(self, table: BatchTable, batch_id: int) -> SaltedBuckets:
        metadata_path = f"{table.path}/_buckets/{batch_id}.json"
        return SaltedBuckets(
            table.spark, table.folder(batch_id), metadata_path, table.schema, self.key
        )

    def _newest(self, updates_df: DataFrame) -> DataFrame:
        latest_batches_df = materialize_if_large(
            updates_df.groupBy(self.key).agg(F.max(BATCH_COLUMN).alias("_newest"))
        )
        joined_df = lookup(
            updates_df, latest_batches_df, self.key, nulls_match=self._nulls_match
        )
        return joined_df.filter(
            col(BATCH_COLUMN) == coalesce("_newest", BATCH_COLUMN)
        ).drop("_newest")
