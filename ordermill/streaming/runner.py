"""Run streaming queries that write to warehouse tables through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.scratch import short_lived_intermediates
from ordermill.session import defaulting_to
from ordermill.sources.warehouse import Warehouse

# Order ids are never evicted from streaming state, so keep it on disk in RocksDB and checkpoint only the changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """The maximum number of files per micro-batch and the trigger interval, such as ``"5 minutes"``.

    Files are processed oldest first. Without ``poll_every``, the stream stops after processing all available files.
    """

    max_files_per_batch: int | None = None
    poll_every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call ``batch_fn`` with each micro-batch and its number, starting at 1 or resuming from the checkpoint.

    After a crash, the last batch is replayed with the same number, so ``batch_fn`` must be idempotent: it has to read
    its tables as they were before that batch and write under that batch number.
    """

    @short_lived_intermediates()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(batch_df, batch_id + 1)

    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.progress_folder(name))
        .trigger(**trigger)
    )
    with defaulting_to(stream_df.sparkSession, STATE_STORE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
