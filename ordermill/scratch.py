"""Store intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

Results are written as files rather than cached blocks, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ordermill.filesystem import hadoop_path
from ordermill.session import defaulting_to

# By default Parquet buffers 100 rows before its first page size check, which is too late for multi-megabyte rows.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}
# Concurrent writers avoid the per-task sort that Spark would otherwise need to write a few partitions sequentially.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_scratch_folders: set[str] = set()
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_written_in_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "written_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. If none is configured, only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        folder = tempfile.mkdtemp(prefix="ordermill-")
        file_system, path = hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scratch_folders.add(folder)
    return folder


def is_scratch(folder: str) -> bool:
    """Return whether the folder was created by ``create_scratch_folder``."""
    return folder in _scratch_folders


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving the partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame,
    *,
    partition_by: str | None = None,
    append_to: DataFrame | None = None,
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    Unlike a checkpoint, the table supports column pruning and gives downstream joins accurate size statistics.

    ``partition_by`` names a low-cardinality column. It becomes the last column, and filters on it prune partitions.
    ``append_to`` is a table that was materialized in the same way; the result then includes its rows too.
    """
    spark = rows.sparkSession
    folder = (
        create_scratch_folder(spark, "intermediate")
        if append_to is None
        else _folder_by_df[append_to]
    )
    with defaulting_to(spark, _CONCURRENT_WRITER_SETTINGS if partition_by else {}):
        rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).mode("append").parquet(
            folder, partitionBy=partition_by
        )
    table = spark.read.schema(rows.schema).parquet(folder)
    _folder_by_df[table] = folder
    if (scoped_tables := _written_in_scope.get()) is not None:
        scoped_tables.append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _folder_by_df.pop(table, None):
            file_system, path = hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)
            _scratch_folders.discard(folder)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete the tables materialized in a block or decorated function on exit, so they don't accumulate."""
    scoped_tables: list[DataFrame] = []
    token = _written_in_scope.set(scoped_tables)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        discard(*scoped_tables)
