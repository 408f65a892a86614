"""Append-only Parquet tables partitioned by batch ID.

Batch ``n`` is stored in the partition folder ``batch=n`` and is committed by writing a success marker there. Writes are
therefore atomic and idempotent: retrying a batch after a crash overwrites it instead of duplicating it. Consecutive
batches can be compacted into one folder, which supersedes the originals once it is committed.
"""

import logging
import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from ordermill import filesystem, schemas
from ordermill.literals import create_literal_df
from ordermill.session import defaulting_to, get_shuffle_partitions, run_in_parallel
from ordermill.sources.versions import (
    Version,
    get_current_version,
    next_version,
    publish,
    was_published,
)

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch"
# The leading underscore hides compacted batches from file streams, which would otherwise reprocess their rows.
MERGED = "_merged"

_SUCCESS_MARKER = "_SUCCESS"
_DERIVED = "_derived"
_MAX_NAMES_PER_GLOB = 100
# Cap listing parallelism; by default Spark launches one task per batch folder just to list it.
_PARTITION_DISCOVERY_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}
_BATCH_RANGE_PATTERN = re.compile(
    rf"(?:/{BATCH_COLUMN}=|/(?P<first>\d+)-)(?P<last>\d+)$"
)


class BatchRange(NamedTuple):
    """A folder containing batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    folder: str
    is_merged: bool


class BatchTable:
    """An append-only table. ``history_df`` holds pre-existing rows stored elsewhere, exposed as batch 0."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        history_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._history = history_df

    def batches(self, *, since: int = 0, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order. A compacted range is represented by its last ID."""
        return [
            batch_range.last
            for batch_range in self.parts(since)
            if before is None or batch_range.last < before
        ]

    def last_batch(self) -> int:
        latest_first = sorted(
            self._folders(), key=lambda batch_range: -batch_range.last
        )
        return next(
            (
                batch_range.last
                for batch_range in latest_first
                if self._finished([batch_range])
            ),
            0,
        )

    def parts(self, since: int = 0) -> list[BatchRange]:
        """Return the committed batch ranges from ``since`` onward, in order, excluding superseded ones."""
        active_ranges: list[BatchRange] = []
        for batch_range in self._finished(
            [
                batch_range
                for batch_range in self._folders()
                if batch_range.last >= since
            ]
        ):
            if not active_ranges or batch_range.last > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def folder(self, batch_id: int) -> str:
        return f"{self._version().folder}/{BATCH_COLUMN}={batch_id}"

    def create_if_absent(self) -> None:
        if self._history is None and not self.batches():
            self.write(0, create_literal_df(self.spark, self.schema))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as the given batch and return the stored rows."""
        folder = self.folder(batch_id)
        schemas.conform_to_schema(df, self.schema).write.mode("overwrite").parquet(
            folder
        )
        return self.finish(folder)

    def finish(self, folder: str) -> DataFrame:
        """Commit a written folder and return its rows."""
        self._mark(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and return the stored rows."""
        return self.write(self.last_batch() + 1, df)

    def replace(self, df: DataFrame, batch_col: Column | None = None) -> None:
        """Atomically overwrite the table with ``df``. A failure leaves the table unchanged."""
        publish(self.spark, self.stage(df, batch_col))

    def stage(self, df: DataFrame, batch_col: Column | None = None) -> Version:
        """Write ``df`` as the next version without publishing it. Batch IDs come from ``batch_col`` or default to 1."""
        version = next_version(self.spark, self.path)
        batched_df = schemas.conform_to_schema(
            df.withColumn(BATCH_COLUMN, lit(1) if batch_col is None else batch_col),
            self._with_batch(),
        )
        if batch_col is not None:
            # Range partitioning writes a small batch as one file while still spreading a large one across tasks.
            row_hash = xxhash64(*self.schema.names)
            batched_df = batched_df.repartitionByRange(
                get_shuffle_partitions(self.spark), BATCH_COLUMN, row_hash
            )
        # String IDs account for most of a table's size and compress poorly with Spark's default codec.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = batched_df.write.partitionBy(BATCH_COLUMN).options(
            partitionOverwriteMode="static", compression=codec
        )
        writer.mode("overwrite").parquet(version.folder)
        folders = filesystem.glob(self.spark, version.folder, f"{BATCH_COLUMN}=*")
        run_in_parallel(self.spark, self._mark, folders)
        if not folders:
            empty_batch_folder = f"{version.folder}/{BATCH_COLUMN}=1"
            create_literal_df(self.spark, self.schema).write.parquet(empty_batch_folder)
            self._mark(empty_batch_folder)
        return version

    def merge(self, batch_ranges: Sequence[BatchRange]) -> None:
        """Compact consecutive batch ranges into one folder. Rows keep their batch IDs, so readers are unaffected."""
        folder = f"{self._version().folder}/{MERGED}/{batch_ranges[0].first}-{batch_ranges[-1].last}"
        self._read_parts(batch_ranges).hint("rebalance").sortWithinPartitions(
            BATCH_COLUMN
        ).write.mode("overwrite").parquet(folder)
        self._mark(folder)

    def superseded(self) -> list[BatchRange]:
        """Return the batch ranges that have been compacted into another folder but not yet deleted."""
        return sorted(set(self._finished(self._folders())) - set(self.parts()))

    def remove_superseded(self) -> None:
        """Delete superseded folders written by this Spark application. Any others are only logged."""
        app_id = self.spark.sparkContext.applicationId

        def delete_if_owned(batch_range: BatchRange) -> None:
            if (
                filesystem.read_text(
                    self.spark, f"{batch_range.folder}/{_SUCCESS_MARKER}"
                )
                == app_id
            ):
                fs, folder = filesystem.hadoop_path(self.spark, batch_range.folder)
                fs.delete(folder, True)
            else:
                log.info("%s is no longer read and can be archived", batch_range.folder)

        run_in_parallel(self.spark, delete_if_owned, self.superseded())

    def read(self, *, since: int = 0, before: int | None = None) -> DataFrame:
        """Read batches from ``since`` (inclusive) to ``before`` (exclusive), including the batch column."""
        selected_ranges = [
            batch_range
            for batch_range in self.parts(since)
            if before is None or batch_range.first < before
        ]
        df = self._read_parts(selected_ranges, self._history if since <= 0 else None)
        if any(batch_range.is_merged for batch_range in selected_ranges):
            df = df.filter(
                col(BATCH_COLUMN).between(
                    since, selected_ranges[-1].last if before is None else before - 1
                )
            )
        return df

    def read_staged(self) -> DataFrame:
        """Read the unpublished version written by ``stage``. Raise ``ValueError`` if it is missing or incomplete."""
        staged_table = BatchTable(
            self.spark, next_version(self.spark, self.path).folder, self.schema
        )
        batch_ranges = staged_table.parts()
        if (
            not batch_ranges
            or batch_ranges != staged_table._folders()
            or was_published(self.spark, staged_table.path)
        ):
            raise ValueError(f"No whole version of {self.path} is staged")
        return staged_table._read_parts(batch_ranges)

    def derived_from_staged(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the staged rows, materializing the result once per ``name``.

        The result is stored inside the staged version, hidden from the table's readers, so restaging invalidates it.
        """
        derived_df = transform(self.read_staged())
        cache_folder = f"{next_version(self.spark, self.path).folder}/{_DERIVED}/{name}"
        if markers := filesystem.glob(self.spark, cache_folder, f"*/{_SUCCESS_MARKER}"):
            folder = markers[0].removesuffix(f"/{_SUCCESS_MARKER}")
        else:
            folder = f"{cache_folder}/{uuid4().hex}"
            derived_df.write.parquet(folder)
            self._mark(folder)
        return self.spark.read.schema(derived_df.schema).parquet(folder)

    def bookmark(self) -> str:
        """Return the current ``version:batch`` bookmark, which derived tables use to track their progress."""
        return f"{self._version().number}:{self.last_batch()}"

    def appended_since(self, bookmark: str | None) -> DataFrame | None:
        """Return the rows appended after ``bookmark``, or None if it is unset or the table has since been replaced."""
        version, _, batch_id = (bookmark or "").partition(":")
        return (
            self.read(since=int(batch_id) + 1)
            if batch_id and version == str(self._version().number)
            else None
        )

    def _version(self) -> Version:
        return get_current_version(self.spark, self.path)

    def _folders(self) -> list[BatchRange]:
        """List all batch ranges in order, committed or not. A compacted range sorts before those it covers."""
        folders = filesystem.glob(
            self.spark, self._version().folder, f"{{{BATCH_COLUMN}=*,{MERGED}/*}}"
        )
        batch_ranges = [
            BatchRange(
                int(match["first"] or match["last"]),
                int(match["last"]),
                match.string,
                match["first"] is not None,
            )
            for match in map(_BATCH_RANGE_PATTERN.search, folders)
        ]
        return sorted(
            batch_ranges,
            key=lambda batch_range: (
                batch_range.first,
                -batch_range.last,
                not batch_range.is_merged,
            ),
        )

    def _finished(self, batch_ranges: list[BatchRange]) -> list[BatchRange]:
        """Filter to committed ranges. Each marker check is a file system call, so only the given ranges are checked."""
        markers: set[str] = set()
        for parent, siblings in groupby(
            (batch_range.folder.rpartition("/") for batch_range in batch_ranges),
            itemgetter(0),
        ):
            names = [name for _, _, name in siblings]
            pattern = (
                f"{{{','.join(names)}}}" if len(names) <= _MAX_NAMES_PER_GLOB else "*"
            )
            markers.update(
                filesystem.glob(self.spark, parent, f"{pattern}/{_SUCCESS_MARKER}")
            )
        return [
            batch_range
            for batch_range in batch_ranges
            if f"{batch_range.folder}/{_SUCCESS_MARKER}" in markers
        ]

    def _mark(self, folder: str) -> None:
        filesystem.write_text(
            self.spark,
            f"{folder}/{_SUCCESS_MARKER}",
            self.spark.sparkContext.applicationId,
        )

    def _with_batch(self) -> StructType:
        return schemas.table(self.schema, **{BATCH_COLUMN: schemas.INT})

    def _read_parts(
        self, batch_ranges: Sequence[BatchRange], history_df: DataFrame | None = None
    ) -> DataFrame:
        dfs = (
            [] if history_df is None else [history_df.withColumn(BATCH_COLUMN, lit(0))]
        )
        if compacted_folders := [
            batch_range.folder for batch_range in batch_ranges if batch_range.is_merged
        ]:
            dfs.append(
                self.spark.read.schema(self._with_batch()).parquet(*compacted_folders)
            )
        if partition_folders := [
            batch_range.folder
            for batch_range in batch_ranges
            if not batch_range.is_merged
        ]:
            reader = self.spark.read.schema(self._with_batch()).option(
                "basePath", partition_folders[0].rpartition("/")[0]
            )
            with defaulting_to(self.spark, _PARTITION_DISCOVERY_SETTINGS):
                dfs.append(reader.parquet(*partition_folders))
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_literal_df(self.spark, self._with_batch())
        )
