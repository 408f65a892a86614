"""A file-based warehouse of named Parquet tables under one root folder."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import filesystem
from ordermill.operators.sales import Star
from ordermill.schemas import SOURCE_TABLES
from ordermill.scratch import (
    is_scratch,
    create_scratch_folder,
    short_lived_intermediates,
)
from ordermill.session import run_in_parallel
from ordermill.sources.batches import BATCH_COLUMN, MERGED, BatchTable
from ordermill.sources.upserts import UpsertTable
from ordermill.sources.versions import (
    Version,
    get_current_version,
    next_version,
    publish,
)

# By default a file stream silently skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}

_BASE_METADATA_FILE = "_base"
_TABLE_METADATA_FILE = "_notes.json"


class Warehouse:
    """The tables under ``root``, optionally overlaid on a read-only ``base`` folder.

    A table replaced in ``root`` shadows the one in ``base``, and orders or ledger entries appended in ``root``
    extend those in ``base``. This allows reusing an existing order history, or testing a job against production data,
    without copying anything.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        base = base or filesystem.read_text(spark, f"{self.root}/{_BASE_METADATA_FILE}")
        self.base = Warehouse(spark, base) if base else None

    @classmethod
    def on_top_of(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> "Warehouse":
        """Create a warehouse with ``data_dir`` as its base.

        Without ``root`` the warehouse is temporary and lasts only as long as the application. Otherwise the base path
        is persisted so that it is picked up when the warehouse is reopened.
        """
        if root is None:
            return cls(spark, create_scratch_folder(spark, "warehouse"), data_dir)
        base = filesystem.qualify_path(spark, str(data_dir))
        if base != filesystem.qualify_path(spark, str(root)):
            filesystem.write_text(spark, f"{root}/{_BASE_METADATA_FILE}", base)
        return cls(spark, root)

    @cached_property
    def is_lasting(self) -> bool:
        """Whether the tables persist after the application ends, so that later runs can reuse them."""
        return not is_scratch(self.root)

    def path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid table name")
        return f"{self.root}/{name}.parquet"

    def location(self, name: str) -> str:
        """Return the folder of the table's current version. It changes whenever the table is replaced."""
        return get_current_version(self.spark, self.path(name)).folder

    def exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.location(name)) or (
            self.base is not None and self.base.exists(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table. Source tables are read with their declared schema."""
        folder = self.location(name)
        schema = SOURCE_TABLES.get(name)
        if self.base is not None and not filesystem.exists(self.spark, folder):
            return self.base.read(name)
        if schema is None:
            return self.spark.read.parquet(folder)
        if filesystem.glob(self.spark, folder, f"{{{BATCH_COLUMN}=*,{MERGED}}}"):
            return self.batch_table(name, schema).read().drop(BATCH_COLUMN)
        return self.spark.read.schema(schema).parquet(folder)

    def read_with_batch(self, name: str) -> DataFrame:
        """Read a source table with its ``batch`` column, which is 0 for rows not appended by this warehouse."""
        return self.as_batches(name).read()

    def as_batches(self, name: str) -> BatchTable:
        """Return a source table as a ``BatchTable``. An unpartitioned table is exposed as batch 0."""
        if self._holds_plain(name):
            return BatchTable(
                self.spark, self.path(name), SOURCE_TABLES[name], self.read(name)
            )
        return self.batch_table(name, SOURCE_TABLES[name])

    def watch(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a stream that processes each Parquet file once, including those in the base."""
        table = BatchTable(self.spark, self.path(name), SOURCE_TABLES[name])
        retained_batch_ids = {
            batch_range.first
            for batch_range in table.superseded()
            if not batch_range.is_merged
        }
        if any(
            batch_range.is_merged
            and not {batch_range.first, batch_range.last} <= retained_batch_ids
            for batch_range in table.parts()
        ):
            raise ValueError(
                f"{table.path} can't be streamed, because batches that were compacted have been removed"
            )
        reader = self.spark.readStream.schema(table.schema).options(
            recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # A file stream requires an existing folder unless its path is a glob. The glob also matches a single file.
        parent, _, basename = self.location(name).rpartition("/")
        stream_df = reader.parquet(f"{parent}/{{{basename}}}")
        if self.base is None or self._holds_plain(name):
            return stream_df
        return self.base.watch(name, max_files_per_batch).unionByName(stream_df)

    def star(self) -> Star:
        """Build the star schema by applying the staging models to the stored orders, customers and products."""
        return Star.staged(
            self.read("incremental_orders"),
            self.read("customers"),
            self.read("products"),
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. ``df`` may read from the table itself."""
        return self.replace_all([name], lambda _: df)[name]

    @short_lived_intermediates()
    def replace_all(
        self, names: Iterable[str], build_df: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite each table with ``build_df(name)`` and return the stored tables by name.

        All tables are staged before any is published, so a failed write leaves them all unchanged.
        """

        def stage_table(name: str) -> tuple[Version, DataFrame]:
            df = build_df(name)
            version = self.stage(name, df)
            return version, self.spark.read.schema(df.schema).parquet(version.folder)

        staged_tables = run_in_parallel(self.spark, stage_table, names)
        for version, _ in staged_tables.values():
            publish(self.spark, version)
        return {name: stored_df for name, (_, stored_df) in staged_tables.items()}

    def stage(self, name: str, df: DataFrame) -> Version:
        """Write ``df`` as the table's next version, which is invisible to readers until it is published."""
        version = next_version(self.spark, self.path(name))
        df.write.mode("overwrite").parquet(version.folder)
        return version

    def notes(self, name: str) -> dict:
        """Return the table metadata last written by ``set_notes``. Replacing the table clears it."""
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self.location(name)}/{_TABLE_METADATA_FILE}"
            )
            or "{}"
        )

    def set_notes(self, name: str, **metadata: str | int) -> None:
        filesystem.write_text(
            self.spark,
            f"{self.location(name)}/{_TABLE_METADATA_FILE}",
            json.dumps(metadata),
        )

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        path = self.path(name)
        if self._holds_plain(name):
            raise ValueError(
                f"{path} is a plain table; to continue it, use its folder as the base"
            )
        extends_base = (
            name in SOURCE_TABLES and self.base is not None and self.base.exists(name)
        )
        return BatchTable(
            self.spark, path, schema, self.base.read(name) if extends_base else None
        )

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        nulls_match: bool = True,
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path(name), schema, key, nulls_match=nulls_match
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_streams/{stream_name}"

    def _holds_plain(self, name: str) -> bool:
        folder = self.location(name)
        return filesystem.is_file(self.spark, folder) or bool(
            filesystem.glob(self.spark, folder, "*.parquet")
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(name)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incremental_orders")


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Warehouse(spark, data_dir).star()


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    return Warehouse(spark, data_dir).watch(name, max_files_per_batch)
