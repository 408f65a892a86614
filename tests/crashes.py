"""Fault injection helpers that simulate executor loss and job crashes before or after a table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from ordermill.sources.batches import BatchTable


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_before_write(table: str) -> Iterator[None]:
    with _inject_write_crash(table, after=False):
        yield


@contextmanager
def crash_after_write(table: str) -> Iterator[None]:
    with _inject_write_crash(table, after=True):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and all cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def _inject_write_crash(table: str, *, after: bool):
    original_write = BatchTable.write

    def write_or_crash(self, batch_number, df):
        if f"{table}.parquet" not in Path(self.path).parts:
            return original_write(self, batch_number, df)
        if after:
            original_write(self, batch_number, df)
        raise SimulatedCrash(table)

    return patch.object(BatchTable, "write", write_or_crash)
