"""Limit the disk usage of a multi-step operator to roughly that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ordermill.scratch import short_lived_intermediates
from ordermill.session import defaulting_to

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate data for a block that materializes each step and checkpoints its result.

    Each step's shuffle files are deleted as soon as its table is written, rather than at a later garbage collection.
    The intermediate tables are deleted when the block exits.
    """
    with short_lived_intermediates(), defaulting_to(spark, _SHUFFLE_CLEANUP_CONF):
        yield
