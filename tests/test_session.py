"""Tests for isolation between parallel actions and for materializing very large rows."""

from threading import Barrier
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import col, repeat, sha2

from ordermill.scratch import materialize
from ordermill.session import run_in_parallel
from tests.settings import settings


def test_parallel_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def set_owner(name):
        inherited = sc.getLocalProperty("owner")
        barrier.wait()
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_in_parallel(spark, set_owner, "abc") == {
        name: ("caller", name) for name in "abc"
    }
    assert sc.getLocalProperty("owner") == "caller"


def test_materialize_respects_row_group_size_with_large_rows(spark):
    one_mb_string = repeat(sha2(col("id").cast("string"), 256), 1 << 14)
    with settings(
        spark,
        {
            "parquet.block.size": str(4 << 20),
            "spark.sql.parquet.compression.codec": "none",
        },
    ):
        (file,) = materialize(
            spark.range(0, 30, numPartitions=1).select(one_mb_string.alias("value"))
        ).inputFiles()
    footer = pq.read_metadata(urlparse(file).path)
    assert footer.num_rows == 30
    assert max(footer.row_group(i).num_rows for i in range(footer.num_row_groups)) <= 5
