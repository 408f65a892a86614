"""Partitioning helpers for transformations with high fan-out."""

from pyspark.sql import DataFrame

from ordermill.session import get_shuffle_partitions


def repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before a step that explodes each row into many.

    AQE sizes partitions by their bytes before the explode and would coalesce them into too few tasks.
    An explicit partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)
