"""Small DataFrames built from driver-side values, such as the result of a stage."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow embeds them in the plan, so no Python worker has to start."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
