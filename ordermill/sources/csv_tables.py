"""Reader for full-table CSV extracts: the customer file, the product file and the order snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, using ``schema``.

    Columns are matched by name and extra columns are ignored. Empty fields are read as null. A missing column, a
    mismatched header or a value of the wrong type raises an error.
    """
    multi_line = _has_multiline_fields(spark, path)
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    header = reader.csv(path).columns
    if missing_columns := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    csv_fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    return reader.schema(StructType(csv_fields)).csv(path).select(schema.names)


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field.

    The extra scan is worthwhile because ``multiLine`` makes files non-splittable, so each is read by a single task.
    """
    return (
        not spark.read.text(path)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    )
