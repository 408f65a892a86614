"""Readers for the landing folder, where the shops deliver their daily order files.

Every non-empty ``.csv`` file is treated as an order file, regardless of its age.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    url_decode,
)

from ordermill import filesystem, schemas
from ordermill.literals import create_literal_df
from ordermill.operators.joins import lookup, semi_join, materialize_if_large
from ordermill.operators.order_files import ORDER_FILE_SUFFIX
from ordermill.scratch import materialize, create_scratch_folder
from ordermill.sources.warehouse import NO_FILE_AGE_LIMIT_OPTIONS

_MAX_EXPLICIT_FILES = 64
# Spark's readers skip files with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
_TEXT_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": f"*{ORDER_FILE_SUFFIX}",
    # Hadoop's default local file system fails to build the checksum file path when a file name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def list_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every order file without opening any of them."""
    files_df = spark.read.format("binaryFile").options(**_TEXT_OPTIONS).load(folder)
    return files_df.select(_decoded_file_name().alias("file_name")).union(
        _create_file_names_df(spark, hidden_order_files(spark, folder))
    )


def hidden_order_files(spark: SparkSession, folder: str) -> list[str]:
    names = (path.rpartition("/")[2] for path in filesystem.list_folder(spark, folder))
    hidden_names = (
        name
        for name in names
        if name.startswith(_HIDDEN_PREFIXES) and name.endswith(ORDER_FILE_SUFFIX)
    )
    return [
        name
        for name in hidden_names
        if filesystem.is_non_empty_file(spark, f"{folder}/{name}")
    ]


def read_order_files(
    spark: SparkSession, folder: str, files_df: DataFrame
) -> DataFrame:
    """Read the order files whose ``file_name`` is in ``files_df`` as numbered lines.

    Older files still in the folder are pruned from the scan. The filter lists the first few names explicitly, which
    covers any late-arriving files, and matches the rest with a range predicate.
    """
    explicit_names = [
        row.file_name for row in files_df.orderBy("file_name").take(_MAX_EXPLICIT_FILES)
    ]
    file_filter = _decoded_file_name().isin(explicit_names)
    if len(explicit_names) == _MAX_EXPLICIT_FILES:
        file_filter |= _decoded_file_name().between(
            explicit_names[-1], files_df.agg(F.max("file_name")).first()[0]
        )
    text_df = spark.read.options(**_TEXT_OPTIONS).text(folder).filter(file_filter)
    lines_df = semi_join(
        assign_line_numbers(_select_lines_with_metadata(text_df)), files_df, "file_name"
    )
    if hidden_names := hidden_order_files(spark, folder):
        return lines_df.unionByName(
            _read_hidden_files(
                spark,
                folder,
                semi_join(
                    files_df, _create_file_names_df(spark, hidden_names), "file_name"
                ),
            )
        )
    return lines_df


def read_order_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that produces a micro-batch whenever non-hidden order files arrive."""
    return spark.readStream.options(**_TEXT_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS).text(
        folder
    )


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines, which must be in scan order. Return ``file_name``, ``line_no`` and ``line``.

    A large file is split across tasks, one block each. A line's number is its position within its block plus the
    line counts of the preceding blocks, which avoids sorting or shuffling the lines themselves.
    """
    indexed_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id())
    )
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = coalesce(F.sum("lines").over(preceding_blocks), lit(0))
    block_offsets_df = (
        indexed_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(
            "file_name",
            "block",
            (preceding_line_count + 1 - col("first_position")).alias("shift"),
        )
    )
    joined_df = lookup(
        indexed_df, materialize_if_large(block_offsets_df), ["file_name", "block"]
    )
    return joined_df.select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line"
    )


def _read_hidden_files(
    spark: SparkSession, folder: str, files_df: DataFrame
) -> DataFrame:
    """Read the lines of hidden files by copying them to the shared scratch folder under hashed names."""
    scratch_folder = create_scratch_folder(spark, "hidden-order-files")
    name_mapping_df = files_df.select(
        "file_name",
        concat(sha2("file_name", 256), lit(ORDER_FILE_SUFFIX)).alias("copy"),
    )
    for name, hashed_name in name_mapping_df.toLocalIterator():
        filesystem.copy(spark, f"{folder}/{name}", f"{scratch_folder}/{hashed_name}")
    lines_df = assign_line_numbers(
        _select_lines_with_metadata(
            spark.read.options(**_TEXT_OPTIONS).text(scratch_folder)
        )
    )
    return lookup(
        lines_df.withColumnRenamed("file_name", "copy"), name_mapping_df, "copy"
    ).drop("copy")


def _create_file_names_df(spark: SparkSession, names: list[str]) -> DataFrame:
    return create_literal_df(
        spark, schemas.table(file_name=schemas.TEXT), [(name,) for name in names]
    )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    block_start = col("_metadata.file_block_start").alias("block")
    return text_df.select(
        _decoded_file_name().alias("file_name"), block_start, col("value").alias("line")
    )


def _decoded_file_name() -> Column:
    """Return the URL-decoded source file name. Spark percent-encodes it but leaves plus signs literal."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
