"""Column helpers shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    split,
    struct,
    xxhash64,
)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def valid_text_bytes() -> Column:
    """Like ``text_bytes``, but replace invalid UTF-8, which Spark strings can contain, with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).cast("binary")


def text_hash() -> Column:
    return xxhash64(text_bytes()).alias("text_hash")


def document_key() -> Column:
    """Return a non-null composite key that identifies a document even when ids are null or duplicated."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash())


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def long_array(values: Iterable[int]) -> Column:
    """Build a non-empty array literal. It is sent as one string because ``lit`` would call the JVM per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
